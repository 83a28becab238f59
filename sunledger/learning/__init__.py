"""Models trained on fleet-wide data."""
