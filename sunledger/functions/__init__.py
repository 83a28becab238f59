"""Column expressions for timestamps, keys, calendar fields, distances and statistics."""
