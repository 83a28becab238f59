"""Spark pipelines for weather, telemetry and production forecasts across a fleet of off-grid solar sites."""
