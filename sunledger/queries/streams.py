"""Queries that replay the stored feeds through the streaming jobs, restarting the stream for each input batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.hourly_gold import flush_readings
from sunledger.jobs.transform import build_models
from sunledger.queries.dataset import Dataset
from sunledger.sources import tables
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming import telemetry, weather
from sunledger.streaming.replay import (
    split_by_arrival,
    split_preserving_batches,
    replay,
)


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze weather table from scratch by streaming the logged API responses."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(weather.keep_bronze_current, warehouse),
        split_by_arrival(Dataset(spark, data_dir).payloads, "landed_at"),
    )
    return warehouse.read(tables.BRONZE_WEATHER).drop("id", "ingest_seq")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pending readings, refreshing the weather fact table for each ingestion hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_with_weather()
    build_models(warehouse)
    replay(
        partial(weather.keep_gold_current, warehouse),
        split_preserving_batches(dataset.readings),
    )
    flush_readings(warehouse)
    return warehouse.read(tables.FACT_WEATHER)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rate-limited, failed, retried and late-arriving weather API calls per hour."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(weather.watch_fetches, warehouse),
        split_by_arrival(Dataset(spark, data_dir).payloads, "landed_at"),
    )
    return warehouse.read(tables.FETCH_HEALTH)


def stream_telemetry_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the wide table of 15-minute intervals per site from the telemetry stream."""
    warehouse = Warehouse.scratch(spark)
    stream_fn = partial(
        telemetry.keep_telemetry_current, warehouse, derived=[tables.SITE_QUARTER_HOURS]
    )
    replay(stream_fn, split_by_arrival(Dataset(spark, data_dir).feed, "ingested_at"))
    return warehouse.read(tables.SITE_QUARTER_HOURS)


def stream_daily_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily production per site from the telemetry stream."""
    warehouse = Warehouse.scratch(spark)
    stream_fn = partial(
        telemetry.keep_telemetry_current, warehouse, derived=[tables.DAILY_PRODUCTION]
    )
    replay(stream_fn, split_by_arrival(Dataset(spark, data_dir).feed, "ingested_at"))
    return warehouse.read(tables.DAILY_PRODUCTION)


def stream_production_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly production with weather, updating the result as both feeds stream in."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stream_fn = partial(
        telemetry.join_with_weather, warehouse, sites=lambda: dataset.sites
    )
    replay(
        stream_fn,
        split_by_arrival(dataset.feed, "ingested_at"),
        split_by_arrival(dataset.payloads, "landed_at"),
    )
    return warehouse.read(tables.PRODUCTION_WEATHER)


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised as each day is finalised, for absolute forecast errors of 1 kWh or more."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(
            telemetry.raise_forecast_alerts, warehouse, forecasts=dataset.forecasts
        ),
        split_by_arrival(dataset.feed, "ingested_at"),
    )
    return warehouse.read(tables.FORECAST_ALERTS)


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each site's telemetry into sessions of continuous reporting. Gaps between sessions are outages."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(telemetry.track_reporting_sessions, warehouse),
        split_by_arrival(Dataset(spark, data_dir).feed, "ingested_at"),
    )
    return warehouse.read(tables.REPORTING_SESSIONS)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count telemetry rows per ingestion hour: in total, with a null key, with a null value and over an hour late."""
    warehouse = Warehouse.scratch(spark)
    replay(
        partial(telemetry.watch_feed, warehouse),
        split_by_arrival(Dataset(spark, data_dir).feed, "ingested_at"),
    )
    return warehouse.read(tables.FEED_HEALTH)
