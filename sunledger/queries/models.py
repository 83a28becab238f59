"""Queries on the silver layer, the gold star schema and the jobs that build them."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs import ingest, medallion, quality, services, transfer, transform
from sunledger.jobs.production import load_production
from sunledger.plans import production, reconciliation, star
from sunledger.queries.dataset import Dataset
from sunledger.session import checkpoint, make_scratch_path
from sunledger.sources import database, plant_service, weather_service
from sunledger.sources.tables import (
    BRONZE_TELEMETRY,
    DIM_LOCATION,
    DIM_TIME,
    FACT_WEATHER,
    PRODUCTION_SCORES,
)
from sunledger.sources.warehouse import Warehouse


def stage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the silver view: one keyed row per hour and location, with a column per variable."""
    return transform.publish_silver(Dataset(spark, data_dir).warehouse_with_weather())


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the location dimension: one row per coordinate pair with weather data."""
    table = Warehouse.scratch(spark).table(DIM_LOCATION)
    table.replace(star.dim_location(star.stage_hourly(Dataset(spark, data_dir).bronze)))
    return table.read()


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: one row per observed hour, with its calendar attributes."""
    table = Warehouse.scratch(spark).table(DIM_TIME)
    table.replace(star.dim_time(star.stage_hourly(Dataset(spark, data_dir).bronze)))
    return table.read()


def fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly fact table directly from bronze, without writing any tables."""
    return star.build_hourly_fact(star.stage_hourly(Dataset(spark, data_dir).bronze))


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows after the lookback cutoff, which the next incremental run would overwrite."""
    bronze = Dataset(spark, data_dir).bronze
    return star.build_incremental_fact(
        bronze,
        star.get_high_water_mark(star.select_non_null_readings(bronze))
        .select("cutoff")
        .scalar(),
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hourly fact table to its time and location dimensions, as dashboards do."""
    silver = star.stage_hourly(Dataset(spark, data_dir).bronze)
    return star.with_dimensions(
        star.build_hourly_fact(silver), star.dim_time(silver), star.dim_location(silver)
    )


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial transform on the stored bronze data, and return the fact table."""
    warehouse = Dataset(spark, data_dir).warehouse_with_weather()
    transform.transform(warehouse)
    return warehouse.read(FACT_WEATHER)


def _build_warehouse_with_stale_gold(
    data: Dataset, models: tuple[str, ...] = (FACT_WEATHER.name,)
) -> Warehouse:
    """Build the models in a scratch warehouse, then ingest the pending readings so that gold is stale."""
    warehouse = data.warehouse_with_weather()
    transform.build_models(warehouse, models)
    ingest.ingest_readings(warehouse, data.readings)
    return warehouse


def transform_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after ingesting new readings and running incrementally with a 24-hour lookback."""
    warehouse = _build_warehouse_with_stale_gold(Dataset(spark, data_dir))
    transform.transform(warehouse)
    return warehouse.read(FACT_WEATHER)


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after ingesting new readings and running a full refresh of only that model."""
    warehouse = _build_warehouse_with_stale_gold(
        Dataset(spark, data_dir), transform.GOLD_MODELS
    )
    transform.build_models(warehouse, [FACT_WEATHER.name], full_refresh=True)
    return warehouse.read(FACT_WEATHER)


def quality_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data quality checks after an incremental run, and return the report."""
    warehouse = _build_warehouse_with_stale_gold(Dataset(spark, data_dir))
    transform.build_models(warehouse)
    return quality.run_checks(warehouse).rows


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that lose their time or location dimension row when pending readings set values to null."""
    return reconciliation.find_orphans_after_upsert(
        Dataset(spark, data_dir).upsert_preview()
    )


def lookback_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes from the pending readings that only a full refresh would apply to the fact table."""
    return reconciliation.find_missed_changes(Dataset(spark, data_dir).upsert_preview())


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rewritten rows, captured changes and missed changes for lookbacks of one day to one week."""
    return reconciliation.compute_lookback_coverage(
        Dataset(spark, data_dir).upsert_preview()
    )


def medallion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full hourly pipeline, and return each site-day's radiation, production, forecast and error."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_with_weather()
    medallion.run_flow(
        warehouse, data.sites, medallion.Feeds(data.feed, payloads=data.payloads)
    )
    return warehouse.read(PRODUCTION_SCORES)


def fetch_to_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on newly fetched responses, and return each site-day's scores and fetched sample count."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse_with_weather()
    days = plant_service.get_logged_days(data.plant_log)
    load_production(warehouse, data.feed)
    clients = weather_service.build_last_hour_replay_client(
        data.payloads
    ), plant_service.create_replay_client(data.plant_log)
    landing_dir = make_scratch_path(spark, "landing")
    services.fetch_and_forecast(
        warehouse, data.sites, data.devices, days, *clients, landing_dir, cycle="replay"
    )
    scores = production.with_fetched_count(
        warehouse.read(PRODUCTION_SCORES), warehouse.read(BRONZE_TELEMETRY)
    )
    metric_columns = [
        "radiation_kwh_m2",
        "actual_kwh",
        "n_fetched",
        "forecast_kwh",
        "error_kwh",
        "checks_passed",
    ]
    return scores.select(*production.SITE_DAY, *metric_columns)


def smoke_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the full pipeline under a table prefix, and return the row count of each table."""
    data = Dataset(spark, data_dir)
    feeds = medallion.Feeds(data.feed, readings=data.readings)
    row_counts, _ = medallion.run_trial(
        data.warehouse_with_weather(), data.sites, feeds
    )
    return row_counts


def database_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the database transfer against an embedded copy of bronze, and return the exported table.

    The embedded database needs a local session. On a cluster, point the job at a real database.
    """
    with database.embedded_database(spark) as embedded_db:
        database.create_table(
            Dataset(spark, data_dir).bronze,
            embedded_db,
            "meteo_raw",
            transfer.BRONZE_TYPES,
        )
        transfer.transfer_hourly(spark, embedded_db, "meteo_raw", "meteo_hourly")
        return checkpoint(
            database.import_table(
                spark,
                embedded_db,
                "meteo_hourly",
                transfer.HOURLY_TYPES,
                "timestamp_utc",
            )
        )
