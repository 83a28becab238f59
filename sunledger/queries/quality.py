"""Data quality and feed health queries on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import feeds, input_checks, telemetry
from sunledger.queries.dataset import Dataset


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row IDs in the feeds and the bronze table."""
    return input_checks.find_duplicate_ids(Dataset(spark, data_dir).by_name())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings, telemetry rows and sites with a null in a required column."""
    return input_checks.missing_values(Dataset(spark, data_dir).by_name())


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown variable names, units and metrics, which the models would silently ignore or misinterpret."""
    return input_checks.find_unaccepted_values(Dataset(spark, data_dir).by_name())


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bronze readings outside the valid range for their variable."""
    dataset = Dataset(spark, data_dir)
    return input_checks.find_out_of_range_readings(dataset.bronze, dataset.variables)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced site and device IDs that are missing from their parent tables."""
    return input_checks.find_orphan_ids(Dataset(spark, data_dir).by_name())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each site's telemetry and weather data."""
    dataset = Dataset(spark, data_dir)
    return feeds.compute_freshness(dataset.sites, dataset.feed, dataset.bronze)


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive failed weather API calls per location, and when the service recovered."""
    return feeds.find_failure_streaks(Dataset(spark, data_dir).payloads)


def telemetry_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many 15-minute intervals each charger reported on each of the last 30 days."""
    dataset = Dataset(spark, data_dir)
    return telemetry.completeness(dataset.feed, dataset.devices, dataset.today())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more consecutive samples in which a charger reported the same non-zero value."""
    return telemetry.find_stuck_runs(Dataset(spark, data_dir).power())


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of telemetry arrival delay, per day and overall."""
    return feeds.estimate_arrival_delay_quantiles(Dataset(spark, data_dir).feed)


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting sites, devices and samples, per day and trailing week."""
    return feeds.estimate_cardinality(Dataset(spark, data_dir).feed)
