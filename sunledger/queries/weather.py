"""Weather queries."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.plans import neighbours, revisions, weather
from sunledger.queries.dataset import Dataset


def daily_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sunshine hours, radiation energy and mean cloud cover by location key and day."""
    return weather.aggregate_daily_features_by_location_key(
        Dataset(spark, data_dir).bronze
    )


def daytime_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daytime sunshine, radiation and cloud cover by location and day."""
    return weather.aggregate_daytime_features(Dataset(spark, data_dir).bronze)


def seasonal_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each location's radiation and cloud cover by season and hour of day, with rollup subtotals."""
    return weather.build_seasonal_profile(Dataset(spark, data_dir).bronze)


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each weather time series to identify the hours to backfill."""
    dataset = Dataset(spark, data_dir)
    return weather.find_gaps(dataset.bronze, dataset.variables)


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build backfill requests for the gaps as of the last load, for use as the fetch job's sites input."""
    dataset = Dataset(spark, data_dir)
    last_ingested_at = dataset.bronze.selectExpr("max(ingested_at)").scalar()
    return weather.build_backfill_plan(
        weather.find_gaps(dataset.bronze, dataset.variables),
        dataset.sites,
        last_ingested_at,
    )


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather series with gaps of up to six hours filled by linear interpolation."""
    dataset = Dataset(spark, data_dir)
    return weather.fill_gaps(dataset.bronze, dataset.variables)


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each reading with its validity interval (SCD Type 2)."""
    dataset = Dataset(spark, data_dir)
    return revisions.build_revision_history(
        dataset.fetched_readings(),
        revisions.choose_fetch_bucket_width(dataset.payloads),
    )


def day_ahead_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily weather features using only readings fetched before the day began."""
    return revisions.compute_day_ahead_features(
        Dataset(spark, data_dir).fetched_readings()
    )


def weather_skill_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error against the service's own later values, by variable and lead time."""
    dataset = Dataset(spark, data_dir)
    return revisions.compute_skill_by_lead_time(dataset.decoded(), dataset.variables)


def low_sun_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's runs of consecutive low-radiation days, which can drain an off-grid battery."""
    return weather.find_low_sun_spells(Dataset(spark, data_dir).bronze)


def nearest_weather_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest locations with stored weather within 50 km of each site."""
    dataset = Dataset(spark, data_dir)
    return neighbours.nearest_locations(
        dataset.sites, neighbours.get_weather_locations(dataset.bronze)
    )


def weather_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weather locations into connected components (edges up to 10 km) that could share requests and models."""
    return neighbours.cluster_into_regions(
        neighbours.get_weather_locations(Dataset(spark, data_dir).bronze)
    )
