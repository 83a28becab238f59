"""Derive revision history and point-in-time values, which bronze does not retain, from the fetch log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import DAY, HOUR, MINUTE, elapsed, floor_time
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.operators.sequences import Series, numbered_runs, stretch_if_long
from sunledger.plans.payloads import READING_KEY, flatten, get_latest_readings
from sunledger.plans.weather import aggregate_daily_features, listed


def choose_fetch_bucket_width(payloads: DataFrame) -> timedelta | None:
    """Choose the time bucket width for each key's fetch series, using fetches per location as an upper bound."""
    return stretch_if_long(payloads, LOCATION_COLUMNS, MINUTE)


def build_revision_history(
    readings: DataFrame, stretch: timedelta | None = MINUTE
) -> DataFrame:
    """Build an SCD Type 2 history of values per timestamp, location and variable, with validity intervals."""
    fetch_series = Series(READING_KEY, "fetched_at", stretch, ["fetch_id"])
    return numbered_runs(readings.where("is_last"), fetch_series, "value").selectExpr(
        *READING_KEY,
        "CAST(number AS INT) AS version",
        "value",
        "started_at AS valid_from",
        "next_at AS valid_to",
        "n_rows AS n_fetches",
    )


def compute_day_ahead_features(readings: DataFrame) -> DataFrame:
    """Compute daily features from readings fetched before each day began. ``known_at`` is the latest fetch used."""
    day_ahead = readings.where(F.col("fetched_at") < floor_time("timestamp_utc", DAY))
    latest_forecasts = get_latest_readings(day_ahead, "value").where(
        "value IS NOT NULL"
    )
    return aggregate_daily_features(
        latest_forecasts, F.max("fetched_at").alias("known_at")
    )


def compute_skill_by_lead_time(decoded: DataFrame, variables: DataFrame) -> DataFrame:
    """Compute forecast error against the API's own final values, by variable and lead time in hours."""
    # Both sides of the join below reuse this shuffle, so the responses are not parsed twice.
    valid_responses = decoded.where("reason IS NULL").repartition(
        "fetched_at", "fetch_id"
    )
    readings = listed(flatten(valid_responses).where("is_last"), variables)
    final_values = get_latest_readings(
        readings.where("fetched_at >= timestamp_utc"), "value"
    ).select(*READING_KEY, F.col("value").alias("final"))
    forecasts = readings.where(
        "fetched_at < timestamp_utc AND value IS NOT NULL"
    ).select(
        *READING_KEY,
        "value",
        F.ceil(elapsed("fetched_at", "timestamp_utc", HOUR))
        .cast("int")
        .alias("lead_hours"),
    )
    error = F.col("value") - F.col("final")
    return (
        # Force a sort-merge join: Spark does not know a payload yields hundreds of readings and would broadcast them.
        forecasts.join(
            final_values.where("final IS NOT NULL").hint("merge"), list(READING_KEY)
        )
        .groupBy("variable_name", "lead_hours")
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )
