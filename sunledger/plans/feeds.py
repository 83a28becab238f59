"""Health metrics for the telemetry and weather feeds: freshness, failed API calls, latency and volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    add_duration,
    utc_day,
)
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.operators.joins import hot_key_join
from sunledger.operators.sequences import Series, consecutive_runs
from sunledger.plans.telemetry import HAS_KEY, filter_valid_key_rows
from sunledger.sources.tables import BRONZE_TELEMETRY
from sunledger.sources.web import HTTP_OK, HTTP_TOO_MANY_REQUESTS, MAX_ATTEMPTS


def compute_freshness(
    sites: DataFrame,
    feed: DataFrame,
    bronze_weather: DataFrame,
    stale_after: timedelta = HOUR,
) -> DataFrame:
    """Compute each site's telemetry and weather freshness as of the feed's latest ingestion time."""
    as_of = feed.agg(F.max("ingested_at")).scalar()
    last_samples = (
        feed.where(F.col("timestamp_utc") <= as_of)
        .groupBy("site_id")
        .agg(F.max("timestamp_utc").alias("last_sample_at"))
    )
    last_weather = bronze_weather.groupBy(*LOCATION_COLUMNS).agg(
        F.max("ingested_at").alias("last_weather_load_at"),
        F.expr("max(timestamp_utc) FILTER (WHERE value IS NOT NULL) AS weather_until"),
    )
    return (
        hot_key_join(sites, last_weather, LOCATION_COLUMNS, None, ["site_id"], "left")
        .join(last_samples, "site_id", "left")
        .select(
            "site_id",
            "last_sample_at",
            (
                F.isnull("last_sample_at")
                | (add_duration("last_sample_at", stale_after) < as_of)
            ).alias("telemetry_stale"),
            "last_weather_load_at",
            "weather_until",
            (F.isnull("weather_until") | (F.col("weather_until") < as_of)).alias(
                "weather_stale"
            ),
        )
    )


def deduplicate_calls(payloads: DataFrame) -> DataFrame:
    """Drop the response body and deduplicate logged API calls by ``fetch_id``."""
    return payloads.drop("payload").dropDuplicates(["fetch_id"])


def find_failure_streaks(payloads: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed calls per location, with the recovery time of each."""
    calls = deduplicate_calls(payloads).withColumns(
        {
            "failed": ~F.col("http_status").eqNullSafe(HTTP_OK),
            "first_call": F.struct("fetched_at", "fetch_id"),
        }
    )
    series = Series(LOCATION_COLUMNS, "fetched_at", MINUTE, ["fetch_id"])
    streaks = consecutive_runs(
        calls,
        series,
        "failed",
        {"first_call": F.min, "attempt": F.max},
        wanted=F.col("failed"),
    )
    return streaks.selectExpr(
        "first_call.fetch_id AS first_fetch_id",
        *LOCATION_COLUMNS,
        "started_at",
        "ended_at",
        "n_rows AS n_calls",
        f"attempt >= {MAX_ATTEMPTS} AS retries_exhausted",
        "next_at AS recovered_at",
    )


def compute_hourly_call_health(
    calls: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Count calls per UTC hour by outcome. Expects the output of ``deduplicate_calls``."""
    status = F.col("http_status")
    return calls.groupBy(floor_time("fetched_at", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_calls"),
        F.count_if(status == HTTP_OK).alias("n_ok"),
        F.count_if(status == HTTP_TOO_MANY_REQUESTS).alias("n_rate_limited"),
        F.count_if(status.isNull()).alias("n_no_answer"),
        F.count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias(
            "n_other_errors"
        ),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
        F.count_if(F.col("landed_at") > add_duration("fetched_at", late_after)).alias(
            "n_late"
        ),
    )


def compute_hourly_feed_health(
    feed: DataFrame, delayed_after: timedelta = HOUR
) -> DataFrame:
    """Count total, incomplete and delayed raw telemetry rows per ingestion hour. Supports streaming input."""
    delay_s = elapsed("timestamp_utc", "ingested_at", SECOND)
    hourly_metrics = feed.groupBy(F.window("ingested_at", "1 hour")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.expr(HAS_KEY)).alias("n_unkeyed"),
        F.count_if(F.isnull("value")).alias("n_null_values"),
        F.count_if(delay_s > delayed_after / SECOND).alias("n_delayed"),
        F.max(delay_s).alias("max_delay_s"),
    )
    return hourly_metrics.selectExpr("window.start AS hour_start", "* EXCEPT (window)")


def estimate_arrival_delay_quantiles(
    feed: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate delay quantiles per arrival day and overall (``all``), with a rank error of 1/``accuracy``."""
    delays = feed.where("timestamp_utc IS NOT NULL").select(
        utc_day("ingested_at").alias("day"),
        elapsed("timestamp_utc", "ingested_at", SECOND).alias("delay_s"),
    )
    return (
        delays.rollup("day")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy).alias(
                "seconds"
            ),
            F.max("delay_s").alias("max_delay_s"),
        )
        .selectExpr(
            "coalesce(CAST(day AS STRING), 'all') AS arrival_day",
            "n_rows",
            "seconds[0] AS p50_s",
            "seconds[1] AS p95_s",
            "seconds[2] AS p99_s",
            "max_delay_s",
        )
    )


def estimate_cardinality(feed: DataFrame, log2_sketch_size: int = 14) -> DataFrame:
    """Estimate distinct sites, devices and sample keys per arrival day, and devices and keys per trailing week.

    Scans the feed once to build daily theta sketches, then unions them for the weekly counts. The sketches
    are exact up to their size and accurate to about 1% beyond that. Unlike HyperLogLog's running
    estimate, they are not affected by row order or duplicates.
    """
    sketch_inputs = {
        "sites": F.col("site_id"),
        "devices": F.col("device_id"),
        "keys": F.xxhash64(*BRONZE_TELEMETRY.key),
    }
    daily_sketches = (
        filter_valid_key_rows(feed)
        .groupBy(utc_day("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(value, log2_sketch_size).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )

    def get_same_day_value(name: str) -> Column:
        return F.when(F.col("age") == 0, F.col(name))

    def estimate_distinct(sketches: Column | str) -> Column:
        return F.theta_sketch_estimate(F.theta_union_agg(sketches, log2_sketch_size))

    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", F.col("age")).alias("arrival_day"))
        .agg(
            F.sum(get_same_day_value("n_rows")).alias("n_rows"),
            *(
                estimate_distinct(get_same_day_value(name)).alias(f"n_{name}")
                for name in sketch_inputs
            ),
            estimate_distinct("devices").alias("n_devices_7d"),
            estimate_distinct("keys").alias("n_keys_7d"),
        )
        .where("n_rows IS NOT NULL")
    )
