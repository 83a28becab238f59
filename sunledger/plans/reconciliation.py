"""Detect drift between the incremental fact table and bronze to determine when a full refresh is needed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, elapsed
from sunledger.plans import star
from sunledger.plans.readings import UpsertPreview
from sunledger.sources.tables import METRICS


def find_orphan_facts(
    fact: DataFrame, time_dim: DataFrame, location_dim: DataFrame
) -> DataFrame:
    """Return fact rows with no matching time or location dimension row, flagging which is missing."""
    return (
        fact.join(
            time_dim.selectExpr("time_key", "true AS has_time"), "time_key", "left"
        )
        .join(
            location_dim.selectExpr("location_key", "true AS has_location"),
            "location_key",
            "left",
        )
        .selectExpr(
            "meteo_hourly_key",
            "timestamp_utc",
            "location_key",
            "has_time IS NULL AS missing_time",
            "has_location IS NULL AS missing_location",
        )
        .where("missing_time OR missing_location")
    )


def find_orphans_after_upsert(upsert: UpsertPreview) -> DataFrame:
    """Return fact rows orphaned by an upsert because the dimensions are rebuilt and the fact table is not."""
    affected_silver = star.stage_hourly(upsert.after)
    full_silver = star.stage_hourly(upsert.untouched.unionByName(upsert.after))
    fact = star.build_hourly_fact(star.stage_hourly(upsert.before))
    return find_orphan_facts(
        fact, star.dim_time(affected_silver), star.dim_location(full_silver)
    )


def _compare_silver_rows(upsert: UpsertPreview) -> DataFrame:
    """Return silver rows for the affected days with ``old`` and ``new`` metrics, null where the row is absent."""

    def stage_metrics(alias: str, bronze: DataFrame) -> DataFrame:
        return star.stage_hourly(bronze).select(
            *star.GRAIN, F.struct(*METRICS).alias(alias)
        )

    return stage_metrics("old", upsert.before).join(
        stage_metrics("new", upsert.after), list(star.GRAIN), "full"
    )


def _hours_behind_high_water_mark(upsert: UpsertPreview) -> Column:
    """Return how many hours a row is behind the fact table's pre-upsert high-water mark."""
    stored = star.select_non_null_readings(upsert.untouched.unionByName(upsert.before))
    return elapsed(
        "timestamp_utc", star.get_high_water_mark(stored).select("mark").scalar(), HOUR
    ).alias("hours_behind")


def find_missed_changes(
    upsert: UpsertPreview, lookback: timedelta = star.DEFAULT_LOOKBACK
) -> DataFrame:
    """Return changed silver rows that fall outside an incremental run's lookback window."""
    change_type = (
        F.when(F.isnull("old"), "missing")
        .when(F.isnull("new"), "withdrawn")
        .otherwise("stale")
    )
    return (
        _compare_silver_rows(upsert)
        .where("NOT (old <=> new)")
        .select(
            *star.GRAIN,
            change_type.alias("difference"),
            _hours_behind_high_water_mark(upsert)
        )
        .where(F.col("hours_behind") >= lookback / HOUR)
    )


def compute_lookback_coverage(
    upsert: UpsertPreview, lookbacks_hours: Sequence[int] = (24, 48, 72, 168)
) -> DataFrame:
    """For each lookback, count the rows a run would rewrite and the new or revised rows it would capture or miss.

    Deleted rows are excluded, because no lookback removes them from the fact table.
    """
    affected = _compare_silver_rows(upsert).where("new IS NOT NULL")
    change_flags = affected.selectExpr(
        "timestamp_utc", "NOT (old <=> new) AS is_changed"
    ).unionByName(
        star.stage_hourly(upsert.untouched).selectExpr(
            "timestamp_utc", "false AS is_changed"
        )
    )
    return (
        change_flags.groupBy("timestamp_utc")
        .agg(F.count("*").alias("n_rows"), F.count_if("is_changed").alias("n_changed"))
        .select("n_rows", "n_changed", _hours_behind_high_water_mark(upsert))
        .withColumn("lookback_hours", F.explode(F.lit(list(lookbacks_hours))))
        .withColumn("is_missed", F.expr("hours_behind >= lookback_hours"))
        .groupBy("lookback_hours")
        .agg(
            F.expr("sum(if(is_missed, 0, n_rows)) AS n_rewritten"),
            F.expr("sum(if(is_missed, 0, n_changed)) AS n_caught"),
            F.expr("sum(if(is_missed, n_changed, 0)) AS n_missed"),
        )
    )
