"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    HOUR,
    MICROSECOND,
    WEEK,
    period_number,
    add_duration,
)

DEFAULT_NUM_SALTS = 16
MAX_BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096
ROWS_PER_SALT = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    num_salts: int = DEFAULT_NUM_SALTS,
) -> DataFrame:
    """Join to a much smaller lookup table (inner, left, semi or anti), salting each key ``num_salts`` ways.

    Adaptive query execution only splits partitions with large input. Salting also handles keys with
    large output, such as a location shared by thousands of sites. The salt is a hash of the
    ``spread_by`` columns, so they should vary within each join key.
    """
    salted_df = df.withColumn("salt", F.pmod(F.hash(*spread_by), F.lit(num_salts)))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def hot_key_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    count_col: str | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size (inner, left, semi or anti), salting only the hot keys.

    Each hot key is salted in proportion to its row count in ``df``. A lookup table with one row per key can supply
    the counts in ``count_col``; otherwise they are computed from ``df``. The side that supplies them is read twice.
    """
    key_counts = (
        lookup_df.select(*on, F.col(count_col).alias("count"))
        if count_col
        else df.groupBy(*on).count()
    )
    hot_keys = (
        key_counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *on)
        .limit(MAX_HOT_KEYS)
    )
    required_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    salt_counts = F.broadcast(
        hot_keys.select(*on, required_salts.cast("int").alias("_salt"))
    )
    num_salts = F.coalesce("_salt", F.lit(1))
    salted_df = df.join(salt_counts, list(on), "left").withColumn(
        "_salt", F.pmod(F.hash(*spread_by), num_salts)
    )
    replicated_df = lookup_df.join(salt_counts, list(on), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(
    df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small enough; otherwise return it unchanged."""
    return F.broadcast(df) if df.count() <= max_broadcast_rows else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Broadcast join to a narrow, usually small lookup table, or use a salted join if its row count is too high."""
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, spread_by, how)


def asof_join(
    events: DataFrame,
    series: DataFrame,
    on: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    tolerance: timedelta,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Join each event to the latest non-null value of each of ``value_cols`` that is at most ``tolerance`` old.

    ``series`` must have one row per key and timestamp. Returns one row per event, with a column ``v`` for
    each value and ``v_at`` for its timestamp. The series is converted to validity intervals, which are
    joined to the events on key and time bucket. This avoids partitioning the events, by far the larger
    side, by key alone.
    """
    return join_validity_intervals(
        events,
        build_validity_intervals(
            series, on, time_col, value_cols, tolerance, bucket_size
        ),
        on,
        time_col,
        value_cols,
        bucket_size,
    )


def build_validity_intervals(
    series: DataFrame,
    on: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    tolerance: timedelta,
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Build the intervals for ``asof_join``. Keys that share a series can reuse its intervals instead of copying it."""
    timestamp = F.col(time_col)
    expires_at = add_duration(timestamp, tolerance)
    # Replicate rows that are still valid in the next week, so that each week can be processed independently.
    by_week = series.withColumn("week", _explode_periods(timestamp, expires_at, WEEK))
    window = Window.partitionBy(*on, "week").orderBy(time_col)
    readings = {
        name: F.when(
            F.isnotnull(name),
            F.struct(
                timestamp.alias("at"),
                F.col(name).alias("value"),
                expires_at.alias("until"),
            ),
        )
        for name in value_cols
    }
    return by_week.select(
        *on,
        "week",
        timestamp.alias("span_start"),
        F.least(
            add_duration(F.lead(time_col).over(window), -MICROSECOND), expires_at
        ).alias("span_end"),
        *(
            F.last(reading, ignorenulls=True).over(window).alias(name)
            for name, reading in readings.items()
        ),
    ).withColumn("bucket", _explode_periods("span_start", "span_end", bucket_size))


def join_validity_intervals(
    events: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    bucket_size: timedelta = HOUR,
) -> DataFrame:
    """Left join events to the validity intervals that contain them, the second step of ``asof_join``."""
    timestamp = F.col(time_col)
    bucketed_events = events.withColumns(
        {
            "week": period_number(timestamp, WEEK),
            "bucket": period_number(timestamp, bucket_size),
        }
    )
    same_bucket = [
        F.col(f"event.{name}") == F.col(f"span.{name}")
        for name in (*on, "week", "bucket")
    ]
    joined = bucketed_events.alias("event").join(
        intervals.alias("span"),
        [*same_bucket, timestamp.between(F.col("span_start"), F.col("span_end"))],
        "left",
    )
    valid_readings = {
        name: F.when(F.col(f"span.{name}.until") >= timestamp, F.col(f"span.{name}"))
        for name in value_cols
    }
    return joined.select(
        *(f"event.{name}" for name in events.columns),
        *(reading["value"].alias(name) for name, reading in valid_readings.items()),
        *(
            reading["at"].alias(f"{name}_at")
            for name, reading in valid_readings.items()
        ),
    )


def _explode_periods(
    start: Column | str, end: Column | str, period: timedelta
) -> Column:
    return F.explode(
        F.sequence(period_number(start, period), period_number(end, period))
    )
