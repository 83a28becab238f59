"""Replays a stored feed through a stream, to backfill its tables or to test a change."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import HOUR, period_number
from sunledger.session import HIGH_COMPRESSION_CODEC, make_scratch_path

NUM_MICRO_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_column: str, n_batches: int = NUM_MICRO_BATCHES
) -> list[DataFrame]:
    """Split a feed at hour boundaries into micro-batches of roughly equal size, in arrival order."""
    hour = period_number(arrival_column, HOUR)
    return _split_at_boundaries(
        df, hour, _compute_split_boundaries(df, hour, n_batches)
    )


def split_preserving_batches(
    readings: DataFrame, n_batches: int = NUM_MICRO_BATCHES
) -> list[DataFrame]:
    """Split readings like ``split_by_arrival``, skipping boundaries that would separate rows of one ``batch_id``."""
    hour = period_number("ingested_at", HOUR)
    batch_ranges = (
        readings.groupBy("batch_id")
        .agg(F.min(hour), F.max(hour))
        .drop("batch_id")
        .distinct()
        .collect()
    )
    boundaries = [
        boundary
        for boundary in _compute_split_boundaries(readings, hour, n_batches)
        if not any(first < boundary <= last for first, last in batch_ranges)
    ]
    return _split_at_boundaries(readings, hour, boundaries)


def replay(
    start_stream: Callable[..., StreamingQuery], *feeds: Sequence[DataFrame]
) -> None:
    """Write the feeds' micro-batches in order, running the stream to completion after each.

    Every feed gets a new landing directory, and ``start_stream`` is called with these directories.
    """
    spark = feeds[0][0].sparkSession
    landing_dirs = [make_scratch_path(spark, "landing") for _ in feeds]
    for batch_index, batches in enumerate(zip_longest(*feeds)):
        for landing_dir, batch_df in zip(landing_dirs, batches):
            if batch_df is not None:
                batch_df.write.parquet(
                    f"{landing_dir}/delivery-{batch_index}",
                    compression=HIGH_COMPRESSION_CODEC,
                )
        start_stream(*landing_dirs).awaitTermination()


def _compute_split_boundaries(df: DataFrame, hour: Column, n_batches: int) -> list[int]:
    hourly_counts = sorted(df.groupBy(hour).count().collect())
    target_size = sum(count for _, count in hourly_counts) / n_batches
    boundaries, running_total = [], 0
    for hour_number, count in hourly_counts:
        if running_total and running_total + count / 2 > target_size * (
            len(boundaries) + 1
        ):
            boundaries.append(hour_number)
        running_total += count
    return boundaries


def _split_at_boundaries(
    df: DataFrame, hour: Column, boundaries: Sequence[int]
) -> list[DataFrame]:
    batches = []
    for boundary in boundaries:
        batches.append(df.where(hour < boundary))
        df = df.where(hour >= boundary)
    return [*batches, df]
