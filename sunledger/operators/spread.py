"""Repartitioning that lets aggregations, joins and date-partitioned writes share a single shuffle.

Shuffling by key distributes every day across all partitions, so writing by day needs a second shuffle. Instead, rows
are counted first and each day is allocated a proportional range of partitions. Rows with the same key are still
co-located, adjacent rows stay together and compress well, and each task writes to only a few days.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column holding the partition id assigned to each row.
TASK_COLUMN = "_task"
MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 1_000_000
# Number of hash buckets used to detect skew within a day.
_PROBES = 32
# Number of hash buckets used to detect key skew across a whole table.
_KEY_PROBES = 4096


@dataclass(frozen=True)
class DaySpread:
    """A partitioning plan of about ``task_rows`` rows per partition that co-locates each ``series`` per ``day``."""

    day: Column
    series: Sequence[str]
    rows_per_day: Mapping[date, int]
    task_rows: int
    is_crowded: bool

    @classmethod
    def of(cls, df: DataFrame, day: Column, series: Sequence[str]) -> "DaySpread":
        """Build a partitioning plan from the daily row counts of ``df``. Triggers a Spark job."""
        hash_bucket = F.pmod(F.xxhash64(*series), F.lit(_PROBES))
        bucket_counts: dict[date, list[int]] = defaultdict(lambda: [0] * _PROBES)
        for row_day, bucket, n_rows in df.groupBy(day, hash_bucket).count().collect():
            bucket_counts[row_day][bucket] = n_rows
        rows_per_day = {
            row_day: sum(counts) for row_day, counts in bucket_counts.items()
        }
        rows_per_core = math.ceil(
            sum(rows_per_day.values()) / df.sparkSession.sparkContext.defaultParallelism
        )
        rows_per_partition = min(max(rows_per_core, MIN_TASK_ROWS), MAX_TASK_ROWS)
        is_skewed = any(
            max(counts) - min(counts) > rows_per_partition
            for counts in bucket_counts.values()
        )
        return cls(day, series, rows_per_day, rows_per_partition, is_skewed)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by this plan, so that grouping or joining on a ``task_key`` needs no further shuffle.

        If a series is skewed, ``df`` is returned unchanged so that later steps can pre-aggregate or split it.
        Rows for days missing from the plan are distributed across all partitions.
        """
        daily_counts = {
            day: self.rows_per_day[day]
            for day in sorted(filter(None, self.rows_per_day))
        }
        if self.is_crowded or not daily_counts or TASK_COLUMN in df.columns:
            return df
        *offsets, total = accumulate(daily_counts.values(), initial=0)
        map_entries = (
            f"DATE '{day}', array({offset}L, {n_rows}L)"
            for (day, n_rows), offset in zip(daily_counts.items(), offsets)
        )
        row_range = F.coalesce(
            F.try_element_at(F.expr(f"map({', '.join(map_entries)})"), self.day),
            F.lit([0, total]),
        )
        partition_id = F.floor(
            (row_range[0] + F.pmod(F.xxhash64(*self.series), row_range[1]))
            / self.task_rows
        ).cast("int")
        return df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            math.ceil(total / self.task_rows), TASK_COLUMN
        )


def task_key(df: DataFrame, key: Sequence[str]) -> list[str]:
    """Return ``key``, prefixed with ``TASK_COLUMN`` if ``df`` has it. The key must determine the day and series."""
    return [TASK_COLUMN, *key] if TASK_COLUMN in df.columns else list(key)


def estimate_partition_count(df: DataFrame, key: Sequence[str]) -> int | None:
    """Estimate how many partitions by ``key`` give about ``MAX_TASK_ROWS`` rows each. Triggers a Spark job.

    Spark sizes tasks by compressed bytes and a fixed partition count, so rows per task grow with the table.
    Returns ``None`` if ``df`` fits in one partition, or if a skewed key would overload a partition and must be
    pre-aggregated or split first.
    """
    bucket_counts = df.groupBy(F.pmod(F.xxhash64(*key), F.lit(_KEY_PROBES))).count()
    counts = [n_rows for _, n_rows in bucket_counts.collect()]
    total = sum(counts)
    if total <= MAX_TASK_ROWS or max(counts) > MAX_TASK_ROWS + 2 * total / _KEY_PROBES:
        return None
    return max(
        math.ceil(total / MAX_TASK_ROWS),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition ``df`` by ``key`` if ``estimate_partition_count`` returns a count.

    Grouping by ``key`` then needs no further shuffle, except for floating-point keys, which Spark normalises first.
    """
    num_partitions = estimate_partition_count(df, key)
    return df.repartition(num_partitions, *key) if num_partitions else df
