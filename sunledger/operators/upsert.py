"""Last-write-wins operators: the set-based form of ``INSERT ... ON CONFLICT DO UPDATE``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIAL_LANES = 1 << 16


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``, preserving its null values.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces each key to one row per
    task before the shuffle. Ties are broken by the remaining columns, which keeps retries deterministic.
    """
    sort_columns = [
        *order,
        *(name for name in df.columns if name not in key and name not in order),
    ]
    latest = df.groupBy(*key).agg(F.max(F.struct(*sort_columns)).alias("latest"))
    return latest.selectExpr(
        *(name if name in key else f"latest.{name}" for name in df.columns)
    )


def latest_value_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return each key's latest ``column`` value. Cheaper than ``latest_per_key``, but tied rows must be duplicates."""
    return df.groupBy(*key).agg(F.max_by(column, F.struct(*order)).alias(column))


def merge(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    order: Sequence[str] = (),
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``. Both need unique keys with no null key columns.

    The source row wins unless the target row is strictly greater by ``order``, so a replayed or
    out-of-order batch cannot overwrite newer data. ``insert_only`` columns are never updated.
    """
    old = target.withColumn("present", F.lit(True)).alias("old")
    new = source.withColumn("present", F.lit(True)).alias("new")
    target_is_newer = "false"
    for name in reversed(order):
        target_is_newer = f"old.{name} > new.{name} OR (old.{name} <=> new.{name} AND ({target_is_newer}))"

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        keep_old = (
            "old.present"
            if name in insert_only
            else f"new.present IS NULL OR {target_is_newer}"
        )
        return f"CASE WHEN {keep_old} THEN old.{name} ELSE new.{name} END AS {name}"

    return old.join(new, list(key), "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def with_serial(df: DataFrame, name: str, key: Sequence[str], after: int) -> DataFrame:
    """Add a unique surrogate ID greater than ``after`` to rows with distinct keys. IDs may have gaps.

    Keys are hashed into buckets, each numbered independently and then interleaved. Unlike hashes, the IDs
    cannot collide; unlike ``monotonically_increasing_id``, they are stable when a task is recomputed.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(SERIAL_LANES))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return df.withColumn(name, row_index * SERIAL_LANES + bucket + (after + 1))
