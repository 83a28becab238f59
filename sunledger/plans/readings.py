"""Prepare and validate batches of flattened readings for bronze. Each batch write is all-or-nothing."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import MINUTE, utc_day
from sunledger.functions.parsing import parse_iso_time
from sunledger.operators.joins import lookup_join
from sunledger.operators.sequences import Series, stretch_if_long, with_previous
from sunledger.operators.spread import task_key
from sunledger.operators.upsert import latest_per_key, merge
from sunledger.plans.payloads import READING_KEY

REQUIRED_COLUMNS = (*READING_KEY, "unit")
WRITE_ORDER = ("ingested_at", "ingest_seq")

_IS_INVALID = " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)


def to_bronze_batch(
    df: DataFrame, batch_id: int = 0, written_at: datetime | None = None
) -> DataFrame:
    """Cast readings to the bronze schema and set ``ingested_at`` to ``written_at`` (default: now).

    Readings form one batch in row order, unless they already have ``batch_id`` and ``ingest_seq`` columns.
    Timestamps may be ISO 8601 strings. Unparseable strings become null, which causes the batch to be rejected.
    """
    timestamp = F.col("timestamp_utc")
    dtypes = dict(df.dtypes)
    defaults = {
        "ingest_seq": F.monotonically_increasing_id(),
        "batch_id": F.lit(batch_id),
    }
    return df.select(
        *(
            (F.col(name) if name in dtypes else default).cast("long").alias(name)
            for name, default in defaults.items()
        ),
        (
            parse_iso_time(timestamp)
            if dtypes["timestamp_utc"] == "string"
            else timestamp
        ).alias("timestamp_utc"),
        *(F.col(name).cast("double") for name in ("latitude", "longitude")),
        F.col("variable_name").cast("string"),
        F.col("value").cast("double"),
        F.col("unit").cast("string"),
        F.lit(written_at or datetime.now(timezone.utc)).alias("ingested_at"),
    )


def build_batch_report(readings: DataFrame) -> DataFrame:
    """Report each batch's row count, which required columns contain nulls, and whether it is accepted."""
    null_columns = [
        F.when(F.bool_or(F.isnull(name)), name) for name in sorted(REQUIRED_COLUMNS)
    ]
    return (
        readings.groupBy("batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.expr(_IS_INVALID)).alias("n_invalid"),
            F.concat_ws(",", *null_columns).alias("null_columns"),
        )
        .withColumn("null_columns", F.nullif("null_columns", F.lit("")))
        .selectExpr(
            "*",
            "n_invalid = 0 AS accepted",
            "if(n_invalid = 0, n_rows, 0) AS rows_written",
        )
    )


def with_rejection_reason(
    readings: DataFrame, prior_rejections: DataFrame | None = None
) -> DataFrame:
    """Add a rejection ``reason`` to every row of a batch that has a null in any required column.

    A batch that has rows in ``prior_rejections`` stays rejected.
    """
    invalid_batches = build_batch_report(readings.where(_IS_INVALID))
    reasons = invalid_batches.selectExpr(
        "batch_id", "'batch has null ' || null_columns AS reason"
    )
    if prior_rejections is not None:
        reasons = latest_per_key(
            reasons.unionByName(prior_rejections.select(*reasons.columns)),
            ["batch_id"],
            [],
        )
    return lookup_join(readings, reasons, ["batch_id"], ["ingest_seq"], "left")


def split_accepted_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the accepted rows and the deduplicated rejected rows with their ``reason``."""
    return (
        validated.where("reason IS NULL").drop("reason"),
        validated.where("reason IS NOT NULL").distinct(),
    )


def validate_batches(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return rows from batches with no nulls in required columns, and the rejected rows with a ``reason``."""
    return split_accepted_and_rejected(with_rejection_reason(readings))


def get_latest_writes(readings: DataFrame) -> DataFrame:
    """Return the most recently written reading per key, even if its value is null."""
    key = task_key(readings, READING_KEY)
    return latest_per_key(
        readings.select(*key, *WRITE_ORDER, "value", "unit"), key, WRITE_ORDER
    )


@dataclass(frozen=True)
class UpsertPreview:
    """Bronze weather rows without ids: ``untouched`` days, and affected days ``before`` and ``after`` an upsert."""

    untouched: DataFrame
    before: DataFrame
    after: DataFrame


def preview_upsert(stored: DataFrame, accepted: DataFrame) -> UpsertPreview:
    """Preview an upsert of accepted readings. They span only a few days, and only those days are shuffled."""
    day = utc_day("timestamp_utc")
    is_affected = day.isin(accepted.agg(F.collect_set(day)).first()[0])
    untouched, before = (
        stored.drop("id").where(condition) for condition in (~is_affected, is_affected)
    )
    return UpsertPreview(
        untouched,
        before,
        merge(before, get_latest_writes(accepted), READING_KEY, order=["ingested_at"]),
    )


def count_upsert_outcomes(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """Count upsert outcomes per batch, as if accepted readings were applied to bronze one by one in write order.

    In that order only the stored row can make a reading outdated, never another incoming reading. Every
    remaining reading therefore replaces the previous one for its key, or the stored row if it is the first.
    """
    affected = preview_upsert(stored, accepted).before
    before = affected.selectExpr(
        *READING_KEY, "ingested_at AS stored_at", "struct(value) AS stored"
    )
    writes = (
        accepted.drop("unit")
        .distinct()
        .join(before, list(READING_KEY), "left")
        .withColumn("is_outdated", F.expr("coalesce(stored_at > ingested_at, false)"))
    )
    series = Series(
        READING_KEY,
        "ingested_at",
        stretch_if_long(accepted, READING_KEY, MINUTE),
        ["ingest_seq"],
    )
    outcome = F.expr("""CASE
            WHEN is_outdated THEN 'outdated'
            WHEN coalesce(previous, stored) IS NULL THEN 'inserted'
            WHEN value <=> coalesce(previous, stored).value THEN 'unchanged'
            WHEN value IS NULL THEN 'nulled'
            ELSE 'revised'
        END""")
    outcomes = ("inserted", "outdated", "unchanged", "nulled", "revised")
    return (
        with_previous(
            writes,
            series,
            {"previous": F.when(~F.col("is_outdated"), F.struct("value"))},
        )
        .select("batch_id", outcome.alias("effect"))
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(F.col("effect") == name).alias(f"n_{name}")
                for name in outcomes
            )
        )
    )
