"""Ingest source feeds into the bronze layer.

Every load is a last-write-wins upsert, so loads are idempotent and may arrive in any order.
Invalid input is written to a quarantine table with its rejection reason and does not fail the load.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.spread import task_key
from sunledger.operators.upsert import with_serial
from sunledger.plans import payloads, readings, telemetry
from sunledger.session import cached, run_in_parallel
from sunledger.settings import validate_name
from sunledger.sources.tables import (
    BRONZE_TELEMETRY,
    BRONZE_WEATHER,
    PAYLOAD_QUARANTINE,
    READING_QUARANTINE,
    TELEMETRY_QUARANTINE,
    WRITE_MARKS,
    TableSpec,
)
from sunledger.sources.warehouse import Transform, Warehouse

_LAST_ID = "last_id"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Row counts and affected partitions for a load.

    ``n_accepted`` counts valid readings or samples, including duplicates. ``n_written`` counts their
    distinct keys, and is None for telemetry, where it would require another pass over the feed.
    ``days`` holds the bronze date partitions that were written.
    """

    n_accepted: int
    n_written: int | None
    n_quarantined: int
    days: frozenset[date] = field(default=frozenset(), repr=False, compare=False)


def restore_weather(warehouse: Warehouse, stored: DataFrame) -> None:
    """Restore the bronze weather table from a snapshot, such as a backup or database import, preserving ids."""
    last_id = stored.agg(F.max("id")).first()[0] or 0
    warehouse.table(BRONZE_WEATHER).copy_from(
        _with_write_metadata(stored), {_LAST_ID: last_id}
    )


def ingest_weather(
    warehouse: Warehouse,
    calls: DataFrame | None = None,
    batches_df: DataFrame | None = None,
) -> None:
    """Ingest weather from landed API calls, batches of flattened readings, or both."""
    if calls is not None:
        ingest_payloads(warehouse, calls)
    if batches_df is not None:
        ingest_readings(warehouse, batches_df)


def ingest_payloads(warehouse: Warehouse, calls: DataFrame) -> LoadResult:
    """Flatten the valid responses from landed API calls and upsert their readings."""
    decoded_df = payloads.decode(calls).withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )

    def deduplicate(repartition: Transform) -> DataFrame:
        responses_df = repartition(payloads.split_by_day(decoded_df))
        readings_df = payloads.flatten(responses_df, carry=task_key(responses_df, ()))
        return payloads.get_latest_readings(
            readings_df, "value", "unit"
        ).withColumnRenamed("fetched_at", "ingested_at")

    with cached(decoded_df):
        n_parsed = (
            payloads.classify_responses(decoded_df).agg(F.sum("n_readings")).first()[0]
            or 0
        )
        keys_per_day, n_quarantined = run_in_parallel(
            warehouse.spark,
            lambda: _upsert_weather(
                warehouse, payloads.flatten(decoded_df), deduplicate
            ),
            lambda: quarantine(
                warehouse, PAYLOAD_QUARANTINE, decoded_df.where("reason IS NOT NULL")
            ),
        )
    return _log_load_result(
        "payloads",
        LoadResult(
            n_parsed, sum(keys_per_day.values()), n_quarantined, frozenset(keys_per_day)
        ),
    )


def ingest_readings(warehouse: Warehouse, batches_df: DataFrame) -> LoadResult:
    """Upsert valid batches of flattened readings and quarantine invalid batches in full."""
    with cached(readings.with_rejection_reason(batches_df)) as validated_df:
        accepted_df, rejected_df = readings.split_accepted_and_rejected(validated_df)
        n_accepted, keys_per_day, n_quarantined = run_in_parallel(
            warehouse.spark,
            accepted_df.count,
            lambda: upsert_readings(warehouse, accepted_df),
            lambda: quarantine(warehouse, READING_QUARANTINE, rejected_df),
        )
    return _log_load_result(
        "readings",
        LoadResult(
            n_accepted,
            sum(keys_per_day.values()),
            n_quarantined,
            frozenset(keys_per_day),
        ),
    )


def ingest_plain_readings(
    warehouse: Warehouse,
    readings_df: DataFrame,
    table: str = BRONZE_WEATHER.name,
    loaded_at: datetime | None = None,
) -> LoadResult:
    """Add the load timestamp to six-column readings and upsert them into a bronze table, overwriting matching rows.

    A batch with a missing value is rejected in full. Its rows are counted as quarantined but are not written
    anywhere. See ``readings.to_bronze_batch`` for how to pass several batches at once.
    """
    spec = replace(BRONZE_WEATHER, name=validate_name(table), order=())
    with cached(
        readings.with_rejection_reason(
            readings.to_bronze_batch(readings_df, written_at=loaded_at)
        )
    ) as validated_df:
        n_accepted, n_rejected = validated_df.agg(
            F.count_if(F.isnull("reason")), F.count("reason")
        ).first()
        keys_per_day = upsert_readings(
            warehouse, validated_df.where("reason IS NULL"), spec
        )
    return _log_load_result(
        table,
        LoadResult(
            n_accepted, sum(keys_per_day.values()), n_rejected, frozenset(keys_per_day)
        ),
    )


def upsert_readings(
    warehouse: Warehouse, accepted_df: DataFrame, spec: TableSpec = BRONZE_WEATHER
) -> dict[date, int]:
    """Upsert readings that have passed validation, and return the number of distinct keys per day."""
    return _upsert_weather(
        warehouse,
        accepted_df,
        lambda repartition: readings.get_latest_writes(repartition(accepted_df)),
        spec,
    )


def ingest_telemetry(warehouse: Warehouse, feed: DataFrame) -> LoadResult:
    """Upsert plant telemetry. Revisions apply however late they arrive, and null values are kept as tombstones."""
    bronze = warehouse.table(BRONZE_TELEMETRY)
    valid_df = _with_write_metadata(telemetry.filter_valid_key_rows(feed))
    rows_per_day, n_quarantined = run_in_parallel(
        warehouse.spark,
        lambda: bronze.append_revisions(valid_df),
        lambda: quarantine(
            warehouse, TELEMETRY_QUARANTINE, telemetry.get_null_key_rows(feed)
        ),
    )
    return _log_load_result(
        "telemetry",
        LoadResult(
            sum(rows_per_day.values()), None, n_quarantined, frozenset(rows_per_day)
        ),
    )


def quarantine(warehouse: Warehouse, spec: TableSpec, rejected: DataFrame) -> int:
    """Idempotently upsert distinct rejected rows into a quarantine table and return the row count."""
    table = warehouse.table(spec)
    with cached(rejected.select(*spec.columns)) as quarantine_df:
        rows_per_day = table.rows_per_day(quarantine_df)
        table.upsert(quarantine_df, rows_per_day)
    return sum(rows_per_day.values())


def _upsert_weather(
    warehouse: Warehouse,
    incoming_df: DataFrame,
    deduplicate: Callable[[Transform], DataFrame],
    spec: TableSpec = BRONZE_WEATHER,
) -> dict[date, int]:
    """Upsert one reading per key. As with a database sequence, each consumes an id, but only inserts keep it.

    ``deduplicate`` selects the latest readings from ``incoming_df``. It receives a transform that repartitions rows
    to the tasks that will merge and write them. After that, only the keys are shuffled, to generate the ids.
    """
    bronze, key_cols = warehouse.table(spec), spec.key
    if not (days := bronze.rows_per_day(incoming_df)):
        return {}
    existing_df = bronze.read(days)
    repartition = bronze.spread(
        existing_df.select(*key_cols).union(incoming_df.select(*key_cols))
    ).deal

    def generate_ids(batch_df: DataFrame) -> DataFrame:
        ids_df = with_serial(
            batch_df.select(*key_cols),
            "id",
            key_cols,
            after=bronze.version.notes.get(_LAST_ID, 0),
        )
        # Keep each location's keys adjacent so they compress well when shuffled back for the join.
        return ids_df.sortWithinPartitions(*spec.series, spec.day_column)

    with cached(_with_write_metadata(deduplicate(repartition))) as batch_df, cached(
        generate_ids(batch_df)
    ) as ids_df:
        daily_id_stats = (
            ids_df.groupBy(bronze.day).agg(F.count("*"), F.max("id")).collect()
        )
        key_conditions = [
            F.expr(f"reading.{name} <=> drawn.{name}") for name in key_cols
        ]
        partition_conditions = [
            F.expr(f"reading.{name} = drawn.{name}") for name in task_key(batch_df, ())
        ]
        with_ids_df = batch_df.alias("reading").join(
            repartition(ids_df).alias("drawn").hint("merge"),
            partition_conditions + key_conditions,
        )
        merged_df = bronze.merged(
            repartition(existing_df), with_ids_df.select("reading.*", "drawn.id")
        )
        bronze.replace_partitions(
            merged_df,
            days,
            {_LAST_ID: max(last_id for _, _, last_id in daily_id_stats)},
        )
    return {day: n_keys for day, n_keys, _ in daily_id_stats}


def _with_write_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(None).cast("long")
            for name in WRITE_MARKS
            if name not in df.columns
        }
    )


def _log_load_result(source: str, result: LoadResult) -> LoadResult:
    log.info("%s: %s", source, result)
    return result
