"""Load streamed readings into bronze and the star schema, one ingestion hour at a time.

A source batch can span several micro-batches, and one invalid row rejects the whole source batch. Readings are
therefore staged in a pending table until a later hour starts arriving and none of their batches extends into it.

Each step commits its progress atomically with its data. After a restart, an hour already loaded into the fact
table is therefore never replayed against a newer version of bronze.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, period_number
from sunledger.jobs.ingest import quarantine, upsert_readings
from sunledger.jobs.transform import update_dimensions, update_fact
from sunledger.plans.readings import split_accepted_and_rejected, with_rejection_reason
from sunledger.plans.star import DEFAULT_LOOKBACK
from sunledger.session import cached, run_in_parallel
from sunledger.sources.tables import FACT_WEATHER, PENDING_READINGS, READING_QUARANTINE
from sunledger.sources.warehouse import Warehouse

# Pending table metadata keys: the last committed micro-batch ID and the hours ready to be applied.
_DELIVERY, _DUE_HOURS = "delivery", "due_hours"
# Fact table metadata key: the pending table version and hour that were last applied.
_APPLIED = "applied"
# Number of consecutive readings sent to the same shuffle partition.
_RUN_LENGTH = 1024


def receive_readings(
    warehouse: Warehouse,
    delivery: DataFrame,
    number: int,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Stage the micro-batch identified by ``number`` in the pending table and apply any complete hours."""
    _apply_due_hours(warehouse, lookback)
    pending = warehouse.table(PENDING_READINGS)
    if pending.version.notes.get(_DELIVERY) == number:
        return
    deduplicated = _deduplicate_readings(pending.read().unionByName(delivery))
    with cached(
        with_rejection_reason(deduplicated, warehouse.read(READING_QUARANTINE))
    ) as validated:
        accepted, rejected = split_accepted_and_rejected(validated)
        quarantine_rejected = partial(
            quarantine, warehouse, READING_QUARANTINE, rejected
        )
        due_hours, _ = run_in_parallel(
            warehouse.spark,
            partial(_get_complete_hours, validated),
            quarantine_rejected,
        )
        pending.replace(accepted, {_DELIVERY: number, _DUE_HOURS: due_hours})
    _apply_due_hours(warehouse, lookback)


def flush_readings(
    warehouse: Warehouse, lookback: timedelta = DEFAULT_LOOKBACK
) -> None:
    """Apply all pending readings. Call only when the stream is stopped and every batch has fully landed."""
    _apply_due_hours(warehouse, lookback)
    pending = warehouse.table(PENDING_READINGS)
    if hours := _get_ingestion_hours(pending.read()):
        pending.annotate({_DUE_HOURS: hours})
        _apply_due_hours(warehouse, lookback)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, co-locating consecutively ingested rows for much better compression."""
    bucketed = readings.withColumn("run", F.expr(f"ingest_seq DIV {_RUN_LENGTH}"))
    return bucketed.repartition("run").distinct().drop("run")


def _get_ingestion_hours(readings: DataFrame) -> list[int]:
    return sorted(
        readings.agg(F.collect_set(period_number("ingested_at", HOUR))).first()[0]
    )


def _get_complete_hours(judged: DataFrame) -> list[int]:
    """Return the hours of accepted readings that precede every accepted batch extending into the latest hour."""
    hours = F.sort_array(F.collect_set(period_number("ingested_at", HOUR))).alias(
        "hours"
    )
    batches = judged.groupBy("batch_id", F.isnull("reason").alias("accepted")).agg(
        hours
    )
    batch_hours = batches.drop("batch_id").distinct().collect()
    latest_hour = max((row.hours[-1] for row in batch_hours), default=0)
    accepted_hours = [row.hours for row in batch_hours if row.accepted]
    first_open_hour = min(
        (hours[0] for hours in accepted_hours if hours[-1] == latest_hour),
        default=latest_hour,
    )
    return sorted(
        {hour for hours in accepted_hours for hour in hours if hour < first_open_hour}
    )


def _apply_due_hours(warehouse: Warehouse, lookback: timedelta) -> None:
    pending = warehouse.table(PENDING_READINGS)
    due_hours = pending.version.notes.get(_DUE_HOURS)
    ingestion_hour = period_number("ingested_at", HOUR)
    if not due_hours:
        return
    last_applied = warehouse.table(FACT_WEATHER).version.notes.get(_APPLIED, [])
    for hour in due_hours:
        if (offset := [pending.version.number, hour]) > last_applied:
            upsert_readings(warehouse, pending.read().where(ingestion_hour == hour))
            refresh_tasks = [
                partial(
                    update_fact,
                    warehouse,
                    lookback,
                    cycle=hour,
                    progress={_APPLIED: offset},
                )
            ]
            if hour == due_hours[-1]:
                refresh_tasks.append(partial(update_dimensions, warehouse))
            run_in_parallel(warehouse.spark, *refresh_tasks)
    # No-op unless a previous run was interrupted between the fact and dimension updates.
    update_dimensions(warehouse)
    pending.replace(
        pending.read().where(ingestion_hour > due_hours[-1]), {_DUE_HOURS: []}
    )
