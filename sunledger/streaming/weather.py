"""Streaming jobs for the weather feed.

None uses a watermark, because calls and revised readings can arrive arbitrarily late. State is
stored in tables, and each batch accesses only the days that it affects.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunledger.jobs.hourly_gold import receive_readings
from sunledger.jobs.ingest import ingest_payloads
from sunledger.plans.feeds import deduplicate_calls, compute_hourly_call_health
from sunledger.plans.star import DEFAULT_LOOKBACK
from sunledger.sources.inputs import PAYLOADS, READINGS
from sunledger.sources.tables import FETCH_HEALTH, WEATHER_CALLS
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.runner import start, start_with_batch_id


def keep_bronze_current(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the payload files that land in ``folder`` into bronze weather."""
    calls = PAYLOADS.stream(warehouse.spark, folder)
    return start(
        warehouse, "bronze_weather", calls, partial(ingest_payloads, warehouse), every
    )


def keep_gold_current(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> StreamingQuery:
    """Upsert the batches of readings that land in ``folder``, then refresh the star schema.

    The fact table's cutoff advances once per clock hour of ``ingested_at``, so a multi-hour backlog gives
    the same result as processing each hour on time. The latest hour may be incomplete, so it is deferred
    until a later hour arrives or ``flush_readings`` is called.
    """
    process_batch = partial(receive_readings, warehouse, lookback=lookback)
    return start_with_batch_id(
        warehouse,
        "gold_weather",
        READINGS.stream(warehouse.spark, folder),
        process_batch,
        every,
    )


def watch_fetches(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of the calls that land in ``folder``. Duplicate calls are counted once."""

    def process_batch(batch_df: DataFrame) -> None:
        calls_table = warehouse.table(WEATHER_CALLS)
        days = calls_table.rows_per_day(batch_df)
        calls_table.upsert(deduplicate_calls(batch_df), days)
        warehouse.table(FETCH_HEALTH).upsert(
            compute_hourly_call_health(calls_table.read(days))
        )

    return start(
        warehouse,
        "fetch_health",
        PAYLOADS.stream(warehouse.spark, folder),
        process_batch,
        every,
    )
