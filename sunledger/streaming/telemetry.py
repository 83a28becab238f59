"""Streaming jobs for the plant telemetry feed.

Backlogs arrive days late and must still be processed, so samples cannot be dropped by a watermark. They are
instead stored in tables partitioned by day, and each batch appends only the rows that it changes.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sunledger.functions.clock import DAY, HOUR, floor_time, add_duration, utc_day
from sunledger.functions.measures import ORANGE_THRESHOLD_KWH
from sunledger.jobs.ingest import ingest_payloads, ingest_telemetry
from sunledger.jobs.production import load_production, refresh_production_weather
from sunledger.operators.sequences import get_session_changes
from sunledger.plans import accuracy, production, telemetry
from sunledger.plans.feeds import compute_hourly_feed_health
from sunledger.session import run_in_parallel
from sunledger.sources.inputs import PAYLOADS, TELEMETRY
from sunledger.sources.tables import (
    DAILY_PRODUCTION,
    FEED_HEALTH,
    FORECAST_ALERTS,
    ON_TIME_POWER,
    REPORTED_TIMES,
    REPORTING_SESSIONS,
    SITE_QUARTER_HOURS,
    TableSpec,
)
from sunledger.sources.warehouse import Warehouse
from sunledger.streaming.runner import start

# Loads a lookup table. It is called for each batch, so a long-running stream picks up new rows.
Lookup = Callable[[], DataFrame]

_CLOSED_THROUGH = "closed_through"
_TIMES_VERSION = "reported_times_version"


def keep_telemetry_current(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    derived: Sequence[TableSpec] = (SITE_QUARTER_HOURS, DAILY_PRODUCTION),
) -> StreamingQuery:
    """Upsert the telemetry that lands in ``folder`` into bronze, and refresh ``derived`` tables after each batch."""
    process_batch = partial(load_production, warehouse, derived=derived)
    return start(
        warehouse,
        "telemetry",
        TELEMETRY.stream(warehouse.spark, folder),
        process_batch,
        every,
    )


def join_with_weather(
    warehouse: Warehouse,
    telemetry_folder: str,
    payload_folder: str,
    sites: Lookup,
    every: str | None = None,
) -> StreamingQuery:
    """Load both feeds into bronze and incrementally refresh their join on site and hour.

    A stream-stream join cannot retract a row when either side is revised. Both sources are therefore
    unioned into one query, so they share a checkpoint and the output table has a single writer.
    """
    samples = TELEMETRY.stream(warehouse.spark, telemetry_folder).select(
        F.struct("*").alias("sample")
    )
    calls = PAYLOADS.stream(warehouse.spark, payload_folder).select(
        F.struct("*").alias("call")
    )

    def process_batch(batch_df: DataFrame) -> None:
        telemetry_df, payloads_df = (
            batch_df.where(F.isnotnull(source)).select(f"{source}.*")
            for source in ("sample", "call")
        )
        _, weather_result = run_in_parallel(
            warehouse.spark,
            partial(ingest_telemetry, warehouse, telemetry_df),
            partial(ingest_payloads, warehouse, payloads_df),
        )
        refresh_production_weather(
            warehouse, sites(), telemetry_df, payloads_df, weather_result.days
        )

    return start(
        warehouse,
        "production_weather",
        samples.unionByName(calls, allowMissingColumns=True),
        process_batch,
        every,
    )


def raise_forecast_alerts(
    warehouse: Warehouse,
    folder: str,
    forecasts: Lookup,
    every: str | None = None,
    grace: timedelta = 6 * HOUR,
) -> StreamingQuery:
    """Finalize each UTC day ``grace`` after it ends, and alert on sites whose forecast error reaches the threshold.

    Time advances with the feed's ingestion timestamps, and rows that arrive after their day's deadline are
    ignored. The last finalized day is committed atomically with the alerts, so none is lost or duplicated.
    """

    def process_batch(batch_df: DataFrame) -> None:
        deadline = add_duration(floor_time("timestamp_utc", DAY), DAY + grace)
        on_time_df = telemetry.filter_valid_key_rows(
            batch_df, [telemetry.PV_POWER]
        ).where(F.col("ingested_at") < deadline)
        power_table = warehouse.table(ON_TIME_POWER)
        power_table.append(telemetry.get_latest_revisions(on_time_df))

        alerts_table = warehouse.table(FORECAST_ALERTS)
        last_closed_day = date.fromisoformat(
            alerts_table.version.notes.get(_CLOSED_THROUGH, date.min.isoformat())
        )
        cutoff_day = (
            batch_df.agg(
                utc_day(add_duration(F.max("ingested_at"), -(DAY + grace)))
            ).first()[0]
            or last_closed_day
        )
        if cutoff_day > last_closed_day:
            days = [
                day
                for day in power_table.partitions
                if last_closed_day < day <= cutoff_day
            ]
            errors_df = accuracy.compute_daily_errors(
                production.aggregate_daily_actuals(
                    telemetry.drop_withdrawn_samples(power_table.read(days))
                ),
                forecasts(),
            )
            alerts_df = errors_df.where(F.abs("error_kwh") >= ORANGE_THRESHOLD_KWH)
            alerts_table.upsert(
                alerts_df, days, notes={_CLOSED_THROUGH: cutoff_day.isoformat()}
            )

    return start(
        warehouse,
        "forecast_alerts",
        TELEMETRY.stream(warehouse.spark, folder),
        process_batch,
        every,
    )


def track_reporting_sessions(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    gap: timedelta = timedelta(minutes=40),
) -> StreamingQuery:
    """Sessionize each site's reporting timestamps. Late data that fills a gap merges the adjacent sessions.

    Sessions count distinct timestamps, so only new ones are merged in. The sessions table records the
    last processed version of the timestamps table, which makes replaying a batch idempotent.
    """

    def process_batch(batch_df: DataFrame) -> None:
        times_table = warehouse.table(REPORTED_TIMES)
        reported_df = batch_df.select(*REPORTED_TIMES.key).dropna()
        days = times_table.rows_per_day(reported_df)
        new_times_df = reported_df.distinct().join(
            times_table.read(days), reported_df.columns, "left_anti"
        )
        times_table.append(
            new_times_df.withColumn("added_in", F.lit(times_table.version.number + 1))
        )

        sessions_table = warehouse.table(REPORTING_SESSIONS)
        unprocessed_df = times_table.read(days).where(
            F.col("added_in") > sessions_table.version.notes.get(_TIMES_VERSION, 0)
        )
        changes_df = get_session_changes(
            sessions_table.read(), unprocessed_df, ["site_id"], "timestamp_utc", gap
        )
        sessions_table.append(changes_df, {_TIMES_VERSION: times_table.version.number})

    return start(
        warehouse,
        "reporting_sessions",
        TELEMETRY.stream(warehouse.spark, folder),
        process_batch,
        every,
    )


def watch_feed(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain row counts per arrival hour, to detect a stalled or faulty collector.

    A stalled collector's files land late and must still be counted, so there is no watermark. The running counts
    take one small row per hour in Spark's state store.
    """
    health_df = compute_hourly_feed_health(TELEMETRY.stream(warehouse.spark, folder))
    return start(
        warehouse,
        "feed_health",
        health_df,
        lambda batch_df: warehouse.table(FEED_HEALTH).upsert(batch_df),
        every,
    )
