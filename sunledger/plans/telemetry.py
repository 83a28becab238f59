"""Deduplicate the raw plant feed into current samples and analyze per-device time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.clock import (
    DAY,
    QUARTER_HOUR,
    WEEK,
    day_start,
    floor_time,
    period_number,
    utc_day,
)
from sunledger.functions.measures import null_column_names
from sunledger.operators.sequences import Series, consecutive_runs, with_previous
from sunledger.operators.spread import repartition_by_key, task_key
from sunledger.operators.upsert import latest_per_key, latest_value_per_key
from sunledger.sources.tables import BRONZE_TELEMETRY, FEED_ORDER

PV_POWER = "pv_power_w"
LOAD_POWER = "load_power_w"
BATTERY_CHARGE = "battery_soc_pct"
BATTERY_VOLTAGE = "battery_voltage_v"
ENERGY_METRICS = (PV_POWER, LOAD_POWER, BATTERY_CHARGE)
KNOWN_METRICS = (*ENERGY_METRICS, BATTERY_VOLTAGE)

DEVICE_KEY = ("site_id", "device_id")
SLOTS_PER_DAY = DAY // QUARTER_HOUR
HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in BRONZE_TELEMETRY.key)

_DEVICE_SERIES = Series(DEVICE_KEY, "timestamp_utc", stretch=WEEK)


def filter_valid_key_rows(
    feed: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return rows with a non-null site, device, timestamp and metric, optionally limited to ``metrics``."""
    return _filter_metrics(feed, metrics).where(HAS_KEY)


def get_null_key_rows(feed: DataFrame) -> DataFrame:
    """Return distinct rows that have null key columns, with a ``reason`` listing those columns."""
    return (
        feed.where(f"NOT ({HAS_KEY})")
        .distinct()
        .withColumn(
            "reason", F.concat(F.lit("null "), null_column_names(BRONZE_TELEMETRY.key))
        )
    )


def get_latest_revisions(feed: DataFrame) -> DataFrame:
    """Return the latest ingested row per site, device, timestamp and metric, even if its value is null."""
    return latest_per_key(filter_valid_key_rows(feed), BRONZE_TELEMETRY.key, FEED_ORDER)


def drop_withdrawn_samples(
    revisions: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the non-null samples from rows already deduplicated by key. A null value is a tombstone."""
    return (
        _filter_metrics(revisions, metrics)
        .where("value IS NOT NULL")
        .select(*DEVICE_KEY, "timestamp_utc", "metric", "value")
    )


def get_current_samples(
    feed: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the current samples after deduplicating the raw feed and applying revisions and tombstones."""
    valid_rows = filter_valid_key_rows(feed, metrics)
    return drop_withdrawn_samples(
        latest_value_per_key(valid_rows, BRONZE_TELEMETRY.key, FEED_ORDER, "value")
    )


def get_metric_samples(feed: DataFrame, metric: str) -> DataFrame:
    """Return ``get_current_samples`` for one metric, omitting the ``metric`` column to reduce shuffle size.

    A large feed is repartitioned by device into partitions of bounded size, which later per-device steps reuse.
    """
    key = [name for name in BRONZE_TELEMETRY.key if name != "metric"]
    partitioned = repartition_by_key(filter_valid_key_rows(feed, [metric]), DEVICE_KEY)
    return latest_value_per_key(partitioned, key, FEED_ORDER, "value").where(
        "value IS NOT NULL"
    )


def _filter_metrics(df: DataFrame, metrics: Sequence[str] | None) -> DataFrame:
    return df if metrics is None else df.where(F.col("metric").isin(*metrics))


def get_latest_arrival_day(feed: DataFrame) -> date | None:
    """Return the latest UTC ingestion date, used as the feed's "today", or ``None`` if the feed is empty."""
    return feed.agg(utc_day(F.max("ingested_at"))).first()[0]


def split_history_and_today(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into rows ingested before the latest ingestion date and rows ingested on it."""
    is_history = F.col("ingested_at") < day_start(F.lit(get_latest_arrival_day(feed)))
    return feed.where(is_history), feed.where(~is_history)


def filter_measured_between(
    feed: DataFrame, today: date | None, start_offset: int, end_offset: int
) -> DataFrame:
    """Return rows measured within an inclusive range of day offsets from ``today``. The filter allows data skipping."""
    start, end = (
        day_start(F.date_add(F.lit(today), days))
        for days in (start_offset, end_offset + 1)
    )
    return feed.where(
        (F.col("timestamp_utc") >= start) & (F.col("timestamp_utc") < end)
    )


def get_latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest sample per site, device and metric by event time, regardless of ingestion time."""
    return (
        samples.groupBy(*DEVICE_KEY, "metric")
        .agg(
            F.max("timestamp_utc").alias("last_at"),
            F.max_by("value", "timestamp_utc").alias("value"),
        )
        .withColumnRenamed("last_at", "timestamp_utc")
    )


def with_slot(df: DataFrame) -> DataFrame:
    """Add ``slot_start``, the start of the 15-minute slot containing ``timestamp_utc``."""
    return df.withColumn("slot_start", floor_time("timestamp_utc", QUARTER_HOUR))


def site_quarter_hours(samples: DataFrame) -> DataFrame:
    """Aggregate to one wide row per site and ``slot_start``: total power, mean state of charge and device count."""
    key = task_key(samples, ["site_id", "slot_start"])
    per_device = (
        with_slot(samples)
        .groupBy(*key, "device_id")
        .agg(
            *(
                F.expr(f"sum(value) FILTER (WHERE metric = '{name}') AS {name}")
                for name in ENERGY_METRICS
            ),
            F.count_if(F.col("metric") == BATTERY_CHARGE).alias("n_charges"),
        )
    )
    return per_device.groupBy(*key).agg(
        F.sum(PV_POWER).alias(PV_POWER),
        F.sum(LOAD_POWER).alias(LOAD_POWER),
        F.try_divide(F.sum(BATTERY_CHARGE), F.sum("n_charges")).alias(BATTERY_CHARGE),
        F.count("*").alias("n_devices"),
    )


def completeness(
    feed: DataFrame, devices: DataFrame, today: date | None, days: int = 30
) -> DataFrame:
    """Compute the reported 15-minute slot count and longest gap per registered charger and day before ``today``.

    Each day's slots are encoded as two bitmasks, so only two numbers per device and day are shuffled.
    """
    half_day_slots = SLOTS_PER_DAY // 2
    slots = get_metric_samples(
        filter_measured_between(feed, today, -days, -1), PV_POWER
    ).select(
        "device_id",
        utc_day("timestamp_utc").alias("date_day"),
        F.pmod(period_number("timestamp_utc", QUARTER_HOUR), F.lit(SLOTS_PER_DAY))
        .cast("int")
        .alias("slot"),
    )
    masks = slots.groupBy("device_id", "date_day").agg(
        F.expr(
            f"bit_or(if(slot < {half_day_slots}, shiftleft(1L, slot), 0)) AS morning"
        ),
        F.expr(
            f"bit_or(if(slot < {half_day_slots}, 0, shiftleft(1L, slot - {half_day_slots}))) AS evening"
        ),
    )
    expected = devices.where("device_type = 'solar_charger'").select(
        "device_id",
        "site_id",
        F.explode(
            F.sequence(F.date_sub(F.lit(today), days), F.date_sub(F.lit(today), 1))
        ).alias("date_day"),
    )
    bits = F.concat(
        *(F.lpad(F.bin(mask), half_day_slots, "0") for mask in ("evening", "morning"))
    )
    n_slots = F.bit_count("morning") + F.bit_count("evening")
    return (
        expected.join(masks, ["device_id", "date_day"], "left")
        .fillna(0, ["morning", "evening"])
        .select(
            "device_id",
            "date_day",
            "site_id",
            n_slots.alias("n_slots"),
            (n_slots / SLOTS_PER_DAY).alias("completeness"),
            F.length(F.array_max(F.split(bits, "1+"))).alias("longest_gap_slots"),
        )
    )


def find_stuck_runs(power: DataFrame, min_samples: int = 8) -> DataFrame:
    """Find runs in which a charger repeats the same non-zero power value. Gaps in time do not break a run."""
    is_stuck = (F.col("n_rows") >= min_samples) & (F.col("value") != 0)
    return consecutive_runs(power, _DEVICE_SERIES, "value", wanted=is_stuck).selectExpr(
        *DEVICE_KEY,
        "started_at AS run_start",
        "ended_at AS run_end",
        "n_rows AS n_samples",
        "value AS power_w",
    )


def low_battery_episodes(
    soc_samples: DataFrame, low_pct: float = 20, recovered_pct: float = 30
) -> DataFrame:
    """Find periods from when state of charge drops below ``low_pct`` until it recovers to ``recovered_pct``.

    The thresholds apply hysteresis: a sample between them keeps the previous state, so a charge that
    fluctuates around ``low_pct`` produces a single episode.
    """
    low_signal = F.when(F.col("value") < low_pct, True).when(
        F.col("value") >= recovered_pct, False
    )
    states = with_previous(
        soc_samples, _DEVICE_SERIES, {"was_low": low_signal}
    ).withColumn("is_low", F.coalesce(low_signal, "was_low", F.lit(False)))
    return consecutive_runs(
        states, _DEVICE_SERIES, "is_low", {"value": F.min}, wanted=F.col("is_low")
    ).selectExpr(
        *DEVICE_KEY,
        "started_at",
        "next_at AS recovered_at",
        "n_rows AS n_samples",
        "value AS min_soc_pct",
    )
