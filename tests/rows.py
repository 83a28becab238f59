"""Helpers for building small test DataFrames and collecting results. All data is synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunledger.sources import inputs

START = datetime(2026, 5, 24, tzinfo=timezone.utc)
DEFAULT_LOCATION = (12.5, -0.0005)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (a Sunday, 00:00 UTC)."""
    return START + timedelta(hours=hours, **timedelta_kwargs)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    fields = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in (column.split() for column in schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], pa.schema(fields)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, with timestamps as timezone-aware datetimes."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_tuples(actual_df)) == Counter(expected)


def answer(hours: Iterable[float], **variables: list) -> str:
    """Build a JSON weather response for the given hour offsets from ``START``."""
    times = [at(hour).strftime("%Y-%m-%dT%H:%M") for hour in hours]
    return json.dumps(
        {
            "hourly_units": dict.fromkeys(variables, "u"),
            "hourly": {"time": times, **variables},
        }
    )


def calls(spark: SparkSession, *fetches: tuple[int, float, str | None]) -> DataFrame:
    """Build a log of successful API calls for ``DEFAULT_LOCATION`` from (fetch ID, fetch hour, payload) tuples."""
    rows = [
        (fetch_id, *DEFAULT_LOCATION, at(hour), at(hour), 1, 200, payload)
        for fetch_id, hour, payload in fetches
    ]
    return make_df(spark, inputs.PAYLOADS.schema, rows)


def batch(
    spark: SparkSession,
    batch_id: int,
    *readings: tuple[float, str | None, float | None]
) -> DataFrame:
    """Build a batch for ``DEFAULT_LOCATION``, ingested at hour ``batch_id``, from (hour, variable, value) tuples."""
    rows = [
        (
            100 * batch_id + index,
            batch_id,
            at(hour),
            *DEFAULT_LOCATION,
            variable,
            value,
            "u",
            at(batch_id),
        )
        for index, (hour, variable, value) in enumerate(readings)
    ]
    return make_df(spark, inputs.READINGS.schema, rows)


def make_power_feed(
    spark: SparkSession, *samples: tuple[int, float | None, float | None, float]
) -> DataFrame:
    """Build PV power telemetry for site 1 from (sequence number, event hour, watts, ingestion hour) tuples."""
    rows = [
        (
            ingest_seq,
            1,
            10,
            None if event_hour is None else at(event_hour),
            "pv_power_w",
            watts,
            at(ingest_hour),
        )
        for ingest_seq, event_hour, watts, ingest_hour in samples
    ]
    return make_df(spark, inputs.TELEMETRY.schema, rows)
