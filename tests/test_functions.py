"""Tests for column expressions."""

from datetime import date, datetime, timezone
from hashlib import md5

from pyspark.sql import functions as F

from sunledger.functions import clock, keys
from sunledger.functions.measures import error_band, null_column_names
from sunledger.functions.parsing import parse_iso_time
from tests.rows import at, make_df, collect_tuples


def evaluate_expression(spark, data_type, expression, inputs):
    return dict(
        collect_tuples(
            make_df(spark, f"x {data_type}", [(value,) for value in inputs]).select(
                "x", expression.alias("y")
            )
        )
    )


def test_parses_iso_timestamps(spark):
    expected = {
        "2026-05-24": at(0),
        "2026-05-24T12:00": at(12),
        "2026-05-24 12:00": at(12),
        "2026-05-24T12:00Z": at(12),
        "2026-05-24T12:00+03:00": at(9),
        "2026-05-24T12:00:30-00:30": at(12.5, seconds=30),
        "2026-05-24T12:00:00.1234567": at(12, microseconds=123456),
    }
    invalid_timestamps = [
        "12:00",
        "2026-05-24T12",
        "2026-02-30",
        "2026-05-24T24:00",
        "2026-05-24Z",
        "2026-05-24\n",
        "20260524",
        "",
        None,
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    assert (
        evaluate_expression(spark, "string", parse_iso_time(F.col("x")), expected)
        == expected
    )


def test_surrogate_keys_hash_canonical_strings(spark):
    # This wall-clock time does not exist in the session time zone.
    timestamp = datetime(2026, 3, 8, 2, 30, 0, 120, tzinfo=timezone.utc)
    df = make_df(
        spark,
        "timestamp_utc timestamp, latitude double, longitude double",
        [(timestamp, -0.0, -0.0005), (None, 12.5, None)],
    )
    canonical_strings = [
        (
            "2026-03-08 02:30:00.000120",
            "0.000000--0.000500",
            "2026-03-08 02:30:00.000120-0.000000--0.000500",
        ),
        ("_null_", "12.500000-_null_", "_null_-12.500000-_null_"),
    ]
    expected = [
        tuple(md5(text.encode()).hexdigest() for text in row)
        for row in canonical_strings
    ]
    assert (
        collect_tuples(df.selectExpr(keys.TIME_KEY, keys.LOCATION_KEY, keys.HOURLY_KEY))
        == expected
    )


def test_day_duration_is_24_hours_across_dst_transition(spark):
    before_dst = datetime(2026, 3, 7, 12, tzinfo=timezone.utc)
    assert evaluate_expression(
        spark, "timestamp", clock.add_duration("x", clock.DAY), [before_dst]
    ) == {before_dst: before_dst + clock.DAY}


def test_only_exact_region_ids_are_valid_timezones(spark):
    valid_zones = ["Europe/Madrid", "America/Argentina/Salta", "Etc/GMT+5"]
    invalid_zones = [
        "UTC",
        "auto",
        "",
        " Europe/Madrid",
        "Europe/Madrid ",
        "europe/madrid",
        "Europe/Nowhere",
        "+03:00",
        "SystemV/EST5",
        None,
    ]
    assert evaluate_expression(
        spark,
        "string",
        clock.valid_timezone_or_null(spark, "x"),
        valid_zones + invalid_zones,
    ) == dict(zip(valid_zones, valid_zones)) | dict.fromkeys(invalid_zones)


def test_error_bands(spark):
    expected = {0.99: "green", 1.0: "orange", -1.99: "orange", -2.0: "red", None: None}
    assert evaluate_expression(spark, "double", error_band("x"), expected) == expected


def test_null_column_names(spark):
    df = make_df(spark, "b int, a int", [(1, 1), (None, 1), (None, None)])
    assert collect_tuples(df.select(null_column_names(["b", "a"]))) == [
        (None,),
        ("b",),
        ("a,b",),
    ]
