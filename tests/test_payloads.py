"""Tests for decoding and flattening weather API responses. The malformed payloads are synthetic."""

from sunledger.plans.payloads import normalize_readings_to_utc, decode, flatten
from tests.rows import (
    DEFAULT_LOCATION,
    answer,
    assert_rows_equal,
    at,
    calls,
    collect_tuples,
)

EXPECTED_REJECTION_REASONS = {
    "{}": None,
    ' \n{"hourly" : { } }\t': None,
    '{"hourly":{"time":["2026-05-24","bad but unpaired"],"a":["1.5"]}}': None,
    '{"hourly":{"time":["2026-05-24"],"a":[-1e-3,"bad but unpaired"]}}': None,
    '{"hourly_units":{"a":7},"other":[{"hourly":1}]}': None,
    None: "bad_structure",
    " ": "bad_structure",
    '""': "bad_structure",
    "[{}]": "bad_structure",
    "{},{}": "bad_structure",
    "{}]}": "bad_structure",
    "{} x": "bad_structure",
    "{'hourly':{}}": "bad_structure",
    '{"hourly":{"time":[': "bad_structure",
    '{"hourly":"{}"}': "bad_structure",
    '{"hourly":[]}': "bad_structure",
    '{"hourly":{"a":null}}': "bad_structure",
    '{"hourly_units":null}': "bad_structure",
    '{"hourly":{"time":["2026-05-24"],"a":[NaN]}}': "bad_structure",
    '{"hourly":{"time":[null],"a":[1]}}': "bad_time",
    '{"hourly":{"time":[1779580800],"a":[1]}}': "bad_time",
    **{
        f'{{"hourly":{{"time":["2026-05-24"],"a":[{value}]}}}}': "bad_value"
        for value in (
            '""',
            '"1d"',
            '"1-2"',
            '"Infinity"',
            '"1e999"',
            "1e999",
            "false",
            "[1]",
            "{}",
        )
    },
}


def readings(spark, payload):
    return flatten(decode(calls(spark, (1, 0, payload), (1, 0, payload))))


def test_decode_assigns_rejection_reasons(spark):
    fetch_log_df = calls(
        spark,
        *(
            (fetch_id, 0, payload)
            for fetch_id, payload in enumerate(EXPECTED_REJECTION_REASONS)
        ),
    )
    assert (
        dict(collect_tuples(decode(fetch_log_df), "payload", "reason"))
        == EXPECTED_REJECTION_REASONS
    )


def test_values_and_timestamps_are_zipped_to_shorter_array(spark):
    assert_rows_equal(
        readings(spark, answer([0, 1], short=[1], long=[2, None, 4])).drop(
            "fetch_id", "fetched_at", "shift_seconds", "is_last"
        ),
        [
            ("short", 0, at(0), *DEFAULT_LOCATION, 1.0, "u"),
            ("long", 0, at(0), *DEFAULT_LOCATION, 2.0, "u"),
            ("long", 1, at(1), *DEFAULT_LOCATION, None, "u"),
        ],
    )


def test_handles_missing_units_unicode_escapes_and_duplicate_keys(spark):
    payload = """{
        "hourly": {"a": [1], "\\u0074ime": ["2026-05-24"], "a": [2], "b": [3], "c": [4]},
        "hourly_units": {"a": "\\u00b0C", "b": null}}"""
    assert_rows_equal(
        readings(spark, payload).select("variable_name", "value", "unit"),
        [("a", 2.0, "°C"), ("b", 3.0, "unknown"), ("c", 4.0, "unknown")],
    )


def test_duplicate_timestamp_keeps_last_paired_value_per_variable(spark):
    deduplicated_df = readings(spark, answer([0, 1, 0], a=[1, 2, 3], b=[4, 5])).where(
        "is_last"
    )
    assert_rows_equal(deduplicated_df.select("value"), [(2.0,), (3.0,), (4.0,), (5.0,)])


def test_only_naive_timestamps_are_treated_as_local_time(spark):
    payload = '{"utc_offset_seconds":7200,"hourly":{"time":["2026-05-24T12:00","2026-05-24T12:00Z"],"a":[1,2]}}'
    normalized_df = normalize_readings_to_utc(readings(spark, payload))
    assert_rows_equal(
        normalized_df.select("timestamp_utc", "value", "shift_seconds"),
        [(at(10), 1.0, 7200), (at(12), 2.0, 0)],
    )
