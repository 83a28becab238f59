"""Tests for ingestion into the bronze layer."""

import pytest
from pyspark.sql import functions as F

from sunledger.jobs.ingest import (
    LoadResult,
    ingest_payloads,
    ingest_plain_readings,
    ingest_readings,
    ingest_telemetry,
    restore_weather,
)
from sunledger.plans.readings import to_bronze_batch
from sunledger.settings import SettingsError
from sunledger.sources import inputs, tables
from tests.compare import connect
from tests.rows import (
    DEFAULT_LOCATION,
    answer,
    assert_rows_equal,
    at,
    batch,
    calls,
    make_df,
    make_power_feed,
    collect_tuples,
)
from tests.stops import crash_before_commit


def test_older_fetch_does_not_overwrite_newer_fetch(spark, warehouse):
    assert ingest_payloads(
        warehouse, calls(spark, (5, 2, answer([0, 0], a=[1, None])))
    ) == LoadResult(2, 1, 0)
    initial_rows = collect_tuples(warehouse.read(tables.BRONZE_WEATHER))
    ingest_payloads(
        warehouse,
        calls(spark, (4, 2, answer([0, 30], a=[2, 2])), (9, 1, answer([0], a=[3]))),
    )
    bronze_df = warehouse.read(tables.BRONZE_WEATHER)
    assert_rows_equal(
        bronze_df.select("timestamp_utc", "value"), [(at(0), None), (at(30), 2.0)]
    )
    assert initial_rows[0] in collect_tuples(bronze_df)
    assert bronze_df.select("id").distinct().count() == 2


def test_skips_empty_payloads_and_quarantines_malformed_payloads_once(spark, warehouse):
    assert ingest_payloads(warehouse, calls(spark, (1, 0, "{}"))) == LoadResult(0, 0, 0)
    assert warehouse.stored_tables() == []
    for _ in range(2):
        assert ingest_payloads(
            warehouse, calls(spark, (2, 0, "{cut"), (2, 0, "{cut"))
        ) == LoadResult(0, 0, 1)
    assert_rows_equal(
        warehouse.read(tables.PAYLOAD_QUARANTINE).select("payload", "reason"),
        [("{cut", "bad_structure")],
    )
    assert not warehouse.table(tables.BRONZE_WEATHER).exists


def test_invalid_reading_rejects_entire_batch(spark, warehouse):
    assert ingest_readings(
        warehouse, batch(spark, 1, (0, "a", 1.0), (1, None, 2.0))
    ) == LoadResult(0, 0, 2)
    assert_rows_equal(
        warehouse.read(tables.READING_QUARANTINE).select("reason"),
        [("batch has null variable_name",)] * 2,
    )
    assert not warehouse.table(tables.BRONZE_WEATHER).exists


@pytest.mark.parametrize("order", [[1, 2], [2, 1], [1, 2, 1]])
def test_batches_with_same_ingestion_time_are_order_independent(
    spark, warehouse, order
):
    stored_rows = [(7, at(0), *DEFAULT_LOCATION, "a", 5.0, "u", at(9))]
    restore_weather(
        warehouse, make_df(spark, inputs.STORED_WEATHER.schema, stored_rows)
    )
    for batch_id in order:
        batch_df = batch(spark, batch_id, (0, "a", 10.0 * batch_id))
        ingest_readings(warehouse, batch_df.withColumn("ingested_at", F.lit(at(9))))
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("id", "value"), [(7, 20.0)]
    )


def test_plain_readings_deduplicate_to_last_input_row(spark, warehouse):
    schema = "timestamp_utc string, latitude int, longitude int, variable_name string, value string, unit string"
    rows = [
        ("2026-05-24T03:00:00+03:00", 1, 2, "a", "5", "s"),
        ("2026-05-24", 1, 2, "a", "4", "s"),
    ]
    assert ingest_readings(
        warehouse, to_bronze_batch(make_df(spark, schema, rows), batch_id=1)
    ) == LoadResult(2, 1, 0)
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select(
            "timestamp_utc", "latitude", "value"
        ),
        [(at(0), 1.0, 4.0)],
    )


def test_plain_load_overwrites_rows_with_later_ingestion_time(spark, warehouse):
    schema = "timestamp_utc string, latitude double, longitude double, variable_name string, value double, unit string"

    def load(*values, unit="s", **settings):
        rows = [
            ("2026-05-24T03:00+03:00", *DEFAULT_LOCATION, "a", value, unit)
            for value in values
        ]
        return ingest_plain_readings(
            warehouse, make_df(spark, schema, rows), **settings
        )

    with pytest.raises(SettingsError):
        load(1.0, table="meteo; drop")
    assert (load(), load(1.0, unit=None)) == (LoadResult(0, 0, 0), LoadResult(0, 0, 1))
    assert warehouse.stored_tables() == []
    assert load(1.0, 2.0, 2.0, loaded_at=at(9)) == LoadResult(3, 1, 0)
    [(row_id,)] = collect_tuples(warehouse.read(tables.BRONZE_WEATHER), "id")
    load(None, unit="", loaded_at=at(5))
    bronze_df = warehouse.read(tables.BRONZE_WEATHER)
    assert collect_tuples(
        bronze_df, "id", "timestamp_utc", "value", "unit", "ingested_at"
    ) == [(row_id, at(0), None, "", at(5))]


def test_telemetry_load_recovers_from_crash(spark, warehouse):
    ingest_telemetry(warehouse, make_power_feed(spark, (1, 0, 5.0, 1), (2, 1, 6.0, 9)))
    late_df = make_power_feed(
        spark, (3, 0, None, 2), (4, 1, 7.0, 2), (5, 30, 8.0, 31), (6, None, 9.0, 31)
    )
    with crash_before_commit(tables.BRONZE_TELEMETRY):
        ingest_telemetry(warehouse, late_df)
    assert ingest_telemetry(warehouse, late_df) == LoadResult(3, None, 1)
    assert_rows_equal(
        warehouse.read(tables.BRONZE_TELEMETRY).select("ingest_seq", "value"),
        [(3, None), (2, 6.0), (5, 8.0)],
    )
    assert_rows_equal(
        warehouse.read(tables.TELEMETRY_QUARANTINE).select("ingest_seq", "reason"),
        [(6, "null timestamp_utc")],
    )
