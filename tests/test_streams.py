"""Streaming tests that inject mid-batch failures so the batch is replayed on restart."""

from functools import partial

import pytest

from sunledger.jobs.hourly_gold import flush_readings
from sunledger.sources import tables
from sunledger.sources.inputs import BATCH_BYTES_KEY
from sunledger.streaming import telemetry, weather
from sunledger.streaming.replay import split_by_arrival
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
from tests.stops import run_with_commit_crashes, crash_after_commit, crash_before_commit


def append_parquet(df, path):
    df.coalesce(1).write.mode("append").parquet(str(path))


def run_until_caught_up(start_query, crash_context=None):
    if crash_context:
        with crash_context:
            start_query().awaitTermination()
    start_query().awaitTermination()


def test_bronze_weather_is_idempotent_on_restart(spark, warehouse, tmp_path):
    start_query = partial(weather.keep_bronze_current, warehouse, str(tmp_path))
    append_parquet(calls(spark, (2, 5, answer([0], a=[2])), (3, 5, "{cut")), tmp_path)
    run_until_caught_up(start_query, crash_after_commit(tables.BRONZE_WEATHER))
    version = warehouse.table(tables.BRONZE_WEATHER).version
    run_until_caught_up(start_query)
    assert warehouse.table(tables.BRONZE_WEATHER).version == version
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("value", "fetch_id"), [(2.0, 2)]
    )
    assert_rows_equal(
        warehouse.read(tables.PAYLOAD_QUARANTINE).select("fetch_id"), [(3,)]
    )


def test_gold_processes_backlog_hour_by_hour(spark, warehouse, tmp_path):
    append_parquet(
        batch(spark, 1, (0, "cloud_cover", 1.0), (1, "cloud_cover", 1.0)), tmp_path
    )
    append_parquet(
        batch(spark, 2, (0, "direct_radiation", 2.0), (30, "cloud_cover", 2.0)),
        tmp_path,
    )
    append_parquet(
        batch(spark, 3, (0, "cloud_cover", 3.0), (1, "cloud_cover", None)), tmp_path
    )
    run_until_caught_up(
        partial(weather.keep_gold_current, warehouse, str(tmp_path)),
        crash_before_commit(tables.DIM_TIME),
    )
    flush_readings(warehouse)
    assert_rows_equal(
        warehouse.read(tables.FACT_WEATHER).select(
            "timestamp_utc", "cloud_cover_pct", "direct_radiation_wm2"
        ),
        [(at(0), 1.0, 2.0), (at(1), 1.0, None), (at(30), 2.0, None)],
    )
    assert_rows_equal(
        warehouse.read(tables.DIM_TIME).select("timestamp_utc"), [(at(0),), (at(30),)]
    )
    assert_rows_equal(
        warehouse.read(tables.DIM_LOCATION).select("latitude", "longitude"),
        [DEFAULT_LOCATION],
    )


def test_hourly_cutoff_is_stable_across_micro_batches(spark, warehouse, tmp_path):
    batch_df = batch(spark, 1, (30, "cloud_cover", 1.0), (0, "cloud_cover", 2.0))
    for predicate in ("value = 1", "value = 2"):
        append_parquet(batch_df.where(predicate), tmp_path)
        run_until_caught_up(
            partial(weather.keep_gold_current, warehouse, str(tmp_path))
        )
        flush_readings(warehouse)
    assert_rows_equal(
        warehouse.read(tables.FACT_WEATHER).select("timestamp_utc"),
        [(at(0),), (at(30),)],
    )


def test_fact_table_is_unaffected_by_crashes_around_every_commit(
    spark, warehouse, tmp_path
):
    append_parquet(
        batch(spark, 1, (0, "cloud_cover", 1.0), (1, "cloud_cover", 1.0)), tmp_path
    )
    append_parquet(batch(spark, 2, (30, "cloud_cover", 2.0)), tmp_path)
    append_parquet(batch(spark, 3, (0, "cloud_cover", 3.0)), tmp_path)
    append_parquet(batch(spark, 4, (31, "cloud_cover", 4.0)), tmp_path)
    run_with_commit_crashes(
        lambda: weather.keep_gold_current(warehouse, str(tmp_path)).awaitTermination()
    )
    fact_df = warehouse.read(tables.FACT_WEATHER).select(
        "timestamp_utc", "cloud_cover_pct"
    )
    assert_rows_equal(fact_df, [(at(0), 1.0), (at(1), 1.0), (at(30), 2.0)])
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("value"), [(3.0,), (1.0,), (2.0,)]
    )
    assert_rows_equal(warehouse.read(tables.PENDING_READINGS).select("value"), [(4.0,)])


def test_invalid_batch_split_across_files_is_fully_quarantined(
    spark, warehouse, tmp_path
):
    invalid_batch_df = batch(
        spark, 1, (0, "cloud_cover", 1.0), (1, None, 2.0), (2, "cloud_cover", 3.0)
    )
    for value in (1, 2, 3):
        append_parquet(invalid_batch_df.where(f"value = {value}"), tmp_path)
        run_until_caught_up(
            partial(weather.keep_gold_current, warehouse, str(tmp_path))
        )
    flush_readings(warehouse)
    assert (
        not warehouse.table(tables.BRONZE_WEATHER).exists
        and not warehouse.table(tables.FACT_WEATHER).exists
    )
    assert_rows_equal(
        warehouse.read(tables.READING_QUARANTINE).select("value"),
        [(1.0,), (2.0,), (3.0,)],
    )


def test_api_calls_are_deduplicated_across_micro_batches(spark, warehouse, tmp_path):
    start_query = partial(weather.watch_fetches, warehouse, str(tmp_path))
    append_parquet(calls(spark, (1, 0, "{}"), (2, 9, "{}")), tmp_path)
    run_until_caught_up(start_query)
    append_parquet(calls(spark, (1, 0, "{}"), (3, 0, "{}")), tmp_path)
    run_until_caught_up(start_query, crash_after_commit(tables.FETCH_HEALTH))
    assert_rows_equal(
        warehouse.read(tables.FETCH_HEALTH).select("hour_start", "n_calls"),
        [(at(0), 2), (at(9), 1)],
    )


def test_updates_and_retractions_propagate_to_derived_tables(
    spark, warehouse, tmp_path
):
    start_query = partial(telemetry.keep_telemetry_current, warehouse, str(tmp_path))
    append_parquet(
        make_power_feed(
            spark, (1, 1, 4000.0, 2), (2, 2, 4000.0, 3), (3, 25, 4000.0, 26)
        ),
        tmp_path,
    )
    run_until_caught_up(start_query)
    append_parquet(
        make_power_feed(spark, (4, 1, 8000.0, 99), (5, 25, None, 99)), tmp_path
    )
    run_until_caught_up(start_query, crash_before_commit(tables.DAILY_PRODUCTION))
    assert_rows_equal(
        warehouse.read(tables.DAILY_PRODUCTION), [(1, at(0).date(), 3.0, 2, at(2))]
    )
    assert_rows_equal(
        warehouse.read(tables.SITE_QUARTER_HOURS).select("slot_start", "pv_power_w"),
        [(at(1), 8000.0), (at(2), 4000.0)],
    )


@pytest.mark.parametrize(
    ("stream", "specs"),
    [
        (
            telemetry.keep_telemetry_current,
            [tables.BRONZE_TELEMETRY, tables.SITE_QUARTER_HOURS],
        ),
        (
            telemetry.track_reporting_sessions,
            [tables.REPORTED_TIMES, tables.REPORTING_SESSIONS],
        ),
    ],
)
def test_late_row_causes_no_write_amplification(
    spark, warehouse, tmp_path, stream, specs
):
    start_query = partial(stream, warehouse, str(tmp_path))
    append_parquet(
        make_power_feed(spark, *((hour, hour, 5.0, hour) for hour in range(48))),
        tmp_path,
    )
    run_until_caught_up(start_query)
    files_before = [set(warehouse.read(spec).inputFiles()) for spec in specs]
    append_parquet(make_power_feed(spark, (99, 3.25, 5.0, 99)), tmp_path)
    run_until_caught_up(start_query)
    for spec, old_files in zip(specs, files_before):
        current_files = set(warehouse.read(spec).inputFiles())
        assert old_files < current_files
        assert spark.read.parquet(*(current_files - old_files)).count() == 1


def test_backlog_is_processed_in_bounded_micro_batches(spark, warehouse, tmp_path):
    for i in range(2):
        append_parquet(make_power_feed(spark, (i, i, 4000.0, 5)), tmp_path)
    spark.conf.set(BATCH_BYTES_KEY, "1")
    try:
        query = telemetry.keep_telemetry_current(
            warehouse, str(tmp_path), derived=[tables.DAILY_PRODUCTION]
        )
    finally:
        spark.conf.unset(BATCH_BYTES_KEY)
    query.awaitTermination()
    assert warehouse.table(tables.BRONZE_TELEMETRY).version.number == 2
    assert collect_tuples(warehouse.read(tables.DAILY_PRODUCTION), "actual_kwh") == [
        (2.0,)
    ]


def test_join_updates_when_only_weather_changes(spark, warehouse, tmp_path):
    sites_df = make_df(
        spark,
        "site_id bigint, latitude double, longitude double",
        [(1, *DEFAULT_LOCATION)],
    )
    start_query = partial(
        telemetry.join_with_weather,
        warehouse,
        str(tmp_path / "plant"),
        str(tmp_path / "weather"),
        lambda: sites_df,
    )
    append_parquet(
        make_power_feed(spark, (1, 1, 4000.0, 2), (2, 2.5, 8000.0, 3)),
        tmp_path / "plant",
    )
    append_parquet(
        calls(spark, (1, 0, answer([1], shortwave_radiation=[100]))),
        tmp_path / "weather",
    )
    run_until_caught_up(start_query)
    assert_rows_equal(
        warehouse.read(tables.PRODUCTION_WEATHER), [(1, at(1), 1.0, 1, 100.0, None)]
    )
    append_parquet(
        calls(
            spark,
            (2, 5, answer([1, 2], shortwave_radiation=[None, 200], cloud_cover=[5, 6])),
        ),
        tmp_path / "weather",
    )
    run_until_caught_up(start_query)
    assert_rows_equal(
        warehouse.read(tables.PRODUCTION_WEATHER), [(1, at(2), 2.0, 1, 200.0, 6.0)]
    )


def test_alert_is_raised_exactly_once_at_deadline(spark, warehouse, tmp_path):
    forecasts_df = make_df(
        spark,
        "site_id bigint, date_day date, forecast_kwh double",
        [(1, at(0).date(), 3.0)],
    )
    start_query = partial(
        telemetry.raise_forecast_alerts, warehouse, str(tmp_path), lambda: forecasts_df
    )
    append_parquet(make_power_feed(spark, (1, 12, 4000.0, 29.9)), tmp_path)
    run_until_caught_up(start_query)
    assert warehouse.read(tables.FORECAST_ALERTS).isEmpty()
    append_parquet(make_power_feed(spark, (2, 13, 8000.0, 30)), tmp_path)
    run_until_caught_up(start_query, crash_after_commit(tables.FORECAST_ALERTS))
    assert_rows_equal(
        warehouse.read(tables.FORECAST_ALERTS),
        [(1, at(0).date(), 1.0, 3.0, -2.0, "red")],
    )


def test_late_data_merges_sessions_without_double_counting(spark, warehouse, tmp_path):
    start_query = partial(telemetry.track_reporting_sessions, warehouse, str(tmp_path))
    append_parquet(
        make_power_feed(spark, (1, 23.5, 1.0, 24), (2, 24.5, None, 25)), tmp_path
    )
    run_until_caught_up(start_query, crash_before_commit(tables.REPORTING_SESSIONS))
    assert warehouse.read(tables.REPORTING_SESSIONS).count() == 2
    append_parquet(
        make_power_feed(spark, (3, 24, 1.0, 90), (4, 24.5, 1.0, 90)), tmp_path
    )
    run_until_caught_up(start_query, crash_after_commit(tables.REPORTING_SESSIONS))
    assert_rows_equal(
        warehouse.read(tables.REPORTING_SESSIONS), [(1, at(23.5), at(24.5), 3)]
    )


def test_replay_delivers_each_row_once_in_arrival_order(spark):
    feed_df = make_power_feed(
        spark, *((ingest_seq, 0, 1.0, ingest_seq // 2) for ingest_seq in range(12))
    )
    batches = [
        sorted(ingest_seq for (ingest_seq,) in collect_tuples(batch_df, "ingest_seq"))
        for batch_df in split_by_arrival(feed_df, "ingested_at")
    ]
    assert batches == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9, 10, 11]]


def test_feed_health_counts_file_arriving_a_week_late(spark, warehouse, tmp_path):
    for ingest_seq, arrival_hour in enumerate([1, 200, 201, 1.5]):
        append_parquet(
            make_power_feed(spark, (ingest_seq, 0, 5.0, arrival_hour)), tmp_path
        )
        run_until_caught_up(partial(telemetry.watch_feed, warehouse, str(tmp_path)))
    counts_df = warehouse.read(tables.FEED_HEALTH).select("hour_start", "n_rows")
    assert_rows_equal(counts_df, [(at(1), 2), (at(200), 1), (at(201), 1)])
