"""Tests that task sizes stay bounded and jobs avoid unnecessary shuffles."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from sunledger.functions.clock import utc_day
from sunledger.jobs import hourly_gold, ingest
from sunledger.operators.sequences import Series
from sunledger.operators.spread import TASK_COLUMN, DaySpread
from sunledger.operators.upsert import with_serial
from sunledger.plans import payloads
from sunledger.queries.index import QUERIES
from sunledger.session import configure
from sunledger.sources import inputs, plant_service, tables
from sunledger.sources.web import fetch_and_land
from sunledger.streaming.replay import replay
from sunledger.streaming.telemetry import keep_telemetry_current
from tests.compare import assert_matches_sql, get_reference_sql
from tests.rows import (
    answer,
    assert_rows_equal,
    at,
    batch,
    calls,
    make_df,
    make_power_feed,
    collect_tuples,
)


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plan of each table's latest write, keyed by table name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        plans[path.split("/")[-2]] = (
            writer._df._jdf.queryExecution().executedPlan().toString()
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan):
    return re.findall(r"\bExchange (\w+)", plan)


def test_scan_and_shuffle_partition_sizes_are_bounded_without_spare_cores(
    spark, tmp_path
):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.range(0, 4_000_000, 1, 8).select(
        F.xxhash64("id").alias("id")
    ).write.parquet(f"{tmp_path}/ids")
    ids_df = session.read.parquet(f"{tmp_path}/ids")
    for df in (ids_df, ids_df.distinct()):
        assert (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            <= 2_000_000
        )


def test_day_spread_balances_partitions_and_skips_repartition_on_key_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 1000)
    rows = [
        (key, at(hour))
        for hour in (0, 1, 2, 24, 48)
        for key in range(2000 if hour < 24 else 100)
    ]
    df = make_df(spark, "key int, time timestamp", rows)
    spread = DaySpread.of(df, utc_day("time"), ["key"])
    assert spread.rows_per_day == {
        at().date() + timedelta(day): n for day, n in enumerate([6000, 100, 100])
    }
    repartitioned_df = spread.deal(df)
    assert (
        repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1200
    )
    assert (
        repartitioned_df.select(TASK_COLUMN, "key", utc_day("time")).distinct().count()
        == 2200
    )

    unseen_rows = [(1, at(-24)), (None, None)]
    assert_rows_equal(
        spread.deal(make_df(spark, "key int, time timestamp", unseen_rows)).drop(
            TASK_COLUMN
        ),
        unseen_rows,
    )
    skewed_df = make_df(spark, "key int, time timestamp", rows + rows[:1] * 2000)
    assert (
        DaySpread.of(skewed_df, utc_day("time"), ["key"]).deal(skewed_df) is skewed_df
    )


def test_bronze_telemetry_ingest_shuffles_once(spark, warehouse, write_plans):
    ingest.ingest_telemetry(
        warehouse,
        make_power_feed(spark, (1, 0, 5.0, 1), (2, 0, 7.0, 2), (3, 30, 9.0, 31)),
    )
    assert len(find_shuffles(write_plans[tables.BRONZE_TELEMETRY.name])) == 1
    assert_rows_equal(
        warehouse.read(tables.BRONZE_TELEMETRY).select("value"), [(7.0,), (9.0,)]
    )


def test_weather_merge_does_not_shuffle_between_join_and_write(
    spark, warehouse, write_plans, monkeypatch
):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 2)
    ingest.ingest_readings(
        warehouse, batch(spark, 1, (0, "cloud_cover", 1.0), (24, "cloud_cover", 2.0))
    )
    ingest.ingest_readings(
        warehouse, batch(spark, 2, (24, "cloud_cover", 3.0), (48, "cloud_cover", 4.0))
    )
    post_join_plan, _ = write_plans[tables.BRONZE_WEATHER.name].split("FullOuter")
    assert not find_shuffles(post_join_plan)
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("value"), [(1.0,), (3.0,), (4.0,)]
    )


def test_payload_ingest_does_not_shuffle_by_reading_key(spark, warehouse, write_plans):
    landed_df = calls(
        spark,
        (1, 1, answer([0, 1], cloud_cover=[1, 2])),
        (2, 2, answer([1, 24], cloud_cover=[3, 4])),
    )
    ingest.ingest_payloads(warehouse, landed_df)
    assert (
        "hashpartitioning(timestamp_utc" not in write_plans[tables.BRONZE_WEATHER.name]
    )
    assert_rows_equal(
        warehouse.read(tables.BRONZE_WEATHER).select("value"), [(1.0,), (3.0,), (4.0,)]
    )


def test_replayed_feed_uses_zstd_for_landing_and_bronze_files(spark, warehouse):
    files = []

    def start_stream(folder):
        files.extend(inputs.TELEMETRY.read(spark, folder).inputFiles())
        return keep_telemetry_current(
            warehouse, folder, derived=[tables.DAILY_PRODUCTION]
        )

    replay(start_stream, [make_power_feed(spark, (1, 12, 4000.0, 13))])
    assert all(
        path.endswith(".zstd.parquet")
        for path in files + warehouse.read(tables.BRONZE_TELEMETRY).inputFiles()
    )
    assert collect_tuples(warehouse.read(tables.DAILY_PRODUCTION), "actual_kwh") == [
        (1.0,)
    ]


def test_batch_near_partition_size_is_deduplicated_on_write(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("sunledger.sources.warehouse.MIN_TASK_ROWS", 1)
    first_day = (1, 0, 5.0, 1), (2, 1, 6.0, 9), (3, 2, 7.0, 3), (4, 3, 8.0, 4)
    second_day = (5, 30, 1.0, 31), (6, 31, 2.0, 32), (7, 32, 3.0, 33)
    ingest.ingest_telemetry(warehouse, make_power_feed(spark, *first_day, *second_day))
    unchanged_files = set(
        warehouse.read(tables.BRONZE_TELEMETRY, [at(24).date()]).inputFiles()
    )
    retracted = (8, 0, None, 2)
    stale = (9, 1, 0.0, 2)
    updated = (3, 2, 4.0, 3)
    late = (10, 30, 9.0, 40)
    assert (
        ingest.ingest_telemetry(
            warehouse, make_power_feed(spark, retracted, stale, updated, late)
        ).n_accepted
        == 4
    )

    bronze = warehouse.table(tables.BRONZE_TELEMETRY)
    assert not find_shuffles(get_executed_plan(bronze.read([at().date()])))
    assert unchanged_files < set(bronze.read([at(24).date()]).inputFiles())
    expected = [(8, None), (2, 6.0), (3, 4.0), (4, 8.0), (10, 9.0), (6, 2.0), (7, 3.0)]
    for df in (bronze.read(), spark.table(bronze.name)):
        assert_rows_equal(df.select("ingest_seq", "value"), expected)


def test_replayed_responses_avoid_call_id_shuffle_and_land_as_zstd(spark, tmp_path):
    # Synthetic API call log.
    failure = (1, 1, 1, at().date(), at(1), 500, "busy")
    success = (2, 1, 1, at().date(), at(2), 200, "{}")
    log_df = make_df(spark, inputs.PLANT_LOG.schema, [failure] * 3 + [success])
    client = plant_service.create_replay_client(log_df)
    key_cols = plant_service.REQUEST_KEY
    requests_df = log_df.where("call_id = 2").selectExpr(
        *key_cols, "map('day', string(date_day)) AS params"
    )
    assert "hashpartitioning(call_id" not in get_executed_plan(
        client.prepare(requests_df)
    )
    landed_df = fetch_and_land(requests_df, key_cols, client, f"{tmp_path}/landing")
    assert_rows_equal(landed_df.select("attempt", "payload"), [(1, "busy"), (2, "{}")])
    assert all(path.endswith(".zstd.parquet") for path in landed_df.inputFiles())


def test_split_by_day_preserves_latest_readings(spark):
    ragged_payload = answer(
        [25, 0, 25, 1, 49, 0],
        cloud_cover=[1, 2, 3, None, 5, 6],
        direct_radiation=[7, 8],
    )
    decoded_df = payloads.decode(
        calls(
            spark,
            (1, 1, ragged_payload),
            (2, 2, "{}"),
            (3, 3, answer([1], cloud_cover=[])),
        )
    )
    split_df = payloads.split_by_day(decoded_df)
    assert_rows_equal(
        split_df.select("timestamp_utc", F.size("times")),
        [(at(0), 3), (at(25), 2), (at(49), 1)],
    )
    expected_df, actual_df = (
        payloads.get_latest_readings(payloads.flatten(df), "value", "unit")
        for df in (decoded_df, split_df)
    )
    assert sorted(actual_df.drop("position").collect()) == sorted(
        expected_df.drop("position").collect()
    )


def test_id_assignment_receives_only_key_columns(spark, warehouse, monkeypatch):
    captured_cols = []
    key_cols = tables.BRONZE_WEATHER.key

    def with_serial_spy(df, *args, **kwargs):
        captured_cols.extend(df.columns)
        return with_serial(df, *args, **kwargs)

    monkeypatch.setattr(ingest, "with_serial", with_serial_spy)
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 2)
    ingest.ingest_payloads(
        warehouse, calls(spark, (1, 1, answer([0, 24, 48], cloud_cover=[1, 2, 3])))
    )
    assert captured_cols == list(key_cols)
    stored_df = with_serial(
        warehouse.read(tables.BRONZE_WEATHER), "serial", key_cols, after=0
    )
    assert_rows_equal(
        stored_df.selectExpr("value", "id = serial"),
        [(1.0, True), (2.0, True), (3.0, True)],
    )


@pytest.mark.parametrize(
    ("n_days", "task_rows", "n_shuffles"),
    [(2, 10_000, 0), (20, 10_000, 1), (2, 9_999, 1)],
)
def test_restore_shuffles_only_to_avoid_small_files_or_oversized_tasks(
    spark, warehouse, write_plans, monkeypatch, n_days, task_rows, n_shuffles
):
    monkeypatch.setattr("sunledger.sources.warehouse.MAX_COPY_TASK_ROWS", task_rows)
    backup_df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id",
        f"timestamp_seconds(id % {n_days} * 86400) AS timestamp_utc",
        "id / 1000 AS latitude",
        "0D AS longitude",
        "'cloud_cover' AS variable_name",
        "1D AS value",
        "'%' AS unit",
        "timestamp_seconds(id) AS ingested_at",
    )
    ingest.restore_weather(warehouse, backup_df)
    assert len(find_shuffles(write_plans[tables.BRONZE_WEATHER.name])) == n_shuffles
    bronze = warehouse.table(tables.BRONZE_WEATHER)
    assert len(bronze.partitions) == n_days
    assert (
        sorted(bronze.read().select(*backup_df.columns).collect())
        == backup_df.collect()
    )


def test_pending_readings_deduplicate_redelivery_without_shuffling_by_variable(
    spark, warehouse, write_plans
):
    batch_df = batch(
        spark,
        1,
        (0, "cloud_cover", 1.0),
        (0, "cloud_cover", 1.0),
        (1, "cloud_cover", None),
    )
    hourly_gold.receive_readings(warehouse, batch_df.union(batch_df), 0)
    assert not re.search(
        r"hashpartitioning\(.*variable_name", write_plans[tables.PENDING_READINGS.name]
    )
    assert_rows_equal(
        warehouse.read(tables.PENDING_READINGS).select("value"),
        [(1.0,), (1.0,), (None,)],
    )


def test_partitions_scale_with_series_count_and_skewed_series_stays_chunked(
    spark, monkeypatch
):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 1000)
    series = Series(["key"], "time", timedelta(hours=1))
    for n_rows in (20_000, 60_000):
        df = spark.range(n_rows).selectExpr(
            "double(id DIV 5) AS key", "timestamp_seconds(id) AS time"
        )
        repartitioned_df, unchunked_series = series.in_even_tasks(df)
        assert unchunked_series.stretch is None
        assert (
            repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 1300
        )
    skewed_df = df.withColumn("key", F.greatest("key", F.lit(1000.0)))
    assert series.in_even_tasks(skewed_df) == (skewed_df, series)


@pytest.mark.parametrize("name", ["weather_gaps", "weather_backfill_plan"])
def test_gap_detection_sizes_partitions_by_row_count(
    spark, small_dir, monkeypatch, name
):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 3000)
    result_df = QUERIES[name](spark, small_dir)
    assert not re.search(
        r"hashpartitioning\(.*variable_name", get_executed_plan(result_df)
    )
    assert assert_matches_sql(result_df, get_reference_sql(name), small_dir) > 0


def test_gap_fill_sizes_partitions_by_row_count(spark, small_dir, monkeypatch):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 3000)
    filled_df = QUERIES["weather_gap_fill"](spark, small_dir)
    assert find_shuffles(get_executed_plan(filled_df)) == [
        "shufflepartitionidpassthrough"
    ]
    assert (
        assert_matches_sql(filled_df, get_reference_sql("weather_gap_fill"), small_dir)
        > 0
    )


@pytest.mark.parametrize(
    "name", ["stuck_sensor_runs", "low_battery_episodes", "daily_production"]
)
def test_telemetry_queries_size_partitions_by_row_count(
    spark, medium_dir, monkeypatch, name
):
    monkeypatch.setattr("sunledger.operators.spread.MAX_TASK_ROWS", 8000)
    result_df = QUERIES[name](spark, medium_dir)
    assert "REPARTITION_BY_NUM" in get_executed_plan(result_df)
    assert "hashpartitioning(timestamp_utc" not in get_executed_plan(result_df)
    assert (
        name != "stuck_sensor_runs"
        or len(find_shuffles(get_executed_plan(result_df))) == 1
    )
    assert assert_matches_sql(result_df, get_reference_sql(name), medium_dir) > 0
