"""Tests comparing the generic operators with brute-force reference implementations."""

from datetime import timedelta
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR
from sunledger.operators.components import connected_components
from sunledger.operators.huber import fit_huber_line
from sunledger.operators.joins import asof_join, hot_key_join, lookup_join
from sunledger.operators.sequences import (
    Series,
    consecutive_runs,
    extend_sessions,
    numbered_runs,
    stretch_if_long,
    with_previous,
)
from sunledger.operators.upsert import latest_per_key, merge, with_serial
from tests.rows import assert_rows_equal, at, make_df, collect_tuples

BUCKET_DURATIONS = [None, HOUR, 5 * HOUR]
EVENT_SCHEMA = "key int, time timestamp, id int, state int"


def events():
    """Generate rows in series order, including tied timestamps, long runs and null states."""
    rng = Random(3)
    states = [
        state
        for _ in range(80)
        for state in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 2, 14])
    ]
    sort_keys = sorted(
        (rng.choice([1, 1, 2]), at(rng.randrange(120) / 4), event_id)
        for event_id in range(len(states))
    )
    return [(*sort_key, state) for sort_key, state in zip(sort_keys, states)] + [
        (3, at(0), 0, None)
    ]


def test_latest_per_key_keeps_a_newer_null(spark):
    df = make_df(
        spark,
        "key int, at int, value double",
        [(1, 1, 5.0), (1, 2, None), (1, 2, None), (2, 1, 7.0)],
    )
    assert_rows_equal(latest_per_key(df, ["key"], ["at"]), [(1, 2, None), (2, 1, 7.0)])


def test_merge_upserts_rows_unless_known_to_be_stale(spark):
    schema = "key string, id int, at int, call int, value double"
    keys = ["older", "tied", "earlier call", "unknown call", "untouched"]
    target_df = make_df(spark, schema, [(key, 1, 5, 5, 1.0) for key in keys])
    updates = [
        ("older", 4, 9),
        ("tied", 5, 5),
        ("earlier call", 5, 4),
        ("unknown call", 5, None),
        ("new", 0, 0),
    ]
    source_df = make_df(
        spark, schema, [(key, 2, time, call, None) for key, time, call in updates]
    )
    merged_df = merge(target_df, source_df, ["key"], ["at", "call"], insert_only=["id"])
    assert_rows_equal(
        merged_df.select("key", "id", "value"),
        [
            ("older", 1, 1.0),
            ("tied", 1, None),
            ("earlier call", 1, 1.0),
            ("unknown call", 1, None),
            ("untouched", 1, 1.0),
            ("new", 2, None),
        ],
    )


def test_serial_numbers_are_unique_and_do_not_depend_on_partitioning(spark):
    serial_maps = [
        dict(
            collect_tuples(
                with_serial(
                    spark.range(0, 5000, 1, num_partitions), "serial", ["id"], after=40
                )
            )
        )
        for num_partitions in (1, 7)
    ]
    assert serial_maps[0] == serial_maps[1]
    assert len(set(serial_maps[0].values())) == 5000
    assert min(serial_maps[0].values()) > 40


@pytest.mark.parametrize("how", ["left", "left_semi"])
@pytest.mark.parametrize("max_broadcast_rows", [0, 4], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join(spark, how, max_broadcast_rows):
    df = make_df(
        spark, "key int, n int", [(key, n) for key in (1, 2, None) for n in range(50)]
    )
    lookup_df = make_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], ["n"], how, max_broadcast_rows)
    assert_rows_equal(joined_df, collect_tuples(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("stretch", BUCKET_DURATIONS)
def test_with_previous_returns_last_non_null_value(spark, stretch):
    expected = []
    for _, rows in groupby(events(), key=lambda row: row[0]):
        previous = None
        for row in rows:
            expected.append((*row, previous))
            previous = previous if row[3] is None else row[3]
    series = Series(["key"], "time", stretch, ["id"])
    assert_rows_equal(
        with_previous(
            make_df(spark, EVENT_SCHEMA, events()), series, {"previous": F.col("state")}
        ),
        expected,
    )


@pytest.mark.parametrize("stretch", BUCKET_DURATIONS)
def test_numbered_runs(spark, stretch):
    expected = [
        (key, run_number, state, len(list(run)))
        for key, rows in groupby(events(), key=lambda row: row[0])
        for run_number, (state, run) in enumerate(
            groupby(rows, key=lambda row: row[3]), start=1
        )
    ]
    runs_df = numbered_runs(
        make_df(spark, EVENT_SCHEMA, events()),
        Series(["key"], "time", stretch, ["id"]),
        "state",
    )
    assert_rows_equal(runs_df.select("key", "number", "state", "n_rows"), expected)


@pytest.mark.parametrize("stretch", BUCKET_DURATIONS)
@pytest.mark.parametrize("shortest", [1, 3])
def test_consecutive_runs(spark, stretch, shortest):
    runs = [list(run) for _, run in groupby(events(), key=lambda row: (row[0], row[3]))]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], None]):
        key, started_at, _, state = run[0]
        next_at = next_run[0][1] if next_run and next_run[0][0] == key else None
        if len(run) >= shortest:
            expected.append(
                (
                    key,
                    state,
                    started_at,
                    run[-1][1],
                    len(run),
                    next_at,
                    sum(row[2] for row in run),
                )
            )
    series = Series(["key"], "time", stretch, ["id"])
    actual_df = consecutive_runs(
        make_df(spark, EVENT_SCHEMA, events()),
        series,
        "state",
        {"id": F.sum},
        F.col("n_rows") >= shortest,
    )
    assert_rows_equal(actual_df.drop("piece"), expected)


def test_only_long_series_are_bucketed(spark):
    df = make_df(spark, "key int", [(1,), (1,), (1,), (2,)])
    assert stretch_if_long(df, ["key"], HOUR, max_rows=3) is None
    assert stretch_if_long(df, ["key"], HOUR, max_rows=2) == HOUR


def test_late_event_merges_adjacent_sessions(spark):
    session_rows = [(1, at(0), at(5), 20), (1, at(7), at(8), 4), (2, at(0), at(5), 20)]
    sessions_df = make_df(
        spark,
        "key int, session_start timestamp, session_end timestamp, n_timestamps bigint",
        session_rows,
    )
    after_timeout = at(6, microseconds=1)
    events_df = make_df(
        spark, "key int, time timestamp", [(1, at(1.1)), (1, at(6)), (2, after_timeout)]
    )
    assert_rows_equal(
        extend_sessions(sessions_df, events_df, ["key"], "time", HOUR),
        [
            (1, at(0), at(8), 26),
            (2, at(0), at(5), 20),
            (2, after_timeout, after_timeout, 1),
        ],
    )


def test_asof_join_across_buckets_and_weeks(spark):
    rng, tolerance = Random(5), timedelta(hours=3)

    def sample_nullable_value():
        return rng.choice([None, rng.random()])

    right_rows = [
        (key, at(quarter_hour / 4), sample_nullable_value(), sample_nullable_value())
        for key in (1, 2)
        for quarter_hour in sorted(rng.sample(range(1200), 200))
    ]
    left_rows = [
        (key, at(quarter_hour / 4))
        for key in (1, 2, 3, None)
        for quarter_hour in range(-4, 1220)
    ]

    def find_latest_match(key, time, column_index):
        matches = [
            (row[column_index], row[1])
            for row in right_rows
            if row[0] == key
            and time - tolerance <= row[1] <= time
            and row[column_index]
        ]
        return matches[-1] if matches else (None, None)

    joined_df = asof_join(
        make_df(spark, "key int, time timestamp", left_rows),
        make_df(spark, "key int, time timestamp, a double, b double", right_rows),
        ["key"],
        "time",
        ["a", "b"],
        tolerance,
    )
    expected = [
        (*row, *find_latest_match(*row, 2), *find_latest_match(*row, 3))
        for row in left_rows
    ]
    assert_rows_equal(
        joined_df.select("key", "time", "a", "a_at", "b", "b_at"), expected
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = Random(7).sample(range(1000), 300)
    chains = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])] + [
        (2000, 2000),
        (nodes[1], nodes[0]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_huber_fit_loss_does_not_exceed_irls_reference(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 7, 25)
    cases = [
        (x, 2 * x + 1),
        (x, np.full(25, 3.0)),
        (x, 2 * x + rng.normal(0, 0.5, 25) + 60 * (rng.random(25) < 0.2)),
        (x, 9000 * x + rng.normal(0, 4000, 25)),
        (np.array([1, 1, 1, 1, 1.001]), np.array([0, 5, 9, 20, 400.0])),
    ]
    df = make_df(
        spark,
        "x array<double>, y array<double>",
        [(xs.tolist(), ys.tolist()) for xs, ys in cases],
    )
    fits = collect_tuples(
        df.select(fit_huber_line("x", "y", 1.0).alias("line")).select("line.*")
    )

    def huber_loss(xs, ys, slope, intercept):
        abs_residuals = np.abs(ys - intercept - slope * xs)
        return np.where(
            abs_residuals <= 1, abs_residuals**2 / 2, abs_residuals - 0.5
        ).mean()

    for (xs, ys), (slope, intercept, mean_loss) in zip(cases, fits):
        reference_fit = np.polyfit(xs, ys, 1)
        for _ in range(2000):
            reference_fit = np.polyfit(
                xs,
                ys,
                1,
                w=np.maximum(np.abs(ys - np.polyval(reference_fit, xs)), 1) ** -0.5,
            )
        assert mean_loss == pytest.approx(
            huber_loss(xs, ys, slope, intercept), rel=1e-7, abs=1e-12
        )
        assert mean_loss <= huber_loss(xs, ys, *reference_fit) * (1 + 1e-7) + 1e-12


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_hot_key_salting_matches_plain_join(spark, how):
    skewed_df = make_df(
        spark, "key int, id int", [(0 if i % 3 else i or None, i) for i in range(3000)]
    )
    lookup_df = skewed_df.where("key % 2 = 0").groupBy("key").count()
    expected = collect_tuples(skewed_df.join(lookup_df, "key", how))
    for count_col in ("count", None):
        assert_rows_equal(
            hot_key_join(skewed_df, lookup_df, ["key"], count_col, ["id"], how),
            expected,
        )


def test_rows_with_same_timestamp_are_split_across_buckets(spark):
    burst_df = make_df(
        spark,
        "key int, time timestamp, number int",
        [(1, at(0), i) for i in range(800)],
    )
    series = Series(["key"], "time", HOUR, ["number"])
    assert (
        max(
            bucket_size
            for _, bucket_size in collect_tuples(
                series.cut(burst_df).groupBy("stretch").count()
            )
        )
        <= 200
    )
    actual_df = with_previous(burst_df, series, {"before": F.col("number")}).select(
        "number", "before"
    )
    assert_rows_equal(actual_df, [(0, None), *((i, i - 1) for i in range(1, 800))])
