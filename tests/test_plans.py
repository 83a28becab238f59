"""Tests for the physical plan properties that queries need to scale to a large cluster."""

import re

import pytest

from sunledger.queries.index import QUERIES

# Queries that neither write data nor fit models, so the physical plan covers all of their work.
LAZY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not query.__module__.endswith((".learning", ".streams"))
    and not name.endswith(("_job", "_upsert", "_incremental"))
    and not name.startswith(("dim_", "stage_"))
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name):
        QUERIES[name](spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_cross_joins_or_row_wise_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(name)
    )


def test_telemetry_uses_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of("actual_vs_forecast")
    assert "EqualTo(metric,pv_power_w)" in plan
    assert "GreaterThanOrEqual(timestamp_utc," in plan
    assert re.search(r"partial_max_by\(value#\d+, struct\(ingested_at", plan)


def test_each_payload_is_parsed_once(plan_of):
    assert plan_of("day_ahead_weather").count("from_json(") == 1


def test_failure_streaks_prune_payload_column(plan_of):
    assert "payload:string" not in plan_of("fetch_failure_streaks")
