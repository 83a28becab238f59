"""Tests comparing each query with its DuckDB reference SQL on typical, edge-case and empty tables."""

from functools import partial

import pytest

from sunledger.operators.sequences import stretch_if_long
from sunledger.plans import readings, revisions
from sunledger.queries.index import QUERIES
from tests.compare import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# Jobs and streams are tested separately on typical data.
ANALYSIS_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if not name.endswith("_job") and not name.startswith("stream_")
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir
        )
        > 0
    )


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_matches_sql_on_typical_tables(spark, small_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dir), get_reference_sql(name), small_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), get_reference_sql(name), empty_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(("name", "module"), [("weather_revision_history", revisions)])
def test_matches_sql_when_series_are_bucketed(
    spark, odd_dir, monkeypatch, name, module
):
    monkeypatch.setattr(module, "stretch_if_long", partial(stretch_if_long, max_rows=1))
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)
