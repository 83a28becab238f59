"""Tests for graph-based approximate nearest-neighbour search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm.graph_search import measure_recall, search_graph, search_to_recall
from sunledger.llm.nn_descent import build_graph
from tests.llm.corpus import with_conflicting_columns
from tests.rows import assert_rows_equal, collect_tuples


def embeddings(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def test_recall_with_clusters_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 16)) / 2
    )
    vectors = (vectors * rng.uniform(0.5, 1.5, size=(3000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    df = embeddings(spark, range(3000), list(vectors))
    graph = build_graph(df, k=16)
    queries = df.where("vec_id % 20 = 0")
    neighbours = search_graph(graph, queries, k=10, beam=64)

    results = sorted(collect_tuples(neighbours))
    hits = 0
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 11)
    ]
    for start in range(0, len(results), 10):
        (query_id, *_), _, ids, scores = zip(*results[start : start + 10])
        exact_scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(
            axis=1
        )
        exact_scores[query_id] = -np.inf
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-13)
        assert list(ids) == sorted(
            set(ids), key=lambda vec_id: (-exact_scores[vec_id], vec_id)
        )
        hits += np.isin(np.argsort(-exact_scores, kind="stable")[:10], ids).sum()
    assert hits / len(results) >= 0.9
    assert measure_recall(graph, queries, neighbours, k=10) == pytest.approx(
        hits / len(results), abs=0.02
    )


def test_beam_widens_until_target_recall_is_met(spark):
    df = embeddings(
        spark,
        range(600),
        list(np.random.default_rng(2).normal(size=(600, 24)).astype(np.float32)),
    )
    graph = build_graph(df, k=8, settled_share=1)
    queries = df.where("vec_id % 20 = 0")
    baseline_recall = measure_recall(
        graph, queries, search_graph(graph, queries, k=10, beam=24), k=10
    )
    neighbours = search_to_recall(
        graph, queries, k=10, min_recall=baseline_recall + 0.01, beam=24
    )
    assert (
        baseline_recall < 0.95
        and measure_recall(graph, queries, neighbours, k=10) > baseline_recall
    )


def test_merges_results_across_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr("sunledger.llm.graph_search._MAX_BLOCK_QUERIES", 40)
    vectors = np.random.default_rng(3).normal(size=(2000, 24)).astype(np.float32)
    df = embeddings(spark, range(2000), list(vectors))
    graph = build_graph(df, k=8, shard_size=400)
    queries = df.where("vec_id % 20 = 0")
    shard_by_node = dict(collect_tuples(graph.nodes, "node", "shard"))
    assert (len(shard_by_node), len(set(shard_by_node.values()))) == (2000, 5)
    assert all(
        shard_by_node[link] == shard
        for shard, links in collect_tuples(graph.nodes, "shard", "links")
        for link in links
    )

    exact_scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    exact_neighbours = {
        query_id: np.argsort(-exact_scores[query_id])[:10].tolist()
        for query_id in range(0, 2000, 20)
    }
    results = collect_tuples(
        search_to_recall(graph, queries, k=10, beam=16), "query_id", "vec_id"
    )
    assert (
        len(set(results)) == 1000
        and sum(vec_id in exact_neighbours[query_id] for query_id, vec_id in results)
        >= 920
    )
    expected = [
        (query_id, rank, vec_id)
        for query_id, vec_ids in exact_neighbours.items()
        for rank, vec_id in enumerate(vec_ids, start=1)
    ]
    assert_rows_equal(
        search_graph(graph, queries, k=10, beam=2000).drop("score"), expected
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 2]),
        (-5, [3, 0]),
        (7, [1, 1]),
        (7, [1, 0]),
        (8, [3]),
        (9, [-1, -1]),
    ]
    invalid_rows = [
        (20, None),
        (40, [0, 0]),
        (60, [1, None]),
        (80, [np.nan, 1]),
        (100, [np.inf, 1]),
        (3, []),
    ]
    df = embeddings(spark, *zip(*valid_rows, *invalid_rows, (None, [9, 9])))
    neighbours = search_graph(build_graph(df), df.where("vec_id % 20 = 0"))
    assert_rows_equal(
        neighbours, [(0, 1, -5, 3.0), (0, 2, 7, 3.0), (0, 3, 8, 3.0), (0, 4, 9, -3.0)]
    )


@pytest.mark.parametrize("size", [0, 1])
def test_handles_empty_or_single_vector_graph(spark, size):
    df = embeddings(spark, range(size), [[1.0]] * size)
    graph = build_graph(df)
    assert search_graph(graph, df).collect() == []
    assert (
        collect_tuples(search_graph(graph, embeddings(spark, [50], [[2.0]])))
        == [(50, 1, 0, 2.0)] * size
    )
