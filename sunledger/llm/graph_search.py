"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the best nodes visited so far and expands the best unexpanded ones until none remain.
Queries are partitioned into blocks, which are replicated to every graph shard. Each task runs the full search
for one (shard, block) pair, and the hits from all shards are then ranked per query.
"""

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.frames import stored
from sunledger.llm.nn_descent import (
    VALUES_PER_TASK,
    NeighbourGraph,
    as_matrix,
    hash_bucket,
    get_valid_vectors,
)
from sunledger.llm.ragged import Ragged

_HOPS_PER_BEAM = 4
_MAX_BLOCK_QUERIES = 16_384
_SAMPLE_QUERIES = 256
_HITS_SCHEMA = "query_id long, vec_id long, score double"

log = logging.getLogger(__name__)


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam: int = 256
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors. Ranks start at 1, with ties broken by
    the smaller id. Queries are filtered with ``get_valid_vectors``. A node with the same id as the query is used
    as an entry point but excluded from the results. A wider ``beam`` improves recall, and the search is exact if
    it covers the whole graph. The per-shard beam narrows as the true neighbours are spread over more shards.
    The result is empty if there are no queries or no nodes.
    """
    n_shards = graph.n_shards
    dimension = graph.dimension
    shard_beam = max(
        beam if beam >= graph.size else math.ceil(beam / math.sqrt(n_shards)), k + 1
    )
    valid_queries = stored(
        get_valid_vectors(queries).withColumnRenamed("node", "query_id")
    )
    queries_per_block = min(
        _MAX_BLOCK_QUERIES, math.ceil(VALUES_PER_TASK / (dimension + 3 * k + 1))
    )
    n_blocks = max(math.ceil(valid_queries.count() / queries_per_block), 1)
    n_tiles = n_shards * n_blocks

    first_tile = F.col("shard") * n_blocks
    nodes = graph.nodes.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + (n_blocks - 1)))
    )
    nodes = nodes.withColumn("lot", F.xxhash64("node"))
    query_tiles = F.sequence(
        hash_bucket("query_id", n_blocks), F.lit(n_tiles - 1), F.lit(n_blocks)
    )
    valid_queries = valid_queries.withColumn("tile", F.explode(query_tiles))
    blocks, shards = (
        df.repartitionById(n_tiles, "tile").groupBy("tile")
        for df in (valid_queries, nodes)
    )
    hits = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search(block, shard, dimension, k, shard_beam),
        _HITS_SCHEMA,
    )
    return stored(_top_k_hits(hits, k))


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.92,
    beam: int = 256,
) -> DataFrame:
    """Run ``search_graph`` after doubling the beam width until ``measure_recall`` reaches ``min_recall``.

    The width is tuned on a sample, so the remaining queries are searched only once.
    """
    sample = stored(
        _sample_queries(queries, _SAMPLE_QUERIES).selectExpr(
            "node AS vec_id", "vector AS embedding"
        )
    )
    while beam < graph.size:
        recall = measure_recall(graph, sample, search_graph(graph, sample, k, beam), k)
        log.info("a beam of %d finds %.3f of the true neighbours", beam, recall)
        if recall >= min_recall:
            break
        beam *= 2
    return search_graph(graph, queries, k, beam)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int = 20,
    n_queries: int = _SAMPLE_QUERIES,
) -> float:
    """Compute recall@k of ``results`` against a brute-force search on a sample of ``n_queries`` queries.

    A neighbour tied with the ``k``-th true neighbour counts as correct.
    """
    sample = _sample_queries(queries, n_queries).toArrow()
    query_ids = sample["node"].to_numpy()
    dimension = graph.dimension
    query_vectors = as_matrix(sample["vector"], dimension).astype(float)

    def brute_force_search(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = query_vectors @ as_matrix(batch["vector"], dimension).T
        top_indices = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
            :, : k + 1
        ]
        pairs = {
            "query_id": query_ids.repeat(top_indices.shape[1]),
            "vec_id": batch["node"].take(top_indices.ravel()),
        }
        return pa.record_batch(
            pairs | {"score": np.take_along_axis(scores, top_indices, axis=1).ravel()}
        )

    hits = graph.nodes.select("node", "vector").mapInArrow(
        lambda batches: map(brute_force_search, batches), _HITS_SCHEMA
    )
    ground_truth = _top_k_hits(hits, k)
    thresholds = ground_truth.groupBy("query_id").agg(
        F.count("*").alias("n_true"), F.min("score").alias("bar")
    )
    n_found = F.count_if(F.expr("score >= bar - 1e-12 * abs(bar)")).alias("n_found")
    hit_counts = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(n_found)
    )
    return hit_counts.agg(
        F.coalesce(F.sum("n_found") / F.sum("n_true"), F.lit(1.0))
    ).first()[0]


def _sample_queries(queries: DataFrame, n_queries: int) -> DataFrame:
    return get_valid_vectors(queries).orderBy(F.hash("node"), "node").limit(n_queries)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` hits for each query, excluding self-matches."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_hits = hits.where("query_id <> vec_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_hits.where(F.col("rank") <= k)


def _search(
    block: pa.Table, shard: pa.Table, dimension: int, k: int, beam: int
) -> pa.Table:
    """Search one shard and return the top ``k + 1`` hits for each query in a block, with exact scores."""
    if not len(block) or not len(shard):
        return pa.table(
            {
                "query_id": block["query_id"][:0],
                "vec_id": shard["node"][:0],
                "score": np.zeros(0),
            }
        )
    shard = shard.sort_by("node")
    node_index = pd.Index(shard["node"].to_numpy())
    query_ids = block["query_id"].to_numpy()
    vectors = as_matrix(shard["vector"], dimension)
    neighbours = Ragged.of_lists(shard["links"])
    # Pad shorter adjacency lists with self-loops.
    adjacency = np.arange(len(shard))[:, None].repeat(neighbours.sizes.max(), axis=1)
    adjacency[np.arange(adjacency.shape[1]) < neighbours.sizes[:, None]] = (
        node_index.get_indexer(neighbours.values)
    )
    entry_points = np.argsort(shard["lot"].to_numpy())[:beam]

    rows, scores = [], []
    for query, self_row in zip(
        as_matrix(block["vector"], dimension).astype(float),
        node_index.get_indexer(query_ids),
    ):
        candidates = _beam_search(
            vectors,
            adjacency,
            query,
            entry_points if self_row < 0 else np.append(entry_points, self_row),
            beam,
        )
        exact_scores = (vectors[candidates] * query).sum(axis=1)
        top_indices = np.lexsort((candidates, -exact_scores))[: k + 1]
        rows.append(candidates[top_indices])
        scores.append(exact_scores[top_indices])
    pairs = {
        "query_id": query_ids.repeat(list(map(len, rows))),
        "vec_id": shard["node"].take(np.concatenate(rows)),
    }
    return pa.table(pairs | {"score": np.concatenate(scores)})


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Search from the rows in ``frontier`` and return the row indices in the beam once all have been expanded."""
    # Traversal uses the vectors' own dtype, so scale the query down to keep the dot products from overflowing.
    scaled_query = (query / (2 * np.abs(query).sum() or 1)).astype(vectors.dtype)
    nodes_per_hop = math.ceil(beam / _HOPS_PER_BEAM)
    visited, scored, expanded = np.zeros((3, len(vectors)), bool)
    candidates = frontier[:0]
    scores = scaled_query[:0]
    while frontier.size:
        visited[frontier] = True
        new_rows = (visited ^ scored).nonzero()[0]
        scored[:] = visited
        new_scores = np.einsum("ij,j->i", vectors.take(new_rows, axis=0), scaled_query)
        qualifies = new_scores >= (scores[-1] if len(candidates) == beam else -np.inf)
        candidates = np.concatenate([candidates, new_rows[qualifies]])
        scores = np.concatenate([scores, new_scores[qualifies]])
        top_indices = np.lexsort((candidates, -scores))[:beam]
        candidates = candidates[top_indices]
        scores = scores[top_indices]
        to_expand = candidates[~expanded[candidates]][:nodes_per_hop]
        expanded[to_expand] = True
        frontier = adjacency.take(to_expand, axis=0).ravel()
    return candidates
