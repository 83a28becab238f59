"""Approximate k-nearest-neighbour graph construction with NN-descent, for maximum inner product search.

Based on Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures"
(2011). A neighbour's neighbour is likely to be a neighbour too, so each iteration runs a local join that compares
pairs within each node's *neighbourhood*: its neighbours and its reverse neighbours.

Vectors are hash-partitioned into *shards* of bounded size, and edges never cross shards. One shuffle therefore
serves all iterations, and a search never has to fetch a node from another task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.frames import stored
from sunledger.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Memory budget per task, as a count of vector and link values.
VALUES_PER_TASK = 1 << 23
# Use smaller shards for inputs that would otherwise fill only a few, to preserve parallelism.
_TARGET_SHARDS = 8
_SMALL_SHARD_SIZE = 4096
# Edge endpoints are row indices into a shard sorted by id.
_EDGE_DTYPE = np.dtype(
    [("node", "i4"), ("neighbour", "i4"), ("score", "f4"), ("fresh", "?")], align=True
)
_RANDOM_NEIGHBOURHOODS = 2
_CANDIDATES_PER_MEMBER = 3
_LONG_LINKS = 4
_NEIGHBOURHOOD_BATCH_SIZE = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour graph.

    ``nodes`` has one row per indexed vector: ``shard``, ``node`` (its id), ``vector`` and up to ``degree`` ``links``.
    """

    nodes: DataFrame
    size: int
    dimension: int
    degree: int
    n_shards: int


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` as ``node`` and ``embedding`` as ``vector``, deduplicated to the greatest vector per id.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite value.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = (
        F.col("embedding") if is_float32 else F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = embeddings.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("long").alias("node")).agg(
        F.max(vector).alias("vector")
    )


def build_graph(
    embeddings: DataFrame,
    k: int = 32,
    settled_share: float = 0.15,
    shard_size: int | None = None,
) -> NeighbourGraph:
    """Build a nearest-neighbour graph over the output of ``get_valid_vectors``.

    Iterates until at most ``settled_share`` of the ``k``-nearest-neighbour edges are new. An iteration can only
    improve a node's neighbours, so this converges. Besides its neighbourhood, each node keeps a few long-range
    links from the random initialisation to connect clusters. Shorter vectors are zero-padded.
    Each shard has about ``shard_size`` nodes, capped by default at the per-task memory budget.
    """
    vectors = stored(get_valid_vectors(embeddings))
    size, dimension = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    degree = 2 * k + _LONG_LINKS
    max_shard_size = math.ceil(VALUES_PER_TASK / (dimension + 2 * degree))
    shard_size = shard_size or min(
        max_shard_size, max(math.ceil(size / _TARGET_SHARDS), _SMALL_SHARD_SIZE)
    )
    n_shards = max(math.ceil(size / shard_size), 1)

    init_hashes = F.array(
        *(F.xxhash64("node", F.lit(salt)) for salt in range(_RANDOM_NEIGHBOURHOODS))
    )
    vectors = vectors.select(
        hash_bucket("node", n_shards).alias("shard"),
        "node",
        "vector",
        init_hashes.alias("lots"),
    )
    schema = f"shard int, node long, vector {dict(vectors.dtypes)['vector']}, links array<long>"
    shards = vectors.repartitionById(n_shards, "shard").groupBy("shard")
    nodes = shards.applyInArrow(
        lambda shard: _run_nn_descent(shard, k, settled_share, dimension), schema
    )
    return NeighbourGraph(stored(nodes), size, dimension, degree, n_shards)


def hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def as_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to ``dimension``."""
    rows = Ragged.of_lists(vectors)
    if (rows.sizes == dimension).all():
        return rows.values.reshape(len(rows), dimension)
    matrix = np.zeros((len(rows), dimension), rows.values.dtype)
    matrix[np.arange(dimension) < rows.sizes[:, None]] = rows.heads(
        np.minimum(rows.sizes, dimension)
    ).values
    return matrix


def _run_nn_descent(
    shard: pa.Table, k: int, settled_share: float, dimension: int
) -> pa.Table:
    """Add ``links`` to one shard's nodes. The hashes in ``lots`` assign the initial random neighbourhoods."""
    shard, size = shard.sort_by("node"), len(shard)
    vectors = as_matrix(shard["vector"], dimension)
    vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
    n_buckets = math.ceil(size / (2 * k))
    bucket_ids = (
        as_matrix(shard["lots"], _RANDOM_NEIGHBOURHOODS) % n_buckets
        + np.arange(_RANDOM_NEIGHBOURHOODS) * n_buckets
    )
    memberships = _make_edges(
        bucket_ids.ravel(), np.arange(size).repeat(_RANDOM_NEIGHBOURHOODS), 0, True
    )
    initial_edges = edges = _refine_neighbours(
        memberships[:0], _deduplicate_edges(memberships), vectors, k, k
    )
    while edges["fresh"].sum() > settled_share * size * k:
        edges = _refine_neighbours(
            edges, _build_neighbourhoods(edges, k), vectors, k, _CANDIDATES_PER_MEMBER
        )

    links = _deduplicate_edges(
        initial_edges[_rank_edges(initial_edges) >= k - _LONG_LINKS],
        _build_neighbourhoods(edges, k),
    )
    offsets = sizes_to_offsets(np.bincount(links["node"], minlength=size))
    linked_ids = Ragged(shard["node"].to_numpy()[links["neighbour"]], offsets)
    return shard.drop_columns("lots").append_column("links", linked_ids.to_lists())


def _build_neighbourhoods(edges: np.ndarray, k: int) -> np.ndarray:
    """Return edges from each node to its neighbours and its ``k`` nearest reverse neighbours."""
    reverse_edges = _top_k_edges(
        _make_edges(edges["neighbour"], edges["node"], edges["score"], edges["fresh"]),
        k,
    )
    all_edges = np.concatenate([edges, reverse_edges])
    return _deduplicate_edges(
        all_edges[all_edges["fresh"]], all_edges[~all_edges["fresh"]]
    )


def _refine_neighbours(
    edges: np.ndarray,
    neighbourhoods: np.ndarray,
    vectors: np.ndarray,
    k: int,
    n_candidates: int,
) -> np.ndarray:
    """Run one iteration and return each node's top ``k`` edges. Only newly added edges are marked ``fresh``."""
    _, sizes = np.unique(neighbourhoods["node"], return_counts=True)
    valid_mask = np.arange(max(sizes.max(), 2 * k)) < sizes[:, None]
    members = np.zeros(valid_mask.shape, np.int32)
    new_mask = np.zeros(valid_mask.shape, bool)
    members[valid_mask], new_mask[valid_mask] = (
        neighbourhoods["neighbour"],
        neighbourhoods["fresh"],
    )

    edges = _make_edges(edges["node"], edges["neighbour"], edges["score"], False)
    min_scores, start = np.full(len(vectors), -np.inf, np.float32), 0
    while start < len(members):
        kth_edges = edges[_rank_edges(edges) == k - 1]
        min_scores[kth_edges["node"]] = kth_edges["score"]
        # Merge candidates once they outnumber the edges, to bound memory use and raise the score thresholds.
        candidates, n_buffered = [], 0
        while start < len(members) and n_buffered <= len(vectors) * k:
            batch, is_valid, is_new = (
                array[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
                for array in (members, valid_mask, new_mask)
            )
            candidates.append(
                _local_join(
                    batch,
                    is_valid,
                    is_new,
                    vectors[batch],
                    min_scores[batch],
                    n_candidates,
                )
            )
            start, n_buffered = start + _NEIGHBOURHOOD_BATCH_SIZE, n_buffered + len(
                candidates[-1]
            )
        edges = _top_k_edges(_deduplicate_edges(edges, *candidates), k)
    return edges


def _local_join(
    members: np.ndarray,
    is_valid: np.ndarray,
    is_new: np.ndarray,
    vectors: np.ndarray,
    min_scores: np.ndarray,
    n_candidates: int,
) -> np.ndarray:
    """Return candidate edges from each member to the ``n_candidates`` nearest others in the same neighbourhood.

    A candidate must score at least as high as the member's worst current neighbour. A pair is considered only if
    at least one member is new to the neighbourhood, since all other pairs have already been compared.
    """
    pair_mask = (
        is_valid[:, :, None]
        & is_valid[:, None, :]
        & (is_new[:, :, None] | is_new[:, None, :])
    )
    scores = np.where(
        pair_mask & ~np.eye(members.shape[1], dtype=bool),
        vectors @ vectors.transpose(0, 2, 1).copy(),
        -np.inf,
    )
    candidates = []
    for _ in range(n_candidates):
        best = scores.argmax(axis=2, keepdims=True)
        score = np.take_along_axis(scores, best, axis=2)[:, :, 0]
        np.put_along_axis(scores, best, -np.inf, axis=2)
        accepted = np.isfinite(score) & (score >= min_scores)
        candidates.append(
            _make_edges(
                members[accepted],
                np.take_along_axis(members, best[:, :, 0], axis=1)[accepted],
                score[accepted],
                True,
            )
        )
    return np.concatenate(candidates)


def _make_edges(
    node: np.ndarray,
    neighbour: np.ndarray,
    score: np.ndarray | float,
    is_new: np.ndarray | bool,
) -> np.ndarray:
    edges = np.empty(len(node), _EDGE_DTYPE)
    edges["node"], edges["neighbour"], edges["score"], edges["fresh"] = (
        node,
        neighbour,
        score,
        is_new,
    )
    return edges


def _deduplicate_edges(*edge_arrays: np.ndarray) -> np.ndarray:
    """Return the first edge for each (node, neighbour) pair, sorted by node and neighbour."""
    edges = np.concatenate(edge_arrays)
    return edges.take(
        np.unique(
            edges["node"].astype(np.int64) << 32 | edges["neighbour"], return_index=True
        )[1]
    )


def _top_k_edges(edges: np.ndarray, k: int) -> np.ndarray:
    """Return each node's top ``k`` edges by descending score. Ties keep their input order."""
    edges = edges.take(np.lexsort((-edges["score"], edges["node"])))
    return edges[_rank_edges(edges) < k]


def _rank_edges(edges: np.ndarray) -> np.ndarray:
    """Return each edge's zero-based position among its node's edges. The input must be sorted by node."""
    sizes = np.bincount(edges["node"])
    return concat_ranges(np.zeros_like(sizes), sizes)
