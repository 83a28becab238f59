"""An R-tree over count vectors for set similarity search within a single task.

Based on Zhang, Li, Wang, Zhang, Xing and Yuan, "An Efficient Framework for Exact Set Similarity Search Using Tree
Structure Indexes" (2017). Tokens are hashed into buckets, and each set is represented by its vector of bucket counts.
The sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets. The same sum with
the upper corner of a node's bounding box bounds the overlap with every set in that subtree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from sunledger.llm.ragged import Ragged, splitmix64

FANOUT = 8
MIN_GROUPS, MAX_GROUPS = 16, 2048


class SimilarPair(NamedTuple):
    """The indices of two sets and the sizes of their intersection and union."""

    first: int
    second: int
    n_common: int
    n_union: int


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, percent: int
) -> np.ndarray:
    """Return whether two sets with this overlap and sum of sizes have a Jaccard similarity of at least ``percent``."""
    return 100 * overlap >= percent * (size_sum - overlap)


def build_count_vectors(sets: Ragged, n_buckets: int) -> np.ndarray:
    """Count each set's tokens per hash bucket."""
    buckets = (splitmix64(sets.values.view(np.uint64)) % np.uint64(n_buckets)).view(
        np.int64
    )
    counts = np.bincount(
        sets.owners() * n_buckets + buckets, minlength=len(sets) * n_buckets
    )
    return counts.astype(np.int32).reshape(len(sets), n_buckets)


class CountTree:
    """A packed R-tree. Each node stores only what pruning needs: the maximum counts and the minimum set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(sizes))
        )
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            max_counts, min_sizes = self.levels[-1]
            offsets = np.arange(0, len(min_sizes), FANOUT)
            self.levels.append(
                (
                    np.maximum.reduceat(max_counts, offsets),
                    np.minimum.reduceat(min_sizes, offsets),
                )
            )

    def search(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return the indices of candidate sets whose similarity upper bound with the query meets the threshold."""
        nodes = np.zeros(1, np.int64)
        for max_counts, min_sizes in reversed(self.levels):
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            max_overlap = np.minimum(max_counts[nodes], point).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(max_overlap, size + min_sizes[nodes], percent)
            ]
        return self.order[nodes]


class SetIndex:
    """A set similarity index that generates candidates with a ``CountTree`` and verifies them by exact overlap."""

    def __init__(self, sets: Ragged, percent: int) -> None:
        token_ids, vocabulary = pd.factorize(sets.values)
        # A token unique to one set counts towards that set's size, but cannot contribute to any overlap.
        self.shared = sets.holding(token_ids).where(
            np.bincount(token_ids)[token_ids] > 1
        )
        self.sizes, self.percent = sets.sizes, percent
        self._points = build_count_vectors(
            self.shared, int(np.clip(self.sizes.mean() // 2, MIN_GROUPS, MAX_GROUPS))
        )
        self._tree = CountTree(self._points, self.sizes)
        self._in_probe = np.zeros(len(vocabulary), bool)

    def links(self, probe: int, candidate_mask: np.ndarray) -> Iterator[SimilarPair]:
        """Return the similar pairs between set ``probe`` and the sets selected by ``candidate_mask``."""
        candidates = self._tree.search(
            self._points[probe], self.sizes[probe], self.percent
        )
        candidates = candidates[candidate_mask[candidates]]
        candidate_tokens = self.shared.take(candidates)
        self._in_probe[self.shared[probe]] = True
        overlaps = candidate_tokens.count(self._in_probe[candidate_tokens.values])
        self._in_probe[self.shared[probe]] = False
        size_sums = self.sizes[probe] + self.sizes[candidates]
        pair_stats = np.column_stack([candidates, overlaps, size_sums - overlaps])
        return (
            SimilarPair(probe, *row)
            for row in pair_stats[
                meets_jaccard_threshold(overlaps, size_sums, self.percent)
            ].tolist()
        )


def all_links(sets: Ragged, labels: np.ndarray, percent: int) -> Iterator[SimilarPair]:
    """Yield every similar pair of sets with different ``labels``, with the lower-labelled set first."""
    index = SetIndex(sets, percent)
    for probe in range(len(sets)):
        yield from index.links(probe, labels > labels[probe])


def spanning_links(
    sets: Ragged, labels: np.ndarray, percent: int
) -> Iterator[SimilarPair]:
    """Yield a spanning forest of verified similar pairs, updating ``labels`` in place to each component's minimum.

    Sets with the same label are already connected, so pairs between them are skipped.
    """
    index = SetIndex(sets, percent)
    visited = np.zeros(len(sets), bool)
    for probe in np.argsort(-index.shared.sizes / index.sizes, kind="stable").tolist():
        visited[probe] = True
        candidate_mask = ~visited & (labels != labels[probe])
        if not candidate_mask.any():
            continue
        for pair in index.links(probe, candidate_mask):
            min_label, max_label = sorted((labels[probe], labels[pair.second]))
            if min_label != max_label:
                labels[labels == max_label] = min_label
                yield pair


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for bulk loading: sort along the widest dimension, split into full subtrees, and recurse."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(
            points[indices, np.ptp(points[indices], axis=0).argmax()], kind="stable"
        )
    ]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    subtrees = np.split(indices, range(subtree_size, len(indices), subtree_size))
    return np.concatenate([_bulk_load_order(points, subtree) for subtree in subtrees])
