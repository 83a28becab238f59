"""Ragged arrays: variable-length rows stored in flat arrays, for vectorized processing of text batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small differences over all high bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow array of numeric lists, which must not contain nulls."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False),
            sizes_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def heads(self, sizes: np.ndarray) -> "Ragged":
        """Truncate each row ``i`` to its first ``sizes[i]`` values."""
        return Ragged(
            self.values[concat_ranges(self.offsets[:-1], sizes)],
            sizes_to_offsets(sizes),
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        totals = np.zeros(len(self), weights.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        return totals

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` values fits within the row."""
        is_start = np.ones(len(self.values), bool)
        tail_sizes = np.minimum(self.sizes, width - 1)
        is_start[concat_ranges(self.offsets[1:] - tail_sizes, tail_sizes)] = False
        return is_start

    def window_hashes(self, width: int) -> "Ragged":
        """Compute a 64-bit hash of each sliding window of ``width`` values. Only the high bits are well mixed."""
        padded = np.concatenate(
            [self.values, np.zeros(width, self.values.dtype)]
        ).astype(np.uint64, copy=False)
        hashes = np.full(len(self.values), width, np.uint64)
        for shift in range(width):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return Ragged(
            hashes[self.window_starts(width)],
            sizes_to_offsets(np.maximum(self.sizes - width + 1, 0)),
        )

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        sorted_rows, is_first = self._sorted()
        return sorted_rows.where(is_first)

    def tallied(self, limit: int) -> "Ragged":
        """Keep up to ``limit`` occurrences of each hash per row, made distinct by adding the occurrence index."""
        sorted_rows, is_first = self.holding(self.values.view(np.int64))._sorted()
        positions = np.arange(len(is_first))
        occurrence_index = positions - np.maximum.accumulate(positions * is_first)
        return sorted_rows.holding(sorted_rows.values + occurrence_index).where(
            occurrence_index < limit
        )

    def _sorted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row sorted in ascending order, and a mask of each value's first occurrence in its row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return self.holding(values), is_first


def vstack(arrays: Sequence[Ragged]) -> Ragged:
    """Stack ragged arrays vertically, appending their rows in order."""
    sizes = np.concatenate([array.sizes for array in arrays])
    return Ragged(
        np.concatenate([array.values for array in arrays]), sizes_to_offsets(sizes)
    )


def hstack(arrays: Sequence[Ragged]) -> Ragged:
    """Stack ragged arrays horizontally, concatenating their corresponding rows."""
    stacked = vstack(arrays)
    interleaved = stacked.take(
        np.arange(len(stacked)).reshape(len(arrays), -1).T.ravel()
    )
    return Ragged(interleaved.values, interleaved.offsets[:: len(arrays)])
