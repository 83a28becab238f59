"""Vectorized operations on text batches as bytes, code points or word hashes. Null texts are treated as empty."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa

from sunledger.llm.ragged import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)

SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: Ragged) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(data.offsets.astype(np.int32)),
        pa.py_buffer(data.values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(data), buffers)


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a small set of ASCII characters."""
    return np.logical_or.reduce([data == character for character in characters])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == SPACE) | is_between(data, "\t", "\r")


def count_non_space_chars(data: Ragged) -> np.ndarray:
    """Count the code points in each row, excluding ASCII whitespace."""
    return data.sizes - data.count(is_space(data.values) | (data.values & 0xC0 == 0x80))


def lower_ascii(data: Ragged) -> Ragged:
    """Lowercase ASCII letters, leaving all other bytes unchanged."""
    return data.holding(np.frombuffer(data.values.tobytes().lower(), np.uint8))


def pad_rows(rows: Ragged, prefix: bytes, suffix: bytes) -> Ragged:
    """Add ``prefix`` and ``suffix`` to every row."""
    padding = np.frombuffer(prefix + suffix, np.uint8)
    positions = np.repeat(
        np.column_stack([rows.offsets[:-1], rows.offsets[1:]]),
        [len(prefix), len(suffix)],
        axis=1,
    )
    values = np.insert(rows.values, positions.ravel(), np.tile(padding, len(rows)))
    return Ragged(values, sizes_to_offsets(rows.sizes + len(padding)))


def collapse_separators(rows: Ragged, is_separator: np.ndarray) -> Ragged:
    """Keep the runs of non-separator values, each followed by exactly one space."""
    rows = pad_rows(
        rows.holding(
            np.where(is_separator, rows.values.dtype.type(SPACE), rows.values)
        ),
        b"",
        b" ",
    )
    space_mask = rows.values == SPACE
    is_redundant = space_mask & np.concatenate([[True], space_mask[:-1]])
    return Ragged(
        rows.values[~is_redundant],
        sizes_to_offsets(rows.sizes - rows.count(is_redundant)),
    )


def normalize_code_points(texts: pa.Array, categories: str) -> Ragged:
    """Return the lowercased code points in the given major Unicode categories, with one space around each run."""
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    translation_table = np.full(code_points.max(initial=0) + 1, SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if unicodedata.category(chr(code_point))[0] in categories:
            translation_table[code_point] = ord(chr(code_point).lower()[0])
    rows = Ragged(
        translation_table[code_points],
        sizes_to_offsets([len(string) for string in strings]),
    )
    return pad_rows(collapse_separators(rows, rows.values == SPACE), b" ", b"")


def byte_ngrams(data: Ragged, width: int) -> Ragged:
    """Pack each n-gram of ``width`` bytes (at most eight) into a little-endian integer."""
    ngrams = _uint64_windows(data.values)[:-1] & _LOW_BYTE_MASKS[width]
    return Ragged(
        ngrams[data.window_starts(width)],
        sizes_to_offsets(np.maximum(data.sizes - width + 1, 0)),
    )


def word_counts(data: Ragged) -> np.ndarray:
    """Count the words in each row."""
    starts, _ = _word_spans(data)
    return np.diff(np.searchsorted(starts, data.offsets))


def word_hashes(data: Ragged) -> Ragged:
    """Compute a 64-bit hash of each word."""
    starts, ends = _word_spans(data)
    return Ragged(
        span_hashes(data.values, starts, ends), np.searchsorted(starts, data.offsets)
    )


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, processed in eight-byte blocks."""
    windows = _uint64_windows(data)

    def hash_blocks(block_starts: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        return splitmix64(
            (windows[block_starts] & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)])
            + n_remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    block_starts = np.repeat(starts[long_spans], n_extra_blocks) + 8 * concat_ranges(
        np.ones_like(long_spans), n_extra_blocks
    )
    hashes[long_spans] += np.add.reduceat(
        hash_blocks(
            block_starts, np.repeat(ends[long_spans], n_extra_blocks) - block_starts
        ),
        sizes_to_offsets(n_extra_blocks)[:-1],
    )
    return hashes


def flag_duplicates(hashes: Ragged, with_first: bool = False) -> np.ndarray:
    """Return a mask of the duplicate hashes in each row, including first occurrences if ``with_first`` is set."""
    keys = hashes.values ^ (hashes.owners().view(np.uint64) * GOLDEN_GAMMA)
    return pd.Series(keys).duplicated(keep=False if with_first else "first").to_numpy()


def in_repeated_window(words: Ragged, width: int) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``width`` words that occurs more than once in its text."""
    starts = np.flatnonzero(words.window_starts(width))[
        flag_duplicates(words.window_hashes(width), with_first=True)
    ]
    is_covered = np.zeros(len(words.values), bool)
    for shift in range(width):
        is_covered[starts + shift] = True
    return is_covered


def _word_spans(data: Ragged) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.concatenate([[False], ~is_space(data.values), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[data.offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def _uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a strided uint64 view of the zero-padded eight-byte window at each offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
