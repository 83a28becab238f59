"""Tests for vectorized text operations against plain Python string operations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.frames import iter_slices, with_exclusive_cumsum
from sunledger.llm.ragged import hstack
from tests.llm.corpus import words
from tests.rows import assert_rows_equal, make_df

TEXT_FRAGMENTS = st.sampled_from(
    [" ", " ", "\n", "\t", "a", "b", "B", "é", "\xa0", "\x00", "7", "😀", "longerword"]
)
BATCHES = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def column(texts):
    return pa.array(["not part of the batch", *texts], pa.string())[1:]


def ragged_to_lists(ragged):
    return [ragged[i].tolist() for i in range(len(ragged))]


@hypothesis_settings
@given(BATCHES)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    encoded = tx.encode_utf8(column(texts))
    hashes = tx.word_hashes(encoded)
    expected = [words(text) for text in texts]
    assert (
        hashes.sizes.tolist()
        == tx.word_counts(encoded).tolist()
        == [len(row) for row in expected]
    )
    assert tx.count_non_space_chars(encoded).tolist() == [
        len("".join(row)) for row in expected
    ]
    all_words = [word for row in expected for word in row]
    assert (
        len(set(zip(all_words, hashes.values.tolist())))
        == len(set(all_words))
        == len(set(hashes.values.tolist()))
    )


@hypothesis_settings
@given(BATCHES)
def test_tallied_offsets_hashes_by_occurrence_up_to_limit(texts):
    hashes = tx.word_hashes(tx.encode_utf8(column(texts)))
    for row, offset_hashes in zip(
        ragged_to_lists(hashes.holding(hashes.values.view(np.int64))),
        ragged_to_lists(hashes.tallied(2)),
    ):
        assert offset_hashes == sorted(
            value + occurrence
            for value, n in Counter(row).items()
            for occurrence in range(min(n, 2))
        )


@hypothesis_settings
@given(BATCHES)
def test_repeated_windows_do_not_cross_text_boundaries(texts):
    hashes = tx.word_hashes(tx.encode_utf8(column(texts)))
    for row, repeat_mask in zip(
        map(words, texts),
        ragged_to_lists(hashes.holding(tx.in_repeated_window(hashes, 2))),
    ):
        bigrams = list(zip(row, row[1:]))
        expected_positions = {
            start + offset
            for start, bigram in enumerate(bigrams)
            if Counter(bigrams)[bigram] > 1
            for offset in (0, 1)
        }
        assert set(np.flatnonzero(repeat_mask)) == expected_positions


@hypothesis_settings
@given(BATCHES)
def test_normalization_lowercases_and_collapses_separators(texts):
    letter_runs = [
        "".join(
            char if char.isalpha() else " " for char in (text or "").lower()
        ).split()
        for text in texts
    ]
    letters = tx.normalize_code_points(column(texts), "L")
    assert ["".join(map(chr, row)) for row in ragged_to_lists(letters)] == [
        " ".join(["", *runs, ""]) for runs in letter_runs
    ]
    assert ragged_to_lists(hstack([letters, letters.distinct()])) == [
        row + sorted(set(row)) for row in ragged_to_lists(letters)
    ]


@hypothesis_settings
@given(BATCHES)
def test_byte_ngrams_match_reference_and_slices_cover_batch(texts):
    encoded = [(text or "").encode() for text in texts]
    expected = [
        [
            int.from_bytes(data[start : start + 3], "little")
            for start in range(len(data) - 2)
        ]
        for data in encoded
    ]
    assert ragged_to_lists(tx.byte_ngrams(tx.encode_utf8(column(texts)), 3)) == expected
    assert [
        text
        for batch_slice in iter_slices(column(texts), size=7)
        for text in texts[batch_slice]
    ] == texts


def test_exclusive_cumsum_carries_across_range_partitions(spark):
    rows = [(int(i % 10 == 0), i, i % 7) for i in range(500)]
    df = make_df(spark, "team int, at int, amount int", rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = with_exclusive_cumsum(df, ["team"], ["at"], F.col("amount"), "before")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(
        totals,
        [
            (
                *row,
                sum(
                    prior_row[2]
                    for prior_row in rows[: row[1]]
                    if prior_row[0] == row[0]
                ),
            )
            for row in rows
        ],
    )
