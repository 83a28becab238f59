"""Tests for the suffix array and line deduplication against brute-force reference implementations."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest
from pyspark.sql import functions as F

from sunledger.llm.line_dedup import remove_repeated_lines, find_repeated_runs
from sunledger.llm.suffix_array import build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns, words
from tests.rows import assert_rows_equal, make_df

LONG_LINE = "A made-up line that is long enough to count on its own."


def reference_deduplicate_lines(texts, min_lines, min_chars):
    line_counts = Counter(line for text in texts for line in (text or "").split("\n"))
    boilerplate = {
        line
        for line, count in line_counts.items()
        if count >= 10 and len(words(line)) > 1
    }
    seen_suffixes, cleaned = [], []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        duplicate_positions = set()
        for start in range(len(nonblank_indices)):
            suffix = [lines[i] for i in nonblank_indices[start:]]
            longest_match = max(
                (len(commonprefix([suffix, other])) for other in seen_suffixes),
                default=0,
            )
            if longest_match >= min_lines:
                duplicate_positions.update(range(start, start + longest_match))
            elif longest_match and (
                len(suffix[0]) >= min_chars or suffix[0] in boilerplate
            ):
                duplicate_positions.add(start)
            seen_suffixes.append(suffix)
        removed_indices = {
            i
            for pos in duplicate_positions
            for i in range(
                nonblank_indices[pos],
                nonblank_indices[pos + (pos + 1 in duplicate_positions)] + 1,
            )
        }
        cleaned.append(
            (
                text
                and "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return cleaned


def test_suffix_ranks_and_lcp_lengths_match_reference(spark):
    rng = Random(1)
    shared = rng.choices(range(3), k=21)
    sequences = [rng.choices(range(2), k=rng.randint(1, 18)) for _ in range(25)]
    sequences += [
        [5] * 33,
        [5] * 16,
        shared,
        shared,
        [7, *shared, 1],
        [8, *shared, 2],
        shared[:13],
        [0, 1] * 8,
    ]
    rows = [
        (sequence_id, position, symbol)
        for sequence_id, symbols in enumerate(sequences)
        for position, symbol in enumerate(symbols)
    ]
    suffixes = sorted(
        (sequences[sequence_id][position:], sequence_id, position)
        for sequence_id, position, _ in rows
    )
    expected = [
        (
            sequence_id,
            position,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, sequence_id, position) in enumerate(suffixes)
    ]
    assert_rows_equal(
        build_suffix_array(
            make_df(spark, "sequence bigint, place int, symbol bigint", rows)
        ),
        expected,
    )


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 30), (5, 1000)])
def test_removes_duplicates_and_keeps_first_occurrence(spark, min_lines, min_chars):
    rng = Random(min_lines)
    line_pool = [
        "a",
        "b",
        "c",
        "",
        " \r",
        LONG_LINE,
        f"{LONG_LINE} Twice.",
        *(f"rare {i}" for i in range(30)),
    ]
    weights = [20, 20, 10, 5, 2, 5, 2, *[1] * 30]
    texts = [
        "\n".join(rng.choices(line_pool, weights, k=rng.randint(1, 14)))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *texts[:5],
        f"new\n{texts[7]}\nnewer",
        f"{LONG_LINE}\nshort",
        f"{LONG_LINE}\nshort",
    ]
    cleaned = remove_repeated_lines(
        with_conflicting_columns(documents(spark, texts)), min_lines, min_chars
    )
    expected = reference_deduplicate_lines(texts, min_lines, min_chars)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_removed_lines", "lines"),
        [(doc_id, *row, "theirs") for doc_id, row in enumerate(expected)],
    )


def test_runs_are_maximal_and_null_or_duplicate_ids_are_ordered(spark):
    rows = [
        (None, "a\nb\nc"),
        (4, "x\na\n\nb\nc\ny"),
        (4, "x\na\n\nb\nc\ny"),
        (5, "p\nq"),
        (5, "p\nq"),
        (6, "b\nz"),
    ]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    assert_rows_equal(find_repeated_runs(docs), [(4, 1, 4)])


def test_deduplicates_high_frequency_line_and_long_run_of_identical_lines(spark):
    texts = [f"own {doc_id}\n{LONG_LINE}" for doc_id in range(2000)] + ["again\n" * 300]
    cleaned = remove_repeated_lines(documents(spark, texts))
    first_occurrences = cleaned.where(
        F.col("text") != F.format_string("own %d", "doc_id")
    )
    assert_rows_equal(
        first_occurrences.select("doc_id", "text"), [(0, texts[0]), (2000, "again\n")]
    )


def test_removes_short_boilerplate_and_keeps_incidental_duplicates(spark):
    # The footers are synthetic test data.
    boilerplate = ["All rights reserved."] * 40 + ["Read\tmore"] * 10
    footers = boilerplate + ["Of course."] * 9 + ["Yes."] * 40 + [" No. \r"] * 40
    texts = [f"own {doc_id}\n{footer}" for doc_id, footer in enumerate(footers)]
    expected = [
        (
            (doc_id, f"own {doc_id}", 1)
            if footer in boilerplate[:doc_id]
            else (doc_id, texts[doc_id], 0)
        )
        for doc_id, footer in enumerate(footers)
    ]
    cleaned = remove_repeated_lines(documents(spark, [*texts, boilerplate[0]]))
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_removed_lines"),
        [*expected, (len(texts), "", 1)],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
