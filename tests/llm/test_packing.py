"""Exact round-trip tests for tokenization and sequence packing."""

import os
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm.packing import (
    assemble_sequences,
    best_two_fit,
    split_into_pieces,
    pack_pieces,
)
from sunledger.llm.queries import build_packing_plan
from sunledger.llm.tokens import DEFAULT_VOCABULARY, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import assert_rows_equal, collect_tuples


def vocabulary(name=DEFAULT_VOCABULARY):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_token_ids(texts, vocabulary_name=DEFAULT_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary(vocabulary_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = Random(1)
    fragments = [*"   \n\n..,aZé1'\t\r\xa0\x85 　中😀́", "the", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 50),
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    rows = sorted(collect_tuples(tokenize(documents(spark, texts), vocabulary(name))))
    assert [unpack_token_ids(ids) for _, ids in rows] == expected_token_ids(texts, name)


def test_swap_uses_one_fewer_bin_than_greedy_packing():
    assert list(best_two_fit(np.array([5, 4, 3, 3, 3, 2]), 10)) == [
        [5, 3, 2],
        [4, 3, 3],
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=30))
def test_bin_utilization_matches_best_swap(lengths):
    remaining = Counter(lengths)
    for packed_bin in best_two_fit(np.array(lengths), 20):
        greedy_bin = []
        for length in sorted(remaining.elements(), reverse=True):
            greedy_bin += [length] * (sum(greedy_bin) + length <= 20)
        swap_pairs = (
            combinations((remaining - Counter(greedy_bin)).elements(), 2)
            if len(greedy_bin) > 1
            else []
        )
        candidate_totals = [
            sum(greedy_bin),
            *(sum(greedy_bin[:-1]) + sum(pair) for pair in swap_pairs),
        ]
        assert sum(packed_bin) == max(
            total for total in candidate_totals if total <= 20
        )
        assert Counter(packed_bin) <= remaining
        remaining -= Counter(packed_bin)
    assert not remaining


def test_sequences_contain_each_piece_exactly_once(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(generate_text(rng, rng.randint(1, 6)) for _ in range(150)),
    ]
    # One document has more duplicates than pool_size, and two have a null ID.
    doc_ids = [None, None, *range(2, len(texts)), *[999] * 300]
    texts += ["Again and again."] * 300
    pieces = split_into_pieces(
        tokenize(with_conflicting_columns(documents(spark, texts, doc_ids))),
        capacity=64,
    )
    packed_pieces = pack_pieces(
        pieces.withColumns({"row": F.lit("theirs"), "offset": F.lit(7)}),
        capacity=64,
        pool_size=250,
    )

    expected = []
    for doc_id, tokens in zip(doc_ids, expected_token_ids(texts)):
        end_offsets = range((len(tokens) - 1) % 64 + 1, len(tokens) + 1, 64)
        expected += [
            (doc_id, i, max(end - 64, 0), tuple(tokens[max(end - 64, 0) : end]))
            for i, end in enumerate(end_offsets)
        ]
    sequences = {
        sequence_id: unpack_token_ids(ids)
        for sequence_id, ids in collect_tuples(
            assemble_sequences(packed_pieces), "sequence_id", "ids"
        )
    }
    rows = collect_tuples(
        packed_pieces, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    assert Counter(
        (*row[:3], tuple(sequences[row[3]][row[4] : row[4] + row[5]])) for row in rows
    ) == Counter(expected)
    sequence_lengths = [len(tokens) for tokens in sequences.values()]
    assert max(sequence_lengths) <= 64
    assert (
        sum(sequence_lengths)
        == sum(len(piece[3]) for piece in expected)
        > 0.97 * 64 * len(sequence_lengths)
    )
    assert_rows_equal(packed_pieces.select("row").distinct(), [("theirs",)])


def test_packing_is_deterministic_regardless_of_partitioning(spark):
    rng = Random(3)
    docs = documents(
        spark, [generate_text(rng, rng.choice([1, 1, 30, 90])) for _ in range(40)]
    )
    assert_rows_equal(
        build_packing_plan(docs), collect_tuples(build_packing_plan(docs.coalesce(1)))
    )


def test_intermediate_token_ids_are_compressed_on_disk(spark):
    ids = np.random.default_rng(4).integers(50_000, size=(200, 2000)).astype("<u4")
    tokens = spark.createDataFrame(
        [(doc_id, row.tobytes()) for doc_id, row in enumerate(ids)],
        "doc_id long, ids binary",
    )
    files = pack_pieces(split_into_pieces(tokens.coalesce(1))).inputFiles()
    assert (
        0
        < sum(Path(urlparse(uri).path).stat().st_size for uri in files)
        < 0.7 * ids.nbytes
    )


def test_handles_empty_input(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []
