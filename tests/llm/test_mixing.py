"""Tests for source mixing, using hand-computed targets and word-level checks of the assembled blocks."""

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from sunledger.llm.mixing import (
    assemble_block_texts,
    mix_sources,
    permute,
    allocate_budget,
    sample_whole_documents,
    count_sampled_words,
)
from sunledger.llm.queries import build_training_mix
from tests.llm.corpus import documents, with_conflicting_columns, words
from tests.rows import assert_rows_equal, collect_tuples

WEIGHTS = {"big": 1, "small": 5, None: 2}
SETTINGS = {"budget_share": 1.0, "max_epochs": 2, "block_words": 16, "shard_blocks": 20}


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = rng.choices(["big", "small", None, "unwanted"], [12, 2, 6, 1], k=150)
    texts = [
        " \n".join(
            f"{doc_id}/{word_index}" for word_index in range(rng.choice([0, 3, 20, 70]))
        )
        for doc_id in range(149)
    ]
    return with_conflicting_columns(documents(spark, [*texts, None], sources=sources))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, **SETTINGS)


def test_allocate_budget_redistributes_excess_within_limits():
    assert allocate_budget(Fraction(120), [3, 1, 2, 0], [10, 500, 50, 500]) == [
        10,
        60,
        50,
        0,
    ]
    assert allocate_budget(Fraction(120), [1, 1], [5, 0]) == [5, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    permutations = [
        permute(np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key))
        for key in (-7, 8)
    ]
    assert all(
        sorted(permutation[:-1]) == list(range(size)) and permutation[-1] == size
        for permutation in permutations
    )
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.5


def test_blocks_contain_exactly_the_sampled_words(docs, mix):
    blocks = collect_tuples(
        assemble_block_texts(mix, docs), "shard", "slot", "source", "text"
    )
    word_counts = Counter(word for *_, text in blocks for word in words(text))
    sampled_counts = count_sampled_words(mix).toPandas().fillna({"source": "null"})
    assert Counter(
        int(word.split("/")[0]) for word in word_counts.elements()
    ) == Counter(dict(zip(sampled_counts.doc_id, sampled_counts.taken)))
    assert max(word_counts.values()) == 2

    totals = sampled_counts.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (totals["size"] == totals.source_size).all() and (
        totals.taken == totals.target.round()
    ).all()
    assert totals.target.sum() == pytest.approx(totals["size"].sum())
    assert (totals.target["small"], totals.target["unwanted"]) == (
        2 * totals["size"]["small"],
        0,
    )
    assert totals.target["null"] == pytest.approx(2 * totals.target["big"])

    assert sum(len(words(text)) != 16 for *_, text in blocks) <= 2 * len(WEIGHTS)
    first_shard = sorted(
        (slot, source) for shard, slot, source, _ in blocks if shard == 0
    )
    assert [slot for slot, _ in first_shard] == list(range(20))
    assert {source for _, source in first_shard} == WEIGHTS.keys()


def test_sampling_is_deterministic_and_depends_on_seed(docs, mix):
    baseline = Counter(collect_tuples(count_sampled_words(mix)))
    assert (
        Counter(
            collect_tuples(
                count_sampled_words(mix_sources(docs.coalesce(1), WEIGHTS, **SETTINGS))
            )
        )
        == baseline
    )
    assert (
        Counter(
            collect_tuples(
                count_sampled_words(mix_sources(docs, WEIGHTS, **SETTINGS, seed=1))
            )
        )
        != baseline
    )


def test_whole_document_sampling_is_within_half_a_document_of_target(docs, mix):
    sampled_docs = sample_whole_documents(mix, docs)
    assert sampled_docs.columns == docs.columns
    row_counts = Counter(collect_tuples(sampled_docs, "doc_id", "source", "text"))
    assert (
        row_counts.keys() <= set(collect_tuples(docs, "doc_id", "source", "text"))
        and max(row_counts.values()) == 2
    )
    for source_name, target in set(collect_tuples(mix.documents, "source", "target")):
        assert (
            abs(
                sum(
                    len(words(text))
                    for _, source, text in row_counts.elements()
                    if source == source_name
                )
                - target
            )
            <= 35.5
        )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources = ["a", "B", "é", None, "", "😀", "�", "a"]
    texts = ["w " * 3000, *["w " * 6000] * 6, "w " * 3000]
    docs = documents(spark, texts, [1, 2, 3, None, 5, 6, 7, 1], sources=sources)
    totals = (
        count_sampled_words(build_training_mix(docs))
        .groupBy("source", "target")
        .sum("taken")
    )
    targets = {
        "": 12000,
        "B": 4500,
        "a": 9000,
        "é": 12000,
        "�": 4500,
        "😀": 9000,
        None: 12000,
    }
    assert_rows_equal(
        totals, [(source, float(target), target) for source, target in targets.items()]
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    docs = documents(spark, texts)
    mix = build_training_mix(docs)
    assert collect_tuples(count_sampled_words(mix), "target", "taken") == [
        (0.0, 0)
    ] * len(texts)
    assert sample_whole_documents(mix, docs).collect() == []
