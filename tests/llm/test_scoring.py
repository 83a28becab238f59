"""Tests for language-model scoring against dictionary-based reference models."""

from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest

from sunledger.llm.ppm import BEGIN, END, train_ppm
from sunledger.llm.scoring import score_documents, train_unigram
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_tuples


def get_context_byte_pairs(text, order):
    data = (
        BEGIN * order
        + "".join(f"{word} " for word in tokenize_lowercase(text)).encode()
        + END
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def train_reference_ppm(training_texts, order):
    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        pair for text in training_texts for pair in get_context_byte_pairs(text, order)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_probability, excluded = 1.0, set()
        for start in range(order + 1):
            candidate_counts = {
                candidate: n
                for candidate, n in counts_by_context[context[start:]].items()
                if candidate not in excluded
            }
            denominator = sum(candidate_counts.values()) + len(candidate_counts)
            if symbol in candidate_counts:
                return escape_probability * candidate_counts[symbol] / denominator
            escape_probability *= (
                len(candidate_counts) / denominator if candidate_counts else 1
            )
            excluded |= candidate_counts.keys()
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        log10(compute_probability(*pair))
        for pair in get_context_byte_pairs(text, order)
    )


@pytest.mark.parametrize(
    ("order", "max_broadcast_keys"), [(4, 200), (1, 0), (7, 1_000_000)]
)
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, max_broadcast_keys
):
    rng = Random(order)
    training_texts = [*(generate_text(rng, 4) for _ in range(30)), *EDGE_CASE_TEXTS[:7]]
    texts = [
        *training_texts[:5],
        training_texts[0],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 300),
        generate_text(rng, 4, "east"),
    ]
    training_docs = documents(spark, training_texts)
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)], sources=texts)
    )
    scores = score_documents(
        docs,
        train_unigram(training_docs),
        train_ppm(training_docs, order),
        max_broadcast_keys=max_broadcast_keys,
    )

    unigram_counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    reference_scorer = train_reference_ppm(training_texts, order)
    rows = collect_tuples(
        scores, "source", "n_tokens", "n_known", "base_score", "score"
    )
    assert Counter(row[0] for row in rows) == Counter(texts)
    for text, *metrics in rows:
        token_counts = [
            unigram_counts[token] for token in [*tokenize_lowercase(text), None]
        ]
        base_score = sum(
            log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in token_counts
        )
        assert metrics == pytest.approx(
            [
                len(token_counts),
                sum(map(bool, token_counts)),
                base_score,
                reference_scorer(text),
            ],
            rel=1e-10,
        )


def test_probabilities_sum_to_one_for_each_context(spark):
    model = train_ppm(documents(spark, [generate_text(Random(2), 40)]), order=2)
    contexts = [b"ka", b"a ", b"zk", b"zz", BEGIN * 2]
    ngrams = [
        (str(context), int.from_bytes(context + bytes([byte]), "little"))
        for context in contexts
        for byte in range(256)
    ]
    probabilities = model.values_of(make_df(spark, "start string, key bigint", ngrams))
    probabilities = probabilities.selectExpr("start", "pow(10, score) AS p")
    assert [
        total for _, total in collect_tuples(probabilities.groupBy("start").sum("p"))
    ] == pytest.approx([1] * len(contexts))


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    models = train_unigram(empty_docs), train_ppm(empty_docs, order=1)
    assert models[0].training_size() == 0
    scores = score_documents(documents(spark, ["ab"]), *models)
    assert collect_tuples(scores, "n_known", "base_score", "score") == [
        (0, 0.0, pytest.approx(4 * log10(1 / 256)))
    ]
    assert score_documents(empty_docs, *models).collect() == []
