"""Tests for language identification, the toxicity and quality classifiers, and line rules on unseen text."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from sunledger.llm.frames import stored
from sunledger.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from sunledger.llm.quality_model import score_quality, train_quality_model
from sunledger.llm.quality_rules import clean_lines
from sunledger.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    generate_sentence,
    with_conflicting_columns,
    words,
)
from tests.rows import make_df, collect_tuples

# Synthetic insults keep real abusive language out of the tests.
INSULTS = ["zorblax", "grumfwit", "snivelpox"]


def apply_and_check_operator(spark, operator, texts, *columns):
    """Return the operator's output per text, asserting it is unaffected by IDs, duplicates and extra columns."""
    docs = with_conflicting_columns(
        documents(spark, texts * 2, [None] * len(texts) + [7] * len(texts))
    )
    rows = collect_tuples(operator(docs), "text", *columns)
    assert Counter(row[0] for row in rows) == Counter(texts * 2)
    assert len(set(rows)) == len(set(texts))
    assert operator(docs.limit(0)).collect() == []
    output_by_text = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    return [output_by_text[text] for text in texts]


def test_identifies_languages_of_unseen_texts(spark):
    rng = Random(1)
    langs = [*SYLLABLES, *["north"] * 4] * 30
    footer = generate_sentence(rng, 8)
    training_texts = [f"{generate_text(rng, 8, lang)}\n{footer}" for lang in langs]
    filters = train_language_filters(
        documents(spark, [*training_texts, None, "xyz"], langs=[*langs, "silent", None])
    )
    assert filters.languages == ("east", "north", "south")

    langs = [*SYLLABLES] * 20
    texts = [generate_sentence(rng, 5, lang).upper() for lang in langs]
    texts += [
        f"{generate_text(rng, 900)} {generate_text(rng, 3000, 'south')}",
        "ελληνικά γράμματα",
        None,
        "",
        "12 ?! 😀",
    ]
    predictions = apply_and_check_operator(
        spark,
        lambda docs: identify_languages(docs, filters),
        texts,
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions[:61]] == [*langs, "south"]
    assert all(0.5 < score <= 1 for _, score in predictions[:61])
    assert predictions[61:] == [("east", 0.0), *[("und", 0.0)] * 3]


def test_false_positives_from_saturated_filter_do_not_change_prediction(spark):
    rng = Random(2)
    filters = train_language_filters(
        documents(spark, [generate_text(rng, 20)], langs=["north"])
    )
    noise = (np.random.default_rng(2).random(filters.masks.shape) < 0.97).astype(
        np.uint8
    )
    saturated_filters = LanguageFilters(
        ("north", "noise"), filters.widths, filters.masks | noise << 1
    )
    assert collect_tuples(
        identify_languages(
            documents(spark, [generate_text(rng, 50)]), saturated_filters
        ),
        "lang_pred",
    ) == [("north",)]


def test_models_return_neutral_predictions_without_training_data(spark):
    empty_docs = documents(spark, [])
    docs = documents(spark, ["Some words."])
    labels = make_df(spark, "doc_id bigint, toxic int", [])
    assert collect_tuples(
        identify_languages(docs, train_language_filters(empty_docs)),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert collect_tuples(
        score_toxicity(docs, train_toxicity(empty_docs, labels)), "score"
    ) == [(0.5,)]
    assert collect_tuples(
        score_quality(docs, train_quality_model(empty_docs, labels)), "score"
    ) == [(0.5,)]


def test_detects_insults_anywhere_in_text(spark):
    rng = Random(3)

    def generate_toxic_text():
        return " ".join(
            f"{generate_text(rng, 2)} {insult}"
            for insult in rng.choices(INSULTS, k=rng.randint(1, 2))
        )

    texts = [
        generate_toxic_text() if doc_id % 5 == 0 else generate_text(rng, 4)
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (400, None),
        (None, 1),
        (401, 1),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    model = train_toxicity(
        docs, make_df(spark, "doc_id bigint, toxic int", labels), max_training_rows=300
    )

    long_text = generate_text(rng, 3000)
    toxic_texts = [
        *(generate_toxic_text() for _ in range(20)),
        f"{long_text} {INSULTS[0].upper()}!",
    ]
    benign_texts = [
        *(generate_text(rng, 4) for _ in range(40)),
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scores = apply_and_check_operator(
        spark,
        lambda docs: score_toxicity(docs, model),
        toxic_texts + benign_texts,
        "score",
    )
    assert all(0.7 <= score <= 1 for score in scores[: len(toxic_texts)])
    assert all(0 <= score < 0.7 for score in scores[len(toxic_texts) :])


def test_stem_is_classified_as_toxic_only_when_repeated(spark):
    rng = Random(7)

    def generate_text_with_stem(count):
        stem_words = [INSULTS[0] + rng.choice(SYLLABLES["north"]) for _ in range(count)]
        tokens = words(generate_text(rng, 4)) + stem_words
        return " ".join(rng.sample(tokens, len(tokens)))

    stem_counts = [0, 0, 0, 0, 1, 1, 1, 3] * 40
    labels = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(count > 1)) for doc_id, count in enumerate(stem_counts)],
    )
    model = train_toxicity(
        documents(spark, [generate_text_with_stem(count) for count in stem_counts]),
        labels,
    )
    scores = apply_and_check_operator(
        spark,
        lambda docs: score_toxicity(docs, model),
        [generate_text_with_stem(n) for n in (0, 1, 3, 50)],
        "score",
    )
    assert [score >= 0.7 for score in scores] == [False, False, True, True]


def test_quality_model_learns_without_negative_labels(spark):
    rng = Random(4)

    def generate_low_quality_text():
        tokens = words(generate_text(rng, 6))
        return rng.choice(
            ["$$$ ".join(tokens), " | ".join(tokens), " ".join(tokens[:3] * 25).upper()]
        )

    texts = [
        (
            generate_low_quality_text()
            if doc_id % 4 == 0
            else generate_text(rng, rng.randint(3, 12))
        )
        for doc_id in range(800)
    ]
    trusted_ids = make_df(
        spark,
        "doc_id bigint",
        [(None,), (1,), *((doc_id,) for doc_id in range(1, 800, 4))],
    )
    model = train_quality_model(
        with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS])),
        trusted_ids,
    )
    assert model.prior == pytest.approx(0.75, abs=0.06)

    positives = [generate_text(rng, size) for size in [*range(3, 30), 3000]]
    negatives = [generate_low_quality_text() for _ in range(30)]
    scores = apply_and_check_operator(
        spark,
        lambda docs: score_quality(docs, model),
        [*positives, *negatives, *EDGE_CASE_TEXTS],
        "score",
    )
    assert (
        min(scores[: len(positives)]) > 0.5
        and max(scores[len(positives) : len(positives) + len(negatives)]) < 0.3
    )
    assert scores[len(positives) + len(negatives) :][:4] == [0.0] * 4
    assert all(0 <= score <= 1 for score in scores)


def test_quality_model_fits_full_corpus_regardless_of_max_training_rows(spark):
    rng = Random(9)
    texts = [generate_text(rng, rng.randint(3, 12)) for _ in range(1500)]
    # Add synthetic low-quality text: one common pattern and one rare pattern.
    texts += [" | ".join(words(generate_text(rng, 6))) for _ in range(460)]
    texts += [
        " ".join(words(generate_text(rng, 1))[:3] * 25).upper() for _ in range(40)
    ]
    docs = stored(documents(spark, texts))
    trusted_ids = make_df(spark, "doc_id bigint", [(doc_id,) for doc_id in range(200)])
    capped_model, full_model = (
        train_quality_model(docs, trusted_ids, 0.75, max_training_rows=max_rows)
        for max_rows in (200, 2000)
    )
    scores, expected = (
        dict(collect_tuples(score_quality(docs, model), "doc_id", "score"))
        for model in (capped_model, full_model)
    )
    assert max(abs(scores[doc_id] - score) for doc_id, score in expected.items()) < 0.02


def test_base_rule_metrics_match_reference(spark):
    rng = Random(5)
    fragments = ["a", "b", "A", "é", "#", "<|>", " ", " ", " ", "\n", "\r\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 2000),
        *("".join(rng.choices(fragments, k=size)) for size in range(0, 600, 7)),
    ]

    def compute_expected_metrics(text):
        tokens = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        trigram_counts = Counter(trigrams)
        n_repeat_words = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
        return (
            len(tokens),
            len("".join(tokens)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            failed,
        )

    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert apply_and_check_operator(spark, clean_lines, texts, *columns) == [
        compute_expected_metrics(text) for text in texts
    ]


def test_removes_low_quality_lines_and_rejects_heavily_filtered_documents(spark):
    rng = Random(6)
    body = generate_sentence(rng, 80)
    closing_line = "It costs $5 (or 10%), they said: “too much!”"
    page_lines = [
        "Home | News | Shop",
        "» Read more",
        body,
        "",
        closing_line,
        closing_line,
        "WIN $$$ NOW!!!",
        "All rights reserved.",
    ]
    texts = [
        "\n".join(page_lines),
        f"{body}\n{' | '.join(words(generate_sentence(rng, 80)))}",
        "Too short.",
        None,
    ]
    columns = ["kept", "clean_text", "n_navigation_lines", "n_boilerplate_lines"]
    assert apply_and_check_operator(spark, clean_lines, texts, *columns) == [
        (True, f"{body}\n\n{closing_line}", 2, 2),
        (False, body, 1, 0),
        (False, "Too short.", 0, 0),
        (False, "", 0, 0),
    ]
