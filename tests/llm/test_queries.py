"""Tests for the predefined corpus queries and the corpus pipeline."""

import zlib
from collections import Counter
from random import Random

import duckdb
import pandas as pd
import pytest

import corpus_pipeline
from sunledger.llm import packing, queries, queries_sql, tokens
from sunledger.llm.frames import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    generate_sentence,
    with_conflicting_columns,
    words,
)
from tests.rows import assert_rows_equal, collect_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
    ],
    ids=["near_duplicates", "lines"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    result = query(spark, medium_dir)
    expected = connection.sql(statement)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "truth", "guess", "fold", "accuracy"),
    [
        (queries.document_languages, "documents", "lang", "lang_pred", (2, 4), 0.99),
        (queries.quality_scores, "labels", "quality", "predicted", (0, 5), 0.97),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (1, 3), 0.95),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy(
    spark, medium_dir, query, table, truth, guess, fold, accuracy
):
    result = query(spark, medium_dir).toPandas()
    assert sorted(result.doc_id) == sorted(
        pd.read_parquet(f"{medium_dir}/documents.parquet").doc_id
    )
    assert list(result.held_out) == [
        zlib.crc32(str(doc_id).encode()) % fold[1] == fold[0]
        for doc_id in result.doc_id
    ]
    held_out = result[result.held_out].merge(
        pd.read_parquet(f"{medium_dir}/{table}.parquet")
    )
    assert (held_out[truth] == held_out[guess]).mean() >= accuracy


def test_each_stage_applies_its_transformation(spark):
    rng = Random(1)
    clean_texts = [
        generate_text(rng, 10, ["north", "south"][doc_id % 2]) for doc_id in range(60)
    ]
    passage = generate_sentence(rng, 60)
    long_line = generate_sentence(rng, 200)
    injected_texts = {
        60: "ελληνικά γράμματα μόνο",
        61: clean_texts[0],
        62: f"{passage}\n{generate_text(rng, 5)}",
        63: f"{generate_sentence(rng, 30)}\n{passage}",
        64: long_line,
        65: f"{long_line} Ka.",
        66: None,
        67: "12345",
    }
    langs = ["north", "south"] * 30 + [None] * len(injected_texts)
    docs = documents(
        spark,
        [*clean_texts, *injected_texts.values()],
        langs=langs,
        sources=["a", "b", "b", None] * 17,
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, with_conflicting_columns(docs), ""))
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        assert docs.where("n_chars <> length(text) OR lang IS NULL").isEmpty()
        stage_outputs.append(collect_tuples(docs, "doc_id", "text"))

    language_filtered, line_deduplicated, near_deduplicated, mixed = stage_outputs
    assert set(range(68)) - dict(language_filtered).keys() == {60, 66, 67}
    assert dict(language_filtered).keys() - dict(line_deduplicated).keys() == {61}
    assert [passage in dict(line_deduplicated)[doc_id] for doc_id in (62, 63)] == [
        True,
        False,
    ]
    assert set(line_deduplicated) - set(near_deduplicated) == {(65, injected_texts[65])}
    assert set(enumerate(clean_texts)) <= set(near_deduplicated) >= set(mixed)
    n_words_before, n_words_after = (
        sum(len(words(text)) for _, text in rows) for rows in (near_deduplicated, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, rel=0.03)
    first_pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").where("piece = 0")
    assert Counter(collect_tuples(first_pieces, "doc_id")) == Counter(
        (doc_id,) for doc_id, _ in mixed
    )


def test_final_stage_preserves_all_training_tokens(spark):
    rng = Random(2)
    texts = [generate_text(rng, size) for size in (1, 5, 40, 300)]
    docs = documents(spark, texts * 2, [*range(len(texts))] * 2)
    packed_pieces = stored(corpus_pipeline.STAGES[-1][1](spark, docs, ""))
    sequences = dict(
        collect_tuples(packing.assemble_sequences(packed_pieces), "sequence_id", "ids")
    )
    token_ids_by_doc = dict(collect_tuples(tokens.tokenize(docs), "doc_id", "ids"))
    bytes_per_id = tokens.ID_BYTES
    assert sum(map(len, sequences.values())) == 2 * sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in packed_pieces.collect():
        expected = token_ids_by_doc[piece.doc_id][bytes_per_id * piece.start :][
            : bytes_per_id * piece.length
        ]
        assert (
            sequences[piece.sequence_id][bytes_per_id * piece.offset :][
                : bytes_per_id * piece.length
            ]
            == expected
        )
    assert_rows_equal(
        packed_pieces.drop("ids"), collect_tuples(queries.build_packing_plan(docs))
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    doc_ids = [None, *range(1, len(EDGE_CASE_TEXTS))]
    docs = documents(
        spark,
        EDGE_CASE_TEXTS * 2,
        doc_ids * 2,
        langs=["north"] * len(doc_ids) + [None] * len(doc_ids),
    )
    n_rows = stage(spark, with_conflicting_columns(docs), "").count()
    # Of the seven texts with letters, two fall in the held-out fold and resemble none of the others.
    assert (
        n_rows
        == {"language_id": 10, "line_dedup": 24, "near_duplicates": 12}.get(
            name, n_rows
        )
        > 0
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
