"""Corpus queries with production settings, over a directory with ``documents``, ``labels`` and ``embeddings``."""

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import (
    graph_search,
    jaccard,
    language,
    line_dedup,
    mixing,
    nn_descent,
    packing,
    ppm,
    quality_model,
    quality_rules,
    scoring,
    tokens,
    toxicity,
)
from sunledger.sources.inputs import ParquetSource

DOCUMENTS = ParquetSource(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = ParquetSource("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = ParquetSource("embeddings", "vec_id bigint, embedding array<float>")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its position in a 2048-token training sequence."""
    return build_packing_plan(DOCUMENTS.load(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard.jaccard_join(DOCUMENTS.load(spark, data_dir)).groups


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    predictions = with_predicted_language(DOCUMENTS.load(spark, data_dir))
    return predictions.select(
        "doc_id", in_fold(2, of=4).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the training mix."""
    return mixing.count_sampled_words(
        build_training_mix(DOCUMENTS.load(spark, data_dir))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and unigram models trained on six of seven folds."""
    docs = DOCUMENTS.load(spark, data_dir).select(
        "doc_id", in_fold(2, of=7).alias("held_out"), "text"
    )
    train_docs = docs.where("NOT held_out")
    unigram = scoring.train_unigram(train_docs)
    scores = scoring.score_documents(docs, unigram, ppm.train_ppm(train_docs))
    train_tokens = F.lit(unigram.training_size()).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained on only the positive labels in four of five folds."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(0, of=5)
    positive_labels = LABELS.load(spark, data_dir).where(
        ~held_out & (F.col("quality") == 1)
    )
    scored = quality_model.score_quality(
        docs, quality_model.train_quality_model(docs, positive_labels)
    )
    return _to_predictions(scored, held_out, threshold=0.3)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes line-level quality filtering, with the underlying metrics."""
    docs = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    return quality_rules.clean_lines(docs).drop("text", "clean_text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    return graph_search.search_to_recall(
        nn_descent.build_graph(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing runs of lines that occurred earlier in the corpus."""
    return without_repeated_lines(DOCUMENTS.load(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels in two of three folds."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(1, of=3)
    model = toxicity.train_toxicity(docs, LABELS.load(spark, data_dir).where(~held_out))
    return _to_predictions(
        toxicity.score_toxicity(docs, model), held_out, threshold=0.7
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its id. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def with_predicted_language(docs: DataFrame) -> DataFrame:
    """Identify languages with filters trained on three of four folds."""
    return language.identify_languages(
        docs, language.train_language_filters(docs.where(~in_fold(2, of=4)))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove duplicate runs of lines and recompute ``n_chars`` for the modified texts."""
    is_modified = F.col("n_removed_lines") > 0
    n_chars = (
        F.when(is_modified, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    )
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", n_chars)


def build_training_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus size in at most two epochs, with source weights 3, 1, 2, 3, ... in name order."""

    def assign_weights(sources: Sequence[mixing.Source]) -> list[int]:
        return list(islice(cycle((3, 1, 2)), len(sources)))

    return mixing.mix_sources(docs, assign_weights, budget_share=1.5, max_epochs=2)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents. Each piece's token ids are replaced by a checksum to avoid shuffling them."""
    pieces = packing.split_into_pieces(tokens.tokenize(docs))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_tokens(docs: DataFrame) -> DataFrame:
    """Return the rows of ``build_packing_plan`` with each piece's token ``ids``, ready for ``assemble_sequences``."""
    packed = packing.pack_pieces(packing.split_into_pieces(tokens.tokenize(docs)))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
