"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last return the ``documents`` schema. Extra
columns are ignored, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm import jaccard, mixing, queries
from sunledger.llm.frames import WHITE_SPACE, stored
from sunledger.llm.language import UNDETERMINED

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the ``lang`` labels.

    A null ``lang`` is filled with the predicted language. If no document is labelled, the result is empty.
    """
    predictions = queries.with_predicted_language(docs.select(*COLUMNS))
    accepted = predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents that become blank as a result."""
    cleaned = queries.without_repeated_lines(docs.select(*COLUMNS))
    return cleaned.where(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(f"[^{WHITE_SPACE}]")
    ).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Documents with no words are all kept."""
    return jaccard.drop_near_duplicates(docs.select(*COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, approximates its target weight."""
    docs = docs.select(*COLUMNS)
    return mixing.sample_whole_documents(queries.build_training_mix(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks, including duplicates, with token ``ids`` and position in a 2048-token sequence."""
    return queries.packed_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    docs = queries.DOCUMENTS.load(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
