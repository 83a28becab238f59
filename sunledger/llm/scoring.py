"""Document scoring with count-based models that are too large for a single machine.

A text's score is a sum over its keys, such as words or byte n-grams. The most frequent keys, which account for
nearly all occurrences, are looked up in a broadcast table of bounded size. The remaining keys are joined with
the model, so the result does not depend on the broadcast limit.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.counts import KeyExtractor, count_keys, get_most_frequent_keys
from sunledger.llm.frames import (
    Columns,
    materialize_with_row_id,
    quoted_col,
    stored,
    unique_column_name,
    with_measures,
)
from sunledger.llm.ragged import Ragged
from sunledger.operators.joins import hot_key_join


@dataclass(frozen=True)
class Model:
    """A count-based scoring model.

    ``keys_of`` extracts 64-bit keys from texts, and ``counts`` holds each training ``key`` with its count ``n``.
    ``values_of`` takes a DataFrame of distinct keys and adds the ``outputs`` columns, which are summed per text.
    """

    keys_of: KeyExtractor
    counts: DataFrame
    values_of: Callable[[DataFrame], DataFrame]
    outputs: tuple[str, ...]

    def training_size(self) -> int:
        """Return the total number of key occurrences in the training data."""
        return self.counts.agg(F.sum("n")).first()[0] or 0


def train_unigram(docs: DataFrame) -> Model:
    """Train a baseline unigram model with add-one smoothing on all ``docs``.

    Tokens are ASCII-lowercased words, identified by 64-bit hashes, plus one end token. The outputs are
    ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a log10 probability.
    """
    counts = count_keys(docs, _extract_unigram_keys)
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("n")), F.count("*")
    ).first()

    def score_keys(keys: DataFrame) -> DataFrame:
        score = F.log10((F.zeroifnull("n") + 1) / (total_tokens + vocab_size + 1))
        outputs = {
            "n_tokens": F.lit(1),
            "n_known": F.col("n").isNotNull().cast("int"),
            "base_score": score,
        }
        return keys.join(counts, "key", "left").withColumns(outputs).drop("n")

    return Model(
        _extract_unigram_keys, counts, score_keys, ("n_tokens", "n_known", "base_score")
    )


def score_documents(
    docs: DataFrame, *models: Model, max_broadcast_keys: int = 1_000_000
) -> DataFrame:
    """Replace ``text`` with the model outputs, each summed over the full text, in a single pass over ``docs``.

    Each row is scored independently, regardless of its id. Null texts are treated as empty, existing columns with
    the same names as the outputs are overwritten, and an empty input returns no rows.
    """
    top_key_tables = [
        model.values_of(
            get_most_frequent_keys(model.counts, max_broadcast_keys).drop("n")
        ).toArrow()
        for model in models
    ]
    output_types = {
        name: "long" if pa.types.is_integer(table[name].type) else "double"
        for model, table in zip(models, top_key_tables, strict=True)
        for name in model.outputs
    }
    rare_cols = [unique_column_name(docs, f"rare_{i}") for i in range(len(models))]
    key_extractors = [model.keys_of for model in models]
    broadcast_lookups = docs.sparkSession.sparkContext.broadcast(
        [table.to_pandas().set_index("key") for table in top_key_tables]
    )

    def score_frequent_keys(texts: pa.Array) -> Columns:
        columns = {}
        for extract_keys, lookup, rare_col in zip(
            key_extractors, broadcast_lookups.value, rare_cols, strict=True
        ):
            columns |= _sum_by_lookup(extract_keys(texts), lookup, rare_col)
        return columns

    fields = [f"{name} {dtype}" for name, dtype in output_types.items()] + [
        f"{name} array<long>" for name in rare_cols
    ]
    row_id_col = unique_column_name(docs, "row")
    partial_scores = materialize_with_row_id(
        with_measures(docs, score_frequent_keys, ", ".join(fields)).drop("text"),
        row_id_col,
    )
    scores = partial_scores.drop(*rare_cols)
    for model, rare_col in zip(models, rare_cols, strict=True):
        rare_sums = _sum_by_join(
            partial_scores.select(
                F.col(row_id_col).alias("row"), F.explode(rare_col).alias("key")
            ),
            model,
        )
        scores = scores.join(rare_sums.toDF(row_id_col, rare_col), row_id_col, "left")
        scores = scores.withColumns(
            {
                name: quoted_col(name) + F.zeroifnull(f"{rare_col}.{name}")
                for name in model.outputs
            }
        )
    return scores.drop(row_id_col, *rare_cols)


def _extract_unigram_keys(texts: pa.Array) -> Ragged:
    return tx.pad_rows(
        tx.word_hashes(tx.lower_ascii(tx.encode_utf8(texts))), b"", b"\0"
    )


def _sum_by_lookup(keys: Ragged, lookup: pd.DataFrame, rare_col: str) -> dict:
    """Sum the outputs per text for keys found in ``lookup``, and return unmatched keys under ``rare_col``."""
    indices = lookup.index.get_indexer(keys.values.view(np.int64))
    unmatched = keys.where(indices < 0)
    matched = Ragged(indices[indices >= 0], keys.offsets - unmatched.offsets)
    return {
        name: matched.sum(lookup[name].to_numpy()[matched.values]) for name in lookup
    } | {rare_col: unmatched.to_lists()}


def _sum_by_join(occurrences: DataFrame, model: Model) -> DataFrame:
    """Return one struct per ``row`` with the model outputs summed over that row's keys."""
    key_scores = stored(
        model.values_of(occurrences.groupBy("key").agg(F.count("*").alias("uses")))
    )
    joined = hot_key_join(occurrences, key_scores, ["key"], "uses", ["row"])
    return joined.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in model.outputs))
    )
