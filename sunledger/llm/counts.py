"""Corpus-wide frequency counts of 64-bit keys, such as hashed words or n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.frames import Columns, map_slices, stored
from sunledger.llm.ragged import Ragged

KeyExtractor = Callable[[pa.Array], Ragged]


def count_keys(
    docs_df: DataFrame, extract_keys: KeyExtractor, slice_bytes: int = 1 << 21
) -> DataFrame:
    """Return a materialised table of every ``key`` in the texts and its count ``n``."""

    def count_batch_keys(batch: pa.RecordBatch) -> Columns:
        keys, counts = np.unique(
            extract_keys(batch["text"]).values.view(np.int64), return_counts=True
        )
        return {"key": keys, "n": counts}

    partial_counts_df = map_slices(
        docs_df.select("text"), count_batch_keys, "key long, n long", slice_bytes
    )
    return stored(partial_counts_df.groupBy("key").agg(F.sum("n").alias("n")))


def get_most_frequent_keys(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent keys, using a histogram of a few hundred rows to avoid a sort."""
    frequency_bucket = F.floor(4 * F.log2("n"))
    for bucket, n_keys in sorted(
        counts_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        limit -= n_keys
        if limit < 0:
            return counts_df.where(frequency_bucket > bucket)
    return counts_df
