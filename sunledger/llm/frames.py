"""Shared Spark utilities for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.session import checkpoint, configure, make_scratch_path

# Bytes of text that a task processes at once. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 19
# Whitespace characters that delimit words, for use in a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, Any]


def iter_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``size`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*offsets, len(texts)]))


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named arrays, selecting and casting them to match ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def with_measures(
    docs_df: DataFrame, metrics_fn: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``metrics_fn`` computes for each batch of texts, replacing columns of the same name."""
    configure(docs_df.sparkSession)
    output_schema = arrow_schema(schema)

    @F.arrow_udf(StructType.fromDDL(schema))
    def metrics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_record_batch(
                    metrics_fn(texts[row_slice]), output_schema
                ).to_struct_array()
                for row_slice in iter_slices(texts)
            ]
        )

    passthrough_cols = [
        quoted_col(name)
        for name in docs_df.columns
        if name.lower() not in output_schema.names
    ]
    # Wrap the UDF in a generator so it is evaluated once, however many filters and columns use its result.
    return docs_df.select(
        *passthrough_cols, F.inline(F.array(metrics_udf(F.col("text").cast("string"))))
    )


def map_slices(
    docs_df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``map_fn`` to document slices of about ``size`` bytes of ``text``. Each may produce any number of rows."""
    configure(docs_df.sparkSession)
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], size):
                yield to_record_batch(map_fn(batch[row_slice]), output_schema)

    return docs_df.withColumn("text", F.col("text").cast("string")).mapInArrow(
        map_batches, schema
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def content_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a content hash, which also works for null or duplicate ids.

    Keys sort by ``doc_id``, nulls first.
    """
    content_hash = F.xxhash64(*(F.col(name).cast("string") for name in columns))
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def stored(df: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch directory, so it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    Upstream shuffle files are no longer needed after the write, so Spark is configured to remove them immediately.
    """
    spark = configure(df.sparkSession)
    path = make_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression=codec)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_row_id(
    df: DataFrame, id_col: str, codec: str | None = None
) -> DataFrame:
    """Materialise ``df`` with a unique row id that distinguishes duplicate rows and is stable across retries."""
    return stored(df.withColumn(id_col, F.monotonically_increasing_id()), codec)


def with_exclusive_cumsum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` over the preceding rows of each group. Group columns must not be null.

    Rows are range partitioned evenly, so large groups are summed across many tasks. Only one subtotal
    per partition passes through the group-level window.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order).sortWithinPartitions(
        *group_cols, *order
    )
    partitioned_df = checkpoint(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        F.sum(value).alias("_base")
    )
    offsets_df = subtotals_df.withColumn(
        "_base",
        F.sum("_base").over(
            preceding_window.partitionBy(*group_cols).orderBy("_range")
        ),
    )
    partition_cumsum = F.sum(value).over(
        preceding_window.partitionBy(*group_cols, "_range").orderBy("_at")
    )
    return (
        partitioned_df.join(offsets_df, [*group_cols, "_range"])
        .withColumn(output_col, F.zeroifnull("_base") + F.zeroifnull(partition_cumsum))
        .drop("_range", "_at", "_base")
    )
