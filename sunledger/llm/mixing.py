"""Weighted sampling of data sources in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its number of slots
per source from a multinomial distribution. A pseudorandom permutation, reseeded for each epoch, maps a
source's n-th slot to a block index, which is then used as the join key. No step sorts or collects an entire
source.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.frames import (
    WHITE_SPACE,
    arrow_schema,
    content_key,
    stored,
    unique_column_name,
    with_measures,
    with_exclusive_cumsum,
)
from sunledger.llm.ragged import GOLDEN_GAMMA, splitmix64
from sunledger.operators.joins import union_all

MAX_SOURCES = 100_000
_FEISTEL_ROUNDS = 6

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix, holding metadata only and no text.

    ``documents`` has one row per input row: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``.
    Each row of ``spans`` maps ``n_words`` words of a document, starting at ``first_word`` and sampled in
    ``epoch``, to word offset ``place`` in block ``slot`` of ``shard``. Both identify a document by its
    ``content_key`` (``doc``), and by ``source_index`` and its word offset ``start`` within that source.
    """

    documents: DataFrame
    spans: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a sample of ``budget_share`` times the corpus word count, weighted by ``source``.

    ``weights`` is either a mapping from source to weight (0 if missing), or a function that takes the sources,
    sorted by code point with null last, and returns their weights. No source is read more than ``max_epochs``
    times; any shortfall is redistributed to the others. Every source meets its target, rounded to a whole word.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled. Duplicate
    rows and rows with a null id count as separate documents. Other columns are ignored, empty input produces
    an empty mix, and the result is independent of input partitioning.
    """
    keyed_docs = docs.select(
        content_key("text", "source").alias("doc"),
        F.col("source").cast("string"),
        "text",
    )
    doc_sizes = with_measures(
        keyed_docs,
        lambda texts: {"size": tx.word_counts(tx.encode_utf8(texts))},
        "size long",
    )
    doc_sizes = stored(doc_sizes.drop("text"))
    quotas = _compute_source_quotas(
        doc_sizes, weights, budget_share, max_epochs, block_words
    )
    sources = F.broadcast(docs.sparkSession.createDataFrame(quotas))

    indexed = doc_sizes.join(
        sources.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    indexed = indexed.select(
        "doc", "doc.doc_id", "source", "source_index", "size", "source_size", "target"
    )
    documents = stored(
        with_exclusive_cumsum(
            indexed, ["source_index"], ["doc"], F.col("size"), "start"
        )
    )
    slots = _assign_blocks_to_slots(
        _allocate_slots(sources, quotas["quota"].to_numpy(), shard_blocks, seed),
        block_words,
        seed,
    )
    return MixPlan(documents, _join_blocks(slots, documents, block_words))


def allocate_budget(
    budget: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``budget`` by weight, capping each allocation at its limit and redistributing the excess by weight."""
    exact_weights = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in exact_weights):
        raise ValueError("weights must not be negative")
    allocations = [Fraction(0)] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    nonzero_indices = [index for index, weight in enumerate(exact_weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / exact_weights[index]
    ):
        allocations[index] = min(
            Fraction(limits[index]), budget * exact_weights[index] / remaining_weight
        )
        budget -= allocations[index]
        remaining_weight -= exact_weights[index]
    return allocations


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Count the words sampled from each document, including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the count) and ``source``.
    """
    join_keys = ["source_index", "start", "size"]
    sampled_counts = mix.spans.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(sampled_counts, join_keys, "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def assemble_block_texts(mix: MixPlan, docs: DataFrame) -> DataFrame:
    """Build the mixed corpus: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text`` (space-separated words)."""
    span = F.struct("shard", "slot", "place", "first_word", "n_words")
    spans_by_doc = mix.spans.groupBy("doc", "start").agg(
        F.collect_list(span).alias("spans")
    )
    texts = docs.select(
        content_key("text", "source").alias("doc"), "source", "text"
    ).dropDuplicates(["doc"])
    words = F.regexp_extract_all("text", F.lit(f"[^{WHITE_SPACE}]+"), 0)
    parts = (
        texts.join(spans_by_doc, "doc")
        .select("source", "doc.doc_id", "spans", words.alias("words"))
        .select("source", "doc_id", "words", F.inline("spans"))
        .withColumn(
            "text",
            F.expr("array_join(slice(words, int(first_word) + 1, int(n_words)), ' ')"),
        )
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "doc_id", "text")))
    blocks = parts.groupBy("shard", "slot", "source").agg(sorted_parts.alias("parts"))
    return blocks.select(
        "shard",
        "slot",
        "source",
        F.col("parts.doc_id").alias("doc_ids"),
        F.array_join("parts.text", " ").alias("text"),
    )


def sample_whole_documents(mix: MixPlan, docs: DataFrame) -> DataFrame:
    """Return each row of ``docs`` unchanged, once for every epoch in which it is sampled.

    Within each source, partially sampled documents are selected in descending order of coverage until their
    sizes add up to the partially sampled word count. A source therefore misses its target by at most half a
    document. Rows with the same id, source and text get the same number of copies.
    """
    sampled = mix.spans.groupBy("source_index", "start", "doc", "size").agg(
        F.sum("n_words").alias("taken")
    )
    sampled = stored(
        sampled.withColumns(
            {"copies": F.expr("taken DIV size"), "part": F.expr("taken % size")}
        )
    )
    partial_docs = sampled.where("part > 0")
    partial_totals = F.broadcast(
        partial_docs.groupBy("source_index").agg(F.sum("part").alias("owed"))
    )
    coverage_order = [(F.col("part") / F.col("size")).desc(), "start"]
    rounded_up = with_exclusive_cumsum(
        partial_docs, ["source_index"], coverage_order, F.col("size"), "before"
    ).join(partial_totals, "source_index")
    rounded_up = rounded_up.where("2 * before + size <= 2 * owed")
    counts = union_all(
        [
            sampled.selectExpr("doc", "copies", "0 AS n_rows"),
            rounded_up.selectExpr("doc", "1 AS copies", "0 AS n_rows"),
            mix.documents.selectExpr("doc", "0 AS copies", "1 AS n_rows"),
        ]
    )
    key_col = unique_column_name(docs, "doc")
    copy_col = unique_column_name(docs, "copy")
    copies = counts.groupBy(F.col("doc").alias(key_col)).agg(
        F.expr("int(round(sum(copies) / sum(n_rows)))").alias(copy_col)
    )
    return (
        docs.withColumn(key_col, content_key("text", "source"))
        .join(stored(copies).hint("shuffle_hash"), key_col)
        .withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), F.col(copy_col))))
        .drop(key_col, copy_col)
    )


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)``, leaving out-of-range indices unchanged.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    result = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    keys = keys.astype(np.uint64)
    half_bits = ((np.frexp(sizes.astype(float))[1] + 1) // 2).astype(np.uint64)
    pending = np.flatnonzero(result < sizes)
    while len(pending):
        shift, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = result[pending] >> shift
        right = result[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = splitmix64(key + GOLDEN_GAMMA)
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        result[pending] = (left << shift) | right
        pending = pending[result[pending] >= sizes[pending]]
    return result.astype(np.int64)


def _compute_source_quotas(
    doc_sizes: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int,
    block_words: int,
) -> pa.Table:
    """Compute each source's size, target word count and ``quota``, the number of blocks needed to meet the target."""
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"source has more than {MAX_SOURCES} values; group them first")
    totals.sort(key=lambda row: (row.source is None, row.source))
    names = [name for name, _ in totals]
    sizes = [size for _, size in totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_budget(
        Fraction(budget_share) * sum(sizes),
        source_weights,
        [max_epochs * size for size in sizes],
    )

    def count_blocks(n_words: int, size: int) -> int:
        full_epochs, remainder = divmod(n_words, max(size, 1))
        return full_epochs * math.ceil(size / block_words) + math.ceil(
            remainder / block_words
        )

    columns = {
        "source": names,
        "source_index": range(len(names)),
        "source_size": sizes,
        "target": [float(target) for target in targets],
        "target_words": [round(target) for target in targets],
        "quota": [
            count_blocks(round(target), size)
            for target, size in zip(targets, sizes, strict=True)
        ],
    }
    schema = "source string, source_index int, source_size long, target double, target_words long, quota long"
    return pa.table(columns, schema=arrow_schema(schema))


def _allocate_slots(
    sources: DataFrame, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` to a source, in source order, with a per-source ``draw`` index.

    Draws beyond a source's quota are dropped, and one extra final shard covers any sampling shortfall.
    """
    n_slots = int(quotas.sum())
    n_shards = math.ceil(n_slots / shard_blocks)

    def sample_source_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            size = min(shard_blocks, n_slots - shard * shard_blocks)
            rng = np.random.default_rng([seed, shard])
            counts = (
                rng.multinomial(size, quotas / n_slots) if shard < n_shards else quotas
            )
            indices = np.flatnonzero(counts).astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": np.full(len(indices), shard),
                    "source_index": indices,
                    "n": counts[indices],
                }
            )

    shards = sources.sparkSession.range(n_shards + 1)
    counts = stored(
        shards.mapInArrow(sample_source_counts, "shard long, source_index int, n long")
    )
    draw_ranges = with_exclusive_cumsum(
        counts, ["source_index"], ["shard"], F.col("n"), "first"
    ).join(sources, "source_index")
    shard_window = Window.partitionBy("shard")
    return (
        draw_ranges.where("first < quota")
        .withColumn("n", F.expr("least(n, quota - first)"))
        .withColumn("shard_size", F.sum("n").over(shard_window))
        .withColumn("run_end", F.sum("n").over(shard_window.orderBy("source_index")))
        .withColumn("draw", F.expr("explode(sequence(first, first + n - 1))"))
        .withColumn("slot", F.expr("run_end - n + draw - first"))
    )


def _assign_blocks_to_slots(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Permute the slots within each shard, and assign each a ``block`` and an exclusive end word offset ``stop``.

    A source may end in a partial block, which stays last in every epoch. The number of words preceding a draw
    is therefore known, and the final draw can be truncated to meet the target.
    """

    @F.arrow_udf("long")
    def permute_udf(indices: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indices.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    n_blocks = f"((source_size + {block_words - 1}) DIV {block_words})"
    slots = slots.withColumns(
        {"epoch": F.expr(f"draw DIV {n_blocks}"), "turn": F.expr(f"draw % {n_blocks}")}
    )
    key = F.xxhash64(F.lit(seed), "source", "epoch")
    slots = slots.withColumn(
        "block", permute_udf("turn", F.expr(f"source_size DIV {block_words}"), key)
    )
    remaining_words = F.expr(
        f"target_words - epoch * source_size - turn * {block_words}"
    )
    stop = F.col("block") * block_words + F.least(remaining_words, F.lit(block_words))
    slot = permute_udf("slot", "shard_size", F.xxhash64(F.lit(seed), "shard"))
    return stored(
        slots.select(
            "shard",
            slot.alias("slot"),
            "source_index",
            "epoch",
            "block",
            stop.alias("stop"),
        )
    )


def _join_blocks(slots: DataFrame, documents: DataFrame, block_words: int) -> DataFrame:
    """Join sampled blocks to documents and return the word span of each overlap."""
    blocks = F.expr(
        f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
    )
    doc_blocks = documents.where("size > 0").select(
        "doc", "source_index", "start", "size", blocks.alias("block")
    )
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), "stop")
    return (
        slots.join(doc_blocks, ["source_index", "block"])
        .where(begin < end)
        .withColumns(
            {
                "place": begin % block_words,
                "first_word": begin - F.col("start"),
                "n_words": end - begin,
            }
        )
        .withColumn("doc_id", F.col("doc.doc_id"))
        .drop("stop")
    )
