"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion.

Based on Moffat, "Implementing the PPM Data Compression Scheme" (1990). Each byte is encoded in the longest
observed context. If it is unseen there, the model encodes an escape and backs off to the next shorter context,
excluding the bytes already ruled out. After the empty context, it falls back to a uniform distribution over
the remaining bytes.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.counts import count_keys
from sunledger.llm.frames import stored
from sunledger.llm.ragged import Ragged
from sunledger.llm.scoring import Model

MAX_ORDER = 7
ALPHABET = 256
# Sentinel bytes for start padding and end of text. Neither occurs in valid UTF-8.
BEGIN, END = b"\xff", b"\xfe"


def train_ppm(docs: DataFrame, order: int = 4) -> Model:
    """Train a PPM model on all ``docs`` with contexts of up to ``order`` bytes, for use with ``score_documents``.

    Text is normalised to ASCII-lowercased words, each followed by one space, and terminated by an end symbol.
    The output ``score`` is its log10 probability; divide by ``-log10(2)`` to get the code length in bits.
    Null text is treated as empty, duplicate rows are all counted, and empty input gives a uniform distribution
    over bytes. Contexts are not pruned, so the trie table grows with the corpus.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    extract_keys = partial(_extract_ngram_keys, order=order)
    counts = count_keys(docs, extract_keys)
    score_ngrams = partial(
        with_log_probability, trie=build_context_trie(counts, order), order=order
    )
    return Model(extract_keys, counts, score_ngrams, ("score",))


def build_context_trie(counts: DataFrame, order: int) -> DataFrame:
    """Build a trie with one row per observed context: its ``depth``, ``context`` bytes and next-symbol counts.

    ``followers`` maps symbols to counts, which sum to ``total``. ``excludes`` is the count of the same symbols
    in the parent context (the context without its oldest byte), subtracted from the parent's total on escape.
    """
    edges = [
        F.struct(
            F.lit(depth).alias("depth"),
            _extract_context(depth, order).alias("context"),
            _extract_symbol(order).alias("symbol"),
        )
        for depth in range(order + 1)
    ]
    group_keys = ["depth", "context", "symbol"]
    edges = stored(
        counts.select(F.inline(F.array(*edges)), "n")
        .groupBy(*group_keys)
        .agg(F.sum("n").alias("n"))
    )
    parents = edges.selectExpr(
        "depth + 1 AS depth", "context AS parent", "symbol", "n AS n_in_parent"
    )
    return stored(
        edges.withColumn("parent", F.shiftrightunsigned("context", 8))
        .join(parents, ["depth", "parent", "symbol"], "left")
        .groupBy("depth", "context")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias(
                "followers"
            ),
            F.sum("n").alias("total"),
            F.sum("n_in_parent").alias("excludes"),
        )
    )


def with_log_probability(grams: DataFrame, trie: DataFrame, order: int) -> DataFrame:
    """Add ``score``, the log10 probability of the last byte of each ``key`` given the preceding bytes."""
    initial_state = {
        "score": F.lit(0.0),
        "coded": F.lit(False),
        "excluded_total": F.lit(0),
        "excluded_kinds": F.lit(0),
    }
    grams = grams.withColumns(initial_state)
    for depth in range(order, -1, -1):
        nodes = trie.where(F.col("depth") == depth).drop("depth")
        # Broadcast depths 0 and 1 to avoid skew: they have at most 256 contexts, each matching many n-grams.
        nodes = F.broadcast(nodes) if depth <= 1 else nodes
        symbol_count = F.try_element_at("followers", _extract_symbol(order))
        n_distinct = F.array_size(F.map_keys("followers"))
        # Method C: the escape count is the number of distinct, non-excluded symbols in this context.
        escape_count = n_distinct - F.col("excluded_kinds")
        probability = F.coalesce(symbol_count, escape_count) / (
            F.col("total") - F.col("excluded_total") + escape_count
        )
        next_state = {
            "score": F.col("score")
            + F.when(
                ~F.col("coded") & (escape_count > 0), F.log10(probability)
            ).otherwise(0.0),
            "coded": F.col("coded") | symbol_count.isNotNull(),
            "excluded_total": F.zeroifnull("excludes"),
            "excluded_kinds": F.zeroifnull(n_distinct),
        }
        grams = grams.withColumn("context", _extract_context(depth, order)).join(
            nodes, "context", "left"
        )
        grams = grams.withColumns(next_state).drop(*nodes.columns)
    fallback_score = F.when(F.col("coded"), 0.0).otherwise(
        -F.log10(ALPHABET - F.col("excluded_kinds"))
    )
    return grams.withColumn("score", F.col("score") + fallback_score).drop(
        "coded", "excluded_total", "excluded_kinds"
    )


def _extract_ngram_keys(texts: pa.Array, order: int) -> Ragged:
    """Pack each symbol and its ``order`` preceding bytes into a key, with the oldest byte least significant."""
    data = tx.lower_ascii(tx.encode_utf8(texts))
    return tx.byte_ngrams(
        tx.pad_rows(
            tx.collapse_separators(data, tx.is_space(data.values)), BEGIN * order, END
        ),
        order + 1,
    )


def _extract_symbol(order: int) -> Column:
    return F.shiftrightunsigned("key", 8 * order).cast("int")


def _extract_context(depth: int, order: int) -> Column:
    return F.shiftrightunsigned("key", 8 * (order - depth)).bitwiseAND(
        F.lit((1 << 8 * depth) - 1).cast("long")
    )
