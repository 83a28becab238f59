"""Generalized suffix array with longest common prefix (LCP) lengths, built using only DataFrame operations."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.llm.frames import with_exclusive_cumsum
from sunledger.operators.joins import hot_key_join, union_all
from sunledger.session import checkpoint

POSITION_COLUMNS = ["sequence", "place"]
_END_SENTINEL = -1


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes of the sequences given as ``(sequence, place, symbol)`` rows.

    ``place`` must be a contiguous zero-based position, and symbols must be non-negative. For each ``sequence`` and
    ``place``, the result has the ``rank`` of the suffix starting there and ``lcp``, the length of its common prefix
    with the previous suffix in rank order. Ties are broken by sequence. Windows are partitioned by sequence,
    never by symbol.
    """
    ranked = checkpoint(
        with_exclusive_cumsum(
            _build_sort_keys(symbols), [], ["key", *POSITION_COLUMNS], F.lit(1), "rank"
        )
    )
    predecessors = ranked.select(
        (F.col("rank") + 1).alias("rank"),
        F.struct(*POSITION_COLUMNS, "left", "key").alias("other"),
    )
    return _with_lcp(ranked.join(predecessors, "rank", "left"), symbols).select(
        *POSITION_COLUMNS, "rank", "lcp"
    )


def with_lcp_interval(suffixes: DataFrame) -> DataFrame:
    """For each ``depth``, assign an ``interval`` id to each run of suffixes sharing a prefix of that length."""
    is_interval_start = (F.col("lcp") < F.col("depth")).cast("int")
    numbered = with_exclusive_cumsum(
        suffixes, ["depth"], ["rank"], is_interval_start, "interval"
    )
    return numbered.withColumn("interval", F.col("interval") + is_interval_start)


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("place")


def _build_sort_keys(symbols: DataFrame) -> DataFrame:
    """Compute each suffix's length (``left``) and, by prefix doubling, a short array ``key`` that sorts like it.

    Each pass assigns an order-preserving id (``name``) to the substrings of ``span`` symbols by sorting the distinct
    id pairs of their halves. A key is the first symbol followed by the ids of the next 1, 2, 4, ... symbols.
    A sequence is finished once ``span`` covers it, so later passes only process the few long sequences.
    """

    def extend_sort_key(df: DataFrame, span: int) -> DataFrame:
        df = df.withColumn(
            "next", F.lead("name", span, _END_SENTINEL).over(_sequence_window())
        )
        key = F.when(F.col("next") == _END_SENTINEL, F.col("key")).otherwise(
            F.array_append("key", F.col("next"))
        )
        return checkpoint(df.withColumn("key", key))

    length = F.count("*").over(Window.partitionBy("sequence"))
    symbol_id = F.col("symbol").cast("long")
    active = extend_sort_key(
        symbols.select(
            *POSITION_COLUMNS,
            length.alias("length"),
            symbol_id.alias("name"),
            F.array(symbol_id).alias("key"),
        ),
        1,
    )
    max_length = active.agg(F.max("length")).first()[0] or 0
    finished, span = [], 2
    while span < max_length:
        finished.append(active.where(F.col("length") <= span))
        active = active.where(F.col("length") > span)
        pairs = active.groupBy("name", "next").count().orderBy("name", "next")
        pair_ids = checkpoint(
            pairs.withColumn("doubled", F.monotonically_increasing_id())
        )
        joined = hot_key_join(
            active, pair_ids, ["name", "next"], "count", POSITION_COLUMNS
        )
        active = extend_sort_key(
            joined.select(
                *POSITION_COLUMNS, "length", F.col("doubled").alias("name"), "key"
            ),
            span,
        )
        span *= 2
    return union_all([*finished, active]).selectExpr(
        *POSITION_COLUMNS, "length - place AS left", "key"
    )


def _with_lcp(suffix_pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``lcp``, the length of the common prefix of each suffix and its predecessor ``other``.

    The sort keys bound the LCP between two powers of two. If the suffixes starting one symbol earlier are also
    adjacent, it is their LCP minus one. Only the remaining pairs compare symbols, at most 2 n log n comparisons
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
    """
    key_matches = F.zip_with("key", "other.key", lambda x, y: x.eqNullSafe(y))
    n_leading_matches = F.coalesce(
        F.array_position(F.array_append(key_matches, False), False) - 1, F.lit(0)
    )
    lcp_bounds = suffix_pairs.withColumn(
        "power", F.pow(2, n_leading_matches).cast("long")
    ).selectExpr(
        *POSITION_COLUMNS,
        "rank",
        "other.sequence AS other_sequence",
        "other.place - place AS shift",
        "power DIV 2 AS at_least",
        "least(power - 1, left, other.left) AS at_most",
    )
    alignment = F.struct("other_sequence", "shift")
    is_reducible = (
        F.lag(F.when(F.col("at_most") > 0, alignment))
        .over(_sequence_window())
        .eqNullSafe(alignment)
    )
    lcp_bounds = checkpoint(lcp_bounds.withColumn("follows", is_reducible))

    positions_to_compare = lcp_bounds.where(
        "NOT follows AND at_least < at_most"
    ).selectExpr(
        *POSITION_COLUMNS,
        "other_sequence",
        "shift",
        "explode(sequence(place + at_least, place + at_most - 1)) AS here",
    )
    suffix_symbols = symbols.selectExpr("sequence", "place AS here", "symbol AS ours")
    predecessor_symbols = symbols.selectExpr(
        "sequence AS other_sequence", "place AS there", "symbol AS theirs"
    )
    mismatches = (
        positions_to_compare.withColumn("there", F.col("here") + F.col("shift"))
        .join(suffix_symbols, ["sequence", "here"])
        .join(predecessor_symbols, ["other_sequence", "there"])
        .where("ours <> theirs")
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min("here").alias("mismatch"))
    )
    match_end = F.when(
        ~F.col("follows"), F.coalesce("mismatch", F.col("place") + F.col("at_most"))
    )
    lcp = F.last(match_end, ignorenulls=True).over(_sequence_window()) - F.col("place")
    return lcp_bounds.join(mismatches, POSITION_COLUMNS, "left").withColumn("lcp", lcp)
