"""Deduplicate repeated runs of lines with a suffix array, using only DataFrame operations.

Each document is encoded as a sequence of line ids. A unique line cannot be part of a repeat, so it only ends
a sequence, and most of the corpus never enters the suffix array. All occurrences of a run form one interval of
that array; the earliest is kept and the rest are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.frames import (
    WHITE_SPACE,
    content_key,
    materialize_with_row_id,
    stored,
    unique_column_name,
)
from sunledger.llm.suffix_array import (
    POSITION_COLUMNS,
    build_suffix_array,
    with_lcp_interval,
)
from sunledger.operators.joins import hot_key_join
from sunledger.session import checkpoint

MIN_LINES = 2
MIN_CHARS = 30
MIN_COPIES = 10
_FINGERPRINT_COLUMNS = ["hash", "checksum"]
_MULTI_WORD_PATTERN = f"[^{WHITE_SPACE}][{WHITE_SPACE}]+[^{WHITE_SPACE}]"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_runs`` from ``text`` and add their line count as ``n_removed_lines``.

    Every row is returned, with its other columns unchanged. A null text stays null, and a document that only
    repeats earlier ones is left with an empty text. Empty input gives empty output.
    """
    key_col = unique_column_name(docs, "doc")
    runs_col = unique_column_name(docs, "runs")
    sorted_runs = F.sort_array(F.collect_list(F.struct("first_line", "last_line")))
    spans = _find_duplicate_spans(docs, min_lines, min_chars, min_copies)
    runs_by_doc = spans.groupBy(F.col("doc").alias(key_col)).agg(
        sorted_runs.alias(runs_col)
    )

    def remove_runs(lines: Column) -> Column:
        starts = F.array_prepend(
            F.transform(runs_col, lambda run: run.last_line + 1), 0
        )
        ends = F.array_append(F.col(runs_col).first_line, F.size(lines))
        retained_slices = F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return F.array_join(F.flatten(retained_slices), "\n")

    # Wrap the lines in a one-element array so the text is split once rather than once per slice.
    cleaned_text = F.when(
        F.col(runs_col).isNotNull(),
        F.transform(F.array(F.split("text", "\n")), remove_runs)[0],
    )
    n_removed = F.aggregate(
        runs_col,
        F.lit(0).cast("long"),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    return (
        docs.withColumns(
            {key_col: content_key("text"), "text": F.col("text").cast("string")}
        )
        .join(stored(runs_by_doc).hint("shuffle_hash"), key_col, "left")
        .withColumns(
            {
                "text": F.coalesce(cleaned_text, "text"),
                "n_removed_lines": F.zeroifnull(n_removed),
            }
        )
        .drop(key_col, runs_col)
    )


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Return ``doc_id``, ``first_line`` and ``last_line`` (0-based) for each maximal span of repeated lines.

    A repeat is a run of at least ``min_lines`` lines, or a single line of at least ``min_chars`` characters,
    that also starts earlier, either in a document with a smaller id or in the same one. A shorter line qualifies
    on its own if it is boilerplate: it has several words and occurs at least ``min_copies`` times in the corpus.
    Single words and rarer phrases can recur by chance, so they are removed only as part of a run. The first
    occurrence of every line is always kept.

    Lines are split on line feeds and matched exactly, by a 96-bit fingerprint. Blank lines are ignored for matching
    and removed only inside a span. Null ids sort first. Rows with the same id and text count as one document;
    other rows that share an id are ordered by a hash of the text.
    """
    return _find_duplicate_spans(docs, min_lines, min_chars, min_copies).select(
        "doc.doc_id", "first_line", "last_line"
    )


def _find_duplicate_spans(
    docs: DataFrame, min_lines: int, min_chars: int, min_copies: int
) -> DataFrame:
    lines = _build_line_sequences(docs)
    is_single_line_repeat = (F.col("chars") >= min_chars) | (
        F.col("is_phrase") & (F.col("copies") >= min_copies)
    )
    # Checking the minimum length is enough: any longer repeat is covered by overlapping minimum-length repeats.
    depths = F.array_distinct(
        F.array(F.lit(min_lines), F.when(is_single_line_repeat, 1).otherwise(min_lines))
    )
    suffixes = (
        build_suffix_array(lines)
        .join(lines, POSITION_COLUMNS)
        .withColumn("depth", F.explode(depths))
    )
    suffixes = checkpoint(
        with_lcp_interval(
            checkpoint(suffixes.drop("symbol", "chars", "is_phrase", "copies"))
        )
    )

    interval_keys = ["depth", "interval"]
    occurrence = F.struct("doc", "line")
    repeats = suffixes.groupBy(*interval_keys).agg(
        F.min(occurrence).alias("earliest"), F.count("*").alias("copies")
    )
    suffixes = hot_key_join(
        suffixes,
        checkpoint(repeats.where("copies > 1")),
        interval_keys,
        "copies",
        POSITION_COLUMNS,
        "left",
    )

    sequence_window = Window.partitionBy("sequence").orderBy("place")
    duplicate_end = F.when(
        occurrence != F.col("earliest"), F.col("place") + F.col("depth")
    )
    return (
        suffixes.withColumn("covered_to", F.max(duplicate_end).over(sequence_window))
        .where(f"place < covered_to AND depth = {min_lines}")
        .withColumn("run", F.col("place") - F.row_number().over(sequence_window))
        .groupBy("sequence", "run", "doc")
        .agg(F.min("line").alias("first_line"), F.max("line").alias("last_line"))
    )


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Return the lines that occur more than once, with their id as ``symbol``. Adjacent lines form a ``sequence``."""

    def build_line_struct(text: Column, line_number: Column) -> Column:
        fields = {
            "line": line_number,
            "hash": F.xxhash64(text),
            "checksum": F.hash(text),
            "chars": F.length(text),
        }
        fields["is_phrase"] = text.rlike(_MULTI_WORD_PATTERN)
        has_word = F.btrim(text, F.lit(" \t\x0b\x0c\r")) != ""
        return F.when(
            has_word, F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    line_structs = F.array_compact(
        F.transform(F.split(F.col("text").cast("string"), "\n"), build_line_struct)
    )
    lines = docs.select(content_key("text").alias("doc"), "text")
    lines = lines.select("doc", F.posexplode(line_structs)).select(
        "doc", "pos", "col.*"
    )
    lines = materialize_with_row_id(lines.distinct(), "row")
    line_ids = lines.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("row").alias("symbol"), F.count("*").alias("copies")
    )
    repeated_lines = hot_key_join(
        lines,
        stored(line_ids.where("copies > 1")),
        _FINGERPRINT_COLUMNS,
        "copies",
        ["row"],
    )

    run_id = F.col("pos") - F.row_number().over(
        Window.partitionBy("doc").orderBy("pos")
    )
    sequence_window = Window.partitionBy("doc", "stretch").orderBy("pos")
    position_exprs = {
        "sequence": F.first("row").over(sequence_window),
        "place": F.row_number().over(sequence_window) - 1,
    }
    repeated_lines = repeated_lines.withColumn("stretch", run_id).withColumns(
        position_exprs
    )
    return stored(
        repeated_lines.select(
            *POSITION_COLUMNS, "symbol", "doc", "line", "chars", "is_phrase", "copies"
        )
    )
