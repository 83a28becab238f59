"""Line-level quality filtering: remove lines that violate a rule, then reject documents that lost too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sunledger.llm import texts as tx
from sunledger.llm.frames import Columns, with_measures
from sunledger.llm.ragged import Ragged, sizes_to_offsets

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
SENTENCE_END = r"""[.!?…।؟]["'”’»)\]]*(\s|$)|[。！？]"""
MENU_SEPARATOR = r"\s[|»›•·>/]\s"
# Common link and button labels.
MENU_PHRASES = (
    "home|menu|search|next|previous|next page|previous page|back to top|skip to (main )?content|read more"
    "|learn more|click here|sign in|sign up|log in|log out|about us|contact us|add to cart|share this"
)
# Phrases from legal notices, licences and prompts that sites repeat on every page.
BOILERPLATE_PHRASES = (
    r"all rights reserved|copyright (\(c\)|\d{4})|©|licensed under|released under|spdx-license-identifier"
    r"|privacy policy|cookie policy|uses? cookies|terms of (use|service)|enable javascript|our newsletter|lorem ipsum"
)

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,"
    " kept boolean, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,"
    " lost_share double, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds and patterns."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_mark_share: float = 0.15
    max_words_per_menu_item: int = 4
    max_notice_words: int = 40
    menu_phrases: str = MENU_PHRASES
    boilerplate_phrases: str = BOILERPLATE_PHRASES


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    A line is removed for *punctuation* if it has no sentence terminator or a high ratio of symbols and
    exclamation marks, as *navigation* if it is a menu or a standalone link, and as *boilerplate* if it is a short
    legal notice or duplicates an earlier line. Blank lines are preserved. ``lost_share`` is the fraction of
    ``word_chars`` in the removed lines.

    ``base_failed`` flags a text that is too short or consists mostly of repeated word trigrams.
    A document is ``kept`` unless ``base_failed`` is set or ``lost_share`` exceeds its threshold.

    Each row is evaluated independently and without truncation. Existing columns with the same names as the outputs
    are overwritten. A null or empty text has counts of 0, an empty ``clean_text``, and is not kept.
    """
    return with_measures(docs, lambda texts: _evaluate_rules(texts, rules), _SCHEMA)


def _evaluate_rules(texts: pa.Array, rules: QualityRules) -> Columns:
    text_bytes = tx.encode_utf8(texts)
    words = tx.word_hashes(text_bytes)
    n_repeat_words = words.count(tx.in_repeated_window(words, REPEAT_WINDOW))
    base_failed = (words.sizes < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * words.sizes
    )

    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    line_texts = line_lists.flatten()
    line_bytes = tx.encode_utf8(line_texts)
    line_hashes = tx.span_hashes(
        line_bytes.values, line_bytes.offsets[:-1], line_bytes.offsets[1:]
    )
    lines = Ragged(line_hashes, sizes_to_offsets(line_lists.value_lengths().to_numpy()))
    n_chars = tx.count_non_space_chars(line_bytes)
    is_duplicate = tx.flag_duplicates(lines) & (n_chars > 0)
    has_bad_punctuation, is_navigation, is_notice = (
        mask & (n_chars > 0)
        for mask in _flag_line_violations(line_texts, line_bytes, n_chars, rules)
    )
    is_removed = has_bad_punctuation | is_navigation | is_notice | is_duplicate

    word_chars = lines.sum(n_chars)
    lost_share = lines.sum(n_chars * is_removed) / np.maximum(word_chars, 1)
    retained_lines = pa.ListArray.from_arrays(
        lines.where(~is_removed).offsets.astype(np.int32),
        line_texts.filter(~is_removed),
    )
    return {
        "n_words": words.sizes,
        "word_chars": word_chars,
        "n_symbols": text_bytes.count(tx.is_in(text_bytes.values, SYMBOLS)),
        "n_dup_lines": lines.count(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (word_chars > 0) & (lost_share <= rules.max_lost_share),
        "n_punctuation_lines": lines.count(has_bad_punctuation),
        "n_navigation_lines": lines.count(is_navigation),
        "n_boilerplate_lines": lines.count(is_notice | is_duplicate),
        "lost_share": lost_share,
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", line_texts.type)),
    }


def _flag_line_violations(
    lines: pa.Array, line_bytes: Ragged, n_chars: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    """Return per-line boolean masks for bad punctuation, navigation and boilerplate notices."""

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    n_words = tx.word_counts(line_bytes)
    n_symbols = line_bytes.count(tx.is_in(line_bytes.values, SYMBOLS + b"!"))
    is_symbol_heavy = (n_symbols > 2) & (n_symbols > rules.max_mark_share * n_chars)
    n_items = pc.count_substring_regex(lines, MENU_SEPARATOR).to_numpy() + 1
    is_menu = (n_items > 2) & (
        n_words - (n_items - 1) <= rules.max_words_per_menu_item * n_items
    )
    is_link = matches(rf"^[^\pL\pN]*({rules.menu_phrases})[^\pL\pN]*$")
    is_notice = (n_words <= rules.max_notice_words) & matches(rules.boilerplate_phrases)
    return ~matches(SENTENCE_END) | is_symbol_heavy, is_menu | is_link, is_notice
