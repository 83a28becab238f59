"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash functions and
are stored by slot, so each slot is a bitmask over languages and the bitwise AND of an n-gram's slots gives
every language whose filter contains it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.llm.frames import Columns, map_slices, stored, with_measures
from sunledger.llm.texts import normalize_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_LETTER_CATEGORIES = "LM"
_NUM_HASHES = 2


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters: bit ``b`` of ``masks[plane, slot]`` belongs to ``languages[8 * plane + b]``."""

    languages: tuple[str, ...]
    widths: tuple[int, ...]
    masks: np.ndarray


def train_language_filters(
    docs: DataFrame,
    widths: tuple[int, ...] = (3, 5),
    min_frequency: float = 2e-6,
    min_frequency_ratio: float = 0.2,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Train a Bloom filter for each ``lang`` on all labelled texts, without deduplicating rows.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_frequency`` and at
    least ``min_frequency_ratio`` times that in any other language, which excludes foreign-language quotations
    and boilerplate. The model uses ``2 ** slot_bits`` bits per language regardless of corpus size.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        count_batches = []
        for language in pc.unique(batch["lang"]):
            letters = normalize_code_points(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                _LETTER_CATEGORIES,
            )
            ngrams = np.concatenate(
                [letters.window_hashes(width).values for width in widths]
            )
            ngram, count = pc.value_counts(ngrams.view(np.int64)).flatten()
            count_batches.append(
                pa.record_batch(
                    {"lang": pa.repeat(language, len(ngram)), "gram": ngram, "n": count}
                )
            )
        return pa.concat_batches(count_batches)

    labelled = docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang") != UNDETERMINED
    )
    counts = map_slices(
        labelled, count_ngrams, "lang string, gram long, n long", size=1 << 21
    )
    counts = stored(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = sorted(
        counts.groupBy("lang").agg(F.sum("n")).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    language_lookup = [
        (language, index, total) for index, (language, total) in enumerate(totals)
    ]
    language_lookup = docs.sparkSession.createDataFrame(
        language_lookup, "lang string, index int, total long"
    )
    frequencies = counts.join(F.broadcast(language_lookup), "lang").withColumn(
        "share", F.col("n") / F.col("total")
    )
    selected_ngrams = frequencies.withColumn(
        "top", F.max("share").over(Window.partitionBy("gram"))
    ).where(
        F.col("share")
        >= F.greatest(F.lit(min_frequency), min_frequency_ratio * F.col("top"))
    )
    slots = [
        F.shiftrightunsigned("gram", shift) % (1 << slot_bits)
        for shift in _hash_shifts(slot_bits)
    ]
    slot_masks = (
        selected_ngrams.select(
            F.expr("index DIV 8").alias("plane"),
            F.explode(F.array(*slots)).alias("slot"),
            "index",
        )
        .groupBy("plane", "slot")
        .agg(F.expr("bit_or(shiftleft(1, index % 8))").alias("mask"))
        .toArrow()
    )
    masks = np.zeros(((len(totals) + 7) // 8, 1 << slot_bits), np.uint8)
    masks[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = slot_masks[
        "mask"
    ].to_numpy()
    return LanguageFilters(tuple(language for language, _ in totals), widths, masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, the language matching the most n-grams of each text, and ``score``, the fraction matched.

    Only ``text`` is read, rows are classified independently, and existing output columns are overwritten.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Text in an unknown language gets a low score.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    languages = pa.array(filters.languages)
    widths = filters.widths
    fill_ratios = np.array(
        [(plane >> bit & 1).mean() for plane in filters.masks for bit in range(8)]
    )
    fp_rates = np.minimum(fill_ratios[: len(languages)] ** _NUM_HASHES, 0.999)
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)

    def predict_language(texts: pa.Array) -> Columns:
        hits, ngram_counts = _count_filter_matches(texts, widths, broadcast_masks.value)
        # Correct the hit rate for each Bloom filter's known false positive rate.
        scores = (
            hits[:, : len(languages)] / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        ) / (1 - fp_rates)
        scores = scores.clip(0, 1)
        return {
            "lang_pred": languages.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }

    has_letter = F.col("text").rlike(r"\p{L}")
    return with_measures(
        docs, predict_language, "lang_pred string, score double"
    ).withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("score")).otherwise(0.0),
        }
    )


def _hash_shifts(slot_bits: int) -> list[int]:
    """Return the shifts that give each hash function its own bit range of the 64-bit n-gram hash, high bits first."""
    return [64 - slot_bits * (hash_index + 1) for hash_index in range(_NUM_HASHES)]


def _count_filter_matches(
    texts: pa.Array, widths: tuple[int, ...], masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of Bloom filter hits per language and its total n-gram count."""
    letters = normalize_code_points(texts, _LETTER_CATEGORIES)
    last_slot = masks.shape[1] - 1
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    hits = np.zeros((len(texts), len(masks), 8))
    ngram_counts = np.zeros(len(texts))
    for width in widths:
        ngrams = letters.window_hashes(width)
        slots = [
            ngrams.values.view(np.int64) >> shift & last_slot
            for shift in _hash_shifts(last_slot.bit_length())
        ]
        row_offsets = ngrams.owners() * 256
        for plane_index, plane in enumerate(masks):
            hit_masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
            hits[:, plane_index] += (
                np.bincount(
                    row_offsets + hit_masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                @ mask_to_bits
            )
        ngram_counts += ngrams.sizes
    return hits.reshape(len(texts), -1), ngram_counts
