"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Each feature is a binary n-gram indicator multiplied by
its log-count ratio between toxic and non-toxic texts. Only n-grams with a positive ratio are used, and weights are
constrained to be non-negative, so padding a text with non-toxic content cannot lower its score.

N-grams do not cross word boundaries, since the words around an insult are noise. The second and third occurrences
of an n-gram are separate features, which distinguishes repeated use of a stem from a single incidental match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.counts import count_keys, get_most_frequent_keys
from sunledger.llm.fitting import minimise_with_adam, sample_by_id, sigmoid
from sunledger.llm.frames import Columns, stored, with_measures
from sunledger.llm.ragged import Ragged, hstack
from sunledger.llm.texts import SPACE, normalize_code_points

MAX_CANDIDATES = 1_000_000
MAX_TERM_FREQUENCY = 3
# Critical value of the G-test at p = 0.001.
MIN_EVIDENCE = 10.83
# Unicode letters, marks, numbers and symbols; punctuation only separates words.
_KEPT_CATEGORIES = "LMNS"
_FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted n-gram hashes and their weights, premultiplied by the log-count ratios."""

    widths: tuple[int, ...]
    grams: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    widths: tuple[int, ...] = (3, 5, 7, 9),
    max_training_rows: int = 20_000,
    max_features: int = 8192,
    l2_penalty: float = 4e-4,
) -> ToxicityModel:
    """Train on the full text of at most ``max_training_rows`` documents whose ``labels.toxic`` is 0 or 1.

    Selects the top ``max_features`` n-grams by G statistic. ``l2_penalty`` scales with the row count, so a larger
    sample does not learn weak features that accumulate in long texts. Null labels and ids are ignored, and an id
    with conflicting labels is treated as toxic. If either class is missing, the model predicts the smoothed base rate.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    sample = stored(
        sample_by_id(docs.select("doc_id", "text"), valid_labels, max_training_rows)
    )
    vocabulary, log_ratios = _select_discriminative_ngrams(sample, widths, max_features)

    def featurize(texts: pa.Array) -> Columns:
        return {"features": _get_feature_indices(texts, widths, vocabulary).to_lists()}

    training_data = (
        with_measures(sample, featurize, "features array<int>")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = Ragged.of_lists(training_data["features"])
    targets = training_data["toxic"].to_numpy()
    row_indices = features.owners()
    prior_log_odds = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))

    def gradient(params: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                features.sum((params[1:] * log_ratios)[features.values])
                + params[0]
                + prior_log_odds
            )
            - targets
        )
        feature_errors = np.bincount(
            features.values, errors[row_indices], len(vocabulary)
        )
        return np.concatenate(
            [
                errors.sum() + params[:1],
                feature_errors * log_ratios + l2_penalty * len(targets) * params[1:],
            ]
        )

    coefficients = minimise_with_adam(
        gradient,
        np.concatenate([[-np.inf], np.zeros(len(vocabulary))]),
        steps=300,
        rate=0.05,
    )
    return ToxicityModel(
        widths,
        vocabulary,
        coefficients[1:] * log_ratios,
        float(coefficients[0] + prior_log_odds),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column with the probability that the full ``text`` is toxic.

    Rows are scored independently. Null or empty text gets the same score as text with no n-gram in the vocabulary.
    """

    def predict_proba(texts: pa.Array) -> Columns:
        features = _get_feature_indices(texts, model.widths, model.grams)
        return {
            "score": sigmoid(features.sum(model.weights[features.values]) + model.bias)
        }

    return with_measures(docs, predict_proba, "score double")


def _select_discriminative_ngrams(
    sample: DataFrame, widths: tuple[int, ...], max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams most significantly overrepresented in toxic texts, and their log-count ratios."""
    toxic_df = sample.where("toxic = 1")
    non_toxic_df = sample.where("toxic = 0")
    toxic_counts = count_keys(
        toxic_df, partial(_extract_features, widths=widths), 1 << 20
    )
    candidates = (
        get_most_frequent_keys(toxic_counts.where("n > 1"), MAX_CANDIDATES)
        .toArrow()
        .sort_by("key")
    )
    candidate_hashes = sample.sparkSession.sparkContext.broadcast(
        candidates["key"].to_numpy()
    )
    non_toxic_counts = count_keys(
        non_toxic_df,
        lambda texts: _get_feature_indices(texts, widths, candidate_hashes.value),
        1 << 20,
    ).toArrow()

    counts = np.zeros((2, len(candidates)))
    counts[0, non_toxic_counts["key"].to_numpy()] = non_toxic_counts["n"].to_numpy()
    counts[1] = candidates["n"].to_numpy()
    counts_by_doc = with_measures(
        sample, lambda texts: {"n": _extract_features(texts, widths).sizes}, "n long"
    )
    counts_by_class = dict(counts_by_doc.groupBy("toxic").sum("n").collect())
    totals = np.array([[counts_by_class.get(label, 0) + 1.0] for label in (0, 1)])
    class_proportions = totals / totals.sum()

    # Smooth with one pseudocount, split in proportion to the class totals, so that rare n-grams are neutral.
    smoothed = (counts + class_proportions) / totals
    log_ratios = np.log(smoothed[1] / smoothed[0])
    g_statistics = 2 * (
        counts
        * np.log(np.maximum(counts, 1) / (class_proportions * counts.sum(axis=0)))
    ).sum(axis=0)
    significant = np.flatnonzero((log_ratios > 0) & (g_statistics >= MIN_EVIDENCE))
    top_indices = np.sort(
        significant[
            np.argsort(-g_statistics[significant], kind="stable")[:max_features]
        ]
    )
    return candidate_hashes.value[top_indices], log_ratios[top_indices]


def _hash_char_ngrams(texts: pa.Array, widths: tuple[int, ...]) -> Iterator[Ragged]:
    """Yield, for each width, the hashes of the n-grams within a single word and its surrounding spaces."""
    code_points = normalize_code_points(texts, _KEPT_CATEGORIES)
    space_indices = np.flatnonzero(code_points.values == SPACE)
    next_space = np.append(
        np.repeat(space_indices[1:], np.diff(space_indices)), space_indices[-1:]
    )
    max_widths = next_space - np.arange(len(next_space)) + 1
    for width in widths:
        hashes = code_points.window_hashes(width)
        yield hashes.holding(hashes.values.view(np.int64)).where(
            (max_widths >= width)[code_points.window_starts(width)]
        )


def _extract_features(texts: pa.Array, widths: tuple[int, ...]) -> Ragged:
    return hstack(
        [
            hashes.tallied(MAX_TERM_FREQUENCY)
            for hashes in _hash_char_ngrams(texts, widths)
        ]
    )


def _get_feature_indices(
    texts: pa.Array, widths: tuple[int, ...], vocabulary: np.ndarray
) -> Ragged:
    """Return the indices in the sorted ``vocabulary`` of the n-grams found in each text."""
    # Prefilter on the top hash bits, so that nearly all n-grams skip the binary search.
    prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
    prefix_filter[vocabulary >> (64 - _FILTER_BITS)] = True
    matches = []
    for hashes in _hash_char_ngrams(texts, widths):
        hashes = hashes.where(
            prefix_filter[hashes.values >> (64 - _FILTER_BITS)]
        ).tallied(MAX_TERM_FREQUENCY)
        indices = np.minimum(
            np.searchsorted(vocabulary, hashes.values), len(vocabulary) - 1
        )
        matches.append(
            hashes.holding(indices).where(vocabulary[indices] == hashes.values)
        )
    return hstack(matches)
