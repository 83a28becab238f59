"""A text quality classifier trained with positive-unlabelled (PU) learning, using trusted documents as positives.

Minimises the non-negative risk from Kiryo, Niu, du Plessis and Sugiyama, "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The corpus is a mixture of high- and low-quality text, so the negative-class
loss is the corpus loss minus the class prior times the loss on trusted text. The prior is estimated as in Garg
et al., "Mixture Proportion Estimation and PU Learning" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm import texts as tx
from sunledger.llm.counts import count_keys, get_most_frequent_keys
from sunledger.llm.fitting import minimise_with_adam, sample_by_id, sigmoid
from sunledger.llm.frames import Columns, stored, with_measures
from sunledger.llm.ragged import Ragged

# All features except familiar_words describe text structure, so one model works across many languages.
FEATURES = (
    "log_words",
    "log_word_length",
    "familiar_words",
    "capitals",
    "digits",
    "symbols",
    "stops",
    "line_breaks",
    "words_seen_before",
    "words_like_the_last",
    "words_in_repeated_windows",
)
# ASCII characters that are rare in prose.
SYMBOLS = b"!#$%&*+<=>@[\\]^_`{|}~"
_PRIOR_REFITS = 3
_NUM_PRIOR_THRESHOLDS = 100
_STEPS_PER_PASS = 25


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``FEATURES``, with the class prior (fraction of high-quality text) used to fit it.

    ``vocabulary`` holds the hashes of the most frequent words in trusted text.
    """

    weights: np.ndarray
    bias: float
    prior: float
    vocabulary: np.ndarray

    def margin(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def margin_column(self) -> Column:
        return sum(
            (
                F.col(name) * weight
                for name, weight in zip(FEATURES, self.weights.tolist())
            ),
            F.lit(self.bias),
        )


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_training_rows: int = 20_000,
    vocabulary_size: int = 200,
    l2_penalty: float = 1e-3,
) -> QualityModel:
    """Train a classifier to separate the ``trusted`` ids from low-quality ``docs``, without negative labels.

    Training uses at most ``max_training_rows`` trusted documents, sampled by id hash. The unlabelled loss is
    aggregated over all ``docs``, including those with a null id. If omitted, the class ``prior`` is estimated
    from the scores of all documents. With no trusted documents, any text containing words scores 0.5.
    """
    texts = docs.select("doc_id", "text")
    schema = ", ".join(f"{name} double" for name in FEATURES)
    trusted_sample = stored(
        sample_by_id(texts, trusted.select("doc_id"), max_training_rows)
    )
    # Require a minimum document frequency, or a trusted text's own words would inflate its familiar_words.
    doc_frequencies = count_keys(
        trusted_sample, lambda batch: _hash_words(batch).distinct()
    ).where("n >= 20")
    vocabulary = (
        get_most_frequent_keys(doc_frequencies, vocabulary_size)
        .toArrow()["key"]
        .to_numpy()
    )
    feature_fn = partial(_extract_features, vocabulary=vocabulary)
    positive = _to_feature_matrix(
        with_measures(trusted_sample, feature_fn, schema)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(positive):
        return QualityModel(np.zeros(len(FEATURES)), 0.0, prior or 0.5, vocabulary)
    corpus = stored(with_measures(texts, feature_fn, schema).drop("text"))
    unlabelled_sample = _to_feature_matrix(
        sample_by_id(corpus, corpus.select("doc_id"), max_training_rows)
        .toArrow()
        .sort_by("doc_id")
    )

    def fit_with_prior(class_prior: float) -> QualityModel:
        return QualityModel(
            *fit_non_negative_risk(
                positive, corpus, unlabelled_sample, class_prior, l2_penalty
            ),
            class_prior,
            vocabulary,
        )

    model = fit_with_prior(prior or 0.5)
    for _ in range(0 if prior else _PRIOR_REFITS):
        model = fit_with_prior(_estimate_prior(model, positive, corpus))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, ranging from 0 (low quality) to 1 (similar to trusted text).

    Each row is scored independently, using only its full ``text``. Null text or text with no words scores 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        scores = sigmoid(
            model.margin(_to_feature_matrix(_extract_features(texts, model.vocabulary)))
        )
        return {"score": scores * (tx.word_counts(tx.encode_utf8(texts)) > 0)}

    return with_measures(docs, score_batch, "score double")


def fit_non_negative_risk(
    positive: np.ndarray,
    unlabelled: DataFrame,
    unlabelled_sample: np.ndarray,
    prior: float,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk, regularised by ``l2_penalty``::

        prior * loss(positive, +1) + max(0, loss(unlabelled, -1) - prior * loss(positive, -1))

    The loss for label ``y`` is ``sigmoid(-y * margin)``. If the second term would be negative, the model has
    started to overfit, so the step performs gradient ascent on that term instead.

    Spark aggregates the loss and gradient over all ``unlabelled`` rows every few steps. In between, they are
    updated by their change on ``unlabelled_sample``, as in Johnson and Zhang's variance-reduced gradient method
    (SVRG, 2013). That change vanishes as training converges, leaving the full-data values.
    """
    n_rows, *stddevs = unlabelled.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    centre, scale = positive.mean(axis=0), np.maximum(_round_aggregates(stddevs), 0.05)
    x_positive, x_unlabelled = (
        np.column_stack([np.ones(len(rows)), (rows - centre) / scale])
        for rows in (positive, unlabelled_sample)
    )
    step_counter, loss_correction, grad_correction = count(), 0.0, 0.0

    def unscale_parameters(parameters: np.ndarray) -> tuple[np.ndarray, float]:
        weights = parameters[1:] / scale
        return weights, float(parameters[0] - centre @ weights)

    def compute_negative_loss_and_grad(
        rows: np.ndarray, parameters: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = sigmoid(rows @ parameters)
        return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        nonlocal loss_correction, grad_correction
        (positive_loss, positive_grad), (unlabelled_loss, unlabelled_grad) = (
            compute_negative_loss_and_grad(rows, parameters)
            for rows in (x_positive, x_unlabelled)
        )
        if (
            len(unlabelled_sample) < n_rows
            and next(step_counter) % _STEPS_PER_PASS == 0
        ):
            full_loss, bias_grad, *weight_grads = _mean_loss_and_gradient(
                unlabelled, *unscale_parameters(parameters)
            )
            loss_correction = full_loss - unlabelled_loss
            grad_correction = (
                np.append(bias_grad, (weight_grads - bias_grad * centre) / scale)
                - unlabelled_grad
            )
        unlabelled_loss, unlabelled_grad = (
            unlabelled_loss + loss_correction,
            unlabelled_grad + grad_correction,
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        grad = (
            negative_grad - prior * positive_grad
            if unlabelled_loss >= prior * positive_loss
            else -negative_grad
        )
        return grad + l2_penalty * np.concatenate([[0], parameters[1:]])

    return unscale_parameters(
        minimise_with_adam(
            compute_gradient, np.full(x_positive.shape[1], -np.inf), steps=400, rate=0.1
        )
    )


def _mean_loss_and_gradient(
    features: DataFrame, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return the mean loss with all rows labelled negative, followed by its gradient for the bias and each weight."""
    margin = " + ".join(
        f"{name} * {weight!r}D" for name, weight in zip(FEATURES, weights.tolist())
    )
    scored = features.selectExpr(
        "*", f"0.5D + 0.5D * tanh(({margin} + {bias!r}D) / 2) AS loss"
    )
    grad_exprs = (f"avg(loss * (1 - loss) * {factor})" for factor in ("1", *FEATURES))
    return _round_aggregates(scored.selectExpr("avg(loss)", *grad_exprs).first())


def _round_aggregates(aggregates: Sequence[float]) -> np.ndarray:
    """Round off floating-point noise that depends on Spark's summation order."""
    return np.round(aggregates, 9)


def _estimate_prior(
    model: QualityModel, positive: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the class prior as the ratio of the corpus and trusted fractions above a score threshold.

    High-quality and trusted text pass a threshold at the same rate, so the ratio equals the prior where
    low-quality text rarely passes. Uses the threshold with the lowest upper confidence bound.
    """
    margins = model.margin(positive)
    thresholds = (
        np.quantile(margins, np.arange(_NUM_PRIOR_THRESHOLDS) / _NUM_PRIOR_THRESHOLDS)
        - 1e-9
    )
    bucket = F.size(
        F.filter(
            F.lit(thresholds.tolist()), lambda threshold: threshold <= F.col("margin")
        )
    )
    histogram = np.zeros(len(thresholds) + 1)
    for bucket_index, n_docs in (
        corpus.select(model.margin_column().alias("margin"))
        .groupBy(bucket)
        .count()
        .collect()
    ):
        histogram[bucket_index] = n_docs
    corpus_above = 1 - histogram.cumsum()[:-1] / histogram.sum()
    trusted_above = (margins[:, None] >= thresholds).mean(axis=0)
    error_bound = np.sqrt(np.log(40) / 2) * (
        len(margins) ** -0.5 + histogram.sum() ** -0.5
    )
    best = np.argmin((corpus_above + error_bound) / trusted_above)
    return float(np.clip(corpus_above[best] / trusted_above[best], 0.01, 1))


def _to_feature_matrix(columns: pa.Table | dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([columns[name] for name in FEATURES])


def _hash_words(texts: pa.Array) -> Ragged:
    return tx.word_hashes(tx.lower_ascii(tx.encode_utf8(texts)))


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> dict[str, np.ndarray]:
    data = tx.encode_utf8(texts)
    words = _hash_words(texts)
    in_vocabulary = pd.Index(words.values.view(np.int64)).isin(vocabulary)
    # Smooth with pseudocounts to avoid extreme ratios for very short texts.
    n_chars = tx.count_non_space_chars(data) + 20.0
    n_words = words.sizes + 4.0
    is_adjacent_duplicate = (
        words.values == np.roll(words.values, -1)
    ) & words.window_starts(2)
    ratios = {
        "familiar_words": (words.count(in_vocabulary) + 2) / n_words,
        "capitals": data.count(tx.is_between(data.values, "A", "Z")) / n_chars,
        "digits": data.count(tx.is_between(data.values, "0", "9")) / n_chars,
        "symbols": data.count(tx.is_in(data.values, SYMBOLS)) / n_chars,
        "stops": data.count(tx.is_in(data.values, b".?")) / n_words,
        "line_breaks": np.minimum(data.count(data.values == ord("\n")) / n_words, 1),
        "words_seen_before": words.count(tx.flag_duplicates(words)) / n_words,
        "words_like_the_last": words.count(is_adjacent_duplicate) / n_words,
        "words_in_repeated_windows": words.count(tx.in_repeated_window(words, 3))
        / n_words,
    }
    # The square-root transform weights differences near zero more than differences between large ratios.
    sqrt_ratios = {name: np.sqrt(ratio) for name, ratio in ratios.items()}
    return {
        "log_words": np.log(n_words),
        "log_word_length": np.log(n_chars / n_words),
    } | sqrt_ratios
