"""Shared training utilities for the linear classifiers: bounded sampling and an optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.upsert import latest_per_key


def sample_by_id(df: DataFrame, ids_df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` ids from ``ids_df`` by hash of ``doc_id`` and return one matching row for each.

    The result has the columns of both inputs. Duplicate ids in either are resolved by keeping the row that sorts last.
    """
    unique_ids_df = (
        latest_per_key(ids_df, ["doc_id"], [])
        if len(ids_df.columns) > 1
        else ids_df.distinct()
    )
    sampled_ids_df = (
        unique_ids_df.join(df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return latest_per_key(
        df.join(F.broadcast(sampled_ids_df), "doc_id"), ["doc_id"], []
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    lower_bounds: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run Adam from zero with linear learning rate decay, clipping the parameters to ``lower_bounds`` at each step."""
    parameters, first_moment, second_moment = np.zeros((3, len(lower_bounds)))
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters = np.maximum(
            parameters - rate * (1 - step / (steps + 1)) * direction, lower_bounds
        )
    return parameters
