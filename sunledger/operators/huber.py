"""Robust linear regression, vectorised over many short series."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough iterations to narrow the search interval to double precision.
_BISECTION_STEPS = 54


def fit_huber_line(xs: Column | str, ys: Column | str, threshold: float) -> Column:
    """Fit a line to paired arrays by minimising Huber loss, returning ``slope``, ``intercept`` and ``mean_loss``.

    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. ``xs`` must not be constant.
    """

    @F.pandas_udf("slope double, intercept double, mean_loss double")
    def fit(x_arrays: pd.Series, y_arrays: pd.Series) -> pd.DataFrame:
        sizes = x_arrays.map(len).to_numpy()
        return _fit_lines(
            np.concatenate(x_arrays.tolist()),
            np.concatenate(y_arrays.tolist()),
            sizes,
            threshold,
        )

    return fit(xs, ys)


def _fit_lines(
    x: np.ndarray, y: np.ndarray, sizes: np.ndarray, threshold: float
) -> pd.DataFrame:
    """Fit a line to each of the series concatenated in ``x`` and ``y``.

    The loss is convex, so its derivative with respect to the intercept is monotonic, as is its derivative with
    respect to the slope at the optimal intercept. Two nested bisections therefore always reach the optimum, even
    when every residual is large and iteratively reweighted least squares would converge slowly.
    """
    offsets = np.cumsum(sizes) - sizes
    x_min = np.minimum.reduceat(x, offsets)
    x_max = np.maximum.reduceat(x, offsets)
    scaled_x = (x - x_min.repeat(sizes)) / (x_max - x_min).repeat(sizes)

    def fit_intercept(scaled_slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        detrended = y - scaled_slope.repeat(sizes) * scaled_x
        scaled_intercept = _bisect(
            lambda candidate: np.add.reduceat(
                (detrended - candidate.repeat(sizes)).clip(-threshold, threshold),
                offsets,
            ),
            np.minimum.reduceat(detrended, offsets),
            np.maximum.reduceat(detrended, offsets),
        )
        return scaled_intercept, detrended - scaled_intercept.repeat(sizes)

    def negative_slope_gradient(scaled_slope: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            fit_intercept(scaled_slope)[1].clip(-threshold, threshold) * scaled_x,
            offsets,
        )

    # Beyond this slope, the loss at one endpoint alone exceeds the total loss of a horizontal line.
    y_range = np.maximum.reduceat(y, offsets) - np.minimum.reduceat(y, offsets)
    slope_bound = (2 * sizes + 1) * y_range + threshold
    scaled_slope = _bisect(negative_slope_gradient, -slope_bound, slope_bound)

    scaled_intercept, residuals = fit_intercept(scaled_slope)
    clipped = np.minimum(np.abs(residuals), threshold)
    losses = clipped * (np.abs(residuals) - clipped / 2)
    slope = scaled_slope / (x_max - x_min)
    return pd.DataFrame(
        {
            "slope": slope,
            "intercept": scaled_intercept - slope * x_min,
            "mean_loss": np.add.reduceat(losses, offsets) / sizes,
        }
    )


def _bisect(
    func: Callable[[np.ndarray], np.ndarray], low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Find the elementwise roots of a non-increasing function by bisection."""
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        root_is_above = func(mid) > 0
        low = np.where(root_is_above, mid, low)
        high = np.where(root_is_above, high, mid)
    return (low + high) / 2
