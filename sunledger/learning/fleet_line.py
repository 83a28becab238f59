"""A fleet-wide linear regression of daily yield, which also applies to sites without history."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.session import checkpoint

# Directions in the standardised feature space with variance below this tolerance are treated as constant.
_RANK_TOLERANCE = 1e-12


def fit_least_squares(
    examples_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> dict[str, float]:
    """Return the least-squares intercept and coefficients, using the minimum-norm solution if rank deficient.

    A single aggregation computes the means and covariances, so the driver only solves a small linear system.
    """
    columns = [*feature_cols, target_col]
    moments = examples_df.agg(
        F.array(*map(F.avg, columns)),
        F.array(
            *(
                F.covar_pop(feature, column)
                for feature in feature_cols
                for column in columns
            )
        ),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariances = covariances.reshape(len(feature_cols), len(columns))
    stddevs = np.sqrt(covariances.diagonal())
    inv_stddevs = np.divide(
        1,
        stddevs,
        out=np.zeros_like(stddevs),
        where=stddevs > _RANK_TOLERANCE * np.abs(means[:-1]),
    )
    correlations = covariances[:, :-1] * np.outer(inv_stddevs, inv_stddevs)
    slopes = (
        inv_stddevs
        * np.linalg.lstsq(
            correlations, covariances[:, -1] * inv_stddevs, rcond=_RANK_TOLERANCE
        )[0]
    )
    return {
        "intercept": float(means[-1] - slopes @ means[:-1]),
        **dict(zip(feature_cols, slopes.tolist())),
    }


def fit_regression_terms(
    site_days_df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit on site-days with no missing values and return one row per term, with the sample count and RMSE."""
    examples_df = checkpoint(site_days_df.select(*feature_cols, target_col).dropna())
    coefficients = fit_least_squares(examples_df, feature_cols, target_col)
    residual = F.col(target_col) - sum(
        (F.col(name) * coefficients[name] for name in feature_cols),
        F.lit(coefficients["intercept"]),
    )
    terms = F.array(
        *(
            F.struct(F.lit(term).alias("term"), F.lit(value).alias("coefficient"))
            for term, value in coefficients.items()
        )
    )
    return (
        examples_df.agg(
            F.count("*").alias("n_site_days"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .where("n_site_days > 0")
        .select(F.inline(terms), "n_site_days", "rmse")
    )
