"""An early-warning classifier for days when a site's production falls well below its recent average."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.measures import divide_if_positive
from sunledger.learning.blend import HOLDOUT_DAYS
from sunledger.plans.forecast import (
    DEFAULT_HISTORY_DAYS,
    MIN_PAIRS_FOR_REGRESSION,
    fit_linear_model,
    predict_production,
    trailing_days_window,
)
from sunledger.plans.production import SITE_DAY
from sunledger.session import checkpoint

LOW_YIELD_RATIO = 0.7
# Features are capped at this multiple of the trailing average, above which all days are equally low risk.
_SAFE_YIELD_RATIO = 1.3


def build_low_yield_examples(site_days_df: DataFrame) -> DataFrame:
    """Return site-days with enough history, labelled ``is_low``.

    The ``features`` are three estimates of the ratio of the day's production to its trailing average. They use
    same-day weather, but only telemetry from earlier days.
    """
    trailing_window = trailing_days_window(DEFAULT_HISTORY_DAYS, 1)

    def clipped_ratio(value: Column, baseline_col: str) -> Column:
        ratio = F.coalesce(divide_if_positive(value, F.col(baseline_col)), F.lit(1.0))
        return F.greatest(F.least(ratio, F.lit(_SAFE_YIELD_RATIO)), F.lit(0.0))

    median_yield_estimate = F.expr(
        "get(recent_yields, CAST(size(recent_yields) / 2 AS INT)) * radiation_kwh_m2"
    )
    features = F.array(
        clipped_ratio(F.col("radiation_kwh_m2"), "recent_radiation"),
        clipped_ratio(predict_production("line"), "recent_kwh"),
        clipped_ratio(median_yield_estimate, "recent_kwh"),
    )
    daily_yield = divide_if_positive(F.col("actual_kwh"), F.col("radiation_kwh_m2"))
    return (
        site_days_df.where("actual_kwh IS NOT NULL")
        .withColumns(
            {
                "line": fit_linear_model(DEFAULT_HISTORY_DAYS),
                "recent_kwh": F.avg("actual_kwh").over(trailing_window),
                "recent_radiation": F.avg("radiation_kwh_m2").over(trailing_window),
                "recent_yields": F.sort_array(
                    F.collect_list(daily_yield).over(trailing_window)
                ),
            }
        )
        .where(f"line.n_pairs >= {MIN_PAIRS_FOR_REGRESSION} AND recent_kwh > 0")
        .select(
            *SITE_DAY,
            (F.col("actual_kwh") < LOW_YIELD_RATIO * F.col("recent_kwh")).alias(
                "is_low"
            ),
            features.alias("features"),
        )
    )


def predict_holdout_low_yield(site_days_df: DataFrame, today: date | None) -> DataFrame:
    """Train a logistic regression on data before the holdout week and predict ``low_probability`` for that week."""
    examples_df = checkpoint(build_low_yield_examples(site_days_df)).withColumns(
        {
            "age_days": F.date_diff(F.lit(today), "date_day"),
            "label": F.col("is_low").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    training_df = examples_df.where(F.col("age_days") > HOLDOUT_DAYS)
    holdout_df = examples_df.where(F.col("age_days").between(1, HOLDOUT_DAYS))
    n_examples, n_low = training_df.agg(F.count("*"), F.count_if("is_low")).first()
    if 0 < n_low < n_examples:
        holdout_df = (
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
            .fit(training_df)
            .transform(holdout_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        probability = F.lit((n_low + 1) / (n_examples + 2))
    return holdout_df.select(*SITE_DAY, "is_low", probability.alias("low_probability"))
