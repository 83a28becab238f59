"""Next-day production forecasting and backtests.

Daily production is predicted from that day's radiation by a linear model fitted to the site's preceding days.
The target day's production is never used in its own forecast. However, the bronze table keeps only the latest
revision of each hour's weather, so backtests on it have look-ahead bias; ``score_day_ahead_forecasts`` measures it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.functions.measures import EPSILON, clip_at_zero
from sunledger.plans.production import SITE_DAY

DEFAULT_HISTORY_DAYS = 14
MIN_PAIRS_FOR_REGRESSION = 3


def trailing_days_window(
    start_days_ago: int, end_days_ago: int, extra_keys: Sequence[str] = ()
) -> WindowSpec:
    """Return a per-site window from ``start_days_ago`` through ``end_days_ago`` calendar days before each row."""
    return (
        Window.partitionBy("site_id", *extra_keys)
        .orderBy(F.unix_date("date_day"))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def fit_linear_model(history_days: int, extra_keys: Sequence[str] = ()) -> Column:
    """Fit a model to each row's prior days and return a struct of ``n_pairs``, ``method``, ``intercept`` and ``slope``.

    Falls back to mean production with too few pairs or constant radiation. With no pairs, the intercept is null.
    """
    window = trailing_days_window(history_days, 1, extra_keys)
    radiation = F.expr("if(actual_kwh IS NULL, NULL, radiation_kwh_m2)")
    actual = F.expr("if(radiation_kwh_m2 IS NULL, NULL, actual_kwh)")
    n_pairs = F.count(actual).over(window)
    can_fit_slope = (n_pairs >= MIN_PAIRS_FOR_REGRESSION) & (
        F.max(radiation).over(window) - F.min(radiation).over(window) > EPSILON
    )
    slope = F.when(
        can_fit_slope, F.regr_slope(actual, radiation).over(window)
    ).otherwise(0.0)
    return F.struct(
        n_pairs.cast("int").alias("n_pairs"),
        F.when(can_fit_slope, "regression")
        .when(n_pairs > 0, "mean")
        .otherwise("none")
        .alias("method"),
        (F.avg(actual).over(window) - slope * F.avg(radiation).over(window)).alias(
            "intercept"
        ),
        slope.alias("slope"),
    )


def predict_production(
    model_column: str, radiation_column: str = "radiation_kwh_m2"
) -> Column:
    """Predict production from radiation using a fitted linear model, clipped at zero."""
    return clip_at_zero(
        F.expr(f"{model_column}.intercept + {model_column}.slope * {radiation_column}")
    )


def site_days(site_radiation: DataFrame, actuals: DataFrame) -> DataFrame:
    """Left-join actuals onto every site-day with radiation data, including future days."""
    return site_radiation.join(actuals, SITE_DAY, "left")


def with_forecast(
    daily_data: DataFrame,
    history_days: int = DEFAULT_HISTORY_DAYS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``forecast_kwh``, ``n_pairs`` and ``method`` to ``site_days`` output, optionally versioned by ``extra_keys``."""
    return daily_data.withColumn(
        "line", fit_linear_model(history_days, extra_keys)
    ).select(
        *daily_data.columns,
        predict_production("line").alias("forecast_kwh"),
        "line.n_pairs",
        "line.method",
    )


def _mean_absolute_error(forecast: Column | str) -> Column:
    return F.avg(
        F.abs(
            F.col("actual_kwh")
            - (F.col(forecast) if isinstance(forecast, str) else forecast)
        )
    )


def _is_lowest_mae() -> Column:
    return (
        F.col("mae_kwh")
        <= F.min("mae_kwh").over(Window.partitionBy("site_id")) + EPSILON
    )


def score_against_baselines(site_radiation: DataFrame, actuals: DataFrame) -> DataFrame:
    """Score the forecast against persistence (previous day) and rolling mean baselines, on days all three cover."""
    methods = {
        "radiation": predict_production("line"),
        "persistence": F.max("actual_kwh").over(trailing_days_window(1, 1)),
        f"mean_{DEFAULT_HISTORY_DAYS}d": F.avg("actual_kwh").over(
            trailing_days_window(DEFAULT_HISTORY_DAYS, 1)
        ),
    }
    return (
        actuals.join(site_radiation, SITE_DAY, "left")
        .withColumn("line", fit_linear_model(DEFAULT_HISTORY_DAYS))
        .withColumns(methods)
        .dropna(subset=list(methods))
        .unpivot(["site_id", "actual_kwh"], list(methods), "method", "forecast_kwh")
        .groupBy("site_id", "method")
        .agg(
            F.count("*").alias("n_days"),
            _mean_absolute_error("forecast_kwh").alias("mae_kwh"),
            F.expr("sqrt(avg(pow(actual_kwh - forecast_kwh, 2))) AS rmse_kwh"),
        )
        .withColumn("is_best", _is_lowest_mae())
    )


def score_history_lengths(
    daily_data: DataFrame, window_sizes: Sequence[int] = (7, 14, 21, 28)
) -> DataFrame:
    """Score each training window on the same days and choose, per site, the shortest one with the lowest MAE."""
    candidates = F.array(
        *(
            F.struct(
                F.lit(n).alias("window_days"),
                predict_production(f"line_{n}").alias("forecast_kwh"),
            )
            for n in window_sizes
        )
    )
    best_window_size = F.min(F.when(F.col("is_best"), F.col("window_days"))).over(
        Window.partitionBy("site_id")
    )
    return (
        daily_data.where("actual_kwh IS NOT NULL")
        .withColumns({f"line_{n}": fit_linear_model(n) for n in window_sizes})
        .where(f"line_{min(window_sizes)}.n_pairs > 0")
        .select("site_id", "actual_kwh", F.inline(candidates))
        .groupBy("site_id", "window_days")
        .agg(
            F.count("*").alias("n_days"),
            _mean_absolute_error("forecast_kwh").alias("mae_kwh"),
        )
        .withColumn("is_best", _is_lowest_mae())
        .withColumn("is_chosen", F.col("window_days") == best_window_size)
        .drop("is_best")
    )


def score_day_ahead_forecasts(
    daily_data: DataFrame, day_ahead_weather: DataFrame
) -> DataFrame:
    """Compare each site's MAE using final radiation values with its MAE using those known the previous evening."""
    day_ahead_radiation = day_ahead_weather.where(
        "shortwave_kwh_m2 IS NOT NULL"
    ).select(*SITE_DAY, "shortwave_kwh_m2")
    return (
        daily_data.where("actual_kwh IS NOT NULL")
        .withColumn("line", fit_linear_model(DEFAULT_HISTORY_DAYS))
        .where("line.n_pairs > 0")
        .join(day_ahead_radiation, SITE_DAY)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            _mean_absolute_error(predict_production("line")).alias("hindsight_mae_kwh"),
            _mean_absolute_error(predict_production("line", "shortwave_kwh_m2")).alias(
                "day_ahead_mae_kwh"
            ),
        )
    )
