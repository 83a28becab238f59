"""Accuracy metrics for daily production forecasts. Error is defined as actual minus forecast.

``forecasts`` contains site, day and ``forecast_kwh`` from any source: an external provider
(via ``get_effective_forecasts``) or this library's model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import day_start
from sunledger.functions.measures import (
    EPSILON,
    clip_at_zero,
    error_band,
    divide_if_positive,
)
from sunledger.operators.upsert import latest_per_key
from sunledger.plans.forecast import trailing_days_window
from sunledger.plans.production import SITE_DAY

DASHBOARD_DAYS = 30


def get_effective_forecasts(issued_forecasts: DataFrame) -> DataFrame:
    """Return the latest non-null forecast per site and day that was issued before the day started."""
    eligible = issued_forecasts.where(
        F.isnotnull("issued_kwh") & (F.col("issued_at") < day_start("date_day"))
    )
    return latest_per_key(eligible, SITE_DAY, ["issued_at", "forecast_id"]).selectExpr(
        *SITE_DAY, "issued_kwh AS forecast_kwh"
    )


def compute_daily_errors(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute the error (kWh, percent of actual and colour band) for site-days with an actual and a forecast."""
    return (
        actuals.join(forecasts.where("forecast_kwh IS NOT NULL"), SITE_DAY)
        .selectExpr(
            *SITE_DAY,
            "actual_kwh",
            "forecast_kwh",
            "actual_kwh - forecast_kwh AS error_kwh",
        )
        .withColumns(
            {
                "error_pct": F.expr("try_divide(100 * error_kwh, actual_kwh)"),
                "band": error_band("error_kwh"),
            }
        )
    )


def compute_site_metrics(errors: DataFrame) -> DataFrame:
    """Compute each site's mean absolute error (MAE) and bias over all scored days."""
    mae = F.avg(F.abs("error_kwh"))
    return (
        errors.groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            mae.alias("mae_kwh"),
            F.avg("error_kwh").alias("bias_kwh"),
            divide_if_positive(100 * mae, F.avg("actual_kwh")).alias("mae_pct"),
        )
        .withColumn("band", error_band("mae_kwh"))
    )


def compare_forecasters(
    internal_forecasts: DataFrame, external_forecasts: DataFrame
) -> DataFrame:
    """Compute the per-site MAE of two forecasters and of their average, over the days both cover.

    ``internal_forecasts`` must contain the actuals as well as this library's forecasts.
    """
    return (
        internal_forecasts.join(
            external_forecasts.withColumnRenamed("forecast_kwh", "outside_kwh"),
            SITE_DAY,
        )
        .selectExpr(
            "site_id",
            "actual_kwh - forecast_kwh AS own",
            "actual_kwh - outside_kwh AS outside",
        )
        .dropna()
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.expr("avg(abs(own)) AS own_mae_kwh"),
            F.expr("avg(abs(outside)) AS outside_mae_kwh"),
            F.expr("avg(abs(own + outside) / 2) AS averaged_mae_kwh"),
        )
    )


def _in_date_window(today: date | None, start_offset: int, end_offset: int) -> Column:
    return F.col("date_day").between(
        F.date_add(F.lit(today), start_offset), F.date_add(F.lit(today), end_offset)
    )


def get_recent_series(
    actuals: DataFrame,
    forecasts: DataFrame,
    today: date | None,
    lookback_days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Outer-join actuals and forecasts for today and the previous ``lookback_days``. Missing values stay null."""
    is_recent = _in_date_window(today, -lookback_days, 0)
    return actuals.where(is_recent).join(forecasts.where(is_recent), SITE_DAY, "full")


def compute_site_kpis(
    sites: DataFrame,
    actuals: DataFrame,
    forecasts: DataFrame,
    today: date | None,
    lookback_days: int = DASHBOARD_DAYS,
) -> DataFrame:
    """Compute each site's MAE over the ``lookback_days`` before today, latest errors and forecast for tomorrow."""
    error_metrics = (
        compute_daily_errors(
            actuals, forecasts.where(_in_date_window(today, -lookback_days, -1))
        )
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            F.avg(F.abs("error_kwh")).alias("mae_kwh"),
            F.max_by("error_kwh", "date_day").alias("last_error_kwh"),
            F.expr(
                "max_by(error_pct, date_day) FILTER (WHERE error_pct IS NOT NULL) AS last_error_pct"
            ),
        )
    )
    next_day_forecasts = forecasts.where(_in_date_window(today, 1, 1)).selectExpr(
        "site_id", "forecast_kwh AS tomorrow_kwh"
    )
    return (
        sites.join(error_metrics, "site_id", "left")
        .join(next_day_forecasts, "site_id", "left")
        .fillna(0, "n_days")
        .withColumn("band", error_band("mae_kwh"))
        .select(
            "site_id",
            "site_name",
            "n_days",
            "mae_kwh",
            "band",
            "last_error_kwh",
            "last_error_pct",
            "tomorrow_kwh",
        )
    )


def compute_rolling_mae(
    errors: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute the rolling MAE over calendar-day windows ending on each scored day, inclusive."""
    metric_columns = []
    for days in window_sizes:
        window = trailing_days_window(days - 1, 0)
        metric_columns.append(F.avg("miss_kwh").over(window).alias(f"mae_{days}d_kwh"))
        metric_columns.append(
            F.count("*").over(window).cast("int").alias(f"n_days_{days}d")
        )
    return errors.withColumn("miss_kwh", F.abs("error_kwh")).select(
        *SITE_DAY, *metric_columns
    )


def get_worst_forecast_days(
    errors: DataFrame, site_weather: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return each site's ``top_n`` days by absolute error, with cloud cover. Earlier days rank first in a tie."""
    rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy(F.abs("error_kwh").desc(), "date_day")
    )
    return (
        errors.withColumn("miss_rank", rank)
        .where(F.col("miss_rank") <= top_n)
        .join(site_weather, SITE_DAY, "left")
        .select("site_id", "miss_rank", "date_day", "error_kwh", "mean_cloud_cover_pct")
    )


def _join_forecasts_with_actuals(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    return forecasts.join(actuals, SITE_DAY, "left").withColumn(
        "error_kwh", F.expr("actual_kwh - forecast_kwh")
    )


def compute_prediction_intervals(
    actuals: DataFrame,
    forecasts: DataFrame,
    quantiles: tuple[float, float] = (0.1, 0.9),
    history_days: int = 30,
    min_errors: int = 10,
) -> DataFrame:
    """Compute prediction intervals from each site's recent error quantiles and flag whether they cover the actual."""

    def compute_bound(quantile: float) -> Column:
        position = quantile * (F.col("n_errors") - 1)
        lower_error, upper_error = (
            F.get("errors", index.cast("int"))
            for index in (F.floor(position), F.ceil(position))
        )
        error = lower_error + (upper_error - lower_error) * (
            position - F.floor(position)
        )
        return F.when(
            F.col("n_errors") >= min_errors, clip_at_zero(F.col("forecast_kwh") + error)
        )

    is_covered = F.col("actual_kwh").between(
        F.col("lower_kwh") - EPSILON, F.col("upper_kwh") + EPSILON
    )
    return (
        _join_forecasts_with_actuals(actuals, forecasts)
        .withColumn(
            "errors",
            F.sort_array(
                F.collect_list("error_kwh").over(trailing_days_window(history_days, 1))
            ),
        )
        .withColumn("n_errors", F.size("errors"))
        .withColumns(
            {
                "lower_kwh": compute_bound(quantiles[0]),
                "upper_kwh": compute_bound(quantiles[1]),
            }
        )
        .select(
            *SITE_DAY,
            "forecast_kwh",
            "n_errors",
            "lower_kwh",
            "upper_kwh",
            is_covered.alias("covered"),
        )
    )


def apply_bias_correction(
    actuals: DataFrame, forecasts: DataFrame, alpha: float = 0.2
) -> DataFrame:
    """Adjust each forecast by the exponentially smoothed error of the site's previous days.

    The recurrence is folded over an array with one entry per day, so its size is bounded by the date range.
    """

    def append_next_bias(biases: Column, error: Column) -> Column:
        bias = F.element_at(biases, -1)
        return F.array_append(
            biases, F.coalesce((1 - alpha) * bias + alpha * error, bias)
        )

    return (
        _join_forecasts_with_actuals(actuals, forecasts)
        .groupBy("site_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date_day", "forecast_kwh", "error_kwh"))
            ).alias("days")
        )
        .withColumn(
            "biases",
            F.aggregate("days.error_kwh", F.array(F.lit(0.0)), append_next_bias),
        )
        .select("site_id", "biases", F.posexplode("days").alias("position", "day"))
        .selectExpr(
            "site_id",
            "day.date_day",
            "day.forecast_kwh",
            "biases[position] AS bias_kwh",
        )
        .withColumn("corrected_kwh", clip_at_zero(F.expr("forecast_kwh + bias_kwh")))
    )
