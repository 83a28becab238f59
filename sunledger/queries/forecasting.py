"""Queries on production forecasts and their accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import DAY, EPOCH, HOUR, period_number
from sunledger.jobs.dashboard import refresh_kpis
from sunledger.jobs.forecast import write_forecasts
from sunledger.jobs.issues import issue_forecasts, publish_scores
from sunledger.plans import accuracy, battery, forecast, revisions, weather
from sunledger.plans.issues import Arrivals
from sunledger.queries.dataset import Dataset
from sunledger.sources.warehouse import Warehouse

EVENING = 23.5 * HOUR


def next_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of radiation-based daily production forecasts per site, including tomorrow's."""
    return write_forecasts(
        Warehouse.scratch(spark), Dataset(spark, data_dir).site_days()
    )


def forecast_issue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each evening's next-day forecast run on point-in-time data, and score the issued forecasts."""
    data = Dataset(spark, data_dir)
    epoch_days = data.feed.agg(
        F.collect_set(period_number("ingested_at", DAY))
    ).first()[0]
    warehouse = Warehouse.scratch(spark)
    inputs = Arrivals(data.feed, data.bronze, data.payloads)
    issue_forecasts(
        warehouse,
        [EPOCH + day * DAY + EVENING for day in epoch_days],
        inputs,
        data.sites,
    )
    return publish_scores(warehouse, data.actuals())


def battery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which batteries will run low tomorrow, and in which hour, from the forecast and recent load."""
    data = Dataset(spark, data_dir)
    return battery.forecast_battery_charge(
        data.batteries, data.feed, data.forecasts(), data.today()
    )


def kpi_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard KPIs per site as a gold table."""
    data = Dataset(spark, data_dir)
    today = data.today()
    return refresh_kpis(
        Warehouse.scratch(spark),
        data.sites,
        data.recent_actuals(today),
        data.forecasts(),
        today,
    )


def daily_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual minus forecast production per site and day, in kWh and as a percentage."""
    return Dataset(spark, data_dir).errors()


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error (MAE) of each site's next-day forecasts over its full history."""
    return accuracy.compute_site_metrics(Dataset(spark, data_dir).errors())


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's actual and forecast production over the last 30 days, for the dashboard chart."""
    data = Dataset(spark, data_dir)
    today = data.today()
    return accuracy.get_recent_series(
        data.recent_actuals(today), data.forecasts(), today
    )


def rolling_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 7-day and 30-day forecast MAE per site."""
    return accuracy.compute_rolling_mae(Dataset(spark, data_dir).errors())


def worst_forecast_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's five days with the largest absolute forecast error, along with their cloud cover."""
    data = Dataset(spark, data_dir)
    cloud_cover = weather.join_to_sites(
        weather.aggregate_daily_weather(data.bronze, [weather.CLOUD_COVER]), data.sites
    )
    return accuracy.get_worst_forecast_days(data.errors(), cloud_cover)


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily 80% prediction intervals from each site's recent errors, and flag those covering the actual."""
    data = Dataset(spark, data_dir)
    return accuracy.compute_prediction_intervals(data.actuals(), data.forecasts())


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each site's forecasts with an exponentially smoothed estimate of their past bias."""
    data = Dataset(spark, data_dir)
    return accuracy.apply_bias_correction(data.actuals(), data.forecasts())


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the radiation-based forecast against persistence and 14-day mean baselines, per site."""
    data = Dataset(spark, data_dir)
    return forecast.score_against_baselines(data.site_radiation(), data.actuals())


def forecaster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of the radiation-based forecast, the external forecast and their average, per site."""
    data = Dataset(spark, data_dir)
    return accuracy.compare_forecasters(
        forecast.with_forecast(data.site_days()), data.forecasts()
    )


def day_ahead_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by comparing MAE using revised radiation and radiation known the evening before."""
    data = Dataset(spark, data_dir)
    day_ahead_features = revisions.compute_day_ahead_features(
        data.fetched_readings([weather.RADIATION])
    )
    return forecast.score_day_ahead_forecasts(
        data.site_days(), weather.join_to_sites(day_ahead_features, data.sites)
    )


def forecast_window_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score training windows of 7, 14, 21 and 28 days, and flag the best one for each site."""
    return forecast.score_history_lengths(Dataset(spark, data_dir).site_days())
