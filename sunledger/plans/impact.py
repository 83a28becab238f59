"""Analyses of the impact of weather on production.

Telemetry is aggregated to hourly or daily grain before it is joined to weather. Each site then has only a few
hundred or thousand rows per year regardless of device count, so windows can safely be partitioned by site.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.calendar import is_daytime
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.functions.measures import EPSILON, divide_if_positive
from sunledger.operators.huber import fit_huber_line
from sunledger.operators.joins import join_validity_intervals, build_validity_intervals
from sunledger.operators.spread import task_key
from sunledger.plans.production import (
    SITE_DAY,
    SITE_HOUR,
    energy_kwh,
    aggregate_hourly_actuals,
    aggregate_rated_device_days,
    with_hour,
)
from sunledger.plans.telemetry import DEVICE_KEY
from sunledger.plans.weather import (
    CLOUD_COVER,
    DAILY_FEATURES,
    RADIATION,
    join_to_sites,
    pivot_hourly_weather,
)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826
CLOUD_BAND_PCT = 20


def _has_variation(name: str) -> Column:
    return F.max(name) - F.min(name) > EPSILON


def compute_feature_correlations(
    actuals: DataFrame, site_weather: DataFrame
) -> DataFrame:
    """Compute the per-site correlation and regression slope of production against each daily weather feature."""
    pairs = (
        actuals.join(site_weather, SITE_DAY)
        .unpivot(["site_id", "actual_kwh"], list(DAILY_FEATURES), "feature", "level")
        .where("level IS NOT NULL")
    )
    slope = F.regr_slope("actual_kwh", "level")
    # ``corr`` raises an error on a constant series, even in a branch that is not taken.
    correlation = slope * F.stddev_pop("level") / F.stddev_pop("actual_kwh")
    both_vary = _has_variation("level") & _has_variation("actual_kwh")
    return pairs.groupBy("site_id", "feature").agg(
        F.when(both_vary, correlation).alias("r"),
        F.when(both_vary, slope).when(_has_variation("level"), 0.0).alias("slope"),
        F.count("*").alias("n_days"),
    )


def join_weather_asof(
    power: DataFrame,
    bronze_weather: DataFrame,
    sites: DataFrame,
    max_age: timedelta = timedelta(hours=3),
) -> DataFrame:
    """As-of join each power sample to the most recent radiation and cloud cover at its site."""
    metrics = ["shortwave_radiation_wm2", "cloud_cover_pct"]
    intervals = build_validity_intervals(
        pivot_hourly_weather(bronze_weather, [RADIATION, CLOUD_COVER]),
        LOCATION_COLUMNS,
        "timestamp_utc",
        metrics,
        max_age,
    )
    return join_validity_intervals(
        power,
        join_to_sites(intervals, sites, "span_start"),
        ["site_id"],
        "timestamp_utc",
        metrics,
    ).selectExpr(
        *DEVICE_KEY,
        "timestamp_utc",
        "value AS power_w",
        "shortwave_radiation_wm2_at AS radiation_at",
        *metrics
    )


def join_hourly_production_with_weather(
    power: DataFrame,
    weather: DataFrame,
    sites: DataFrame,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each site's hourly production to the wide-format ``weather`` row at the exact start of the hour.

    Pass a site partitioner's ``deal`` method as ``repartition`` so the aggregation and join share one shuffle.
    """
    hourly_weather = repartition(
        join_to_sites(
            weather.withColumnRenamed("timestamp_utc", "hour_start"),
            sites,
            "hour_start",
        )
    )
    return aggregate_hourly_actuals(repartition(with_hour(power))).join(
        hourly_weather, task_key(hourly_weather, SITE_HOUR)
    )


def aggregate_output_by_cloud_cover(
    power: DataFrame, bronze_weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute each site's mean daytime output per cloud cover band, and its ratio to the clear-sky band."""
    cloud_cover = pivot_hourly_weather(bronze_weather, [CLOUD_COVER]).where(
        "cloud_cover_pct BETWEEN 0 AND 100"
    )
    band = F.least(
        F.floor(F.col("cloud_cover_pct") / CLOUD_BAND_PCT) * CLOUD_BAND_PCT,
        F.lit(100 - CLOUD_BAND_PCT),
    )
    clear_sky_kwh = F.max(F.when(F.col("cloud_band") == 0, F.col("mean_kwh"))).over(
        Window.partitionBy("site_id")
    )
    return (
        join_hourly_production_with_weather(
            power.where(is_daytime("timestamp_utc")), cloud_cover, sites
        )
        .groupBy("site_id", band.cast("int").alias("cloud_band"))
        .agg(F.count("*").alias("n_hours"), F.avg("actual_kwh").alias("mean_kwh"))
        .withColumn(
            "share_of_clear", divide_if_positive(F.col("mean_kwh"), clear_sky_kwh)
        )
    )


def compute_performance_ratios(
    power: DataFrame, devices: DataFrame, site_radiation: DataFrame
) -> DataFrame:
    """Compute each charger's monthly performance ratio: energy per rated kW divided by radiation."""
    return (
        aggregate_rated_device_days(power, devices)
        .join(site_radiation, SITE_DAY)
        .groupBy(*DEVICE_KEY, F.trunc("date_day", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            energy_kwh("watts").alias("energy_kwh"),
            F.sum("radiation_kwh_m2").alias("radiation_kwh_m2"),
            (energy_kwh("watts") / (F.max("rated_w") / 1000)).alias("yield_kwh_per_kw"),
        )
        .withColumn(
            "performance_ratio",
            divide_if_positive(F.col("yield_kwh_per_kw"), F.col("radiation_kwh_m2")),
        )
    )


def detect_anomalies(
    actuals: DataFrame,
    site_radiation: DataFrame,
    z_score_threshold: float = 3.5,
    min_days: int = 10,
    min_radiation: float = 0.2,
) -> DataFrame:
    """Find days whose production-to-radiation ratio is an outlier for the site, using a robust z-score."""
    site_window = Window.partitionBy("site_id")
    deviation = F.col("ratio") - F.col("median_ratio")
    return (
        actuals.join(
            site_radiation.where(F.col("radiation_kwh_m2") >= min_radiation), SITE_DAY
        )
        .select(
            *SITE_DAY, F.try_divide("actual_kwh", "radiation_kwh_m2").alias("ratio")
        )
        .withColumns(
            {
                "median_ratio": F.median("ratio").over(site_window),
                "n_days": F.count("*").over(site_window),
            }
        )
        .withColumn(
            "spread", MAD_TO_SIGMA * F.median(F.abs(deviation)).over(site_window)
        )
        .where((F.col("n_days") >= min_days) & (F.col("spread") > EPSILON))
        .select(
            *SITE_DAY,
            "ratio",
            "median_ratio",
            F.try_divide(deviation, "spread").alias("score")
        )
        .where(F.abs("score") > z_score_threshold)
    )


def fit_robust_regressions(
    actuals: DataFrame,
    site_radiation: DataFrame,
    threshold_kwh: float = 1.0,
    min_days: int = 5,
) -> DataFrame:
    """Fit a per-site Huber regression of production on radiation, which is robust to spikes and outages."""
    return (
        actuals.join(site_radiation, SITE_DAY)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_days"),
            _has_variation("radiation_kwh_m2").alias("varies"),
            F.sort_array(
                F.collect_list(F.struct("radiation_kwh_m2", "actual_kwh"))
            ).alias("days"),
        )
        .where((F.col("n_days") >= min_days) & F.col("varies"))
        .withColumn(
            "line",
            fit_huber_line("days.radiation_kwh_m2", "days.actual_kwh", threshold_kwh),
        )
        .select("site_id", "n_days", "line.*")
    )
