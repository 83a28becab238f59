"""Daily features, profiles and gaps of the hourly weather series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.calendar import is_daytime, season
from sunledger.functions.clock import (
    HOUR,
    MICROSECOND,
    WEEK,
    elapsed,
    utc_day,
    utc_hour,
)
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.functions.keys import LOCATION_KEY
from sunledger.operators.joins import lookup_join, salted_join
from sunledger.operators.sequences import Series, with_previous
from sunledger.plans.production import with_day
from sunledger.plans.star import (
    GRAIN,
    select_non_null_readings,
    pivot_variables,
    round_coordinates,
    stage_hourly,
)
from sunledger.sources.tables import METRIC_OF_VARIABLE

RADIATION = "shortwave_radiation"
CLOUD_COVER = "cloud_cover"
MAX_ZONE_OFFSET_HOURS = 14

# Daily forecast features, defined as SQL aggregates over the hourly metrics.
DAILY_FEATURES = {
    "sunshine_hours": "sum(sunshine_duration_s) / 3600",
    "shortwave_kwh_m2": "sum(shortwave_radiation_wm2) / 1000",
    "direct_kwh_m2": "sum(direct_radiation_wm2) / 1000",
    "mean_cloud_cover_pct": "avg(cloud_cover_pct)",
}

_SERIES = Series(
    (*LOCATION_COLUMNS, "variable_name"), "timestamp_utc", stretch=4 * WEEK
)


def daily_feature_columns() -> list[Column]:
    """Return ``DAILY_FEATURES`` as aliased aggregate columns."""
    return [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in DAILY_FEATURES.items()
    ]


def with_metrics(readings: DataFrame) -> DataFrame:
    """Add one column per metric to long-format readings, populated only on rows of the matching variable."""
    return readings.selectExpr(
        "*",
        *(
            f"if(variable_name = '{name}', value, NULL) AS {metric}"
            for name, metric in METRIC_OF_VARIABLE.items()
        ),
    )


def values_of(bronze: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Return the non-null readings of the given variables."""
    return select_non_null_readings(bronze).where(
        F.col("variable_name").isin(*variables)
    )


def pivot_hourly_weather(
    bronze: DataFrame, variables: Sequence[str] = tuple(METRIC_OF_VARIABLE)
) -> DataFrame:
    """Pivot the given variables to one row per timestamp and exact location."""
    return pivot_variables(values_of(bronze, variables)).select(
        "timestamp_utc",
        *LOCATION_COLUMNS,
        *(METRIC_OF_VARIABLE[name] for name in variables),
    )


def aggregate_daily_features(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate non-null readings into ``DAILY_FEATURES`` and ``n_hours`` per location and UTC day.

    Missing hours are not imputed and totals are not rescaled; ``n_hours`` indicates how complete a day is.
    """
    n_hours = F.count_distinct("timestamp_utc").alias("n_hours")
    return (
        with_day(with_metrics(readings))
        .groupBy(*LOCATION_COLUMNS, "date_day")
        .agg(*daily_feature_columns(), n_hours, *extra_aggs)
    )


def aggregate_daily_weather(
    bronze: DataFrame, variables: Sequence[str] = tuple(METRIC_OF_VARIABLE)
) -> DataFrame:
    """Compute ``DAILY_FEATURES`` per exact location and UTC day. Features of unselected variables are null."""
    return aggregate_daily_features(values_of(bronze, variables)).drop("n_hours")


def aggregate_daily_features_by_location_key(bronze: DataFrame) -> DataFrame:
    """Return ``aggregate_daily_features`` keyed by the star schema's ``location_key``."""
    return (
        aggregate_daily_features(round_coordinates(select_non_null_readings(bronze)))
        .selectExpr(LOCATION_KEY, "*")
        .drop(*LOCATION_COLUMNS)
    )


def aggregate_daytime_features(bronze: DataFrame) -> DataFrame:
    """Compute ``DAILY_FEATURES`` over the star schema's daytime rows, so locations that share a key count once."""
    hourly = with_day(stage_hourly(bronze.where(is_daytime("timestamp_utc"))))
    return hourly.groupBy(*LOCATION_COLUMNS, "date_day").agg(
        *daily_feature_columns(), F.count("*").alias("n_hours")
    )


def aggregate_daily_radiation(bronze: DataFrame) -> DataFrame:
    """Compute ``radiation_kwh_m2`` and ``n_hours`` for each exact location and UTC day with radiation readings."""
    return aggregate_daily_radiation_from_hourly(
        with_metrics(values_of(bronze, [RADIATION])), LOCATION_COLUMNS
    )


def aggregate_daily_radiation_from_hourly(
    hourly: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Aggregate wide-format hourly rows into daily radiation, grouped by ``location_columns``."""
    return (
        with_day(hourly.where("shortwave_radiation_wm2 IS NOT NULL"))
        .groupBy(*location_columns, "date_day")
        .agg(
            F.expr(DAILY_FEATURES["shortwave_kwh_m2"]).alias("radiation_kwh_m2"),
            F.count("*").alias("n_hours"),
        )
    )


def join_to_sites(
    weather: DataFrame, sites: DataFrame, time_column: str = "date_day"
) -> DataFrame:
    """Join weather to sites on exact coordinates, salting the join by ``time_column``."""
    return salted_join(
        weather,
        sites.select("site_id", *LOCATION_COLUMNS),
        LOCATION_COLUMNS,
        spread_by=[time_column],
    ).drop(*LOCATION_COLUMNS)


def build_seasonal_profile(bronze: DataFrame) -> DataFrame:
    """Summarize radiation and cloud cover per location, season and hour of day.

    Subtotals have ``hour_of_day`` -1, and a location's total also has the season ``all``.
    """
    readings = with_metrics(values_of(bronze, [RADIATION, CLOUD_COVER])).withColumns(
        {
            "season": season(utc_day("timestamp_utc")),
            "hour_of_day": utc_hour("timestamp_utc"),
        }
    )
    group_columns = [*LOCATION_COLUMNS, "season", "hour_of_day"]
    return (
        readings.groupingSets(
            [group_columns, group_columns[:-1], LOCATION_COLUMNS], *group_columns
        )
        .agg(
            F.avg("shortwave_radiation_wm2").alias("mean_shortwave_wm2"),
            F.max("shortwave_radiation_wm2").alias("max_shortwave_wm2"),
            F.avg("cloud_cover_pct").alias("mean_cloud_cover_pct"),
            F.count("shortwave_radiation_wm2").alias("n_shortwave"),
        )
        .fillna({"season": "all", "hour_of_day": -1})
    )


def listed(readings: DataFrame, variables: DataFrame) -> DataFrame:
    """Keep the readings whose variable is in the ``variables`` lookup table."""
    return lookup_join(readings, variables, ["variable_name"], GRAIN, "left_semi")


def _select_series(readings: DataFrame, variables: DataFrame) -> DataFrame:
    return listed(readings, variables).select(*_SERIES.key, "timestamp_utc", "value")


def find_gaps(bronze: DataFrame, variables: DataFrame) -> DataFrame:
    """Find gaps longer than an hour within each series, and count the null-valued rows in each gap."""
    non_null_timestamp = F.when(F.isnotnull("value"), F.col("timestamp_utc"))
    gap_hours = elapsed("last_before", "first_after", HOUR)
    readings, series = _SERIES.in_even_tasks(_select_series(bronze, variables))
    return (
        with_previous(readings, series, {"last_before": non_null_timestamp})
        .withColumn("first_after", non_null_timestamp)
        .where(F.isnull("first_after") | (gap_hours > 1))
        .groupBy(*series.key, "last_before")
        .agg(
            F.max("first_after").alias("first_after"),
            F.count_if(F.isnull("first_after")).alias("n_null_rows"),
        )
        .where(gap_hours > 1)
        .select(
            *_SERIES.key,
            "last_before",
            "first_after",
            (F.ceil(gap_hours) - 1).alias("missing_hours"),
            "n_null_rows",
        )
    )


def build_backfill_plan(gaps: DataFrame, sites: DataFrame, now: Column) -> DataFrame:
    """Build one request per location covering all its past and future ``gaps``, in the sites table's format.

    Each request uses the location's lowest ``site_id`` and that site's time zone, so that response timestamps
    align with the stored rows. Non-UTC requests are padded in both directions to allow for the UTC offset.
    A location without a site gets a null ``site_id`` and uses UTC.
    """
    gap_ranges = (
        gaps.withColumn("now", now)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.max(F.ceil(elapsed("last_before", "now", HOUR))).alias("past_hours"),
            F.max(F.ceil(elapsed("now", "first_after", HOUR))).alias("forecast_hours"),
            F.sum("missing_hours").alias("missing_values"),
        )
    )
    request_sites = sites.groupBy(*LOCATION_COLUMNS).agg(
        F.min("site_id").alias("site_id"), F.min_by("timezone", "site_id").alias("zone")
    )
    timezone = F.coalesce("zone", F.lit("UTC"))
    padding_hours = F.when(timezone == "UTC", 0).otherwise(MAX_ZONE_OFFSET_HOURS)
    range_columns = {
        name: F.greatest(F.col(name) + padding_hours, F.lit(0)).cast("int")
        for name in ("past_hours", "forecast_hours")
    }
    requests = gap_ranges.join(
        request_sites, list(LOCATION_COLUMNS), "left"
    ).withColumns(range_columns)
    return requests.select(
        "site_id",
        *LOCATION_COLUMNS,
        timezone.alias("timezone"),
        *range_columns,
        "missing_values",
    )


def fill_gaps(
    bronze: DataFrame, variables: DataFrame, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Return non-null readings, plus hourly values linearly interpolated between those at most ``max_gap`` apart."""
    lag_columns = {"last_at": F.col("timestamp_utc"), "last_value": F.col("value")}
    # Step 0 is the original reading; step n is n hours after the previous reading.
    steps = F.expr(f"sequence(0L, if(hours <= {max_gap / HOUR}D, ceil(hours) - 1, 0))")
    filled_timestamp_sql = (
        f"timestamp_micros(unix_micros(last_at) + step * {HOUR // MICROSECOND})"
    )
    readings, series = _SERIES.in_even_tasks(
        _select_series(select_non_null_readings(bronze), variables)
    )
    return (
        with_previous(readings, series, lag_columns)
        .withColumn("hours", elapsed("last_at", "timestamp_utc", HOUR))
        .withColumn("step", F.explode(steps))
        .selectExpr(
            f"if(step = 0, timestamp_utc, {filled_timestamp_sql}) AS timestamp_utc",
            *_SERIES.key,
            "if(step = 0, value, last_value + (value - last_value) * step / hours) AS value",
            "step > 0 AS is_filled",
        )
    )


def find_low_sun_spells(
    bronze: DataFrame,
    share_of_median: float = 0.75,
    min_hours: int = 20,
    min_days: int = 2,
) -> DataFrame:
    """Find runs of consecutive days with radiation below ``share_of_median`` times the location's median.

    A day with fewer than ``min_hours`` readings ends a run.
    """
    daily_radiation = (
        with_day(values_of(bronze, [RADIATION]))
        .groupBy(*LOCATION_COLUMNS, "date_day")
        .agg(F.sum("value").alias("wh_m2"), F.count("*").alias("n_hours"))
        .where(F.col("n_hours") >= min_hours)
    )
    location_window = Window.partitionBy(*LOCATION_COLUMNS)
    return (
        daily_radiation.withColumn(
            "median_wh_m2", F.median("wh_m2").over(location_window)
        )
        .where(F.col("wh_m2") < share_of_median * F.col("median_wh_m2"))
        .withColumn(
            "spell",
            F.unix_date("date_day")
            - F.row_number().over(location_window.orderBy("date_day")),
        )
        .groupBy(*LOCATION_COLUMNS, "spell")
        .agg(
            F.min("date_day").alias("first_day"),
            F.max("date_day").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            (F.sum("wh_m2") / 1000).alias("radiation_kwh_m2"),
        )
        .where(F.col("n_days") >= min_days)
        .drop("spell")
    )
