"""The silver weather model, the gold star schema built on it, and data quality checks for both."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.functions.calendar import SEASONS, calendar_parts, is_daytime, season
from sunledger.functions.clock import add_duration
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.functions.keys import (
    HOURLY_KEY,
    LOCATION_KEY,
    TIME_KEY,
    round_coordinate_sql,
)
from sunledger.operators.checks import (
    AcceptedValues,
    Between,
    NotNull,
    Relationship,
    Unique,
)
from sunledger.operators.spread import task_key
from sunledger.sources.tables import (
    DIM_LOCATION,
    DIM_TIME,
    FACT_WEATHER,
    METRIC_OF_VARIABLE,
    METRICS,
    SILVER_WEATHER_VIEW,
)

GRAIN = ("timestamp_utc", *LOCATION_COLUMNS)
DEFAULT_LOOKBACK = timedelta(hours=24)

STAR_CHECKS = (
    Unique(SILVER_WEATHER_VIEW, "meteo_hourly_key"),
    *(NotNull(SILVER_WEATHER_VIEW, name) for name in ("meteo_hourly_key", *GRAIN)),
    Unique(DIM_LOCATION.name, "location_key"),
    *(NotNull(DIM_LOCATION.name, name) for name in ("location_key", *LOCATION_COLUMNS)),
    *(Unique(DIM_TIME.name, name) for name in ("time_key", "timestamp_utc")),
    *(
        NotNull(DIM_TIME.name, name)
        for name in ("time_key", "timestamp_utc", "hour_of_day")
    ),
    Between(DIM_TIME.name, "hour_of_day", 0, 23),
    AcceptedValues(DIM_TIME.name, "season", SEASONS),
    Unique(FACT_WEATHER.name, "meteo_hourly_key"),
    *(
        NotNull(FACT_WEATHER.name, name)
        for name in ("meteo_hourly_key", "time_key", "location_key")
    ),
    Relationship(FACT_WEATHER.name, "time_key", DIM_TIME.name, "time_key"),
    Relationship(FACT_WEATHER.name, "location_key", DIM_LOCATION.name, "location_key"),
    Between(FACT_WEATHER.name, "cloud_cover_pct", 0, 100),
)

# Pivoting with conditional aggregates takes one shuffle, whereas ``pivot`` takes two.
_PIVOT_EXPRS = [
    f"max(value) FILTER (WHERE variable_name = '{name}') AS {metric}"
    for name, metric in METRIC_OF_VARIABLE.items()
]


def round_coordinates(df: DataFrame) -> DataFrame:
    """Round coordinates to the precision used in the surrogate keys."""
    return df.withColumns(
        {name: F.expr(round_coordinate_sql(name)) for name in LOCATION_COLUMNS}
    )


def select_non_null_readings(bronze: DataFrame) -> DataFrame:
    """Return readings with a non-null value, without their metadata columns."""
    return bronze.where("value IS NOT NULL").select(
        *task_key(bronze, GRAIN), "variable_name", "value"
    )


def pivot_variables(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pivot to one row per timestamp and exact location, with a column per known variable. Units are ignored."""
    return readings.groupBy(*task_key(readings, GRAIN)).agg(
        *map(F.expr, _PIVOT_EXPRS), *extra_aggs
    )


def stage_hourly(bronze: DataFrame) -> DataFrame:
    """Build silver: one keyed row per timestamp and location with a non-null value for any variable, known or not.

    Input already partitioned by day and rounded location keeps its partitioning.
    """
    return pivot_variables(
        round_coordinates(select_non_null_readings(bronze))
    ).selectExpr(HOURLY_KEY, "*")


def stage_hourly_sql(bronze_table: str) -> str:
    """Return the SQL equivalent of ``stage_hourly`` over a named table, for use in a catalog view."""
    location_exprs = ", ".join(
        f"{round_coordinate_sql(name)} AS {name}" for name in LOCATION_COLUMNS
    )
    return f"""
        SELECT {HOURLY_KEY}, * FROM (
            SELECT timestamp_utc, {location_exprs}, {", ".join(_PIVOT_EXPRS)}
            FROM {bronze_table} WHERE value IS NOT NULL GROUP BY ALL
        )"""


def dim_location(silver: DataFrame) -> DataFrame:
    """Build the location dimension: each distinct location in silver, with its surrogate key."""
    return (
        silver.select(*LOCATION_COLUMNS)
        .distinct()
        .selectExpr(LOCATION_KEY, *LOCATION_COLUMNS)
    )


def dim_time(silver: DataFrame) -> DataFrame:
    """Build the time dimension: each observed timestamp with its key and calendar attributes. Gaps are not filled."""
    return (
        silver.select("timestamp_utc")
        .distinct()
        .selectExpr(TIME_KEY, "timestamp_utc")
        .withColumns(calendar_parts("timestamp_utc"))
        .withColumns(
            {"season": season("date_day"), "is_daytime": is_daytime("timestamp_utc")}
        )
    )


def build_hourly_fact(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Build fact rows from silver, keeping ``extra_columns``. Foreign keys are computed, so no join is needed."""
    return silver.selectExpr(
        "meteo_hourly_key",
        TIME_KEY,
        LOCATION_KEY,
        "timestamp_utc",
        *METRICS,
        *extra_columns,
    )


def with_dimensions(
    fact: DataFrame, time_dim: DataFrame, location_dim: DataFrame
) -> DataFrame:
    """Join fact rows to both dimensions, replacing the keys with dimension attributes."""
    joined = fact.join(time_dim.drop("timestamp_utc"), "time_key").join(
        location_dim, "location_key"
    )
    return joined.select(
        *GRAIN, *time_dim.drop("time_key", "timestamp_utc").columns, *METRICS
    )


def get_high_water_mark(
    fact: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return one row: the latest timestamp across all locations as ``mark``, and ``mark - lookback`` as ``cutoff``.

    Forecast hours are included, so the cutoff is near the current time. Both are null for an empty fact table.
    """
    return fact.agg(F.max("timestamp_utc").alias("mark")).withColumn(
        "cutoff", add_duration("mark", -lookback)
    )


def build_incremental_fact(bronze: DataFrame, cutoff: Column) -> DataFrame:
    """Build the fact rows for an incremental run from readings strictly after the cutoff."""
    return build_hourly_fact(
        stage_hourly(bronze.where(F.col("timestamp_utc") > cutoff))
    )
