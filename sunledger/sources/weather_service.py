"""Builds requests for the hourly weather service and replays its logged responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.clock import HOUR, period_number
from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.functions.keys import format_coordinate_sql
from sunledger.functions.measures import null_column_names
from sunledger.sources.tables import METRIC_OF_VARIABLE
from sunledger.sources.web import MAX_ATTEMPTS, ReplayClient

REQUEST_DEFAULTS = {"timezone": "UTC", "past_hours": 24, "forecast_hours": 24}
REQUEST_KEY = [*LOCATION_COLUMNS, *REQUEST_DEFAULTS]


def resolve_request_settings(sites: DataFrame) -> DataFrame:
    """Return each site's settings with defaults applied. ``missing`` lists any required settings that are null."""
    missing = null_column_names(LOCATION_COLUMNS).alias("missing")
    return sites.select(
        "site_id", *LOCATION_COLUMNS, *REQUEST_DEFAULTS, missing
    ).fillna(REQUEST_DEFAULTS)


def build_weather_requests(settings: DataFrame) -> DataFrame:
    """Build one request for all known variables per distinct set of complete settings, with its lowest ``site_id``."""
    params = {
        **{name: format_coordinate_sql(name) for name in LOCATION_COLUMNS},
        "hourly": f"'{','.join(METRIC_OF_VARIABLE)}'",
        **{name: f"CAST({name} AS STRING)" for name in REQUEST_DEFAULTS},
    }
    map_entries = ", ".join(f"'{name}', {value}" for name, value in params.items())
    distinct_settings = (
        settings.where("missing IS NULL")
        .groupBy(*REQUEST_KEY)
        .agg(F.min("site_id").alias("site_id"))
    )
    return distinct_settings.selectExpr(
        "site_id", *REQUEST_KEY, f"map({map_entries}) AS params"
    )


def build_last_hour_replay_client(payloads: DataFrame) -> ReplayClient:
    """Build a client that replays, in order, the responses from each location's latest logged clock hour."""
    latest_hour_window = Window.partitionBy(*LOCATION_COLUMNS).orderBy(
        F.desc("hour"), "fetched_at", "fetch_id"
    )
    response = F.struct("http_status", "payload", "fetch_id", "fetched_at").alias(
        "answer"
    )
    recordings = (
        payloads.dropDuplicates(["fetch_id"])
        .withColumn("hour", period_number("fetched_at", HOUR))
        # Spark applies this limit in every task before the shuffle, which limits skew from locations with many calls.
        .withColumn("turn", F.row_number().over(latest_hour_window))
        .where(F.col("turn") <= MAX_ATTEMPTS)
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "hour", response))).alias(
                "calls"
            )
        )
        .selectExpr(
            *LOCATION_COLUMNS,
            "filter(calls, c -> c.hour = calls[0].hour).answer AS answers",
        )
    )
    return ReplayClient(recordings, list(LOCATION_COLUMNS))
