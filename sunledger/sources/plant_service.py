"""Request building and response replay for the plant telemetry service.

Each request covers one device and one UTC day, so responses stay small regardless of a site's device count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.sources.inputs import ParquetSource
from sunledger.sources.web import MAX_ATTEMPTS, ReplayClient

REQUEST_KEY = ["site_id", "device_id", "date_day"]

# Landed responses, limited to the columns that the load needs.
PLANT_RESPONSES = ParquetSource(
    "plant_answers",
    "fetch_id bigint, site_id bigint, device_id bigint, date_day date, fetched_at timestamp, http_status int,"
    " payload string",
)


def build_telemetry_requests(
    sites: DataFrame, devices: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build one request per day for each registered device at the given sites."""
    params_expr = "map('site_id', string(site_id), 'device_id', string(device_id), 'day', string(date_day)) AS params"
    return (
        devices.join(sites, "site_id", "left_semi")
        .withColumn("date_day", F.explode(F.lit(sorted(set(days))).cast("array<date>")))
        .selectExpr(*REQUEST_KEY, params_expr)
    )


def get_logged_days(call_log: DataFrame) -> list[date]:
    """Return the distinct days requested in the call log, in ascending order."""
    return sorted(call_log.agg(F.collect_set("date_day")).first()[0])


def create_replay_client(
    call_log: DataFrame, token: str | None = "replay"
) -> ReplayClient:
    """Create a client that replays each request's logged responses in order. It accepts any token."""
    attempt_window = Window.partitionBy(*REQUEST_KEY).orderBy("fetched_at", "call_id")
    response = F.struct(
        "fetched_at", F.col("call_id").alias("fetch_id"), "http_status", "payload"
    )
    recordings = (
        call_log.repartition(*REQUEST_KEY)
        .dropDuplicates([*REQUEST_KEY, "call_id"])
        .withColumn("turn", F.row_number().over(attempt_window))
        .where(F.col("turn") <= MAX_ATTEMPTS)
        .groupBy(*REQUEST_KEY)
        .agg(F.sort_array(F.collect_list(response)).alias("answers"))
    )
    return ReplayClient(recordings, REQUEST_KEY, token)
