"""Fetch from the weather and plant services and write the raw responses to the landing zone.

A *cycle* identifies one scheduled fetch, such as ``2026-10-26T23``. Rerunning a cycle only sends
requests that do not yet have a successful response in its directory.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.joins import hot_key_join
from sunledger.operators.upsert import latest_per_key
from sunledger.settings import require_settings
from sunledger.sources import plant_service, weather_service
from sunledger.sources.web import HTTP_OK, Client, fetch_and_land

FETCHED = "fetched"
PARTIALLY_FETCHED = "partial"
FETCH_FAILED = "fetch_failed"
CONFIG_ERROR = "config_error"
IDLE = "idle"

log = logging.getLogger(__name__)


def fetch_weather(
    sites: DataFrame, client: Client, landing: str, cycle: str, tasks: int | None = None
) -> DataFrame:
    """Fetch hourly weather for every site and return the call log. Sites with identical settings share a request.

    The log uses the payload log schema, so the weather load and streaming jobs can read ``landing`` directly.
    """
    require_settings(landing=landing, cycle=cycle)
    settings = weather_service.resolve_request_settings(sites)
    for missing, n_sites in (
        settings.where("missing IS NOT NULL").groupBy("missing").count().collect()
    ):
        log.warning(
            "not requesting weather for %d site(s) without %s", n_sites, missing
        )
    requests = weather_service.build_weather_requests(settings)
    return fetch_and_land(
        requests, weather_service.REQUEST_KEY, client, f"{landing}/{cycle}", tasks
    )


def get_weather_outcomes(sites: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each site's weather request settings, ``outcome`` and response."""
    join_keys = weather_service.REQUEST_KEY
    is_success = F.col("answered")
    final_attempts = _get_final_attempts(calls, join_keys, "fetch_id", "payload")
    return hot_key_join(
        weather_service.resolve_request_settings(sites),
        final_attempts,
        join_keys,
        None,
        ["site_id"],
        "left",
    ).select(
        "site_id",
        *weather_service.REQUEST_DEFAULTS,
        F.when(F.isnotnull("missing"), CONFIG_ERROR)
        .when(is_success, FETCHED)
        .otherwise(FETCH_FAILED)
        .alias("outcome"),
        F.coalesce("attempt", F.lit(0)).alias("attempts"),
        F.when(is_success, F.col("fetch_id")).alias("fetch_id"),
        F.when(is_success, F.col("payload")).alias("payload"),
    )


def fetch_telemetry(
    sites: DataFrame,
    devices: DataFrame,
    days: Sequence[date],
    client: Client,
    landing: str,
    cycle: str,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch the given days of device telemetry for every site in ``sites`` and return the call log."""
    require_settings(token=client.token, landing=landing, cycle=cycle)
    if (
        n_unmatched_sites := devices.select("site_id")
        .distinct()
        .join(sites, "site_id", "left_anti")
        .count()
    ):
        log.warning(
            "not requesting telemetry for the devices of %d unlisted site(s)",
            n_unmatched_sites,
        )
    requests = plant_service.build_telemetry_requests(sites, devices, days)
    return fetch_and_land(
        requests, plant_service.REQUEST_KEY, client, f"{landing}/{cycle}", tasks
    )


def get_telemetry_outcomes(
    sites: DataFrame, devices: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return the fetch outcome, request counts and landed bytes for each site in ``sites`` or ``devices``."""
    site_stats = (
        _get_final_attempts(
            calls, plant_service.REQUEST_KEY, "octet_length(payload) AS bytes"
        )
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if("answered").alias("n_answered"),
            F.sum("attempt").alias("attempts"),
            F.expr("sum(bytes) FILTER (WHERE answered) AS landed_bytes"),
        )
    )
    registered_sites = sites.selectExpr("site_id", "site_id IS NOT NULL AS listed")
    all_sites = registered_sites.union(devices.selectExpr("site_id", "false"))
    all_sites = all_sites.groupBy("site_id").agg(F.bool_or("listed").alias("listed"))
    outcome = (
        F.when(~F.col("listed"), CONFIG_ERROR)
        .when(F.isnull("n_requests"), IDLE)
        .when(F.col("n_answered") == F.col("n_requests"), FETCHED)
        .when(F.col("n_answered") > 0, PARTIALLY_FETCHED)
        .otherwise(FETCH_FAILED)
    )
    count_cols = site_stats.drop("site_id").columns
    return (
        all_sites.join(site_stats, "site_id", "left")
        .select("site_id", outcome.alias("outcome"), *count_cols)
        .fillna(0, count_cols)
    )


def filter_answered_calls(calls: DataFrame) -> DataFrame:
    """Return the calls with HTTP status 200, regardless of the response body."""
    return calls.where(F.col("http_status") == HTTP_OK)


def all_fetched(outcomes: DataFrame) -> bool:
    """Log site counts by outcome and return whether every request sent was successful."""
    site_counts = dict(outcomes.groupBy("outcome").count().collect())
    log.info("sites by outcome: %s", site_counts)
    return not site_counts.keys() & {PARTIALLY_FETCHED, FETCH_FAILED}


def _get_final_attempts(
    calls: DataFrame, key_cols: Sequence[str], *exprs: str
) -> DataFrame:
    """Return each request's successful call, or its latest if none succeeded, with ``attempt`` and ``exprs``."""
    attempts = calls.selectExpr(
        *key_cols,
        f"http_status <=> {HTTP_OK} AS answered",
        "landed_at",
        "attempt",
        *exprs,
    )
    return latest_per_key(attempts, key_cols, ["answered", "landed_at", "attempt"])
