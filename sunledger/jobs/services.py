"""End-to-end jobs that fetch from external services and load the warehouse.

Responses are written to the landing zone and loaded from there. Rerunning a job with the same cycle therefore
skips requests that already have a response and leaves previously loaded data unchanged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from sunledger.jobs import fetch
from sunledger.jobs.ingest import LoadResult, ingest_payloads
from sunledger.jobs.medallion import Feeds, run_flow
from sunledger.jobs.quality import CheckReport
from sunledger.session import run_in_parallel
from sunledger.settings import require_settings
from sunledger.sources.warehouse import Warehouse
from sunledger.sources.web import Client


@dataclass(frozen=True)
class WeatherLoadResult:
    """Per-site fetch outcomes, whether all requests succeeded, and the bronze load result."""

    outcomes: DataFrame
    all_fetched: bool
    load: LoadResult


@dataclass(frozen=True)
class PipelineRunResult:
    """Per-site fetch outcomes for both services, whether all requests succeeded, and the data quality report."""

    weather_outcomes: DataFrame
    telemetry_outcomes: DataFrame
    all_fetched: bool
    checks: CheckReport


def fetch_and_load_weather(
    warehouse: Warehouse,
    sites: DataFrame,
    client: Client,
    landing_path: str,
    cycle: str,
    n_tasks: int | None = None,
) -> WeatherLoadResult:
    """Fetch weather for every site and upsert the readings into bronze. A failed request does not fail the job."""
    calls_df = fetch.fetch_weather(sites, client, landing_path, cycle, n_tasks)
    outcomes_df = fetch.get_weather_outcomes(sites, calls_df)
    return WeatherLoadResult(
        outcomes_df,
        fetch.all_fetched(outcomes_df),
        ingest_payloads(warehouse, fetch.filter_answered_calls(calls_df)),
    )


def fetch_and_forecast(
    warehouse: Warehouse,
    sites: DataFrame,
    devices_df: DataFrame,
    days: Sequence[date],
    weather_client: Client,
    plant_client: Client,
    landing_path: str,
    cycle: str,
    n_tasks: int | None = None,
) -> PipelineRunResult:
    """Fetch weather and the given days of telemetry, then run the hourly pipeline on the responses."""
    require_settings(token=plant_client.token, landing=landing_path, cycle=cycle)
    weather_calls_df, plant_calls_df = run_in_parallel(
        warehouse.spark,
        partial(
            fetch.fetch_weather,
            sites,
            weather_client,
            f"{landing_path}/weather",
            cycle,
            n_tasks,
        ),
        partial(
            fetch.fetch_telemetry,
            sites,
            devices_df,
            days,
            plant_client,
            f"{landing_path}/plant",
            cycle,
            n_tasks,
        ),
    )
    outcomes = fetch.get_weather_outcomes(
        sites, weather_calls_df
    ), fetch.get_telemetry_outcomes(sites, devices_df, plant_calls_df)
    fetch_succeeded = [fetch.all_fetched(outcomes_df) for outcomes_df in outcomes]
    checks = run_flow(
        warehouse,
        sites,
        Feeds(
            payloads=fetch.filter_answered_calls(weather_calls_df),
            answers=plant_calls_df,
        ),
    )
    return PipelineRunResult(*outcomes, all(fetch_succeeded), checks)
