"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Exit codes: 0 success, 1 job failure, 2 invalid settings, 3 job completed but a data quality check or fetch failed.
"""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs import (
    dashboard,
    fetch,
    forecast,
    ingest,
    issues,
    medallion,
    production,
    quality,
    services,
    transfer,
    transform,
)
from sunledger.jobs.hourly_gold import flush_readings
from sunledger.learning.daily import train_and_forecast
from sunledger.plans.accuracy import get_effective_forecasts
from sunledger.plans.forecast import DEFAULT_HISTORY_DAYS
from sunledger.plans.issues import Arrivals
from sunledger.plans.production import aggregate_daily_actuals
from sunledger.plans.star import DEFAULT_LOOKBACK
from sunledger.plans.telemetry import PV_POWER, get_metric_samples
from sunledger.queries.index import QUERIES
from sunledger.session import checkpoint
from sunledger.settings import SettingsError, require_settings
from sunledger.sources import inputs, plant_service, tables
from sunledger.sources.database import CONNECTIONS, Database
from sunledger.sources.warehouse import Warehouse
from sunledger.sources.web import HttpClient
from sunledger.streaming import telemetry as telemetry_streams
from sunledger.streaming import weather as weather_streams

EXIT_OK, EXIT_FAILED, EXIT_BAD_SETTINGS, EXIT_BAD_DATA = range(4)

# Read secrets from environment variables to keep them out of process listings.
TOKEN_VARIABLE = "SUNLEDGER_PLANT_TOKEN"
PASSWORD_VARIABLE = "SUNLEDGER_DB_PASSWORD"

log = logging.getLogger("sunledger")

Arguments = argparse.Namespace
# A command returns ``False`` if it completed but a data quality check or fetch failed.
Command = Callable[[SparkSession, Arguments], bool | None]


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "warehouse": {"help": "root folder of the tables"},
    "prefix": {"default": "", "help": "put before every table name"},
    "namespace-suffix": {
        "default": "",
        "help": "put after bronze, silver and gold in the catalog",
    },
    "sites": {"help": "Parquet with the sites"},
    "devices": {"help": "Parquet with the device register"},
    "payloads": {"help": "folder of landed weather answers"},
    "readings": {"help": "folder of batches of flattened weather readings"},
    "telemetry": {"help": "folder of the plant feed"},
    "answers": {"help": "folder of landed plant service answers"},
    "stored": {"help": "Parquet copy of bronze weather"},
    "issued": {
        "help": "Parquet with an outside forecaster's forecasts (default: the warehouse's own issues)"
    },
    "url": {"help": "address of the service, or JDBC URL of the database"},
    "plant-url": {"help": "address of the plant service"},
    "plain": {"help": "Parquet with readings that carry no arrival time"},
    "table": {
        "default": tables.BRONZE_WEATHER.name,
        "help": "name of the bronze table",
    },
    "now": {
        "type": instant,
        "help": "the time that the run counts as (default: the clock)",
    },
    "at": {
        "type": instant,
        "nargs": "+",
        "metavar": "TIME",
        "help": "the issue times (default: the clock)",
    },
    "landing": {"help": "folder for the raw answers"},
    "cycle": {
        "help": "name of this fetch; a repeated cycle requests only what is missing"
    },
    "tasks": {"type": int, "help": "most requests in flight at once"},
    "days": {"type": int, "default": 2, "help": "how many days up to today to request"},
    "select": {
        "nargs": "+",
        "default": transform.MODELS,
        "metavar": "MODEL",
        "help": "the models to build",
    },
    "full-refresh": {
        "action": "store_true",
        "help": "rebuild the fact from all of bronze",
    },
    "lookback-hours": {
        "type": hours,
        "default": DEFAULT_LOOKBACK,
        "help": "how far back the fact is updated",
    },
    "history-days": {
        "type": int,
        "default": DEFAULT_HISTORY_DAYS,
        "help": "days that each forecast is fitted to",
    },
    "model": {"help": "new folder for the fitted model"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the day taken as today (default: the current UTC day)",
    },
    "user": {"help": f"database user; the password is read from {PASSWORD_VARIABLE}"},
    "source": {"help": "database table with bronze weather"},
    "target": {"help": "database table for the hourly rows"},
    "connections": {
        "type": int,
        "default": CONNECTIONS,
        "help": "parallel database connections",
    },
    "epoch-micros": {
        "action": "store_true",
        "help": "export times as BIGINT microseconds",
    },
    "every": {
        "help": "keep running with this trigger, such as '15 minutes' (default: stop when caught up)"
    },
    "flush": {
        "action": "store_true",
        "help": "all batches have landed whole, so apply the newest hour too",
    },
    "keep": {
        "type": int,
        "default": 24,
        "help": "how many versions of each table must stay readable",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder with the input tables, each as NAME.parquet"},
    "output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
}
_NAMING = ("prefix", "namespace-suffix")
_COMMANDS: list[tuple[Command, Sequence[str], Sequence[str]]] = []


def _register_command(
    required: str, optional: str = ""
) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name, with its required and optional arguments."""

    def register(handler: Command) -> Command:
        naming_options = _NAMING if "warehouse" in required.split() else ()
        _COMMANDS.append(
            (handler, required.split(), [*optional.split(), *naming_options])
        )
        return handler

    return register


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.prefix, args.namespace_suffix)


def _require_loaded_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    """Return the warehouse, raising if bronze weather is missing so a mistyped path is not a silent no-op."""
    warehouse = _warehouse(spark, args)
    bronze = warehouse.table(tables.BRONZE_WEATHER)
    if not bronze.exists:
        raise SettingsError(
            f"{args.warehouse} holds no {bronze.name}; load or restore weather first"
        )
    return warehouse


def _resolve_as_of_date(args: Arguments) -> date:
    return args.as_of or datetime.now(timezone.utc).date()


def _build_database(args: Arguments, epoch_micros: bool = False) -> Database:
    return Database(
        args.url, args.user, os.environ.get(PASSWORD_VARIABLE), epoch_micros
    )


def _read_weather_feeds(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame | None, DataFrame | None]:
    require_settings(payloads_or_readings=args.payloads or args.readings)
    return (
        inputs.PAYLOADS.read(spark, args.payloads) if args.payloads else None,
        inputs.READINGS.read(spark, args.readings) if args.readings else None,
    )


def _read_telemetry_feeds(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame | None, DataFrame | None]:
    require_settings(telemetry_or_answers=args.telemetry or args.answers)
    return (
        inputs.TELEMETRY.read(spark, args.telemetry) if args.telemetry else None,
        (
            plant_service.PLANT_RESPONSES.read(spark, args.answers)
            if args.answers
            else None
        ),
    )


def _read_pipeline_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, medallion.Feeds]:
    feeds = medallion.Feeds(
        *_read_telemetry_feeds(spark, args), *_read_weather_feeds(spark, args)
    )
    return inputs.SITES.read(spark, args.sites), feeds


def _read_forecasts(warehouse: Warehouse, args: Arguments) -> DataFrame:
    if args.issued:
        return get_effective_forecasts(
            inputs.ISSUED_FORECASTS.read(warehouse.spark, args.issued)
        )
    return issues.standing_issues(warehouse)


def _build_plant_client(url: str) -> HttpClient:
    token = os.environ.get(TOKEN_VARIABLE)
    require_settings(**{TOKEN_VARIABLE: token})
    return HttpClient(url, token)


def _read_plant_request_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame, list[date]]:
    days = [
        _resolve_as_of_date(args) - timedelta(days=offset)
        for offset in range(args.days)
    ]
    return (
        inputs.SITES.read(spark, args.sites),
        inputs.DEVICES.read(spark, args.devices),
        days,
    )


@_register_command("sites url landing cycle", "tasks")
def fetch_weather(spark: SparkSession, args: Arguments) -> bool:
    """Fetch hourly weather for every site and write the responses to the landing zone."""
    client = HttpClient(args.url)
    sites = inputs.SITES.read(spark, args.sites)
    calls = fetch.fetch_weather(sites, client, args.landing, args.cycle, args.tasks)
    return fetch.all_fetched(fetch.get_weather_outcomes(sites, calls))


@_register_command("sites devices url landing cycle", "days as-of tasks")
def fetch_telemetry(spark: SparkSession, args: Arguments) -> bool:
    """Fetch recent days of telemetry for every site and write the responses to the landing zone."""
    client, (sites, devices, days) = _build_plant_client(
        args.url
    ), _read_plant_request_inputs(spark, args)
    calls = fetch.fetch_telemetry(
        sites, devices, days, client, args.landing, args.cycle, args.tasks
    )
    return fetch.all_fetched(fetch.get_telemetry_outcomes(sites, devices, calls))


@_register_command("warehouse sites url landing cycle", "tasks")
def load_weather(spark: SparkSession, args: Arguments) -> bool:
    """Run the hourly weather load: fetch weather for every site, land the responses and upsert them into bronze."""
    warehouse = _warehouse(spark, args)
    client = HttpClient(args.url)
    sites = inputs.SITES.read(spark, args.sites)
    return services.fetch_and_load_weather(
        warehouse, sites, client, args.landing, args.cycle, args.tasks
    ).all_fetched


@_register_command(
    "warehouse sites devices url plant-url landing cycle", "days as-of tasks"
)
def fetch_and_forecast(spark: SparkSession, args: Arguments) -> bool:
    """Fetch weather and telemetry, then run the hourly pipeline on the responses."""
    warehouse = _warehouse(spark, args)
    clients = (HttpClient(args.url), _build_plant_client(args.plant_url))
    request_inputs = _read_plant_request_inputs(spark, args)
    result = services.fetch_and_forecast(
        warehouse, *request_inputs, *clients, args.landing, args.cycle, args.tasks
    )
    return result.all_fetched and result.checks.passed


@_register_command("warehouse plain", "table now")
def load_readings(spark: SparkSession, args: Arguments) -> bool:
    """Write plain six-column readings to a bronze table, adding an ingestion timestamp."""
    result = ingest.ingest_plain_readings(
        _warehouse(spark, args), spark.read.parquet(args.plain), args.table, args.now
    )
    return not result.n_quarantined


@_register_command("warehouse", "payloads readings")
def ingest_weather(spark: SparkSession, args: Arguments) -> None:
    """Upsert landed weather responses or batches of readings into bronze."""
    ingest.ingest_weather(_warehouse(spark, args), *_read_weather_feeds(spark, args))


@_register_command("warehouse", "telemetry answers")
def ingest_telemetry(spark: SparkSession, args: Arguments) -> None:
    """Upsert the plant feed or landed responses into bronze and recompute the affected daily production."""
    production.load_telemetry(
        _warehouse(spark, args), *_read_telemetry_feeds(spark, args)
    )


@_register_command("warehouse stored")
def restore_weather(spark: SparkSession, args: Arguments) -> None:
    """Restore the bronze weather table from a Parquet snapshot."""
    ingest.restore_weather(
        _warehouse(spark, args), inputs.STORED_WEATHER.read(spark, args.stored)
    )


@_register_command("warehouse url source", "user connections")
def import_weather(spark: SparkSession, args: Arguments) -> None:
    """Replace the warehouse's bronze weather table with one imported from a database."""
    imported = transfer.import_bronze(
        spark, _build_database(args), args.source, args.connections
    )
    ingest.restore_weather(_warehouse(spark, args), checkpoint(imported))


@_register_command("warehouse", "select full-refresh lookback-hours")
def build(spark: SparkSession, args: Arguments) -> bool:
    """Build silver and gold from bronze weather, then run the data quality checks."""
    warehouse = _require_loaded_warehouse(spark, args)
    return transform.transform(
        warehouse, args.select, args.full_refresh, args.lookback_hours
    ).passed


@_register_command("warehouse")
def check(spark: SparkSession, args: Arguments) -> bool:
    """Run the data quality checks on the warehouse tables."""
    return quality.run_checks(_require_loaded_warehouse(spark, args)).passed


@_register_command("warehouse sites", "history-days")
def write_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Forecast each site's daily production from solar radiation, including the day-ahead forecast."""
    warehouse = _require_loaded_warehouse(spark, args)
    site_days = forecast.stored_site_days(
        warehouse, inputs.SITES.read(spark, args.sites)
    )
    forecast.write_forecasts(warehouse, site_days, args.history_days)


@_register_command("warehouse sites model", "as-of")
def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the fleet-wide daily model, then write its forecasts."""
    warehouse = _require_loaded_warehouse(spark, args)
    site_days = forecast.stored_site_days(
        warehouse, inputs.SITES.read(spark, args.sites)
    )
    train_and_forecast(warehouse, site_days, _resolve_as_of_date(args), args.model)


@_register_command("warehouse sites", "issued as-of")
def refresh_kpis(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the dashboard KPI table."""
    warehouse = _warehouse(spark, args)
    sites = inputs.SITES.read(spark, args.sites)
    actuals = forecast.stored_actuals(warehouse)
    dashboard.refresh_kpis(
        warehouse,
        sites,
        actuals,
        _read_forecasts(warehouse, args),
        _resolve_as_of_date(args),
    )


@_register_command("warehouse sites telemetry stored payloads", "at")
def issue_forecasts(spark: SparkSession, args: Arguments) -> None:
    """Issue day-ahead forecasts from the data available at each issue time, then score all issued forecasts."""
    warehouse = _warehouse(spark, args)
    feed = inputs.TELEMETRY.read(spark, args.telemetry)
    weather = inputs.STORED_WEATHER.read(spark, args.stored), inputs.PAYLOADS.read(
        spark, args.payloads
    )
    issue_times = args.at or datetime.now(timezone.utc)
    issues.issue_forecasts(
        warehouse,
        issue_times,
        Arrivals(feed, *weather),
        inputs.SITES.read(spark, args.sites),
    )
    issues.publish_scores(
        warehouse, aggregate_daily_actuals(get_metric_samples(feed, PV_POWER))
    )


@_register_command(
    "warehouse sites", "telemetry answers payloads readings full-refresh now"
)
def run_flow(spark: SparkSession, args: Arguments) -> bool:
    """Run the hourly pipeline: ingest both feeds, transform, validate, and forecast if the checks pass."""
    warehouse = _warehouse(spark, args)
    return medallion.run_flow(
        warehouse, *_read_pipeline_inputs(spark, args), args.full_refresh, args.now
    ).passed


@_register_command("warehouse sites", "telemetry answers payloads readings")
def smoke_test(spark: SparkSession, args: Arguments) -> bool:
    """Smoke-test the pipeline using prefixed tables, leaving production untouched."""
    counts, report = medallion.run_trial(
        _warehouse(spark, args), *_read_pipeline_inputs(spark, args)
    )
    counts.show(truncate=False)
    return report.passed


@_register_command("url source target", "user connections epoch-micros")
def transfer_hourly(spark: SparkSession, args: Arguments) -> None:
    """Transform bronze weather from a database and write the hourly rows back to that database."""
    transfer.transfer_hourly(
        spark,
        _build_database(args, args.epoch_micros),
        args.source,
        args.target,
        args.connections,
    )


@_register_command("warehouse payloads", "every")
def stream_weather(spark: SparkSession, args: Arguments) -> None:
    """Stream landed weather responses into bronze."""
    weather_streams.keep_bronze_current(
        _warehouse(spark, args), args.payloads, args.every
    ).awaitTermination()


@_register_command("warehouse readings", "every lookback-hours flush")
def stream_gold(spark: SparkSession, args: Arguments) -> None:
    """Stream landed weather readings into bronze and the star schema."""
    warehouse = _warehouse(spark, args)
    weather_streams.keep_gold_current(
        warehouse, args.readings, args.every, args.lookback_hours
    ).awaitTermination()
    if args.flush:
        flush_readings(warehouse, args.lookback_hours)


@_register_command("warehouse payloads", "every")
def stream_fetch_health(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly counts of weather API calls by outcome."""
    weather_streams.watch_fetches(
        _warehouse(spark, args), args.payloads, args.every
    ).awaitTermination()


@_register_command("warehouse telemetry", "every")
def stream_telemetry(spark: SparkSession, args: Arguments) -> None:
    """Stream telemetry into the bronze, 15-minute and daily production tables."""
    telemetry_streams.keep_telemetry_current(
        _warehouse(spark, args), args.telemetry, args.every
    ).awaitTermination()


@_register_command("warehouse telemetry payloads sites", "every")
def stream_join(spark: SparkSession, args: Arguments) -> None:
    """Stream telemetry and weather into bronze and join them by site and hour."""
    telemetry_streams.join_with_weather(
        _warehouse(spark, args),
        args.telemetry,
        args.payloads,
        lambda: inputs.SITES.read(spark, args.sites),
        args.every,
    ).awaitTermination()


@_register_command("warehouse telemetry", "issued every")
def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Finalize daily production and raise alerts when it deviates from the forecast."""
    warehouse = _warehouse(spark, args)
    telemetry_streams.raise_forecast_alerts(
        warehouse, args.telemetry, lambda: _read_forecasts(warehouse, args), args.every
    ).awaitTermination()


@_register_command("warehouse telemetry", "every")
def stream_sessions(spark: SparkSession, args: Arguments) -> None:
    """Sessionize each site's telemetry into periods of continuous reporting."""
    telemetry_streams.track_reporting_sessions(
        _warehouse(spark, args), args.telemetry, args.every
    ).awaitTermination()


@_register_command("warehouse telemetry", "every")
def stream_feed_health(spark: SparkSession, args: Arguments) -> None:
    """Maintain hourly counts of incoming telemetry."""
    telemetry_streams.watch_feed(
        _warehouse(spark, args), args.telemetry, args.every
    ).awaitTermination()


@_register_command("warehouse")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Register all stored tables and the silver view in the session catalog."""
    warehouse = _warehouse(spark, args)
    for table in warehouse.stored_tables():
        table.publish()
    transform.publish_silver(warehouse)


@_register_command("warehouse")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the batches appended to each date partition. Run daily, with no concurrent writers."""
    for table in _warehouse(spark, args).stored_tables():
        table.compact()


@_register_command("warehouse", "keep")
def list_superseded(spark: SparkSession, args: Arguments) -> None:
    """Print the directories not referenced by any recent table version, for a retention job to delete."""
    for table in _warehouse(spark, args).stored_tables():
        for folder in table.superseded_folders(args.keep):
            print(folder)


@_register_command("name data", "output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a directory of input tables."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, required, optional in _COMMANDS:
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **_OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = (
            SparkSession.builder.appName("sunledger")
            .config("spark.ui.enabled", "false")
            .getOrCreate()
        )
        checks_passed = args.run(spark, args)
    except SettingsError as exc:
        log.error("%s", exc)
        return EXIT_BAD_SETTINGS
    except Exception:
        log.exception("%s failed", args.run.__name__)
        return EXIT_FAILED
    return EXIT_BAD_DATA if checks_passed is False else EXIT_OK
