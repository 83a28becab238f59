"""Access to a directory of input tables and the intermediate DataFrames shared by queries."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.jobs.ingest import restore_weather
from sunledger.plans import accuracy, forecast, payloads, production, telemetry, weather
from sunledger.plans.readings import UpsertPreview, preview_upsert, validate_batches
from sunledger.sources import inputs
from sunledger.sources.warehouse import Warehouse


def _table_property(source: inputs.ParquetSource) -> property:
    return property(
        lambda data: source.load(data.spark, data.data_dir),
        doc=f"The ``{source.name}`` table.",
    )


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``data_dir``, each stored as ``NAME.parquet``."""

    spark: SparkSession
    data_dir: str

    sites = _table_property(inputs.SITES)
    devices = _table_property(inputs.DEVICES)
    variables = _table_property(inputs.VARIABLES)
    payloads = _table_property(inputs.PAYLOADS)
    readings = _table_property(inputs.READINGS)
    bronze = _table_property(inputs.STORED_WEATHER)
    feed = _table_property(inputs.TELEMETRY)
    issued = _table_property(inputs.ISSUED_FORECASTS)
    plant_log = _table_property(inputs.PLANT_LOG)
    batteries = _table_property(inputs.BATTERIES)

    def by_name(self) -> dict[str, DataFrame]:
        """Return all input tables, keyed by name."""
        return {
            source.name: source.load(self.spark, self.data_dir)
            for source in inputs.ALL_SOURCES
        }

    def today(self) -> date | None:
        """Return the latest telemetry arrival date."""
        return telemetry.get_latest_arrival_day(self.feed)

    def power(self) -> DataFrame:
        """Return the latest revision of each PV power sample."""
        return telemetry.get_metric_samples(self.feed, telemetry.PV_POWER)

    def actuals(self) -> DataFrame:
        """Return actual production per site and day."""
        return production.aggregate_daily_actuals(self.power())

    def recent_actuals(self, today: date | None) -> DataFrame:
        """Return ``actuals`` for the dashboard's date range. Older telemetry is filtered out at scan time."""
        recent_telemetry = telemetry.filter_measured_between(
            self.feed, today, -accuracy.DASHBOARD_DAYS, 0
        )
        return production.aggregate_daily_actuals(
            telemetry.get_metric_samples(recent_telemetry, telemetry.PV_POWER)
        )

    def yields(self) -> DataFrame:
        """Return production per installed kilowatt for each site and day."""
        return production.compute_daily_yields(self.power(), self.devices)

    def site_radiation(self) -> DataFrame:
        """Return daily radiation for each site in ``sites``."""
        return weather.join_to_sites(
            weather.aggregate_daily_radiation(self.bronze), self.sites
        )

    def site_weather(self) -> DataFrame:
        """Return all daily weather features for each site in ``sites``."""
        return weather.join_to_sites(
            weather.aggregate_daily_weather(self.bronze), self.sites
        )

    def site_days(self) -> DataFrame:
        """Return daily radiation for each site in ``sites``, with actual production where available."""
        return forecast.site_days(self.site_radiation(), self.actuals())

    def forecasts(self) -> DataFrame:
        """Return the latest external forecast issued before each target day."""
        return accuracy.get_effective_forecasts(self.issued)

    def errors(self) -> DataFrame:
        """Return the daily errors of the external forecasts."""
        return accuracy.compute_daily_errors(self.actuals(), self.forecasts())

    def decoded(self) -> DataFrame:
        """Return the deduplicated API call log, with each response decoded and validated."""
        return payloads.decode(self.payloads)

    def fetched_readings(self, variables: list[str] | None = None) -> DataFrame:
        """Flatten the valid logged responses into readings, optionally limited to ``variables``."""
        return payloads.flatten(self.decoded(), variables)

    def accepted_readings(self) -> DataFrame:
        """Return the rows of the pending batches that pass validation."""
        accepted, _ = validate_batches(self.readings)
        return accepted

    def upsert_preview(self) -> UpsertPreview:
        """Preview bronze weather before and after upserting the accepted readings."""
        return preview_upsert(self.bronze, self.accepted_readings())

    def warehouse_with_weather(self) -> Warehouse:
        """Create a scratch warehouse seeded with the stored bronze weather."""
        warehouse = Warehouse.scratch(self.spark)
        restore_weather(warehouse, self.bronze)
        return warehouse
