"""Publish the dashboard KPIs."""

from datetime import date

from pyspark.sql import DataFrame

from sunledger.plans import accuracy
from sunledger.sources.tables import SITE_KPIS
from sunledger.sources.warehouse import Warehouse


def refresh_kpis(
    warehouse: Warehouse,
    sites: DataFrame,
    actuals: DataFrame,
    forecasts: DataFrame,
    as_of: date | None,
) -> DataFrame:
    """Overwrite and return the per-site KPI table, using ``as_of`` as the current date."""
    table = warehouse.table(SITE_KPIS)
    table.replace(accuracy.compute_site_kpis(sites, actuals, forecasts, as_of))
    return table.read()
