"""Registry of all queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger.queries import (
    forecasting,
    ingestion,
    learning,
    models,
    production,
    quality,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    models,
    streams,
    quality,
    weather,
    production,
    forecasting,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
