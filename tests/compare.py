"""Compares a query's result with that of its DuckDB reference SQL."""

import importlib
import importlib.util
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from sunledger.queries.index import QUERIES
from sunledger.sources import inputs


def get_reference_sql(query_name: str) -> str | None:
    """Return a query's reference SQL, or ``None`` if it has none."""
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for source in inputs.ALL_SOURCES:
        path = Path(data_dir, f"{source.name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(source.name)
    return connection


def assert_matches_sql(result_df: DataFrame, reference_sql: str, data_dir: str) -> int:
    """Assert that schemas and rows match, ignoring row order and within a float tolerance. Return the row count."""
    actual = result_df.toArrow()
    expected = connect(data_dir).sql(reference_sql).to_arrow_table()
    assert _normalize_schema(actual) == _normalize_schema(expected)
    pd.testing.assert_frame_equal(
        _sorted(actual.cast(expected.schema)), _sorted(expected), rtol=1e-9, atol=1e-9
    )
    return actual.num_rows


def _normalize_schema(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted(table: pa.Table) -> pd.DataFrame:
    def is_computed_float(name: str) -> bool:
        return pa.types.is_floating(table.schema.field(name).type) and name not in (
            "latitude",
            "longitude",
        )

    sort_keys = [
        (name, "ascending")
        for name in sorted(table.column_names, key=is_computed_float)
    ]
    return table.sort_by(sort_keys).to_pandas(integer_object_nulls=True)
