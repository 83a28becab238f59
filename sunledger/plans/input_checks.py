"""Data quality checks and violation reports for the input tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.functions.geo import LOCATION_COLUMNS
from sunledger.operators.checks import (
    AcceptedValues,
    Between,
    NotNull,
    Relationship,
    Tables,
    Unique,
    ValueCheck,
)
from sunledger.operators.joins import lookup_join, union_all
from sunledger.plans.payloads import READING_KEY
from sunledger.plans.readings import REQUIRED_COLUMNS
from sunledger.plans.telemetry import KNOWN_METRICS
from sunledger.sources.inputs import (
    DEVICES,
    ISSUED_FORECASTS,
    PAYLOADS,
    READINGS,
    SITES,
    STORED_WEATHER,
    TELEMETRY,
    VARIABLES,
)

# The column that identifies a row in each table.
ROW_ID_COLUMNS = {
    PAYLOADS.name: "fetch_id",
    READINGS.name: "ingest_seq",
    STORED_WEATHER.name: "id",
    TELEMETRY.name: "ingest_seq",
    SITES.name: "site_id",
}

UNIQUE_ID_CHECKS = tuple(
    Unique(table.name, ROW_ID_COLUMNS[table.name])
    for table in (PAYLOADS, READINGS, STORED_WEATHER, TELEMETRY)
)
NOT_NULL_CHECKS = (
    *(NotNull(READINGS.name, name) for name in REQUIRED_COLUMNS),
    *(
        NotNull(TELEMETRY.name, name)
        for name in ("device_id", "timestamp_utc", "metric")
    ),
    *(NotNull(SITES.name, name) for name in LOCATION_COLUMNS),
)
ACCEPTED_VALUE_CHECKS = (
    *(
        Relationship(STORED_WEATHER.name, name, VARIABLES.name, name)
        for name in ("variable_name", "unit")
    ),
    AcceptedValues(TELEMETRY.name, "metric", KNOWN_METRICS),
)
FOREIGN_KEY_CHECKS = (
    *(
        Relationship(table.name, "site_id", SITES.name, "site_id")
        for table in (TELEMETRY, ISSUED_FORECASTS, DEVICES)
    ),
    Relationship(TELEMETRY.name, "device_id", DEVICES.name, "device_id"),
)


def _union_violations(
    tables: Tables, checks: Sequence[ValueCheck], value_alias: str
) -> DataFrame:
    return union_all(
        check.violations(tables).select(
            *check.labels(), F.col("value").alias(value_alias), "n_rows"
        )
        for check in checks
    )


def find_duplicate_ids(
    tables: Tables, checks: Sequence[Unique] = UNIQUE_ID_CHECKS
) -> DataFrame:
    """Return each ``repeated_value`` that violates a uniqueness check, with its row count."""
    return _union_violations(tables, checks, "repeated_value")


def find_unaccepted_values(
    tables: Tables, checks: Sequence[ValueCheck] = ACCEPTED_VALUE_CHECKS
) -> DataFrame:
    """Return each ``bad_value`` that is not among its column's accepted values, with its row count."""
    return _union_violations(tables, checks, "bad_value")


def find_orphan_ids(
    tables: Tables, checks: Sequence[Relationship] = FOREIGN_KEY_CHECKS
) -> DataFrame:
    """Return each foreign key (``missing_value``) that has no parent row, with its row count."""
    return _union_violations(tables, checks, "missing_value")


def missing_values(
    tables: Tables, checks: Sequence[NotNull] = NOT_NULL_CHECKS
) -> DataFrame:
    """Count nulls in required columns by table, column and ``row_id``. Each table is scanned once."""

    def find_null_violations(table: str) -> DataFrame:
        table_checks = [check for check in checks if check.table == table]
        null_columns = F.array_compact(
            F.array(
                *(F.when(check.is_broken(), check.column) for check in table_checks)
            )
        )
        return (
            tables[table]
            .where(reduce(or_, (check.is_broken() for check in table_checks)))
            .select(
                F.explode(null_columns).alias("column_name"),
                F.col(ROW_ID_COLUMNS[table]).alias("row_id"),
            )
            .groupBy(F.lit(table).alias("table_name"), "column_name", "row_id")
            .agg(F.count("*").alias("n_rows"))
        )

    return union_all(
        map(find_null_violations, dict.fromkeys(check.table for check in checks))
    )


def find_out_of_range_readings(
    bronze_weather: DataFrame, variables: DataFrame
) -> DataFrame:
    """Return readings outside their variable's valid range, with the violated limit and its ``side``."""
    range_check = Between(
        STORED_WEATHER.name, "value", F.col("min_value"), F.col("max_value")
    )
    return (
        lookup_join(bronze_weather, variables.drop("unit"), ["variable_name"], ["id"])
        .where(range_check.is_broken())
        .selectExpr(
            "id",
            *READING_KEY,
            "value",
            "if(value < min_value, 'below', 'above') AS side",
            "if(value < min_value, min_value, max_value) AS limit_value",
        )
    )
