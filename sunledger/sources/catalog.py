"""Registers warehouse tables in the Spark catalog for use by views, SQL users and dashboards."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from sunledger.session import run_in_parallel
from sunledger.settings import SettingsError
from sunledger.sources.tables import WRITTEN_IN, TableSpec

# Placeholder partition name for unpartitioned tables.
WHOLE = "all"
# Separator between a partition name and the table version that appended a part to it.
PART_OF = "+"

_HOME_PROPERTY = "sunledger.home"
_VERSION_PROPERTY = "sunledger.version"


def quote_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CatalogEntry:
    """An external catalog table backed by the warehouse table at the root path ``home``."""

    spark: SparkSession
    name: str
    spec: TableSpec
    home: str

    def version(self) -> int | None:
        """Return the table version recorded in the catalog, or ``None`` if the table is not registered."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_HOME_PROPERTY) != self._fingerprint():
            raise SettingsError(
                f"{self.name} names a table outside {self.home}; choose a prefix or namespace suffix"
            )
        return int(properties[_VERSION_PROPERTY])

    def create(self) -> None:
        """Register an empty table. It is external, so the catalog never deletes its files."""
        partition_column = self.spec.partition_column
        part_ddl = ", part bigint" if self.spec.appends else ""
        self.spark.sql(f"""
            CREATE TABLE {self.name} ({self.spec.file_schema}) USING parquet
            {f"PARTITIONED BY ({partition_column} date{part_ddl})" if partition_column else ""}
            LOCATION {quote_sql_literal(self.home)}
            TBLPROPERTIES ('{_HOME_PROPERTY}' = '{self._fingerprint()}', '{_VERSION_PROPERTY}' = '0')
            """)

    def create_view(self, view_name: str) -> None:
        """Create or replace a view of the current rows of an append-only table."""
        spec, source_sql = self.spec, self.name
        if spec.has_revisions:
            partition_by = ", ".join([spec.partition_column, *spec.key])
            order_by = ", ".join(f"{name} DESC" for name in (*spec.order, WRITTEN_IN))
            source_sql = f"""(SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS age FROM {source_sql})
                WHERE age = 1 AND {spec.present or WRITTEN_IN} IS NOT NULL"""
        columns = ", ".join([*spec.columns, spec.partition_column])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {source_sql}"
        )

    def repoint(
        self,
        current_dirs: Mapping[str, str],
        target_dirs: Mapping[str, str],
        version: int,
    ) -> None:
        """Update the table's partition locations from ``current_dirs`` to ``target_dirs``.

        The version is recorded last, so an interrupted call can safely be retried.
        """

        def format_partition_spec(name: str) -> str:
            day, _, part_number = name.partition(PART_OF)
            part_clause = f", part = {part_number or 0}" if self.spec.appends else ""
            return f"PARTITION ({self.spec.partition_column} = '{day}'{part_clause})"

        changed = {
            day: quote_sql_literal(f"{self.home}/{subdir}")
            for day, subdir in target_dirs.items()
            if current_dirs.get(day) != subdir
        }
        clauses = [f"SET LOCATION {changed.pop(WHOLE)}"] if WHOLE in changed else []
        clauses += [
            f"{format_partition_spec(day)} SET LOCATION {location}"
            for day, location in changed.items()
            if day in current_dirs
        ]
        if added := [
            f"{format_partition_spec(day)} LOCATION {location}"
            for day, location in changed.items()
            if day not in current_dirs
        ]:
            clauses.append(f"ADD IF NOT EXISTS {' '.join(added)}")
        if dropped := [
            format_partition_spec(day) for day in current_dirs if day not in target_dirs
        ]:
            clauses.append(f"DROP IF EXISTS {', '.join(dropped)}")
        run_in_parallel(
            self.spark, *(partial(self._alter, clause) for clause in clauses)
        )
        self._alter(f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')")

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _fingerprint(self) -> str:
        """Hash the table path, since Spark would redact a raw path containing "url" (as in "hourly")."""
        return hashlib.sha256(self.home.encode()).hexdigest()
