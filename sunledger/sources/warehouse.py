"""Versioned bronze, silver and gold Parquet tables with atomic commits.

Plain Parquet has no transactions, so overwriting a partition in place can lose data if the job fails
mid-write. Instead, every write goes to a new directory and is committed by creating a small version
file that maps each partition to its current directory::

    <root>/bronze/meteo_raw/load-7-3f2a.../utc_day=2026-10-26/part-0000.parquet
    <root>/bronze/meteo_raw/_versions/0000000007.json

A failure at any point leaves the previous version intact. Files are never deleted or overwritten;
``Table.superseded_folders`` lists what a retention job may remove. A table supports one writer at a time.

The tables behind the 15-minute feed are too large to rewrite a daily partition for every batch, so they use
merge-on-read: each batch is appended as a new directory (a "part") of its partition, and readers take the
latest row per key until ``Table.compact`` merges the parts. A batch that is nearly as large as its partition
is merged with it on write.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.clock import utc_day
from sunledger.operators.spread import MIN_TASK_ROWS, TASK_COLUMN, DaySpread, task_key
from sunledger.operators.upsert import latest_per_key, merge
from sunledger.session import (
    HIGH_COMPRESSION_CODEC,
    cached,
    configure,
    make_scratch_path,
    generate_unique_suffix,
)
from sunledger.settings import validate_name, require_settings
from sunledger.sources.catalog import PART_OF, WHOLE, CatalogEntry, quote_sql_literal
from sunledger.sources.files import Folder
from sunledger.sources.tables import ALL, LAYERS, WRITTEN_IN, TableSpec

# A partition is compacted automatically when it has this many parts: two days' worth of 15-minute batches.
MAX_PARTS = 192
# A copy skips the shuffle if files average at least MIN_FILE_ROWS and no task sorts more than MAX_COPY_TASK_ROWS.
MIN_FILE_ROWS = 4096
MAX_COPY_TASK_ROWS = 4_000_000

CommitMetadata = Mapping[str, Any]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory.

    ``prefix`` is prepended to every table name to isolate trial runs from production.
    ``namespace_suffix`` is appended to the layer names so that several warehouses can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    namespace_suffix: str = ""

    def __post_init__(self) -> None:
        require_settings(warehouse=self.root)
        self.sql_name(LAYERS[0], "table")
        configure(self.spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(
            spark,
            make_scratch_path(spark, "warehouse"),
            namespace_suffix=f"_{generate_unique_suffix()}",
        )

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        return validate_name(layer + self.namespace_suffix)

    def sql_name(self, layer: str, name: str) -> str:
        """Return the qualified catalog name of a table or view."""
        return f"{self.namespace(layer)}.{validate_name(self.prefix + name)}"

    def create_namespaces(self, layers: Sequence[str] = LAYERS) -> None:
        """Create each layer's catalog namespace if it does not exist."""
        for layer in layers:
            location = quote_sql_literal(Folder(self.spark, f"{self.root}/{layer}").uri)
            self.spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {location}"
            )

    def table(self, spec: TableSpec) -> "Table":
        """Load a table at its current version."""
        return Table(self, spec)

    def stored_tables(self) -> list["Table"]:
        """Return the tables that have at least one committed version."""
        return [table for table in map(self.table, ALL) if table.exists]

    def read(self, spec: TableSpec, days: Collection[date] | None = None) -> DataFrame:
        """Read a table's current version, optionally limited to the partitions containing ``days``."""
        return self.table(spec).read(days)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the directory of each partition and the writer's commit metadata."""

    number: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    notes: CommitMetadata = field(default_factory=dict)


class Table:
    """A versioned table with snapshot reads: later writes do not affect DataFrames already read from it."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spec = spec
        self.name = warehouse.sql_name(spec.layer, spec.name)
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._home = Folder(
            self._spark, f"{warehouse.root}/{spec.layer}/{warehouse.prefix}{spec.name}"
        )
        self.version = self._load_version(self._newest_number())

    @property
    def exists(self) -> bool:
        """Whether the table has ever been written."""
        return self.version.number > 0

    @property
    def partitions(self) -> list[date]:
        """The start date of each non-empty partition, oldest first."""
        return sorted(
            {
                date.fromisoformat(_get_partition_name(name))
                for name in self.version.folders
                if name != WHOLE
            }
        )

    @property
    def day(self) -> Column:
        """The UTC date expression that determines a row's partition."""
        name = self.spec.day_column
        return F.col(name) if self.spec.columns[name] == "date" else utc_day(name)

    def rows_per_day(self, df: DataFrame) -> dict[date, int]:
        """Return the row count for each UTC day in ``df``."""
        return dict(df.groupBy(self.day).count().collect())

    def spread(self, df: DataFrame) -> DaySpread:
        """Plan a repartitioning of ``df`` that co-locates each key's rows and needs no further shuffle to write."""
        spec = self.spec
        series_columns = (
            spec.series
            or [name for name in spec.key if name != spec.day_column]
            or spec.key
        )
        return DaySpread.of(df, self.day, series_columns)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Distribute ``df`` across its write tasks. Columns added afterwards are never shuffled."""
        if TASK_COLUMN in df.columns:
            # Already repartitioned. Sorting now saves the writer from sorting the columns added later.
            return df.sortWithinPartitions(self._period_start, self.spec.day_column)
        # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
        return df.withColumn(TASK_COLUMN, self._period_start).hint(
            "rebalance", TASK_COLUMN
        )

    def changed_since(self, version_number: int) -> set[date]:
        """Return the partitions written or emptied since the given version."""
        changed_entries = (
            self._load_version(version_number).folders.items()
            ^ self.version.folders.items()
        )
        return {
            date.fromisoformat(_get_partition_name(name)) for name, _ in changed_entries
        }

    def read(
        self,
        days: Collection[date] | None = None,
        key_filter: Transform = lambda df: df,
    ) -> DataFrame:
        """Read the whole table, or only the partitions containing ``days``. Pruned files are never listed.

        ``key_filter`` may drop whole keys. It runs before deduplication, so the dropped rows are not shuffled.
        """
        part_counts = self._parts_per_partition()
        selected = (
            set(part_counts)
            if days is None
            else part_counts.keys() & self._partitions_of(days)
        )
        spec = self.spec
        to_dedup = {
            name for name in selected if part_counts[name] > 1 and spec.has_revisions
        }
        df = key_filter(self._files(selected - to_dedup))
        if to_dedup:
            df = df.unionByName(
                latest_per_key(
                    key_filter(self._files(to_dedup)),
                    spec.key,
                    (*spec.order, WRITTEN_IN),
                )
            )
        return (df.where(F.isnotnull(spec.present)) if spec.present else df).select(
            *spec.columns
        )

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(self._write(df), notes)

    def copy_from(
        self, source_df: DataFrame, notes: CommitMetadata | None = None
    ) -> None:
        """Overwrite the table, skipping the shuffle if ``source_df`` is already suitably partitioned.

        The source is scanned twice, so it should be cheap to read.
        """
        tagged_df = source_df.withColumn(TASK_COLUMN, F.spark_partition_id())
        n_files = F.count_distinct(self._period_start)
        task_stats_df = tagged_df.groupBy(TASK_COLUMN).agg(
            F.count("*").alias("n_rows"), n_files.alias("n_files")
        )
        skip_shuffle_expr = f"sum(n_rows) >= sum(n_files) * {MIN_FILE_ROWS} AND max(n_rows) <= {MAX_COPY_TASK_ROWS}"
        self.replace(
            (
                tagged_df
                if task_stats_df.selectExpr(skip_shuffle_expr).first()[0]
                else source_df
            ),
            notes,
        )

    def replace_partitions(
        self, df: DataFrame, days: Collection[date], notes: CommitMetadata | None = None
    ) -> None:
        """Overwrite the partitions containing ``days`` with ``df``. Other partitions keep their files."""
        replaced = self._partitions_of(days)
        written = self._write(df) if replaced else {}
        if unexpected_partitions := written.keys() - replaced:
            raise ValueError(
                f"rows for {self.name} fall outside the given days: {sorted(unexpected_partitions)}"
            )
        if replaced or notes:
            unchanged = {
                name: folder
                for name, folder in self.version.folders.items()
                if _get_partition_name(name) not in replaced
            }
            self._commit(unchanged | written, notes)

    def upsert(
        self,
        batch_df: DataFrame,
        days: Collection[date] | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Upsert a batch that has one row per key, rewriting only the affected partitions.

        If ``days`` are given, their partitions are rewritten, and the batch must fall within them.
        """
        spec = self.spec
        source_df = self._typed(batch_df)
        if not spec.day_column:
            self.replace(
                merge(self.read(), source_df, spec.key, spec.order, spec.insert_only),
                notes,
            )
            return
        with nullcontext() if batch_df.is_cached else cached(source_df):
            days = self.rows_per_day(source_df) if days is None else days
            target_df = self.read(days)
            if self._partitions_of(days) & self._parts_per_partition().keys():
                target_df, source_df = map(
                    self.spread(target_df.unionByName(source_df)).deal,
                    (target_df, source_df),
                )
            self.replace_partitions(self.merged(target_df, source_df), days, notes)

    def merged(self, target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return the result of upserting ``batch_df`` into ``target_df``.

        If either input was repartitioned by a ``DaySpread``, both must have used the same one.
        """
        spec = self.spec
        source_df = self._typed(batch_df, *task_key(batch_df, ()))
        return merge(
            target_df,
            source_df,
            task_key(source_df, spec.key),
            spec.order,
            spec.insert_only,
        )

    def append(self, batch_df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append a batch with one row per key to a merge-on-read table, without reading or rewriting existing rows."""
        self._add_parts(batch_df, (), notes)

    def append_revisions(self, df: DataFrame) -> Mapping[date, int]:
        """Append the latest row per key in ``df``, and return the input row count per day.

        A large daily partition that receives at least half as many rows as it holds is compacted in the same
        shuffle. That is cheaper than deduplicating the two parts on every read.
        """
        spec = self.spec
        next_version = self.version.number + 1
        revisions_df = df.withColumn(WRITTEN_IN, F.lit(next_version).cast("long"))
        partitioner = self.spread(revisions_df)
        new_counts = Counter(partitioner.rows_per_day)
        candidates = self._partitions_of(
            [day for day in self.partitions if new_counts[day] >= MIN_TASK_ROWS]
        )
        existing_counts = (
            self.rows_per_day(self._files(candidates)) if candidates else {}
        )
        if to_compact := self._partitions_of(
            [
                day
                for day, n_rows in existing_counts.items()
                if n_rows <= 2 * new_counts[day]
            ]
        ):
            revisions_df = self._typed(revisions_df, WRITTEN_IN).unionByName(
                self._files(to_compact)
            )
            partitioner = self.spread(revisions_df)
        partitioned_df = partitioner.deal(revisions_df)
        self._add_parts(
            latest_per_key(
                partitioned_df,
                task_key(partitioned_df, spec.key),
                (*spec.order, WRITTEN_IN),
            ),
            to_compact,
        )
        return dict(new_counts)

    def compact(self, min_parts: int = 2) -> None:
        """Rewrite each partition with at least ``min_parts`` parts as a single part, which is cheaper to read."""
        days = [
            date.fromisoformat(name)
            for name, n_parts in self._parts_per_partition().items()
            if n_parts >= min_parts
        ]
        if days:
            self.replace_partitions(self.read(days), days)

    def restate(
        self,
        affected_df: DataFrame,
        compute: Callable[[DataFrame, Transform], DataFrame],
    ) -> None:
        """Replace the rows whose keys appear in ``affected_df`` with the output of ``compute``.

        ``compute`` receives the distinct keys and a transform that repartitions rows to their keys' write tasks,
        so rows grouped after that transform are not shuffled again. Any extra keys it returns are ignored, and
        affected keys it omits are deleted. All other existing rows are unchanged.
        """
        spec, key_columns = self.spec, list(self.spec.key)
        affected_df = affected_df.select(
            *(F.col(name).cast(spec.columns[name]) for name in key_columns)
        )
        with cached(affected_df if spec.appends else affected_df.distinct()) as keys_df:
            partitioner = self.spread(keys_df)
            if not (days := partitioner.rows_per_day):
                return
            if spec.appends:
                computed_df = compute(keys_df.distinct(), partitioner.deal)
                computed_df = partitioner.deal(
                    self._typed(computed_df, *task_key(computed_df, ()))
                )
                self.append(
                    partitioner.deal(keys_df)
                    .distinct()
                    .join(computed_df, task_key(computed_df, key_columns), "left")
                )
            else:
                computed_df = compute(keys_df, lambda df: df).select(*spec.columns)
                unchanged_df = self.read(days).join(keys_df, key_columns, "left_anti")
                self.replace_partitions(
                    unchanged_df.unionByName(
                        computed_df.join(keys_df, key_columns, "left_semi")
                    ),
                    days,
                )

    def annotate(self, notes: CommitMetadata) -> None:
        """Commit metadata without changing any rows."""
        self._commit(self.version.folders, notes)

    def publish(self) -> None:
        """Publish this version to the catalog. Runs on every commit; call it directly to populate a new catalog."""
        name = f"{self.name}_parts" if self.spec.appends else self.name
        entry = CatalogEntry(self._spark, name, self.spec, self._home.uri)
        published_version = entry.version()
        if published_version is None:
            self._warehouse.create_namespaces([self.spec.layer])
            entry.create()
            published_version = 0
        if self.spec.appends and not published_version:
            entry.create_view(self.name)
        if published_version < self.version.number:
            entry.repoint(
                self._load_version(published_version).folders,
                self.version.folders,
                self.version.number,
            )

    def superseded_folders(self, keep_versions: int) -> list[str]:
        """Return directories not referenced by the last ``keep_versions`` versions, excluding in-progress writes."""
        retained_versions = range(self.version.number, 0, -1)[: max(keep_versions, 1)]
        used_folders = {
            folder
            for number in retained_versions
            for folder in self._load_version(number).folders.values()
        }
        used_load_dirs = {folder.split("/")[0] for folder in used_folders}
        superseded = []
        for load_dir in self._home.names("load-*"):
            if (
                load_dir not in used_load_dirs
                and int(load_dir.split("-")[1]) <= self.version.number
            ):
                superseded.append(load_dir)
            elif load_dir in used_load_dirs:
                superseded += sorted(
                    {
                        f"{load_dir}/{name}"
                        for name in self._home.names(f"{load_dir}/*=*")
                    }
                    - used_folders
                )
        return [f"{self._home.uri}/{folder}" for folder in superseded]

    @property
    def _period_start(self) -> Column:
        return self.day if self.spec.period == "day" else F.trunc(self.day, "month")

    def _parts_per_partition(self) -> Counter[str]:
        return Counter(map(_get_partition_name, self.version.folders))

    def _files(self, partitions: Collection[str]) -> DataFrame:
        folders = sorted(
            folder
            for name, folder in self.version.folders.items()
            if _get_partition_name(name) in partitions
        )
        if not folders:
            columns = (column.split() for column in self.spec.file_schema.split(","))
            null_columns = ", ".join(
                f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns
            )
            return self._spark.sql(f"SELECT {null_columns} WHERE false")
        paths = (f"{self._home.uri}/{folder}" for folder in folders)
        return self._spark.read.schema(self.spec.file_schema).parquet(*paths)

    def _partitions_of(self, days: Collection[date]) -> set[str]:
        return {
            (day if self.spec.period == "day" else day.replace(day=1)).isoformat()
            for day in days
        }

    def _typed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        casts = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.spec.columns.items()
        )
        return df.selectExpr(*casts, *extra_columns)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        load_dir = f"load-{self.version.number + 1}-{generate_unique_suffix()}"
        path = f"{self._home.uri}/{load_dir}"
        typed_df = self._typed(df)
        if self.spec.has_revisions:
            typed_df = typed_df.withColumn(
                WRITTEN_IN, F.lit(self.version.number + 1).cast("long")
            )
        column = self.spec.partition_column
        if not column:
            typed_df.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            return {WHOLE: load_dir}
        output_df = (
            typed_df
            if TASK_COLUMN in df.columns
            else self.laid_out(typed_df).drop(TASK_COLUMN)
        )
        output_df.withColumn(column, self._period_start).write.partitionBy(
            column
        ).parquet(path, compression=HIGH_COMPRESSION_CODEC)
        return {
            name.removeprefix(f"{column}="): f"{load_dir}/{name}"
            for name in self._home.names(f"{load_dir}/{column}=*")
        }

    def _add_parts(
        self,
        df: DataFrame,
        replaced: Collection[str],
        notes: CommitMetadata | None = None,
    ) -> None:
        next_version = self.version.number + 1
        new_parts = {
            f"{name}{PART_OF}{next_version}": folder
            for name, folder in self._write(df).items()
        }
        if new_parts or notes:
            unchanged = {
                name: folder
                for name, folder in self.version.folders.items()
                if _get_partition_name(name) not in replaced
            }
            self._commit(unchanged | new_parts, notes)
            self.compact(min_parts=MAX_PARTS)

    def _commit(self, folders: Mapping[str, str], notes: CommitMetadata | None) -> None:
        version = TableVersion(
            self.version.number + 1, folders, {**self.version.notes, **(notes or {})}
        )
        self._home.create_text(
            _get_version_path(version.number),
            json.dumps(asdict(version), indent=1, sort_keys=True),
        )
        self.version = version
        self.publish()

    def _newest_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, so no file listing is needed."""

        def is_missing(version_number: int) -> bool:
            return not self._home.exists(_get_version_path(version_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _load_version(self, version_number: int) -> TableVersion:
        return (
            TableVersion(
                **json.loads(self._home.read_text(_get_version_path(version_number)))
            )
            if version_number
            else TableVersion()
        )


def _get_partition_name(name: str) -> str:
    return name.partition(PART_OF)[0]


def _get_version_path(version_number: int) -> str:
    return f"_versions/{version_number:010d}.json"
