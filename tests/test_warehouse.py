"""Tests for warehouse tables: atomic overwrites, pruning and catalog registration."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sunledger.session import get_shared_folder
from sunledger.settings import SettingsError, require_settings
from sunledger.sources.catalog import CatalogEntry
from sunledger.sources.files import Folder
from sunledger.sources.tables import TableSpec
from sunledger.sources.warehouse import Warehouse
from tests.rows import assert_rows_equal, make_df
from tests.stops import stopped_at

DAILY_SPEC = TableSpec(
    "gold",
    "hourly_levels",
    {"id": "int", "day": "date", "level": "int"},
    key=("id",),
    day_column="day",
)
PARTITION_LAYOUTS = [
    DAILY_SPEC,
    replace(DAILY_SPEC, period="month"),
    replace(DAILY_SPEC, day_column=None),
]
MAY_1 = date(2026, 5, 1)
MAY_2 = date(2026, 5, 2)
JUNE_1 = date(2026, 6, 1)
STORED_ROWS = [(1, MAY_1, 10), (2, MAY_2, 20), (3, MAY_2, 30), (4, JUNE_1, 40)]
UPDATED_ROWS = [(1, MAY_1, 10), (2, MAY_2, None), (3, MAY_2, 30), (4, JUNE_1, 40)]


def rows(warehouse, values):
    return make_df(warehouse.spark, DAILY_SPEC.schema, values)


def by_name(warehouse, spec):
    return warehouse.spark.table(warehouse.table(spec).name).select(*spec.columns)


@pytest.mark.parametrize("spec", PARTITION_LAYOUTS)
def test_upsert_updates_catalog_and_preserves_earlier_snapshots(warehouse, spec):
    warehouse.table(spec).upsert(rows(warehouse, STORED_ROWS))
    snapshot_df = warehouse.read(spec)
    assert_rows_equal(by_name(warehouse, spec), STORED_ROWS)
    warehouse.table(spec).upsert(rows(warehouse, UPDATED_ROWS[1:2]))
    assert_rows_equal(warehouse.read(spec), UPDATED_ROWS)
    assert_rows_equal(by_name(warehouse, spec), UPDATED_ROWS)
    assert_rows_equal(snapshot_df, STORED_ROWS)


def test_upsert_rewrites_only_affected_partitions(warehouse):
    table = warehouse.table(DAILY_SPEC)
    table.replace(rows(warehouse, STORED_ROWS))
    unchanged_files = set(table.read([MAY_1, JUNE_1]).inputFiles())
    table.upsert(rows(warehouse, UPDATED_ROWS[1:2]))
    assert set(table.read([MAY_1, JUNE_1]).inputFiles()) == unchanged_files
    assert [
        folder.rsplit("/", 1)[1] for folder in table.superseded_folders(keep_versions=1)
    ] == ["utc_day=2026-05-02"]
    assert table.superseded_folders(keep_versions=2) == []


def test_restate_deletes_affected_keys_and_drops_empty_partitions(warehouse):
    table = warehouse.table(replace(DAILY_SPEC, key=("id", "day")))
    table.replace(rows(warehouse, STORED_ROWS))
    table.restate(
        rows(warehouse, STORED_ROWS[:2]),
        lambda *_: rows(warehouse, [(2, MAY_2, 21), (3, MAY_2, 99)]),
    )
    assert table.partitions == [MAY_2, JUNE_1]
    assert_rows_equal(
        by_name(warehouse, DAILY_SPEC), [(2, MAY_2, 21), *STORED_ROWS[2:]]
    )


def test_appends_preserve_existing_files_until_compaction(warehouse):
    spec = replace(DAILY_SPEC, key=("id", "day"), appends=True, present="level")
    table = warehouse.table(spec)
    table.append(rows(warehouse, STORED_ROWS))
    original_files = set(table.read().inputFiles())
    table.restate(
        rows(warehouse, STORED_ROWS[:2]),
        lambda *_: rows(warehouse, [(2, MAY_2, 19), (3, MAY_2, 99)]),
    )
    assert original_files < set(table.read().inputFiles())
    assert table.changed_since(1) == {MAY_1, MAY_2}
    for _ in range(2):
        assert_rows_equal(warehouse.read(spec), [(2, MAY_2, 19), *STORED_ROWS[2:]])
        assert_rows_equal(by_name(warehouse, spec), [(2, MAY_2, 19), *STORED_ROWS[2:]])
        table.compact()
    assert table.partitions == [MAY_2, JUNE_1]
    assert original_files & set(table.read().inputFiles()) == set(
        table.read([JUNE_1]).inputFiles()
    )


def test_resolves_latest_version_after_each_commit(warehouse):
    for version in range(10):
        assert warehouse.table(DAILY_SPEC).version.number == version
        warehouse.table(DAILY_SPEC).annotate({"step": version})


def test_task_failure_leaves_table_unchanged(warehouse):
    warehouse.table(DAILY_SPEC).replace(rows(warehouse, STORED_ROWS))
    failing_df = warehouse.read(DAILY_SPEC).withColumn(
        "level", F.expr("if(id = 4, raise_error('lost'), 0)")
    )
    with pytest.raises(PySparkException):
        warehouse.table(DAILY_SPEC).replace(failing_df)
    assert_rows_equal(warehouse.read(DAILY_SPEC), STORED_ROWS)


@pytest.mark.parametrize(
    ("owner", "step", "after_stop"),
    [(Folder, "create_text", STORED_ROWS), (CatalogEntry, "repoint", UPDATED_ROWS)],
)
def test_rerun_recovers_from_interrupted_commit(warehouse, owner, step, after_stop):
    warehouse.table(DAILY_SPEC).replace(rows(warehouse, STORED_ROWS))
    with stopped_at(owner, step):
        warehouse.table(DAILY_SPEC).upsert(rows(warehouse, UPDATED_ROWS[1:2]))
    assert_rows_equal(warehouse.read(DAILY_SPEC), after_stop)
    assert warehouse.table(DAILY_SPEC).superseded_folders(keep_versions=2) == []
    warehouse.table(DAILY_SPEC).upsert(rows(warehouse, UPDATED_ROWS[1:2]))
    assert_rows_equal(by_name(warehouse, DAILY_SPEC), UPDATED_ROWS)


def test_rejects_concurrent_writer(warehouse):
    first_writer = warehouse.table(DAILY_SPEC)
    second_writer = warehouse.table(DAILY_SPEC)
    first_writer.replace(rows(warehouse, STORED_ROWS))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(warehouse, []))
    assert_rows_equal(warehouse.read(DAILY_SPEC), STORED_ROWS)


def test_upsert_rejects_rows_outside_target_partitions(warehouse):
    with pytest.raises(ValueError, match="2026-06-01"):
        warehouse.table(DAILY_SPEC).upsert(rows(warehouse, STORED_ROWS), [MAY_1, MAY_2])
    assert not warehouse.table(DAILY_SPEC).exists


def test_publish_registers_existing_table_in_new_namespace(warehouse):
    warehouse.table(DAILY_SPEC).replace(rows(warehouse, STORED_ROWS))
    other_warehouse = replace(
        warehouse, namespace_suffix=f"{warehouse.namespace_suffix}_again"
    )
    other_warehouse.table(DAILY_SPEC).publish()
    assert_rows_equal(by_name(other_warehouse, DAILY_SPEC), STORED_ROWS)


def test_publish_rejects_table_name_registered_to_another_root(warehouse):
    warehouse.table(DAILY_SPEC).publish()
    with pytest.raises(SettingsError):
        replace(warehouse, root=f"{warehouse.root}-other").table(DAILY_SPEC).publish()


@pytest.mark.parametrize("prefix", ["Trial_", "1st_", "a;drop table x;", "../", "a\n"])
def test_rejects_unsafe_prefixes(spark, tmp_path, prefix):
    with pytest.raises(SettingsError):
        Warehouse(spark, str(tmp_path), prefix)


def test_error_lists_all_missing_settings():
    with pytest.raises(SettingsError, match="missing settings: landing, token$"):
        require_settings(token=None, url="somewhere", retries=0, landing=" ")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
