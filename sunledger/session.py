"""Session defaults, shared scratch space and helpers for jobs that run several actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import sunledger
from sunledger.settings import SettingsError

SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark sizes tasks by compressed bytes. A reading takes about 5 bytes on disk but 100 in a sort or hash
    # table, so the default partition sizes (128 MiB input, 64 MiB shuffle) would need gigabytes of memory and spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Scaled down with maxPartitionBytes so that a task still reads up to 32 small files.
    "spark.sql.files.openCostInBytes": "512k",
    # Let adaptive execution size the partitions of cached batches as well.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Arrow batches are held off-heap in both the JVM and Python; the default is 64 MiB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}
MAX_PARALLEL_ACTIONS = 4
# Snappy, the default for Parquet, barely compresses IDs, timestamps and tokens.
HIGH_COMPRESSION_CODEC = "zstd"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Pickle the few executor-side functions by value so that executors don't need the package installed.
    cloudpickle.register_pickle_by_value(sunledger)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="sunledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def generate_unique_suffix() -> str:
    """Return 12 random hex digits to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{generate_unique_suffix()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
