"""Starts streams whose micro-batches update warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sunledger.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, resuming from the warehouse checkpoint for ``name``.

    With a ``trigger_interval``, such as ``"15 minutes"``, the query keeps running; otherwise it stops after
    processing the available data. A restart can replay the last batch, so ``process_batch`` must be idempotent.
    """
    return start_with_batch_id(
        warehouse,
        name,
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        trigger_interval,
    )


def start_with_batch_id(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like ``start``, but ``process_batch`` also receives the batch ID, which is stable across retries."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{warehouse.root}/_streams/{warehouse.prefix}{name}"
        )
        .trigger(**trigger)
        .start()
    )
