"""Order-dependent operators over series that may be too long for one task.

A plain window sorts a whole series in one task. These operators split each series into time chunks (the ``stretch``
column) that are processed in parallel, and combine only one or two rows per chunk to carry state across boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sunledger.functions.clock import period_number, add_duration
from sunledger.operators.spread import TASK_COLUMN, estimate_partition_count
from sunledger.session import checkpoint

MAX_UNSPLIT_ROWS = 50_000


@dataclass(frozen=True)
class Series:
    """A series specification: rows are partitioned by ``key`` and ordered by ``time``, then ``tiebreak``.

    The ordering must be total. ``stretch`` is the duration of one chunk; ``None`` disables chunking, for series
    known to be short (see ``stretch_if_long``). Series that need a ``tiebreak`` can have any number of rows in one
    time interval, so they are range partitioned into evenly sized chunks instead.
    """

    key: Sequence[str]
    time: str
    stretch: timedelta | None
    tiebreak: Sequence[str] = ()

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add a ``stretch`` column with each row's chunk id."""
        if self.stretch and self.tiebreak:
            num_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            partitioned_df = rows.repartitionByRange(
                num_partitions, *self.key, self.time, *self.tiebreak
            )
            return checkpoint(
                partitioned_df.withColumn("stretch", F.spark_partition_id())
            )
        return rows.withColumn(
            "stretch",
            period_number(self.time, self.stretch) if self.stretch else F.lit(0),
        )

    def in_even_tasks(self, rows: DataFrame) -> tuple[DataFrame, "Series"]:
        """Repartition ``rows`` by key into bounded partitions and return them with a matching unchunked ``Series``.

        Both are returned unchanged if the input is small or a series is too long for one partition.
        """
        if not (num_partitions := estimate_partition_count(rows, self.key)):
            return rows, self
        assigned_df = rows.withColumn(
            TASK_COLUMN,
            F.pmod(F.xxhash64(*self.key), F.lit(num_partitions)).cast("int"),
        )
        return assigned_df.repartitionById(num_partitions, TASK_COLUMN), replace(
            self, key=(TASK_COLUMN, *self.key), stretch=None
        )

    def within_stretch(self) -> WindowSpec:
        """Return an ordered window over the rows of one chunk."""
        return Window.partitionBy(*self.key, "stretch").orderBy(
            self.time, *self.tiebreak
        )

    def earlier_stretches(self) -> WindowSpec:
        """Return a window over all preceding chunks, for a table with one row per chunk."""
        return (
            Window.partitionBy(*self.key)
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def stretch_if_long(
    rows: DataFrame,
    key: Sequence[str],
    stretch: timedelta,
    max_rows: int = MAX_UNSPLIT_ROWS,
) -> timedelta | None:
    """Return ``stretch`` if any key has more than ``max_rows`` rows, otherwise ``None``.

    The count is cheap, and avoids the extra shuffles of chunking when nearly every row would be its own chunk.
    """
    return (
        None
        if rows.groupBy(*key).count().where(F.col("count") > max_rows).isEmpty()
        else stretch
    )


def with_previous(
    rows: DataFrame, series: Series, values: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each of ``values`` with its last non-null value strictly before the row in its series."""
    chunked_df = series.cut(rows)
    preceding_rows = series.within_stretch().rowsBetween(Window.unboundedPreceding, -1)
    previous = {
        name: F.last(value, ignorenulls=True).over(preceding_rows)
        for name, value in values.items()
    }
    if series.stretch:
        sort_key = (
            F.struct(series.time, *series.tiebreak)
            if series.tiebreak
            else F.col(series.time)
        )
        last_per_chunk = chunked_df.groupBy(*series.key, "stretch").agg(
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in values.items()
            )
        )
        preceding_chunks = series.earlier_stretches()
        forward_filled = last_per_chunk.withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding_chunks)
                for name in values
            }
        )
        chunked_df = chunked_df.join(forward_filled, [*series.key, "stretch"], "left")
        previous = {name: F.coalesce(value, name) for name, value in previous.items()}
    return chunked_df.select(
        *rows.columns, *(value.alias(name) for name, value in previous.items())
    )


def consecutive_runs(
    rows: DataFrame,
    series: Series,
    state_col: str,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    wanted: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``state_col``, using null-safe equality.

    Each run has the series key, the state, ``started_at``, ``ended_at``, ``n_rows`` and ``next_at``,
    the timestamp of the following row. ``aggregations`` maps extra columns to functions that can be
    reapplied to partial results, such as ``min``, ``max`` or ``sum``. ``wanted`` is a filter on complete runs,
    applied as early as possible. ``piece`` breaks ties between runs with the same start time.
    """
    wanted = F.lit(True) if wanted is None else wanted
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in (aggregations or {}).items()
    ]
    output_cols = [
        *series.key,
        state_col,
        "started_at",
        "ended_at",
        "n_rows",
        "next_at",
        *(aggregations or {}),
        "piece",
    ]

    chunk_window = series.within_stretch()
    partial_runs = (
        series.cut(rows)
        .withColumns(
            {
                "opens": _is_run_start(state_col, chunk_window),
                "next_at": F.lead(series.time).over(chunk_window),
            }
        )
        .withColumn(
            "piece",
            F.count_if("opens").over(
                chunk_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*series.key, "stretch", "piece", state_col)
        .agg(
            F.min(series.time).alias("started_at"),
            F.max(series.time).alias("ended_at"),
            F.count("*").alias("n_rows"),
            _max_unless_null("next_at"),
            *agg_exprs,
        )
    )
    if not series.stretch:
        return partial_runs.where(wanted).select(*output_cols)

    # Only the first and last run of a chunk can cross a boundary. Interior runs stay partitioned by chunk.
    is_boundary_run = (F.col("piece") == 1) | F.isnull("next_at")
    merge_window = Window.partitionBy(*series.key, "inside").orderBy("stretch", "piece")
    return (
        partial_runs.where(is_boundary_run | wanted)
        .withColumn("inside", F.when(~is_boundary_run, F.col("stretch")))
        .withColumns(
            {
                "opens": (F.col("piece") > 1) | _is_run_start(state_col, merge_window),
                "next_at": F.coalesce(
                    "next_at", F.lead("started_at").over(merge_window)
                ),
            }
        )
        .withColumn(
            "run",
            F.count_if("opens").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*series.key, "inside", "run", state_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_rows").alias("n_rows"),
            F.min(F.struct("stretch", "piece")).alias("piece"),
            _max_unless_null("next_at"),
            *agg_exprs,
        )
        .where(wanted)
        .select(*output_cols)
    )


def numbered_runs(rows: DataFrame, series: Series, state_col: str) -> DataFrame:
    """Return all ``consecutive_runs`` with a 1-based ``number`` within each series."""
    runs = consecutive_runs(rows, series, state_col)
    if not series.stretch:
        return runs.withColumnRenamed("piece", "number")
    run_series = Series(series.key, "started_at", series.stretch, ["piece"])
    chunked_runs = run_series.cut(runs)
    offsets = (
        chunked_runs.groupBy(*run_series.key, "stretch")
        .count()
        .withColumn(
            "offset",
            F.coalesce(F.sum("count").over(run_series.earlier_stretches()), F.lit(0)),
        )
    )
    run_number = F.col("offset") + F.row_number().over(run_series.within_stretch())
    return chunked_runs.join(offsets, [*run_series.key, "stretch"]).select(
        *runs.drop("piece").columns, run_number.alias("number")
    )


def _is_run_start(state_col: str, window: WindowSpec) -> Column:
    return (F.row_number().over(window) == 1) | ~F.col(state_col).eqNullSafe(
        F.lag(state_col).over(window)
    )


def _max_unless_null(name: str) -> Column:
    return F.when(F.count(name) == F.count("*"), F.max(name)).alias(name)


def extend_sessions(
    sessions: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Merge new, distinct event timestamps into sessions; inactivity longer than ``gap`` starts a new session.

    Each session has the key, ``session_start``, ``session_end`` and ``n_timestamps``. Events in the same
    time bucket of length ``gap`` always share a session, so they are pre-aggregated. This bounds the
    rows per key by the number of buckets, regardless of the event rate.
    """
    partial_sessions = events.groupBy(
        *key, period_number(time_col, gap).alias("period")
    ).agg(
        F.min(time_col).alias("session_start"),
        F.max(time_col).alias("session_end"),
        F.count("*").alias("n_timestamps"),
    )
    window = Window.partitionBy(*key).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.unionByName(partial_sessions.drop("period"))
        .withColumn(
            "opens", F.col("session_start") > add_duration(max_previous_end, gap)
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_timestamps").alias("n_timestamps"),
        )
        .drop("session")
    )


def get_session_changes(
    sessions: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
) -> DataFrame:
    """Return the sessions that ``extend_sessions`` inserts or updates, plus null-valued tombstones for obsolete starts.

    Only sessions within ``gap`` of the time range of a key's new events are considered.
    """
    time_bounds = events.groupBy(*key).agg(
        add_duration(F.min(time_col), -gap).alias("since"),
        add_duration(F.max(time_col), gap).alias("until"),
    )
    candidate_sessions = sessions.join(time_bounds, list(key)).where(
        "session_end >= since AND session_start <= until"
    )
    previous_counts = candidate_sessions.selectExpr(
        *key, "session_start", "n_timestamps AS n_before"
    )
    updated_sessions = extend_sessions(
        candidate_sessions.select(*sessions.columns), events, key, time_col, gap
    )
    return (
        updated_sessions.join(previous_counts, [*key, "session_start"], "full")
        .where("NOT n_timestamps <=> n_before")
        .drop("n_before")
    )
