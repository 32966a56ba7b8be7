"""Size-based helpers for join strategy selection, partitioning and sorting."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.sources.scratch import checkpoint

_NARROW_ROW_BYTES = 200
_ROWS_PER_BATCH = 10_000
# Grouping or sorting this many narrow rows takes about 100-200 MB per task.
ROWS_PER_TASK = 1_000_000
# Maximum number of narrow rows worth broadcasting to avoid shuffling a much larger table.
MAX_BROADCAST_ROWS = 500_000


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def get_max_partition_bytes(rows: DataFrame) -> int:
    """Return the session's ``spark.sql.files.maxPartitionBytes`` setting."""
    return _get_sql_conf(rows).filesMaxPartitionBytes()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate fits in a single input partition."""
    return _estimate_size_bytes(rows) <= get_max_partition_bytes(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate puts the rows within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        _estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def checkpoint_for_join(rows: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Checkpoint a narrow DataFrame and broadcast it if its row count is small enough.

    Spark overestimates the size of aggregation output and would shuffle the other side of the join first.
    If the DataFrame is too large to broadcast, apply the optional join hint ``otherwise``.
    """
    return broadcast_if_small(checkpoint(rows), otherwise)


def broadcast_if_small(rows: DataFrame, otherwise: str | None = None) -> DataFrame:
    """Apply the same join hints as ``checkpoint_for_join`` to an already materialized narrow DataFrame."""
    if (
        rows.count() * _NARROW_ROW_BYTES
        <= _get_sql_conf(rows).autoBroadcastJoinThreshold()
    ):
        return F.broadcast(rows)
    return rows.hint(otherwise) if otherwise else rows


def broadcast_or_hint(
    rows: DataFrame, fallback_hint: str, row_count: int | None = None
) -> DataFrame:
    """Broadcast a narrow DataFrame for a join with a much larger table, or apply ``fallback_hint`` if too large.

    Pass ``row_count`` if it is already known to avoid an extra scan.
    """
    broadcast_enabled = _get_sql_conf(rows).autoBroadcastJoinThreshold() >= 0
    should_broadcast = (
        broadcast_enabled
        and (rows.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
    )
    return rows.hint("broadcast" if should_broadcast else fallback_hint)


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count for a step that holds up to ``row_count`` rows in total.

    Spark sizes tasks by compressed bytes, which is a poor predictor of the memory needed for grouping.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / ROWS_PER_TASK)), *keys
    )


def sort_in_runs(rows: DataFrame, column: str, rows_per_run: int) -> DataFrame:
    """Sort each partition in runs of ``rows_per_run`` rows, with nulls first.

    This avoids buffering, spilling or shuffling a whole partition.
    """

    def sort_run(run: pa.Table) -> list[pa.RecordBatch]:
        return run.sort_by(column, null_placement="at_start").to_batches(
            _ROWS_PER_BATCH
        )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = (
                pa.table(batch)
                if buffer is None
                else pa.concat_tables([buffer, pa.table(batch)])
            )
            while len(buffer) >= rows_per_run:
                yield from sort_run(buffer[:rows_per_run])
                buffer = buffer[rows_per_run:]
        if buffer:
            yield from sort_run(buffer)

    return rows.mapInArrow(sort_runs, rows.schema)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to fill one partition per core, ahead of expensive per-row work.

    Larger inputs are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = _estimate_size_bytes(df) < parallelism * get_max_partition_bytes(df)
    return df.repartition(parallelism) if is_small else df
