"""Slowly changing dimension (SCD) history tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tablewright.operators.columns import conform
from tablewright.operators.history import ScdStrategy
from tablewright.operators.rows import union_all
from tablewright.periods import TimeLike, to_utc_datetime
from tablewright.session import checkpoint
from tablewright.tables.batches import apply_once, to_batch_number, get_last_batch_time
from tablewright.tables.layout import NULL_PARTITION_VALUE, Layout
from tablewright.tables.table import Table

CLOSED_BY_COLUMN = "closed_by_load"

HISTORY_LAYOUT = Layout(partition_by=CLOSED_BY_COLUMN)
"""Open versions share one partition, and each load writes the versions it closes to a new one.
Load cost therefore scales with the open versions, and closed versions are never rewritten."""

_OPEN_PARTITION = f"{CLOSED_BY_COLUMN}={NULL_PARTITION_VALUE}"


def build_history_schema(snapshots: DataFrame, tracking: ScdStrategy) -> StructType:
    """Build the history table schema for the given snapshots."""
    excluded_col = None if tracking.keep_snapshot_time else tracking.snapshot_time
    return StructType(
        [
            *(field for field in snapshots.schema if field.name != excluded_col),
            StructField(tracking.validity.start, TimestampNTZType()),
            StructField(tracking.validity.end, TimestampNTZType()),
            StructField(CLOSED_BY_COLUMN, LongType()),
        ]
    )


def conform_snapshots(
    snapshots: DataFrame, schema: StructType, tracking: ScdStrategy
) -> DataFrame:
    """Conform snapshots to the history table's data columns plus the snapshot time column."""
    metadata_cols = (tracking.validity.start, tracking.validity.end, CLOSED_BY_COLUMN)
    data_fields = {c.name: c for c in schema if c.name not in metadata_cols}
    time_fields = {
        c.name: c for c in snapshots.schema if c.name == tracking.snapshot_time
    }
    return conform(snapshots, StructType(list((data_fields | time_fields).values())))


def read_history(table: Table) -> DataFrame:
    """Read all versions from a history table, excluding the partition column."""
    return table.read().drop(CLOSED_BY_COLUMN)


def extend_history(
    table: Table,
    snapshots: DataFrame,
    tracking: ScdStrategy,
    taken_at: TimeLike | None = None,
) -> None:
    """Merge snapshots newer than the last applied snapshot into a history table.

    ``taken_at`` supplies the timestamp when the input is a single snapshot with no time column.
    """
    if table.layout.partitioning_columns != [CLOSED_BY_COLUMN]:
        raise ValueError(f"The history table {table.name} must have the HISTORY_LAYOUT")
    table.create(build_history_schema(snapshots, tracking))
    for times in _get_new_snapshot_times(table, snapshots, tracking, taken_at):
        # The initial load reads no existing rows, so it is idempotent.
        is_initial_load = table.progress.last_batch is None
        merge = partial(_merge_snapshots, tracking=tracking, times=times)
        apply_once(
            table,
            snapshots,
            to_batch_number(times[-1]),
            merge,
            repeatable=is_initial_load,
        )


def compute_updated_history(
    table: Table,
    versions_df: DataFrame,
    snapshots: DataFrame,
    tracking: ScdStrategy,
    taken_at: TimeLike | None = None,
) -> DataFrame:
    """Compute the result of :func:`extend_history` on ``versions_df`` without writing to the table."""
    history_df = (
        None
        if table.progress.last_batch is None
        else versions_df.drop(CLOSED_BY_COLUMN)
    )
    for times in _get_new_snapshot_times(table, snapshots, tracking, taken_at):
        closed_dfs = (
            []
            if history_df is None
            else [history_df.filter(~tracking.validity.is_open())]
        )
        history_df = checkpoint(
            union_all([*closed_dfs, tracking.advance(history_df, snapshots, times)])
        )
    return versions_df.drop(CLOSED_BY_COLUMN) if history_df is None else history_df


def _get_new_snapshot_times(
    table: Table, snapshots: DataFrame, tracking: ScdStrategy, taken_at: TimeLike | None
) -> Iterable[list[datetime]]:
    last_batch_time = get_last_batch_time(table)
    if tracking.snapshot_time is None and taken_at is not None:
        return (
            [[to_utc_datetime(taken_at)]]
            if last_batch_time is None or to_utc_datetime(taken_at) > last_batch_time
            else []
        )
    return tracking.snapshot_times(snapshots, after=last_batch_time)


def _merge_snapshots(
    table: Table, snapshots: DataFrame, tracking: ScdStrategy, times: Sequence[datetime]
) -> None:
    if table.progress.last_batch is None:
        existing_df = None
        target_partitions = table.partitions()
    else:
        target_partitions = {_OPEN_PARTITION}
        existing_df = (
            table.read()
            if tracking.reads_closed_versions
            else table.read_partitions(target_partitions)
        )
    closed_by = when(~tracking.validity.is_open(), to_batch_number(times[-1]))
    versions_df = tracking.advance(existing_df, snapshots, times).withColumn(
        CLOSED_BY_COLUMN, closed_by
    )
    table.rewrite(versions_df, target_partitions)
