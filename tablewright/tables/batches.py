"""Ordered, exactly-once batch writes that survive failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablewright.functions.times import floor_time
from tablewright.operators.rows import paginate_distinct_values
from tablewright.operators.timerange import TimeColumn, filter_time_range
from tablewright.periods import (
    END_OF_TIME,
    EPOCH,
    Period,
    TimeLike,
    Unit,
    to_utc_datetime,
)
from tablewright.tables.layout import Partition
from tablewright.tables.storage import StagedRows
from tablewright.tables.table import PartitionHints, Table, use_write_settings

Writer = Callable[[Table, DataFrame], object]
"""A function that writes a batch to a table."""

_FILE_NAME = "_metadata.file_name"


def to_batch_number(batch_time: TimeLike) -> int:
    """Convert a batch timestamp to a batch number (microseconds since the epoch)."""
    return (to_utc_datetime(batch_time) - EPOCH) // timedelta(microseconds=1)


def get_last_batch_time(table: Table) -> datetime | None:
    """Recover any interrupted write, then return the last batch number as a timestamp, or None."""
    recover_interrupted_write(table)
    last_batch = table.progress.last_batch
    return None if last_batch is None else EPOCH + timedelta(microseconds=last_batch)


class _StagingTable(Table):
    """A table wrapper that stages and journals a single write before applying it.

    Copying staged rows into the table is safe to retry. Recomputing them is not, because the table
    may already contain part of the change.
    """

    def __init__(self, table: Table, number: int):
        super().__init__(table.warehouse, table.name, table.layout, table.docs)
        self._table = table
        self._number = number

    def append(self, df: DataFrame) -> None:
        self.rewrite(df, (), PartitionHints.ADDING)

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        hints: PartitionHints = PartitionHints.ANYWHERE,
    ) -> None:
        if self.progress.last_batch == self._number:
            raise RuntimeError(
                "A batch that is applied exactly once can make only one write"
            )
        _write_with_journal(self._table, df, partitions, hints, last_batch=self._number)


def _write_with_journal(
    table: Table,
    df: DataFrame,
    partitions: Collection[Partition],
    hints: PartitionHints,
    **progress: int,
) -> None:
    """Stage the rows, journal the pending write, then apply it."""
    with use_write_settings(df.sparkSession):
        staged = StagedRows(table.warehouse.folder, table.matched(df))
    journal_entry = {
        "rows": staged.location,
        "partitions": sorted(partitions),
        "placement": hints,
    }
    if hints == PartitionHints.ADDING:
        existing_df = table.read_partitions(
            table.partitions_of(staged.rows) - set(partitions)
        )
        journal_entry["files"] = [
            name for (name,) in existing_df.select(_FILE_NAME).distinct().collect()
        ]
    table.progress.update(unfinished=journal_entry, **progress)
    table.rewrite(staged.rows, partitions, hints)
    table.progress.update(unfinished=None)
    staged.discard()


def overwrite_and_append(
    table: Table, df: DataFrame, partitions: Collection[Partition]
) -> None:
    """Overwrite the given partitions and append the remaining rows in one recoverable write."""
    if isinstance(table, _StagingTable):
        table.rewrite(df, partitions, PartitionHints.ADDING)
    else:
        _write_with_journal(table, df, partitions, PartitionHints.ADDING)


def recover_interrupted_write(table: Table) -> None:
    """Complete the pending journaled write, if there is one.

    An append may have been partially applied, so its partitions are rebuilt from the staged rows
    and the files that existed before the write.
    """
    journal_entry = table.progress.get("unfinished")
    if not journal_entry:
        return
    staged_df = table.spark.read.schema(table.schema).parquet(journal_entry["rows"])
    partitions = set(journal_entry["partitions"])
    hints = PartitionHints(journal_entry["placement"])
    if hints == PartitionHints.ADDING:
        append_partitions = table.partitions_of(staged_df) - partitions
        existing_df = table.read_partitions(append_partitions).filter(
            col(_FILE_NAME).isin(journal_entry["files"])
        )
        _write_with_journal(
            table,
            staged_df.unionByName(existing_df),
            partitions | append_partitions,
            PartitionHints.CONFINED,
        )
    else:
        table.rewrite(staged_df, partitions, hints)
        table.progress.update(unfinished=None)


def apply_once(
    table: Table,
    batch: DataFrame,
    number: int,
    write: Writer,
    *,
    repeatable: bool = False,
    ascending: bool = True,
) -> bool:
    """Write a batch unless it has already been applied, and return whether it was written.

    A batch is skipped if its number equals the last one applied or, with ``ascending``, is lower.
    Set ``repeatable`` for idempotent writes to skip the staging copy that is otherwise needed for
    exactly-once semantics.
    """
    recover_interrupted_write(table)
    last_batch = table.progress.last_batch
    if last_batch is not None and (
        number == last_batch or (ascending and number < last_batch)
    ):
        return False
    write(table if repeatable else _StagingTable(table, number), batch)
    if table.progress.last_batch != number:
        table.progress.update(last_batch=number)
    return True


def apply_in_order(
    table: Table,
    df: DataFrame,
    time_col_name: str,
    write: Writer,
    *,
    unit: Unit | None = None,
    repeatable: bool = False,
) -> None:
    """Apply rows in chronological batches, resuming after the last applied batch.

    Rows are batched by distinct value of ``time_col_name`` (e.g. one batch per extract), or by
    ``unit`` if given. Each batch runs as a separate job. A null timestamp raises an error.
    """
    time_column = TimeColumn(time_col_name)
    batch_time = time_column.timestamp(df.schema)
    batch_time = batch_time if unit is None else floor_time(batch_time, unit)
    last_batch_time = get_last_batch_time(table)
    recent_df = df
    if last_batch_time is not None:
        recent_df = df.filter(
            time_column.within(Period(last_batch_time, END_OF_TIME), df.schema)
            | batch_time.isNull()
        )
    for batch_start in chain.from_iterable(
        paginate_distinct_values(recent_df, batch_time)
    ):
        batch_end = (
            batch_start + timedelta(microseconds=1)
            if unit is None
            else unit.shift(batch_start, 1)
        )
        batch = filter_time_range(df, time_column, Period(batch_start, batch_end))
        apply_once(
            table, batch, to_batch_number(batch_start), write, repeatable=repeatable
        )
    if not table.exists:
        write(table, df.limit(0))
