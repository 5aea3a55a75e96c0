"""Partition-level write operations on stored tables.

Each writer first identifies the affected partitions, reading only the columns needed to do so.
It then rewrites those partitions and drops any that become empty. All other files are untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct, substring_index

from tablewright.expressions import Expression, Names, as_list, quoted
from tablewright.functions.predicates import all_of
from tablewright.operators import maintenance
from tablewright.operators.columns import conform
from tablewright.operators.maintenance import Key, Merge
from tablewright.operators.rows import Order
from tablewright.periods import Periods, as_periods
from tablewright.session import cached, checkpoint_and_check_any
from tablewright.sources.files import list_files
from tablewright.tables.batches import recover_interrupted_write, overwrite_and_append
from tablewright.tables.table import PartitionHints, Table, use_write_settings


def _rewrite_affected_partitions(
    table: Table,
    affected_dfs: Sequence[DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    partition_hints: PartitionHints = PartitionHints.CONFINED,
) -> None:
    """Transform and rewrite the source and destination partitions of the affected rows."""
    with use_write_settings(table.spark):
        partitions = table.partitions_of(*affected_dfs)
        if partitions:
            table.rewrite(
                transform(table.read_partitions(partitions)),
                partitions,
                partition_hints,
            )


@contextmanager
def _cache_if_reused(table: Table, batch: DataFrame) -> Iterator[DataFrame]:
    """Cache the batch if it is used both to find the affected partitions and to write them."""
    cache_context = (
        cached(batch) if table.layout.partitioning_columns else nullcontext(batch)
    )
    with use_write_settings(batch.sparkSession), cache_context as batch_df:
        yield batch_df


def _key_determines_partition(table: Table, key: Key) -> bool:
    """Return whether rows with the same key share a partition, so no table lookup is needed."""
    key_columns = {part for part in as_list(key) if isinstance(part, str)}
    return set(table.layout.partitioning_columns) <= key_columns


def overwrite_range(table: Table, batch: DataFrame, period: Periods) -> None:
    """Overwrite one or more periods in a single write, even where the batch has no rows.

    Batch rows outside the periods are dropped. Existing rows outside them or with a null time are
    preserved. Only the boundary partitions of each period, which may contain such rows, are read.
    """
    time_column = table.time_column
    batch = table.matched(batch)
    periods = as_periods(period)
    if not periods:
        return
    layout = table.layout
    schema = batch.schema
    existing_partitions = table.partitions()
    affected_partitions = set()
    boundary_partitions = set()
    for time_range in periods:
        overlapping_partitions = layout.reached_by(
            time_range, schema, existing_partitions
        )
        affected_partitions |= overlapping_partitions
        boundary_partitions |= layout.straddling(
            time_range, schema, overlapping_partitions
        )
    boundary_df = table.read_partitions(boundary_partitions)
    is_replaced = time_column.claimed_by(periods, schema)
    table.rewrite(
        maintenance.replace_where(boundary_df, batch, is_replaced), affected_partitions
    )


def overwrite_partitions(table: Table, batch: DataFrame) -> None:
    """Overwrite only the partitions present in the batch."""
    table.rewrite(batch)


def overwrite_where(table: Table, batch: DataFrame, condition: Expression) -> None:
    """Replace the existing rows that match a condition with the batch rows that match it."""
    with _cache_if_reused(table, table.matched(batch).filter(condition)) as batch_df:
        _rewrite_affected_partitions(
            table,
            [table.read().filter(condition), batch_df],
            lambda df: maintenance.replace_where(df, batch_df, condition),
        )


def delete_where(table: Table, condition: Expression | None = None) -> None:
    """Delete the rows that match a condition, or all rows if none is given. Keep the schema."""
    if condition is None:
        table.drop_partitions(table.partitions())
        return
    _rewrite_affected_partitions(
        table,
        [table.read().filter(condition)],
        lambda df: maintenance.delete_where(df, condition),
        PartitionHints.IN_PLACE,
    )


def update_where(
    table: Table,
    assignments: Mapping[str, Expression],
    condition: Expression | None = None,
) -> None:
    """Update columns in the rows that match a condition. Rows may move between partitions."""
    apply_update = partial(
        maintenance.update_where, assignments=assignments, condition=condition
    )
    matched_df = table.read().filter(all_of(condition))
    if set(assignments) & set(table.layout.partitioning_columns):
        _rewrite_affected_partitions(
            table, [matched_df, apply_update(matched_df)], apply_update
        )
    else:
        _rewrite_affected_partitions(
            table, [matched_df], apply_update, PartitionHints.IN_PLACE
        )


def replace_by_key(
    table: Table, batch: DataFrame, key: Key, order_by: Order | None = None
) -> None:
    """Replace all existing rows for each batch key, keeping one row per key with ``order_by``."""
    with _cache_if_reused(table, table.matched(batch)) as batch_df:
        affected_dfs = [batch_df]
        if not _key_determines_partition(table, key):
            affected_dfs.insert(
                0, maintenance.filter_by_batch_keys(table.read(), batch_df, key)
            )
        _rewrite_affected_partitions(
            table,
            affected_dfs,
            lambda df: maintenance.replace_by_key(df, batch_df, key, order_by),
        )


def upsert(table: Table, batch: DataFrame, merge: Merge) -> None:
    """Upsert a batch by key. A row whose partition changes is removed from its old partition.

    With a ``search`` filter, only partitions containing a matched row are rewritten. The remaining
    rows are appended to their partitions as new files. If the table is bucketed by the merge key,
    each bucket is merged in place without shuffling existing rows.
    """
    table.create(batch.schema)
    recover_interrupted_write(table)
    if not table.partitions():
        table.rewrite(conform(merge.first_contents(batch), table.schema))
        return
    computed_partition_columns = merge.computed_columns & set(
        table.layout.partitioning_columns
    )
    with _cache_if_reused(table, batch) as batch_df:
        matched_df = maintenance.filter_by_batch_keys(
            table.read().filter(all_of(merge.search)), batch_df, merge.key
        )
        if merge.search is not None and table.layout.partitioning_columns:
            partitions = table.partitions_of(matched_df)
            overwrite_and_append(
                table,
                merge.apply(table.read_partitions(partitions), batch_df),
                partitions,
            )
            return
        affected_dfs = [batch_df]
        if computed_partition_columns or not _key_determines_partition(
            table, merge.key
        ):
            affected_dfs = [
                matched_df,
                (
                    merge.apply(matched_df, batch_df)
                    if computed_partition_columns
                    else batch_df
                ),
            ]
        if list(map(str, as_list(merge.key))) == list(table.layout.join_by):
            merge_by_bucket = partial(
                merge.apply, batch=batch_df, buckets=table.layout.buckets
            )
            _rewrite_affected_partitions(
                table, affected_dfs, merge_by_bucket, PartitionHints.IN_BUCKETS
            )
        else:
            _rewrite_affected_partitions(
                table, affected_dfs, partial(merge.apply, batch=batch_df)
            )


def upsert_changed(table: Table, batch: DataFrame, key: Names) -> DataFrame:
    """Upsert only new or changed batch rows, skipping partitions with no changes.

    Returns the batch with an ``outcome`` column: 'inserted', 'updated' or 'unchanged'.
    """
    batch = table.matched(batch)
    is_changed = "outcome != 'unchanged'"
    with use_write_settings(table.spark):
        classified_df = maintenance.classify_batch(table.read(), batch, key)
        outcomes_df, has_changes = checkpoint_and_check_any(classified_df, is_changed)
    if has_changes:
        upsert(table, outcomes_df.filter(is_changed).drop("outcome"), Merge(key))
    return outcomes_df


def add_totals(table: Table, batch: DataFrame, key: Names) -> None:
    """Add a batch to an aggregate table that stores per-key sums of all non-key columns.

    The table may only be partitioned by key columns. Null is treated as a regular key value.
    """
    if not _key_determines_partition(table, key):
        raise ValueError(
            f"The totals in {table.name} are partitioned by more than their key"
        )
    with _cache_if_reused(
        table, table.matched(maintenance.sum_by_key(batch, key))
    ) as totals_df:
        _rewrite_affected_partitions(
            table,
            [totals_df],
            lambda df: maintenance.sum_by_key(df.unionByName(totals_df), key),
        )


def replace_groups(table: Table, batch: DataFrame, key: Names) -> None:
    """Replace the rows of each group present in the batch, using null-safe key matching.

    The table may only be partitioned by key columns.
    """
    if not _key_determines_partition(table, key):
        raise ValueError(
            f"The groups in {table.name} are partitioned by more than their key"
        )
    group_key = struct(*map(quoted, as_list(key)))
    with _cache_if_reused(table, table.matched(batch)) as batch_df, cached(batch_df):
        _rewrite_affected_partitions(
            table,
            [batch_df],
            lambda df: maintenance.replace_by_key(df, batch_df, group_key),
        )


def compact(table: Table, file_bytes: int = 32 << 20) -> int:
    """Compact partitions with many small files and return the number of partitions rewritten.

    A partition qualifies if it has more than one file per bucket plus one per ``file_bytes`` of
    data. Candidates are found from the file listing alone, and the table's rows are unchanged.
    """
    recover_interrupted_write(table)
    partition_depth = len(table.layout.partition_values(table.schema))
    partition_path = substring_index(
        regexp_replace("path", "/[^/]*$", ""), "/", -partition_depth
    )
    min_files = table.layout.buckets if table.layout.join_by else 1
    fragmented_df = (
        list_files(table.spark, table.location)
        .groupBy(partition_path.alias("partition"))
        .agg((count("*") - F.sum("length") / file_bytes).alias("small_files"))
        .filter(col("small_files") > min_files)
    )
    partitions = table.partitions() & {row.partition for row in fragmented_df.collect()}
    if partitions:
        df = table.read_partitions(partitions)
        if not (table.layout.partitioning_columns or table.layout.join_by):
            df = df.hint("rebalance")
        table.rewrite(df, partitions, PartitionHints.CONFINED)
    return len(partitions)


def recluster(table: Table, period: Periods | None = None) -> int:
    """Rewrite partitions sorted by the current cluster key and return the number rewritten.

    If periods are given, only overlapping partitions are read, so a large table can be migrated to
    a new key incrementally, such as one month at a time. The table's rows are unchanged.
    """
    recover_interrupted_write(table)
    schema, partitions = table.schema, table.partitions()
    if not table.layout.cluster_by:
        raise ValueError(f"The table {table.name} has no cluster key")
    if period is not None:
        if table.layout.time is None:
            raise ValueError(f"The table {table.name} is not laid out by time")
        partitions_per_period = [
            table.layout.reached_by(p, schema, partitions) for p in as_periods(period)
        ]
        partitions = set().union(*partitions_per_period)
    if partitions:
        table.rewrite(
            table.read_partitions(partitions), partitions, PartitionHints.CONFINED
        )
    return len(partitions)
