"""Migrate a table's schema or layout, and preview changes on a copy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tablewright.expressions import Schema, as_schema, quoted
from tablewright.operators.columns import conform, same_type
from tablewright.operators.evolution import DEFAULT_POLICY, SchemaPolicy, migrate_rows
from tablewright.operators.maintenance import replace_where
from tablewright.periods import END_OF_TIME, Period, TimeLike, to_utc_datetime
from tablewright.tables.batches import recover_interrupted_write
from tablewright.tables.layout import Layout
from tablewright.tables.table import TableDefinition, Table, use_write_settings


def migrate(
    table: Table,
    schema: Schema,
    policy: SchemaPolicy = DEFAULT_POLICY,
    layout: Layout | None = None,
) -> bool:
    """Migrate a table to a new schema, subject to the policy, and optionally to a new layout.

    Returns whether anything changed. Adding or reordering columns and changing the cluster key are
    metadata-only. Any other change copies the data once into a new table and swaps it in; the old
    table is kept as ``<name>__before_<id>`` until its owner drops it. If the migration is
    interrupted, the table is either unchanged or fully migrated the next time it is accessed.
    """
    current_schema = table.schema
    target_schema = policy.resolve(current_schema, as_schema(schema), table.name)
    layout = layout or table.layout
    if same_type(current_schema, target_schema) and layout == table.layout:
        return False
    layout.check_columns(target_schema, table.name)
    recover_interrupted_write(table)
    definition = TableDefinition(target_schema.toNullable(), layout, table.docs)
    target_types = {column.name: column.dataType for column in target_schema}
    changed_columns = {
        c.name
        for c in current_schema
        if not (c.name in target_types and same_type(c.dataType, target_types[c.name]))
    }
    layout_changed = replace(layout, cluster_by=()) != replace(
        table.layout, cluster_by=()
    )
    if changed_columns or layout_changed:
        # Changing a column's type also changes the hashes of its values.
        hash_changed = bool(changed_columns & {layout.bucket_by, *layout.join_by})
        _rebuild_table(table, definition, moves_rows=layout_changed or hash_changed)
    else:
        _add_columns(table, definition)
        table.warehouse.record(table.name, definition)
    table.layout = layout
    return True


def change_layout(table: Table, layout: Layout) -> bool:
    """Change a table's partitioning, bucketing, clustering or format, keeping data and progress.

    Adding, changing or dropping a cluster key affects only future writes; use
    :func:`~tablewright.tables.recluster` for existing files. Any other change shuffles the data
    once, as described in :func:`migrate`. Returns whether the layout changed.
    """
    return migrate(table, table.schema, layout=layout)


def _add_columns(table: Table, definition: TableDefinition) -> None:
    existing_columns = table.spark.table(table.qualified_name).columns
    new_columns = [
        column for column in definition.schema if column.name not in existing_columns
    ]
    if new_columns:
        columns_ddl = definition.column_list(new_columns)
        table.spark.sql(
            f"ALTER TABLE {table.qualified_name} ADD COLUMNS ({columns_ddl})"
        )


def _rebuild_table(table: Table, definition: TableDefinition, moves_rows: bool) -> None:
    """Copy the data into a replacement table, shuffling only if ``moves_rows`` is set."""
    spark, layout = table.spark, definition.layout
    partition_exprs = layout.partition_values(definition.schema)
    df = migrate_rows(table.read(), definition.schema).withColumns(partition_exprs)
    if moves_rows:
        df = layout.arrange(df, list(partition_exprs))
    if layout.cluster_by:
        df = df.sortWithinPartitions(*partition_exprs, *layout.cluster_by)
    with use_write_settings(spark), table.warehouse.successor(
        table.name, definition
    ) as new_table:
        df.select(*map(quoted, spark.table(new_table).columns)).write.insertInto(
            new_table
        )


def preview_change(
    live: Table,
    preview: Table,
    new_df: DataFrame,
    effective_from: TimeLike,
    policy: SchemaPolicy = DEFAULT_POLICY,
) -> None:
    """Write to ``preview`` what ``live`` would contain with new logic as of ``effective_from``.

    Earlier rows are copied and migrated, not recomputed; ``new_df`` is evaluated only from the
    effective date onward. The live table is not modified.
    """
    schema = policy.resolve(live.schema, new_df.schema, live.name)
    is_affected = live.time_column.claimed_by(
        Period(to_utc_datetime(effective_from), END_OF_TIME), schema
    )
    migrated_df = migrate_rows(live.read(), schema)
    preview.replace(replace_where(migrated_df, conform(new_df, schema), is_affected))
