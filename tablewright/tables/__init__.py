"""Table storage, physical layout and write operations."""

from tablewright.tables.batches import apply_in_order, apply_once
from tablewright.tables.buckets import bucket_sizes, hot_buckets, query_by_bucket
from tablewright.tables.environments import Environment
from tablewright.tables.history import HISTORY_LAYOUT, extend_history, read_history
from tablewright.tables.layout import Layout, bucket_count
from tablewright.tables.migration import change_layout, migrate, preview_change
from tablewright.tables.publishing import (
    write_audit_publish,
    write_audit_publish_periods,
)
from tablewright.tables.table import Documentation, Table
from tablewright.tables.warehouse import Warehouse, plain_name
from tablewright.tables.writes import (
    add_totals,
    compact,
    delete_where,
    overwrite_partitions,
    overwrite_range,
    overwrite_where,
    recluster,
    replace_by_key,
    replace_groups,
    update_where,
    upsert,
    upsert_changed,
)

__all__ = [
    "HISTORY_LAYOUT",
    "Documentation",
    "Environment",
    "Layout",
    "Table",
    "Warehouse",
    "add_totals",
    "apply_in_order",
    "apply_once",
    "bucket_count",
    "bucket_sizes",
    "change_layout",
    "compact",
    "delete_where",
    "extend_history",
    "hot_buckets",
    "migrate",
    "overwrite_partitions",
    "overwrite_range",
    "overwrite_where",
    "plain_name",
    "preview_change",
    "query_by_bucket",
    "read_history",
    "recluster",
    "replace_by_key",
    "replace_groups",
    "update_where",
    "upsert",
    "upsert_changed",
    "write_audit_publish",
    "write_audit_publish_periods",
]
