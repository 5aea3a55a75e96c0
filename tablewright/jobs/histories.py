"""Jobs that build and query SCD Type 2 histories of customer status and menu items."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tablewright.functions import from_epoch_seconds
from tablewright.jobs.datasets import FIRST_QUARTER, MARCH, read_table
from tablewright.jobs.restaurant_models import STATUS_BY_UPDATE_TIME
from tablewright.operators import history
from tablewright.operators.history import ScdByColumn, ScdStrategy
from tablewright.plans import History, Model, Project
from tablewright.tables import Warehouse, read_history

MENU_BY_SNAPSHOT = ScdByColumn("id", snapshot_time="event_date", close_missing=True)

# Sentinel end timestamp that reports show for open versions.
OPEN_END_TIMESTAMP = "2199-12-31 23:59:59"


def track_status_by_column(close_missing: bool) -> ScdByColumn:
    """Return an SCD strategy that adds a version on status change, regardless of update time."""
    return ScdByColumn(
        "customer_id",
        "status",
        snapshot_time="extracted_at",
        order_by=desc("updated_at"),
        close_missing=close_missing,
    )


def _build_history_in_two_runs(
    snapshots: DataFrame, tracking: ScdStrategy
) -> DataFrame:
    """Build the history from the snapshots before March, merge in the rest, and return it."""
    history_model = Model("versions", lambda snapshots: snapshots, History(tracking))
    warehouse = Warehouse.scratch(snapshots.sparkSession, "history")
    project = Project(
        [history_model], {"snapshots": snapshots}, warehouse, FIRST_QUARTER.start
    )
    initial_snapshots = snapshots.filter(col(tracking.snapshot_time) < MARCH.first_day)
    project.with_sources(snapshots=initial_snapshots).run(MARCH.start)
    project.run(FIRST_QUARTER.end)
    return read_history(project.table("versions"))


def scd2_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history for a source with unreliable update timestamps."""
    extracts = read_table(spark, data_dir, "marketing_extracts")
    versions = _build_history_in_two_runs(
        extracts, track_status_by_column(close_missing=False)
    )
    return history.flag_current(versions.drop("updated_at"))


def scd2_hard_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the status history, closing hard-deleted customers and reopening any that reappear."""
    tracking = replace(
        STATUS_BY_UPDATE_TIME, close_missing=True, keep_snapshot_time=True
    )
    return _build_history_in_two_runs(
        read_table(spark, data_dir, "marketing_extracts"), tracking
    )


def scd2_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the daily menu snapshots into a history of each item's name and price."""
    return _build_history_in_two_runs(
        read_table(spark, data_dir, "menu_days"), MENU_BY_SNAPSHOT
    )


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's status as of the start, middle and end of the quarter."""
    statuses = STATUS_BY_UPDATE_TIME.build(
        read_table(spark, data_dir, "marketing_extracts")
    )
    as_of_df = history.as_of(
        statuses, [FIRST_QUARTER.start, "2024-02-15 12:00", FIRST_QUARTER.end]
    )
    return history.flag_current(as_of_df, OPEN_END_TIMESTAMP).drop(
        "updated_at", "is_current"
    )


def scd2_deleted_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last version of each menu item that was deleted and not re-added."""
    versions = MENU_BY_SNAPSHOT.build(read_table(spark, data_dir, "menu_days"))
    return history.deleted_keys(versions, "id").selectExpr(
        "id", "item_name", "price", "date(valid_to) AS deleted_on", "version_count"
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer's status as of the order's start time."""
    statuses = STATUS_BY_UPDATE_TIME.build(
        read_table(spark, data_dir, "marketing_extracts")
    )
    orders = read_table(spark, data_dir, "dine_orders").select(
        "id", "customer_id", "start_ts"
    )
    start_time = from_epoch_seconds("start_ts")
    joined = history.point_in_time_join(orders, statuses, "customer_id", start_time)
    return joined.select(*orders.columns, "status", "valid_from")
