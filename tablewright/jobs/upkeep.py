"""Table maintenance jobs: overwrites, merges, deletes and updates.

Most jobs first write a table as of the start of March and then apply the data loaded afterwards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, desc, expr, lit

from tablewright import tables
from tablewright.functions import floor_time, is_not_true
from tablewright.jobs.datasets import (
    MARCH,
    get_latest_deliveries,
    loaded_before,
    loaded_since,
    read_table,
)
from tablewright.operators.joins import lookup
from tablewright.operators.maintenance import (
    Merge,
    WhenMatched,
    filter_by_batch_keys,
    assign_from_source,
)
from tablewright.operators.rows import deduplicate
from tablewright.operators.timerange import EPOCH_SECONDS, TimeColumn
from tablewright.periods import Period, Unit
from tablewright.tables import Layout, Table, Warehouse

EVENT_DATE_LAYOUT = Layout.daily("event_date")


def _stored(name: str, df: DataFrame, layout: Layout) -> Table:
    table = Warehouse.scratch(df.sparkSession, "upkeep").table(name, layout)
    table.replace(df)
    return table


def full_refresh_self_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the status table per extract, preserving ``changed_at`` for unchanged statuses."""

    def refresh(table: Table, extract: DataFrame) -> None:
        latest = deduplicate(extract, "customer_id", desc("updated_at"))
        incoming = latest.selectExpr(
            "customer_id", "status", "extracted_at AS changed_at"
        )
        table.create(incoming.schema)
        existing = table.read().selectExpr(
            "customer_id", "struct(status, changed_at) AS before"
        )
        unchanged_since = expr("if(status <=> before.status, before.changed_at, NULL)")
        changed_at = coalesce(unchanged_since, "changed_at").alias("changed_at")
        joined = lookup(incoming, existing, "customer_id")
        table.replace(joined.select("customer_id", "status", changed_at))

    status_table = Warehouse.scratch(spark, "upkeep").table("customer_status")
    extracts = read_table(spark, data_dir, "marketing_extracts")
    tables.apply_in_order(
        status_table, extracts, "extracted_at", refresh, repeatable=True
    )
    return status_table.read()


def overwrite_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a range of orders by start time; a day missing from the batch ends up empty."""
    orders = read_table(spark, data_dir, "dine_orders")
    start_time = TimeColumn("start_ts", EPOCH_SECONDS)
    table = _stored(
        "orders", loaded_before(orders, MARCH.start), Layout.daily(start_time)
    )
    is_excluded = start_time.within(
        Period.of("2024-02-14", "2024-02-14"), orders.schema
    )
    batch = get_latest_deliveries(orders, "id").filter(is_not_true(is_excluded))
    tables.overwrite_range(table, batch, Period.of("2024-02-10", "2024-03-05 12:00"))
    return table.read()


def overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the month and currency partitions of sales from February on, except for GBP."""
    sales = read_table(spark, data_dir, "purchases").selectExpr(
        "trunc(date(transaction_timestamp), 'month') AS sale_month",
        "currency",
        "transaction_id",
        "transaction_amount",
        "loaded_at",
    )
    layout = Layout(partition_by=["sale_month", "currency"])
    table = _stored("sales", loaded_before(sales, MARCH.start), layout)
    is_reloaded = "sale_month >= DATE '2024-02-01' AND currency IS DISTINCT FROM 'GBP'"
    tables.overwrite_partitions(
        table, get_latest_deliveries(sales, "transaction_id").filter(is_reloaded)
    )
    return table.read()


def overwrite_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the wallet payments from February on."""
    purchases = read_table(spark, data_dir, "purchases")
    layout = Layout.monthly("transaction_timestamp")
    table = _stored("purchases", loaded_before(purchases, MARCH.start), layout)
    tables.overwrite_where(
        table,
        get_latest_deliveries(purchases, "transaction_id"),
        "payment_method = 'wallet' AND transaction_timestamp >= TIMESTAMP_NTZ '2024-02-01'",
    )
    return table.read()


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monthly batches to keep the latest monthly activity per customer and waiter."""
    load_month = floor_time("loaded_at", Unit.MONTH)

    def merge_month(table: Table, orders: DataFrame) -> None:
        activity = orders.groupBy("customer_id", "waiter_id").agg(
            F.min(load_month).cast("date").alias("batch_month"),
            count_distinct("id").alias("order_count"),
            F.max("event_date").alias("last_date"),
        )
        tables.upsert(table, activity, Merge(["customer_id", "waiter_id"]))

    table = Warehouse.scratch(spark, "upkeep").table("customer_activity")
    orders = read_table(spark, data_dir, "dine_orders")
    tables.apply_in_order(table, orders, "loaded_at", merge_month, unit=Unit.MONTH)
    return table.read()


def upsert_when_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extracts, counting stale rows and never overwriting a status with null."""
    merge = Merge(
        "customer_id",
        [
            WhenMatched(
                "source.updated_at < target.updated_at",
                {"stale_count": "target.stale_count + 1"},
            ),
            WhenMatched("source.status IS NULL", assign_from_source("updated_at")),
            WhenMatched(
                "source.updated_at > target.updated_at",
                assign_from_source("status", "updated_at"),
            ),
        ],
        order_by=desc("updated_at"),
    )
    extracts = read_table(spark, data_dir, "marketing_extracts").selectExpr(
        "*", "0L stale_count"
    )
    status_table = Warehouse.scratch(spark, "upkeep").table("customer_status")
    status_table.create(extracts.drop("extracted_at").schema)
    tables.apply_in_order(
        status_table, extracts, "extracted_at", partial(tables.upsert, merge=merge)
    )
    return status_table.read()


def upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert transactions into a ledger, deleting matches whose new payment method is null."""
    purchases = read_table(spark, data_dir, "purchases")
    initial_load = get_latest_deliveries(
        loaded_before(purchases, MARCH.start), "transaction_id"
    )
    ledger = _stored(
        "ledger", initial_load, Layout(bucket_by="transaction_id", buckets=8)
    )
    clauses = [WhenMatched("source.payment_method IS NULL", delete=True), WhenMatched()]
    merge = Merge("transaction_id", clauses, order_by=desc("loaded_at"))
    tables.upsert(ledger, loaded_since(purchases, MARCH.start), merge)
    return ledger.read()


def upsert_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert later order records, matching only against the target table's last week."""
    orders = read_table(spark, data_dir, "dine_orders")
    initial_load = get_latest_deliveries(loaded_before(orders, MARCH.start), "id")
    updates = get_latest_deliveries(loaded_since(orders, MARCH.start), "id")
    table = _stored("orders", initial_load, EVENT_DATE_LAYOUT)
    tables.upsert(table, updates, Merge("id", search="event_date > DATE '2024-02-23'"))
    return table.read()


def upsert_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and changed orders from February on, and report each row's merge outcome."""
    orders = read_table(spark, data_dir, "dine_orders")
    initial_load = get_latest_deliveries(loaded_before(orders, MARCH.start), "id").drop(
        "loaded_at"
    )
    extract = get_latest_deliveries(orders, "id").drop("loaded_at")
    table = _stored("orders", initial_load, EVENT_DATE_LAYOUT)
    outcomes = tables.upsert_changed(
        table, extract.filter("event_date >= DATE '2024-02-01'"), "id"
    )
    return lookup(table.read(), outcomes.select("id", "outcome"), "id").fillna(
        {"outcome": "kept"}
    )


def replace_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all lines of each ticket that has a line from March on, excluding refunds."""
    lines = read_table(spark, data_dir, "order_item_details")
    lines = lines.select("id", "item_id", "quantity", "order_ds")
    is_recent = "order_ds >= '2024-03-01'"
    initial_load = lines.filter(is_not_true(is_recent)).withColumn(
        "origin", lit("stored")
    )
    table = _stored("ticket_lines", initial_load, Layout.monthly("order_ds"))
    batch = filter_by_batch_keys(
        lines.filter("quantity > 0"), lines.filter(is_recent), "id"
    )
    tables.replace_by_key(table, batch.withColumn("origin", lit("batch")), "id")
    return table.read()


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the order lines that have expired or whose quantity is not positive."""
    table = _stored(
        "order_lines", read_table(spark, data_dir, "order_items"), EVENT_DATE_LAYOUT
    )
    tables.delete_where(table, "event_date < DATE '2024-01-15' OR quantity <= 0")
    return table.read()


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap the start and end times of orders from February on that end before they start."""
    table = _stored(
        "orders", read_table(spark, data_dir, "dine_orders"), EVENT_DATE_LAYOUT
    )
    tables.update_where(
        table,
        {"start_ts": "end_ts", "end_ts": "start_ts"},
        "event_date >= DATE '2024-02-01' AND end_ts < start_ts",
    )
    return table.read()
