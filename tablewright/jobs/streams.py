"""Streaming jobs that maintain tables from files arriving in a landing directory.

Each job processes the files that arrived since its last run, then stops and returns its table. Run
it on a schedule, or start the same sink with a continuous trigger.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, max_by, struct

from tablewright import streaming
from tablewright.jobs.datasets import SCHEMAS, get_latest_deliveries
from tablewright.jobs.histories import track_status_by_column
from tablewright.operators.joins import lookup
from tablewright.operators.maintenance import (
    Merge,
    WhenMatched,
    adding,
    assign_from_source,
    sum_by_key,
)
from tablewright.operators.rows import create_empty_df
from tablewright.periods import Unit
from tablewright.tables import HISTORY_LAYOUT, Layout, Table, Warehouse

PURCHASE_WATERMARK_DELAY = timedelta(days=2)
STREAM_JOIN_WINDOW = timedelta(hours=72)


def _aggregate_daily_sales(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    sales = streaming.aggregate_by_interval(
        streaming.read_files(warehouse.spark, landing_dir, SCHEMAS["purchases"]),
        "transaction_timestamp",
        Unit.DAY,
        [
            count("*").alias("purchase_count"),
            F.sum("transaction_amount").cast("decimal(20, 2)").alias("amount"),
        ],
        key="product_id",
        lateness=PURCHASE_WATERMARK_DELAY,
        arrived_at="loaded_at",
    )
    return sales.selectExpr("date(interval_start) AS sale_date", "*").drop(
        "interval_start"
    )


def stream_daily_sales(warehouse: Warehouse, landing_dir: str) -> Table:
    """Write each day's sales per product once, after the watermark passes the end of that day."""
    sales = _aggregate_daily_sales(warehouse, landing_dir)
    table = warehouse.table("daily_sales", Layout.daily("sale_date"))
    table.create(sales.schema)
    streaming.partition_sink(table).catch_up(sales)
    return table


def stream_provisional_sales(warehouse: Warehouse, landing_dir: str) -> Table:
    """Update daily sales per product as purchases arrive, and flag rows once they are final."""
    sales = _aggregate_daily_sales(warehouse, landing_dir)
    table = warehouse.table("open_sales", Layout.daily("sale_date"))
    table.create(sales.withColumn("is_closed", lit(False)).schema)
    streaming.open_interval_sink(
        table, "product_id", Unit.DAY, PURCHASE_WATERMARK_DELAY
    ).catch_up(sales)
    return table


def stream_waiter_ranks(warehouse: Warehouse, landing_dir: str) -> Table:
    """Maintain a daily ranking of waiters by customers served, applying order corrections."""

    def rank_waiters(deliveries: DataFrame) -> DataFrame:
        waiter_stats = (
            get_latest_deliveries(deliveries, "id")
            .filter("waiter_id IS NOT NULL")
            .groupBy("event_date", "waiter_id")
            .agg(
                expr("count(*) order_count"),
                expr("count(DISTINCT customer_id) customer_count"),
            )
        )
        # Rank the few distinct counts per day, so no single task sorts all of a day's waiters.
        key = ["event_date", "customer_count"]
        window = Window.partitionBy("event_date").orderBy(desc("customer_count"))
        rank = (
            (F.sum("count").over(window) - col("count") + 1)
            .cast("int")
            .alias("day_rank")
        )
        return lookup(
            waiter_stats, waiter_stats.groupBy(*key).count().select(*key, rank), key
        )

    deliveries = streaming.read_files(
        warehouse.spark, landing_dir, SCHEMAS["dine_orders"]
    )
    view = warehouse.table("waiter_ranks")
    view.create(
        rank_waiters(create_empty_df(warehouse.spark, deliveries.schema)).schema
    )
    streaming.view_sink(warehouse.table("deliveries"), view, rank_waiters).catch_up(
        deliveries
    )
    return view


def stream_item_revenue(
    warehouse: Warehouse, landing_dir: str, menu: DataFrame
) -> Table:
    """Maintain line count, quantity and revenue per day and item, including incomplete days."""
    key = ["event_date", "item_id"]
    prices = menu.selectExpr("event_date", "id AS item_id", "price")

    def compute_revenue(lines: DataFrame) -> DataFrame:
        with_prices = lookup(lines, prices, key)
        return with_prices.selectExpr(
            *key, "1 line_count", "quantity", "quantity * price revenue"
        )

    lines = streaming.read_files(warehouse.spark, landing_dir, SCHEMAS["order_items"])
    table = warehouse.table("item_revenue", Layout.daily("event_date"))
    table.create(sum_by_key(compute_revenue(lines), key).schema)
    streaming.totals_sink(table, key).after(compute_revenue).catch_up(lines)
    return table


def _join_orders_with_lines(
    spark: SparkSession, orders_dir: str, lines_dir: str, keep_unpaired: bool = False
) -> DataFrame:
    orders = streaming.read_files(spark, orders_dir, SCHEMAS["dine_orders"])
    lines = streaming.read_files(spark, lines_dir, SCHEMAS["order_items"])
    return streaming.join_streams(
        orders.select("id", "event_date", "waiter_id", "loaded_at"),
        lines.dropna(subset="order_id").selectExpr(
            "order_id", "quantity", "loaded_at line_time"
        ),
        {"id": "order_id"},
        times=("loaded_at", "line_time"),
        within=STREAM_JOIN_WINDOW,
        keep_unpaired=keep_unpaired,
    )


def stream_unserved_orders(
    warehouse: Warehouse, orders_dir: str, lines_dir: str
) -> Table:
    """Append each order record with no matching line once its three-day join window expires."""
    joined = _join_orders_with_lines(
        warehouse.spark, orders_dir, lines_dir, keep_unpaired=True
    )
    unserved = joined.filter("line_time IS NULL").drop("quantity", "line_time")
    table = warehouse.table("unserved_orders", Layout.monthly("event_date"))
    table.create(unserved.schema)
    streaming.append_sink(table).catch_up(unserved)
    return table


def stream_served_lines(warehouse: Warehouse, orders_dir: str, lines_dir: str) -> Table:
    """Maintain line totals per waiter and day from a stream-stream join of orders and lines.

    A line is counted once for each record of its order loaded within three days before or after it.
    """
    key = ["event_date", "waiter_id"]
    joined = _join_orders_with_lines(warehouse.spark, orders_dir, lines_dir)
    joined = joined.selectExpr(*key, "1 AS pair_count", "quantity")
    table = warehouse.table("served_lines", Layout.daily("event_date"))
    table.create(sum_by_key(joined, key).schema)
    streaming.totals_sink(table, key).catch_up(joined)
    return table


def stream_latest_orders(warehouse: Warehouse, landing_dir: str) -> Table:
    """Upsert each order's latest state and count the records received for it."""
    state_columns = [
        "customer_id",
        "waiter_id",
        "start_ts",
        "end_ts",
        "event_date",
        "loaded_at",
    ]

    def deduplicate_orders(deliveries: DataFrame) -> DataFrame:
        latest = max_by(struct(*state_columns), "loaded_at").alias("latest")
        orders = deliveries.groupBy("id").agg(latest, count("*").alias("deliveries"))
        return orders.select("id", "latest.*", "deliveries")

    count_update = adding("deliveries")
    when_newer = WhenMatched(
        "source.loaded_at > target.loaded_at",
        assign_from_source(*state_columns) | count_update,
    )
    merge = Merge("id", [when_newer, WhenMatched(update=count_update)])
    deliveries = streaming.read_files(
        warehouse.spark, landing_dir, SCHEMAS["dine_orders"]
    )
    table = warehouse.table("orders", Layout.daily("event_date"))
    table.create(deduplicate_orders(deliveries).schema)
    streaming.upsert_sink(table, merge).after(deduplicate_orders).catch_up(deliveries)
    return table


def stream_status_history(warehouse: Warehouse, landing_dir: str) -> Table:
    """Maintain SCD Type 2 status history from full extracts, closing rows of missing customers."""
    extracts = streaming.read_files(
        warehouse.spark, landing_dir, SCHEMAS["marketing_extracts"]
    )
    table = warehouse.table("status_history", HISTORY_LAYOUT)
    streaming.history_sink(table, track_status_by_column(close_missing=True)).catch_up(
        extracts
    )
    return table
