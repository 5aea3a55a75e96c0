"""Restaurant metrics and joins based on declared primary and foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tablewright.functions import safe_div
from tablewright.jobs.datasets import (
    FROM_FEBRUARY,
    get_latest_deliveries,
    get_latest_status,
    read_table,
)
from tablewright.operators.metrics import DerivedMetric, Measure, Metrics
from tablewright.operators.references import JoinGraph, KeyedTable

# HLL sketches with 2 ** 14 registers estimate distinct counts with a standard error of 0.8%.
SKETCH_PRECISION = 14

RESTAURANT_METRICS = [
    Measure("total_orders", "orders", lambda col: count(col("id"))),
    Measure(
        "total_orders_from_active_customers",
        "orders",
        lambda col: count_if(col("customers.status").rlike(r"(?i)\Aactive\z")),
    ),
    Measure("total_ordered_items", "order_lines", lambda col: F.sum(col("quantity"))),
    Measure(
        "customer_sketch",
        "orders",
        lambda col: hll_sketch_agg(col("customer_id"), SKETCH_PRECISION),
    ),
    DerivedMetric(
        "items_per_order",
        lambda metric: safe_div(metric("total_ordered_items"), metric("total_orders")),
    ),
]


def build_restaurant_join_graph(
    spark: SparkSession, data_dir: str, *, each_order_once: bool
) -> JoinGraph:
    """Build the join graph of order lines, orders and customers.

    Order lines can only be joined to orders when `each_order_once` deduplicates the orders by ID.
    """
    orders = read_table(spark, data_dir, "dine_orders")
    lines = read_table(spark, data_dir, "order_items")
    customers = get_latest_status(read_table(spark, data_dir, "marketing_extracts"))
    return JoinGraph(
        {
            "order_lines": KeyedTable(lines, references={"order": "order_id"}),
            "orders": KeyedTable(
                get_latest_deliveries(orders, "id") if each_order_once else orders,
                grains={"order": "id"} if each_order_once else {},
                references={"customer": "customer_id"},
            ),
            "customers": KeyedTable(customers, grains={"customer": "customer_id"}),
        }
    )


def restaurant_metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, orders from active customers, items and items per order."""
    metrics = Metrics(
        build_restaurant_join_graph(spark, data_dir, each_order_once=False),
        RESTAURANT_METRICS,
    )
    metric_names = [
        "total_orders",
        "total_orders_from_active_customers",
        "total_ordered_items",
        "items_per_order",
    ]
    return metrics.query(metric_names, by="event_date")


def metrics_by_joined_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and item metrics by customer status from February onward.

    Neither fact table has a status column, so it is joined from the customer dimension.
    """
    metrics = Metrics(
        build_restaurant_join_graph(spark, data_dir, each_order_once=True),
        RESTAURANT_METRICS,
    )
    start_date = FROM_FEBRUARY.first_day
    end_date = FROM_FEBRUARY.last_day
    return metrics.query(
        ["total_orders", "total_ordered_items", "items_per_order"],
        by="status",
        where=lambda col: col("event_date").between(start_date, end_date),
    )


def join_by_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize order lines by joining their order and customer columns."""
    return build_restaurant_join_graph(spark, data_dir, each_order_once=True).widen(
        "order_lines",
        prefixes={"orders": "order_", "customers": "customer_"},
        exclude={
            "order_lines": ["event_date", "loaded_at"],
            "orders": ["id", "loaded_at"],
            "customers": ["customer_id", "extracted_at"],
        },
    )


def approx_distinct_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, per month and overall by merging daily HLL sketches."""
    join_graph = JoinGraph(
        {"orders": KeyedTable(read_table(spark, data_dir, "dine_orders"))}
    )
    metrics = Metrics(join_graph, RESTAURANT_METRICS)
    grain_map_expr = (
        "map('day', event_date, 'month', trunc(event_date, 'month'), 'all', NULL)"
    )
    return (
        metrics.query(["total_orders", "customer_sketch"], by="event_date")
        .selectExpr("*", f"explode({grain_map_expr}) AS (grain, period)")
        .groupBy("grain", "period")
        .agg(
            expr("coalesce(period, min(event_date)) AS period_start"),
            F.sum("total_orders").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("customer_sketch")).alias("customers"),
        )
        .drop("period")
    )
