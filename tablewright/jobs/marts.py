"""Staging views over raw sources, and data marts built from raw sources."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by

from tablewright import audits
from tablewright.expressions import quoted
from tablewright.functions import SqlFunction, from_epoch_seconds
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    MARCH,
    get_latest_deliveries,
    loaded_before,
    loaded_since,
    read_table,
    get_table_path,
)
from tablewright.operators.fitting import transform_groups
from tablewright.operators.rows import union_all
from tablewright.plans import Full, Model, Project, View, model
from tablewright.tables import Environment, Warehouse

SHIFT_LENGTH = timedelta(hours=8)

sales = Model(
    "sales",
    """
    SELECT transaction_id, payment_method, customer_id AS account_id,
           transaction_timestamp AS sale_date, transaction_amount AS amount
    FROM {purchases}
    WHERE currency = :currency
    """,
    View(),
    variables={"currency": "USD"},
    columns="""transaction_id STRING, payment_method STRING, account_id STRING, sale_date DATE,
        amount DECIMAL(14, 2)""",
)


def source_staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales view to prod (USD) and dev (EUR), append source rows, then read both."""
    purchases = read_table(spark, data_dir, "purchases")
    warehouse = Warehouse.scratch(spark, "staging")
    source = warehouse.table("raw_purchases")
    source.replace(loaded_before(purchases, MARCH.start))
    project = Project([sales], {"purchases": source}, warehouse, FIRST_QUARTER.start)
    production = Environment(warehouse, "prod")
    development = Environment(warehouse, "dev")
    project.run(MARCH.start, publish_to=production)
    project.with_variables(currency="EUR").run(MARCH.start, publish_to=development)
    source.append(loaded_since(purchases, MARCH.start))
    return union_all(
        environment.read("sales").select(
            lit(environment.name).alias("environment"), "*"
        )
        for environment in (production, development)
    )


served_orders = Model(
    "served_orders",
    """
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) AS age FROM {deliveries}
    )
    WHERE age = 1 AND waiter_id IS NOT NULL
    """,
)

service_times = Model(
    "service_times",
    """
    SELECT waiter_id, event_date, count(*) AS order_count, count(minutes) AS timed_count,
           sum(minutes) AS total_minutes
    FROM (SELECT *, whole_minutes(start_ts, end_ts) AS minutes FROM {served_orders})
    GROUP BY waiter_id, event_date
    """,
    View(),
    functions=[
        SqlFunction(
            "whole_minutes",
            "start_ts BIGINT, end_ts BIGINT",
            "BIGINT",
            "if(end_ts >= start_ts, (0BD + end_ts - start_ts) DIV 60, NULL)",
        )
    ],
)


def view_over_embedded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read service minutes per waiter and day from a view published before a source append."""
    orders = read_table(spark, data_dir, "dine_orders")
    warehouse = Warehouse.scratch(spark, "staging")
    source = warehouse.table("raw_orders")
    production = Environment(warehouse, "prod")
    source.replace(loaded_before(orders, MARCH.start))
    models = [served_orders, service_times]
    project = Project(models, {"deliveries": source}, warehouse, FIRST_QUARTER.start)
    project.run(MARCH.start, publish_to=production)
    source.append(loaded_since(orders, MARCH.start))
    return spark.table(production.qualified("service_times"))


STAGING_VIEWS = [
    Model(
        "staged_customers",
        """
        SELECT DISTINCT customer_no AS customer_id FROM {customer_details}
        WHERE customer_no IS NOT NULL
        """,
        View(),
    ),
    Model(
        "staged_orders",
        """
        SELECT id AS order_id, max_by(customer_id, loaded_at) AS customer_id,
               max_by(event_date, loaded_at) AS event_date
        FROM {dine_orders}
        GROUP BY id
        """,
        View(),
    ),
    Model(
        "staged_lines",
        """
        SELECT line.id AS line_id, line.order_id, line.quantity * menu.price AS worth
        FROM (SELECT DISTINCT id, order_id, item_id, quantity, event_date FROM {order_items}) line
        LEFT JOIN {menu_days} menu ON menu.id = line.item_id AND menu.event_date = line.event_date
        """,
        View(),
    ),
]


def _make_non_blocking_key_audits(key: str) -> list[audits.Audit]:
    return [
        audits.unique_values(key).non_blocking(),
        audits.not_null(key).non_blocking(),
    ]


@model(
    Full(),
    grain="order_id",
    audits=[
        *_make_non_blocking_key_audits("order_id"),
        audits.not_null("amount").non_blocking(),
    ],
)
def order_mart(staged_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Return each order with the total amount of its order lines."""
    amounts = staged_lines.groupBy("order_id").agg(F.sum("worth").alias("amount"))
    return staged_orders.join(amounts, "order_id", "left")


@model(Full(), grain="customer_id", audits=_make_non_blocking_key_audits("customer_id"))
def customer_mart(staged_customers: DataFrame, order_mart: DataFrame) -> DataFrame:
    """Return each registered customer's first and last order dates, order count and total spend."""
    totals = order_mart.groupBy("customer_id").agg(
        F.min("event_date").alias("first_order"),
        F.max("event_date").alias("most_recent_order"),
        count("*").alias("number_of_orders"),
        F.sum("amount").alias("lifetime_value"),
    )
    return staged_customers.join(totals, "customer_id", "left")


@model(
    audits=[
        audits.not_null("customer_id").non_blocking(),
        audits.foreign_key("customer_mart", "customer_id").non_blocking(),
    ]
)
def order_customers(order_mart: DataFrame) -> DataFrame:
    """Map each order to its customer ID, which is audited after the customer mart is built."""
    return order_mart.select("order_id", "customer_id")


def customer_value_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer lifetime value mart from staging views and the order mart."""
    raw_tables = ("customer_details", "dine_orders", "order_items", "menu_days")
    project = Project(
        [*STAGING_VIEWS, order_mart, customer_mart, order_customers],
        {
            name: f"parquet.{quoted(get_table_path(data_dir, name))}"
            for name in raw_tables
        },
        Warehouse.scratch(spark, "marts"),
        FIRST_QUARTER.start,
    )
    project.run(FIRST_QUARTER.end)
    return project.read("customer_mart")


def cut_into_shifts(moments: pd.DataFrame) -> pd.DataFrame:
    """Sessionize one waiter's per-second order aggregates into shifts.

    A new shift begins with the first order at least SHIFT_LENGTH after the previous shift's start.
    """
    moments = moments.sort_values("start_ts", ignore_index=True)
    start_times = moments.start_ts.to_numpy("int64")
    next_shift_index = np.searchsorted(
        start_times, start_times + SHIFT_LENGTH // timedelta(seconds=1)
    )
    is_shift_start = np.zeros(len(moments), bool)
    index = 0
    while index < len(moments):
        is_shift_start[index], index = True, next_shift_index[index]
    shifts = moments.groupby(is_shift_start.cumsum()).agg(
        {"order_count": "sum", "last_end_ts": "max"}
    )
    first_rows = moments.loc[
        is_shift_start, ["waiter_id", "start_ts", "first_customer_id"]
    ]
    return first_rows.set_axis(shifts.index).join(shifts).reset_index(names="shift_no")


@model(
    Full(),
    columns="""waiter_id BIGINT, shift_no INT, shift_start TIMESTAMP_NTZ, first_customer_id BIGINT,
        order_count BIGINT, last_end_ts BIGINT""",
)
def waiter_shifts(dine_orders: DataFrame) -> DataFrame:
    """Group each waiter's orders into shifts of up to eight hours.

    Orders are pre-aggregated per second to bound the group size, even for the busiest waiter.
    """
    orders_per_second = (
        get_latest_deliveries(dine_orders, "id")
        .dropna(subset=["waiter_id", "start_ts"])
        .groupBy("waiter_id", "start_ts")
        .agg(
            min_by("customer_id", "id").alias("first_customer_id"),
            count("*").alias("order_count"),
            F.max("end_ts").alias("last_end_ts"),
        )
    )
    output_schema = orders_per_second.withColumn("shift_no", lit(1)).schema.toNullable()
    shifts = transform_groups(
        orders_per_second, "waiter_id", cut_into_shifts, output_schema
    )
    return shifts.withColumn("shift_start", from_epoch_seconds("start_ts"))


def waiter_shifts_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and read the waiter shifts model, which sessionizes orders with pandas."""
    sources = {"dine_orders": read_table(spark, data_dir, "dine_orders")}
    warehouse = Warehouse.scratch(spark, "marts")
    project = Project([waiter_shifts], sources, warehouse, FIRST_QUARTER.start)
    project.run(FIRST_QUARTER.end)
    return project.read("waiter_shifts")
