"""Star schema for the beer hall dataset, whose dates are strings and may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tablewright import Layout, Model, Period, Project, Unit, Warehouse, audits, model
from tablewright.functions import mask
from tablewright.jobs.datasets import filter_csv_folder, read_table
from tablewright.operators.columns import map_columns
from tablewright.operators.joins import lookup
from tablewright.operators.timerange import filter_time_range
from tablewright.plans import Full, TimeRange, View
from tablewright.sources.csv import parse_csv

OPEN_PERIOD = Period.of("2022-06-01", "2024-03-31")
TAX_RATE = "0.1"


@model(
    TimeRange("register_ds", batch_size=200, layout=Layout(grain=Unit.MONTH)),
    event_times={"registrations": "register_ds"},
)
def masked_customers(registrations: DataFrame) -> DataFrame:
    """Hash the name, email and phone of each registration and drop duplicate rows."""
    masked_columns = map_columns(["full_name", "email", "phone"], mask)
    masked_df = registrations.withColumns(masked_columns)
    return masked_df.selectExpr(
        "id AS customer_id", *masked_columns, "register_ds"
    ).distinct()


@model(Full())
def menu_items(csv_lines: DataFrame) -> DataFrame:
    """Parse the manually maintained menu CSV and infer types. IDs are codes and stay strings."""
    column_names = ["id", "item_name", "item_group", "item_price"]
    return parse_csv(
        filter_csv_folder(csv_lines, "menu_items"),
        keep_text="id",
        default_names=column_names,
    )


items = Model(
    "items",
    """
    SELECT id AS item_id, item_name, item_group, double(item_price) AS item_price
    FROM {menu_items}
    """,
    View(),
)


@model(event_times={"ticket_lines": "order_ds"})
def priced_lines(ticket_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Join order lines to menu prices, dropping lines whose item is not on the menu."""
    lines_df = ticket_lines.withColumnRenamed("id", "order_id")
    return lookup(lines_df, items.select("item_id", "item_price"), "item_id", "inner")


@model(TimeRange("order_ds", batch_size=200))
def line_facts(priced_lines: DataFrame) -> DataFrame:
    """Build the line-level fact table, with one row per priced order line."""
    amount_expr = "item_price * quantity AS order_amount"
    return priced_lines.selectExpr(
        "order_id", "customer_id", "item_id", "quantity", amount_expr, "order_ds"
    )


@model(
    TimeRange("order_ds"),
    columns="""order_id STRING, customer_id STRING, order_ds STRING, order_total DECIMAL(12, 2),
        order_tax DECIMAL(12, 2), charge_total DECIMAL(12, 2)""",
    audits=[audits.accepted_range("order_total", low=0).non_blocking()],
)
def order_facts(priced_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order, customer and day, with total and tax as exact decimals."""
    line_amount = col("item_price").cast("decimal(12, 2)") * col("quantity")
    return (
        priced_lines.groupBy("order_id", "customer_id", "order_ds")
        .agg(coalesce(F.sum(line_amount), lit(0)).alias("order_total"))
        .withColumn("order_tax", expr(f"round(order_total * {TAX_RATE}, 2)"))
        .withColumn("charge_total", expr("order_total + order_tax"))
    )


def masked_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load registrations by day without ever storing a name, email or phone in plaintext."""
    customers_df = read_table(spark, data_dir, "customer_details")
    registrations = filter_time_range(customers_df, "register_ds", OPEN_PERIOD)
    return _build(spark, [masked_customers], registrations=registrations)


def order_item_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the order lines using the CSV menu."""
    return _build_from_tickets(spark, data_dir, line_facts)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the priced order lines to order totals with tax."""
    return _build_from_tickets(spark, data_dir, order_facts)


def _build_from_tickets(
    spark: SparkSession, data_dir: str, fact_model: Model
) -> DataFrame:
    order_items_df = read_table(spark, data_dir, "order_item_details")
    return _build(
        spark,
        [menu_items, items, priced_lines, fact_model],
        ticket_lines=filter_time_range(order_items_df, "order_ds", OPEN_PERIOD),
        csv_lines=read_table(spark, data_dir, "csv_lines"),
    )


def _build(spark: SparkSession, models: list[Model], **sources: DataFrame) -> DataFrame:
    """Run the models over ``OPEN_PERIOD`` and return the last model's output."""
    project = Project(
        models, sources, Warehouse.scratch(spark, "beer-hall"), OPEN_PERIOD.start
    )
    project.run(OPEN_PERIOD.end)
    return project.read(models[-1].name)
