"""Restaurant warehouse jobs that build either the full project or individual tables.

Single-table jobs read the raw source data directly instead of building the upstream models.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.jobs import restaurant_models as models
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    FROM_FEBRUARY,
    MARCH,
    THROUGH_FEBRUARY,
    get_latest_status,
    read_table,
    get_table_path,
)
from tablewright.operators.rows import create_literal_df, union_all
from tablewright.periods import TimeLike
from tablewright.plans import Embedded, Load, Model, Project
from tablewright.session import new_scratch_path
from tablewright.tables import Environment, Warehouse, read_history

PRODUCTION = "prod"

# Maps each landing model to its raw source table.
_LANDING_SOURCES = {
    "orders": "dine_orders",
    "order_lines": "order_items",
    "menu": "menu_days",
}


def run_restaurant_project(
    spark: SparkSession,
    data_dir: str,
    location: str,
    start: TimeLike,
    execution_time: TimeLike,
) -> tuple[Environment, list[Load]]:
    """Update the warehouse at ``location`` and publish it to production.

    Returns the environment of published views and the batches that were due, with their audit
    counts. Call it again to resume an interrupted run, or on a schedule with later execution times.
    """
    source_names = [*_LANDING_SOURCES.values(), "customer_details", "csv_lines"]
    sources = {name: read_table(spark, data_dir, name) for name in source_names}
    sources["marketing_extracts"] = _read_raw_extracts(spark, data_dir)
    warehouse = Warehouse(spark, location)
    production = Environment(warehouse, PRODUCTION)
    project = Project(models.MODELS, sources, warehouse, start)
    return production, project.run(execution_time, publish_to=production)


def restaurant_project_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all tables for the quarter and return their row counts and revenue."""
    location = new_scratch_path(spark, "restaurant")
    production, _ = run_restaurant_project(
        spark, data_dir, location, FIRST_QUARTER.start, FIRST_QUARTER.end
    )
    return get_published_totals(production)


def get_published_totals(production: Environment) -> DataFrame:
    """Return each published table's row count and total revenue (null without a revenue column)."""

    def get_totals(name: str) -> DataFrame:
        df = production.read(name)
        revenue_expr = "sum(revenue)" if "revenue" in df.columns else "double(NULL)"
        return df.selectExpr(
            f"'{name}' AS model_name",
            "count(*) AS row_count",
            f"{revenue_expr} AS revenue_total",
        )

    return union_all(
        get_totals(m.name) for m in models.MODELS if not isinstance(m.kind, Embedded)
    )


def restaurant_source_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders, order lines and menus in 30-day batches and return row and audit counts."""
    sources = {
        name: read_table(spark, data_dir, name) for name in _LANDING_SOURCES.values()
    }
    project = _make_project(
        spark, [models.orders, models.order_lines, models.menu], **sources
    )
    report_rows = [
        (
            _LANDING_SOURCES[load.model],
            load.period.first_day,
            load.period.last_day,
            load.audits.row_count,
            load.audits.violations["not_null"],
            load.audits.violations.get("positive", 0),
        )
        for load in project.run(FIRST_QUARTER.end)
    ]
    schema = """source_name STRING, batch_start DATE, batch_end DATE, row_count BIGINT,
        null_rows BIGINT, nonpositive_rows BIGINT"""
    return create_literal_df(spark, report_rows, schema)


def customer_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per customer after two loads that overlap in February."""
    project = _make_revenue_project(spark, data_dir, models.customer_revenue_by_day)
    for period in (THROUGH_FEBRUARY, FROM_FEBRUARY):
        project.load("customer_revenue_by_day", period)
    return project.read("customer_revenue_by_day")


def waiter_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per waiter, loaded in audited 10-day batches."""
    project = _make_revenue_project(spark, data_dir, models.waiter_revenue_by_day)
    return _build(project, "waiter_revenue_by_day")


def customer_revenue_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime revenue per customer and day; March builds on February's stored balances."""
    daily_model = models.customer_revenue_by_day.embedded()
    project = _make_revenue_project(
        spark, data_dir, daily_model, models.customer_revenue_lifetime
    )
    project.run(MARCH.start)
    return _build(project, "customer_revenue_lifetime")


def top_waiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten waiters by revenue on the latest day, as a view over the daily table."""
    project = _make_revenue_project(
        spark, data_dir, models.waiter_revenue_by_day, models.top_waiters
    )
    return _build(project, "top_waiters")


def marketing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer status history through February, then apply later extracts."""
    extracts = _read_raw_extracts(spark, data_dir)
    initial_extracts = extracts.filter(f"extracted_at < TIMESTAMP_NTZ '{MARCH.start}'")
    project = _make_project(
        spark, [models.marketing_history], marketing_extracts=initial_extracts
    )
    project.run(MARCH.start)
    project.with_sources(marketing_extracts=extracts).run(FIRST_QUARTER.end)
    return read_history(project.table("marketing_history"))


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from orders, marketing status and external demographics."""
    project = _make_customer_project(spark, data_dir, models.customer_dimension)
    return _build(project, "customer_dimension")


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers after two loads with a custom write function."""
    dimension_model = models.customer_dimension.embedded()
    project = _make_customer_project(
        spark, data_dir, dimension_model, models.active_customers
    )
    for period in (THROUGH_FEBRUARY, MARCH):
        project.load("active_customers", period)
    return project.read("active_customers")


def customer_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one count table per status from a parameterized model and union the results."""
    dimension_model = models.customer_dimension.embedded()
    project = _make_customer_project(
        spark, data_dir, dimension_model, *models.CUSTOMER_COUNTS
    )
    project.run(FIRST_QUARTER.end)
    return union_all(
        project.read(count_model.name).select(
            lit(count_model.name).alias("table_name"), "*"
        )
        for count_model in models.CUSTOMER_COUNTS
    )


def waiter_as_customer_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's on-duty waiters who are also customers, with names from the seed CSV."""
    orders = read_table(spark, data_dir, "dine_orders")
    customers = models.customer_zips.query(
        orders, read_table(spark, data_dir, "customer_details")
    )
    project = _make_project(
        spark,
        [models.waiter_names, models.waiters_on_duty, models.waiter_as_customer_by_day],
        orders=orders,
        customer_dimension=customers,
        csv_lines=read_table(spark, data_dir, "csv_lines"),
    )
    return _build(project, "waiter_as_customer_by_day")


def latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent order, materialized with a custom model kind."""
    orders = read_table(spark, data_dir, "dine_orders")
    return _build(
        _make_project(spark, [models.latest_order], orders=orders), "latest_order"
    )


def _read_raw_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the marketing extracts without enforcing a schema; the history model validates it."""
    return spark.read.parquet(get_table_path(data_dir, "marketing_extracts"))


def _make_project(
    spark: SparkSession, model_defs: Iterable[Model], **sources: DataFrame
) -> Project:
    return Project(
        model_defs, sources, Warehouse.scratch(spark, "restaurant"), FIRST_QUARTER.start
    )


def _make_revenue_project(
    spark: SparkSession, data_dir: str, *model_defs: Model
) -> Project:
    sources = {
        name: read_table(spark, data_dir, table)
        for name, table in _LANDING_SOURCES.items()
    }
    return _make_project(spark, [models.priced_orders, *model_defs], **sources)


def _make_customer_project(
    spark: SparkSession, data_dir: str, *model_defs: Model
) -> Project:
    return _make_project(
        spark,
        [models.demographics, models.customer_zips, *model_defs],
        orders=read_table(spark, data_dir, "dine_orders"),
        customer_details=read_table(spark, data_dir, "customer_details"),
        customer_status=get_latest_status(
            read_table(spark, data_dir, "marketing_extracts")
        ),
    )


def _build(project: Project, model_name: str) -> DataFrame:
    project.run(FIRST_QUARTER.end)
    return project.read(model_name)
