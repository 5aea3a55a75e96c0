"""Jobs that enrich software shop purchases with each customer's product usage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date, when

from tablewright import Layout, Period, Project, Warehouse, audits, model
from tablewright.functions import whole_days_between
from tablewright.jobs.datasets import FIRST_QUARTER, MARCH, loaded_before, read_table
from tablewright.operators.joins import lookup
from tablewright.operators.timerange import filter_time_range
from tablewright.plans import Run, TimeRange
from tablewright.tables import preview_change

RECENT_USAGE_WINDOW = timedelta(days=30)


def user_type(power_count: int = 100, power_score: float = 0.8) -> Column:
    """Classify customers by product usage; those with no recorded usage are new users."""
    count = col("usage_count")
    score = col("feature_utilization_score")
    return (
        when((count > power_count) & (score > power_score), "Power User")
        .when(count > 50, "Regular User")
        .when(count.isNull(), "New User")
        .otherwise("Light User")
        .alias("user_type")
    )


def _join_usage(purchases: DataFrame, usage: DataFrame) -> DataFrame:
    with_date = purchases.withColumn(
        "transaction_date", to_date("transaction_timestamp")
    )
    return lookup(with_date, usage, ["product_id", "customer_id"])


@model(
    TimeRange("transaction_date", lookback=2),
    event_times={"purchases": "transaction_timestamp"},
    audits=[
        audits.unique_values("transaction_id").non_blocking(),
        audits.not_null("transaction_id").non_blocking(),
    ],
)
def purchase_usage(
    run: Run, purchases: DataFrame, product_usage: DataFrame
) -> DataFrame:
    """Purchases enriched with the customer's recent product usage."""
    usage_period = Period(run.period.start - RECENT_USAGE_WINDOW, run.period.end)
    usage = filter_time_range(product_usage, "last_usage_date", usage_period)
    pacific_time = expr(
        "convert_timezone('UTC', 'America/Los_Angeles', transaction_timestamp)"
    )
    idle_days = whole_days_between("last_usage_date", "transaction_timestamp")
    return _join_usage(purchases, usage).select(
        "transaction_id",
        "product_id",
        "customer_id",
        "transaction_amount",
        "transaction_date",
        pacific_time.alias("transaction_timestamp_pst"),
        "payment_method",
        "currency",
        "last_usage_date",
        "usage_count",
        "feature_utilization_score",
        "user_segment",
        user_type(),
        idle_days.alias("days_since_last_usage"),
    )


def purchase_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched purchases after two monthly runs, the second with a two-day lookback."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("purchases", "product_usage")
    }
    warehouse = Warehouse.scratch(spark, "shop")
    project = Project([purchase_usage], sources, warehouse, FIRST_QUARTER.start)
    initial_purchases = loaded_before(sources["purchases"], MARCH.start)
    project.with_sources(purchases=initial_purchases).run(MARCH.start)
    project.run(FIRST_QUARTER.end)
    return project.read("purchase_usage")


def purchase_rule_forward_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview lower power-user thresholds and a new column on a copy, effective from March."""
    joined_df = _join_usage(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "product_usage"),
    )
    warehouse = Warehouse.scratch(spark, "shop")
    layout = Layout.monthly("transaction_date")
    live_table = warehouse.table("user_types", layout)
    live_table.replace(
        joined_df.select("transaction_id", "transaction_date", user_type())
    )

    new_user_type = user_type(power_count=50, power_score=0.5)
    changed_df = joined_df.select(
        "transaction_id", "transaction_date", new_user_type, "usage_count"
    )
    preview_table = warehouse.table("user_types_preview", layout)
    preview_change(live_table, preview_table, changed_df, effective_from=MARCH.start)
    return preview_table.read()
