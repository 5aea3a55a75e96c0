"""Analytical reports on purchases and orders."""

from __future__ import annotations

import operator
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    desc_nulls_last,
    expr,
    lit,
    when,
)

from tablewright.functions import pivot_columns, safe_add, safe_div, safe_sub
from tablewright.jobs.datasets import (
    FEBRUARY,
    FIRST_QUARTER,
    MARCH,
    get_latest_deliveries,
    read_table,
)
from tablewright.operators import moving, ordering
from tablewright.operators.fitting import fit_per_key
from tablewright.operators.maintenance import filter_by_batch_keys
from tablewright.operators.rows import (
    deduplicate,
    set_membership,
    union_all,
    union_common,
)
from tablewright.operators.spines import STEPS, sum_over_spines
from tablewright.operators.timerange import TimeColumn
from tablewright.periods import Period
from tablewright.plans import Model
from tablewright.session import checkpoint
from tablewright.tables import Warehouse

MONEY_TYPE = "decimal(20, 2)"
PAYMENT_METHODS = ("card", "wallet", "transfer", "voucher")

TRAINING_DAYS = 84
FORECAST_DAYS = 7


def _sum_money(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TYPE)


def month_over_month_safe_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare February and March spend per customer and product, with total, change and ratio."""
    purchases = get_latest_deliveries(
        read_table(spark, data_dir, "purchases"), "transaction_id"
    )

    def sum_spend(period: Period) -> Column:
        in_period = TimeColumn("transaction_timestamp").within(period, purchases.schema)
        return _sum_money(when(in_period, col("transaction_amount")))

    monthly_spend = purchases.groupBy("customer_id", "product_id").agg(
        sum_spend(FEBRUARY).alias("feb_amount"), sum_spend(MARCH).alias("mar_amount")
    )
    return monthly_spend.withColumns(
        {
            "total_amount": safe_add("feb_amount", "mar_amount").cast(MONEY_TYPE),
            "change_amount": safe_sub("mar_amount", "feb_amount").cast(MONEY_TYPE),
            "ratio": safe_div("double(mar_amount)", "feb_amount"),
        }
    )


def orders_of_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders from customers marked inactive in any marketing extract."""
    inactive_customers = read_table(spark, data_dir, "marketing_extracts").filter(
        "status = 'inactive'"
    )
    return filter_by_batch_keys(
        read_table(spark, data_dir, "dine_orders"), inactive_customers, "customer_id"
    )


def pivot_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's spend by payment method and count their large purchases."""
    amount_cols = pivot_columns(
        "payment_method",
        PAYMENT_METHODS,
        then="transaction_amount",
        aggregate=_sum_money,
        suffix="_amount",
    )
    large_purchase_cols = pivot_columns(
        "transaction_amount", [100, 1000], compare=operator.ge, prefix="at_least_"
    )
    return (
        read_table(spark, data_dir, "purchases")
        .groupBy("customer_id")
        .agg(*amount_cols, *large_purchase_cols)
    )


def product_share_and_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales statistics, revenue share and payment methods for products sold more than once."""
    purchases = read_table(spark, data_dir, "purchases")
    grand_total = purchases.agg(F.sum("transaction_amount")).scalar()
    product_stats = purchases.groupBy("product_id").agg(
        expr("count(*) AS purchase_count"),
        _sum_money("transaction_amount").alias("amount"),
        expr(
            "double(sum(transaction_amount)) / count(transaction_amount) AS mean_amount"
        ),
        expr("stddev_samp(transaction_amount) AS stddev_amount"),
        expr("sort_array(collect_set(payment_method)) AS methods"),
    )
    share = safe_div("double(amount)", grand_total).alias("amount_share")
    return product_stats.filter("purchase_count > 1").select(
        *product_stats.columns[:-1], share, "methods"
    )


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the customer's previous and next order dates and first waiter."""
    raw_orders = read_table(spark, data_dir, "dine_orders")
    orders = get_latest_deliveries(raw_orders, "id").filter("customer_id IS NOT NULL")
    window_functions = {
        "previous_date": ordering.previous_value("event_date"),
        "next_date": ordering.following("event_date"),
        "first_waiter_id": ordering.first_value("waiter_id"),
        "first_known_waiter_id": ordering.first_known("waiter_id"),
    }
    sequenced_df = ordering.scan(
        orders, "customer_id", ["event_date", "id"], window_functions, like=raw_orders
    )
    return sequenced_df.select("id", "customer_id", "event_date", *window_functions)


def customer_retention_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customer-waiter pairs as seen before February 15, from that date onward, or both."""
    orders = read_table(spark, data_dir, "dine_orders")
    is_earlier = col("event_date") < date(2024, 2, 15)
    earlier_pairs, later_pairs = (
        orders.filter(condition).select("customer_id", "waiter_id")
        for condition in (is_earlier, ~is_earlier)
    )
    return set_membership(earlier_pairs, later_pairs).selectExpr(
        "customer_id",
        "waiter_id",
        "if(in_left, if(in_right, 'both', 'earlier_only'), 'later_only') AS membership",
    )


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union purchases and usage in each union mode and count rows per product and customer."""
    tables = [
        read_table(spark, data_dir, name) for name in ("purchases", "product_usage")
    ]
    unions_by_mode = {
        "all": union_common(*tables),
        "distinct": union_common(*tables, distinct=True),
        "disabled": union_common(*tables, enabled=False),
    }
    return union_all(
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .select(lit(mode).alias("union_mode"), "*")
        for mode, df in unions_by_mode.items()
    )


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order with the latest end time for each customer."""
    newest_first = [desc_nulls_last("end_ts"), desc("id"), desc("loaded_at")]
    return deduplicate(
        read_table(spark, data_dir, "dine_orders"), "customer_id", newest_first
    )


def date_spine_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per product over date spines of five granularities, filling gaps with 0."""
    return sum_over_spines(
        read_table(spark, data_dir, "purchases"),
        key="product_id",
        day="transaction_timestamp",
        amounts={"purchase_count": "1"},
        steps=STEPS,
        start=date(2023, 12, 31),
        end=FIRST_QUARTER.last_day,
    )


best_selling_items = Model(
    "best_selling_items",
    """
    WITH wanted AS (
      SELECT * FROM {order_lines}
      WHERE event_date BETWEEN :start_date AND :end_date AND quantity >= :min_quantity
    )
    SELECT event_date, item_id, sum(quantity) AS quantity
    FROM wanted
    GROUP BY event_date, item_id
    ORDER BY quantity DESC, event_date, item_id NULLS LAST
    LIMIT 5000
    """,
    variables={"min_quantity": 1},
)


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 1,000 rows of `best_selling_items` for February without materializing it."""
    lines = read_table(spark, data_dir, "order_items")
    return best_selling_items.preview({"order_lines": lines}, FEBRUARY, limit=1_000)


def fit_demand_trend(demand: np.ndarray) -> tuple[float, float, float, int]:
    """Fit a least-squares linear trend to the training days.

    Return the intercept, the slope, and the forecast and actual totals for the holdout days.
    """
    training = demand[:TRAINING_DAYS]
    holdout = demand[TRAINING_DAYS:]
    mean_day = (TRAINING_DAYS - 1) / 2
    centered_days = np.arange(TRAINING_DAYS) - mean_day
    slope = centered_days @ training / (centered_days @ centered_days)
    intercept = training.mean() - slope * mean_day
    forecast = (intercept + slope * np.arange(TRAINING_DAYS, len(demand))).sum()
    estimates = (
        0.0 if abs(value) < 1e-9 else value for value in (intercept, slope, forecast)
    )
    return *estimates, int(holdout.sum())


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each menu item's demand trend on twelve weeks of data and forecast the next week."""
    lines = read_table(spark, data_dir, "order_items")
    valid_lines = lines.filter("item_id IS NOT NULL AND quantity > 0")
    day_index = datediff("event_date", lit(FIRST_QUARTER.first_day))
    trends = fit_per_key(
        valid_lines.select("id", "item_id", "event_date", "quantity").distinct(),
        "item_id",
        step=day_index,
        amount="quantity",
        length=TRAINING_DAYS + FORECAST_DAYS,
        fit=lambda demand: (
            fit_demand_trend(demand) if demand[:TRAINING_DAYS].any() else None
        ),
        returns="intercept DOUBLE, slope DOUBLE, forecast DOUBLE, actual BIGINT",
    )
    forecast_table = Warehouse.scratch(spark, "forecast").table("item_forecasts")
    forecast_table.replace(trends)
    return forecast_table.read()


def trailing_purchase_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling aggregates over each product's last five purchases and last 24 hours."""
    order_by = ["transaction_timestamp", "transaction_id"]
    latest_df = get_latest_deliveries(
        read_table(spark, data_dir, "purchases"), "transaction_id"
    )
    result_df = purchases = checkpoint(
        latest_df.drop("customer_id", "currency", "loaded_at")
    )
    output_cols = ["transaction_id", "product_id"]
    for prefix, frame, count_aggregates in (
        ("recent", moving.RowFrame(4), {}),
        ("day", moving.RangeFrame(timedelta(hours=24)), {"day_count": moving.count()}),
    ):
        aggregates = count_aggregates | {
            f"{prefix}_amount": moving.total("transaction_amount"),
            f"{prefix}_first_method": moving.first("payment_method"),
            f"{prefix}_first_known": moving.first("payment_method", ignore_nulls=True),
        }
        result_df = moving.with_moving_aggregates(
            result_df, "product_id", order_by, frame, aggregates, like=purchases
        )
        output_cols += aggregates
    amount_casts = {
        name: col(name).cast(MONEY_TYPE) for name in ("recent_amount", "day_amount")
    }
    return result_df.select(*output_cols).withColumns(amount_casts)


def purchase_baseline_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each purchase with its product's seven-day baseline window ending one day earlier."""
    amount_col = "transaction_amount"
    time_col = "transaction_timestamp"
    latest_df = get_latest_deliveries(
        read_table(spark, data_dir, "purchases"), "transaction_id"
    )
    purchases = checkpoint(
        latest_df.select("transaction_id", "product_id", amount_col, time_col)
    )
    baseline_frame = moving.RangeFrame(timedelta(days=8), -timedelta(days=1))
    aggregates = {
        "n": moving.count(),
        "total": moving.total(amount_col),
        "top": moving.greatest(amount_col),
    }
    return moving.with_moving_aggregates(
        purchases, "product_id", [time_col], baseline_frame, aggregates
    ).selectExpr(
        "transaction_id",
        "product_id",
        amount_col,
        "n AS baseline_count",
        "try_divide(double(total), n) AS baseline_mean",
        "top AS baseline_max",
        f"coalesce({amount_col} > top, false) AS is_above_baseline",
    )
