"""Jobs that diff versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tablewright.functions import canonical_row
from tablewright.jobs.datasets import (
    MARCH,
    get_latest_deliveries,
    loaded_before,
    read_table,
)
from tablewright.operators import diff
from tablewright.operators.diff import TableDiff
from tablewright.operators.rows import union_all
from tablewright.session import map_concurrently
from tablewright.tables import Layout, Warehouse


def _diff_daily_menus(spark: SparkSession, data_dir: str) -> TableDiff:
    """Diff each daily menu snapshot against the next."""
    version_dfs = diff.consecutive_versions(
        read_table(spark, data_dir, "menu_days"), "event_date"
    )
    renames = {
        "source_version": "source_date",
        "target_version": "target_date",
        "item_name": "name",
    }
    source_df, target_df = (df.withColumnsRenamed(renames) for df in version_dfs)
    return TableDiff(source_df, target_df, on=["source_date", "target_date", "id"])


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level diff of menu items between consecutive days, with match flags."""
    return _diff_daily_menus(spark, data_dir).rows.select(
        "source_date",
        "id",
        "s_exists",
        "t_exists",
        "s_name",
        "t_name",
        "s_price",
        "t_price",
        "name_matches",
        "price_matches",
        "full_match",
    )


def diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unchanged, changed, added and removed menu items between consecutive days."""
    summary_df = _diff_daily_menus(spark, data_dir).summary(
        by=["source_date", "target_date"]
    )
    return summary_df.drop("s_only_pct", "t_only_pct")


def diff_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each candidate key of the order lines for uniqueness before and after deduplication."""
    order_items_df = read_table(spark, data_dir, "order_items")
    return union_all(
        diff.check_grain(df, key.split(",")).selectExpr(
            f"'{side}' AS side", f"'{key}' AS key_columns", "*"
        )
        for side, df in {
            "source": order_items_df,
            "target": order_items_df.distinct(),
        }.items()
        for key in ("id", "order_id,item_id")
    )


def diff_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the first transactions removed, added or changed in the paid ledger since February."""
    purchases_df = read_table(spark, data_dir, "purchases")
    before_df = get_latest_deliveries(
        loaded_before(purchases_df, MARCH.start), "transaction_id"
    )
    after_df = get_latest_deliveries(purchases_df, "transaction_id").filter(
        "transaction_amount > 0"
    )
    samples_df = TableDiff(
        before_df, after_df, on="transaction_id", skip="loaded_at"
    ).samples(limit=20)
    return samples_df.selectExpr(
        "sample_type",
        "transaction_id",
        "s_transaction_amount AS s_amount",
        "t_transaction_amount AS t_amount",
        "s_payment_method AS s_method",
        "t_payment_method AS t_method",
    )


def diff_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes to the raw orders since March 1 by day, allowing for duplicate keys."""
    orders_df = read_table(spark, data_dir, "dine_orders")
    before_df = loaded_before(orders_df, MARCH.start)
    join_keys = ["event_date", "id"]
    table_diff = TableDiff(
        before_df, orders_df, join_keys, skip="loaded_at", pair_repeats=True
    )
    count_columns = [
        "s_count",
        "t_count",
        "full_match_count",
        "partial_match_count",
        "t_only_count",
    ]
    return table_diff.summary(by="event_date").select("event_date", *count_columns)


def diff_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (customer, status) rows whose counts differ between consecutive extracts."""
    extracts_df = read_table(spark, data_dir, "marketing_extracts")
    expected_df, actual_df = diff.consecutive_versions(extracts_df, "extracted_at")
    diff_df = diff.diff_multiset(
        expected_df, actual_df, ["target_version", "customer_id", "status"]
    )
    return diff_df.withColumnRenamed("target_version", "extracted_at")


def incremental_drift_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drift between daily incremental loads with a two-day lookback and a full refresh."""
    orders_df = read_table(spark, data_dir, "dine_orders")
    inputs_by_table = {
        "incremental": orders_df.filter("loaded_at < date_add(event_date, 3)"),
        "rebuilt": orders_df,
    }
    warehouse = Warehouse.scratch(spark, "drift")

    def materialize(name: str) -> DataFrame:
        aggregates = [
            count_distinct("id").alias("orders"),
            F.max("end_ts").alias("end_ts"),
        ]
        table = warehouse.table(name, Layout.monthly("event_date"))
        table.replace(
            inputs_by_table[name].groupBy("customer_id", "event_date").agg(*aggregates)
        )
        return table.read()

    incremental_df, rebuilt_df = map_concurrently(
        spark, materialize, list(inputs_by_table), workers=2
    )
    diff_df = TableDiff(
        incremental_df, rebuilt_df, on=["customer_id", "event_date"]
    ).rows
    return diff_df.filter("NOT full_match").selectExpr(
        "customer_id",
        "event_date",
        "if(s_exists, 'changed', 'missing') AS drift",
        "s_orders AS incremental_orders",
        "t_orders AS full_orders",
        "s_end_ts AS incremental_end_ts",
        "t_end_ts AS full_end_ts",
    )


def canonical_row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each purchase to a canonical string that other SQL engines can reproduce."""
    purchases_df = read_table(spark, data_dir, "purchases").selectExpr(
        "transaction_id",
        "transaction_amount",
        "transaction_timestamp",
        "date(loaded_at) AS load_date",
        "currency = 'USD' AS is_usd",
        "payment_method",
        "currency",
    )
    return purchases_df.select(
        "transaction_id", canonical_row(purchases_df.schema).alias("row_text")
    )
