"""Jobs for table formats, physical layouts, schema evolution and migration of live tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    map_from_entries,
    struct,
    to_date,
    trunc,
    try_element_at,
)
from pyspark.sql.types import DataType, StructField, StructType

from tablewright.functions import epoch_seconds, is_not_true, timestamp_literal
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    MARCH,
    loaded_before,
    loaded_since,
    read_table,
)
from tablewright.operators.evolution import ALLOW_ALL_CHANGES
from tablewright.operators.maintenance import Merge
from tablewright.operators.rows import union_all
from tablewright.periods import Period
from tablewright.plans import Full, Model, Project
from tablewright.session import map_concurrently
from tablewright.tables import (
    Documentation,
    Environment,
    Layout,
    Table,
    Warehouse,
    bucket_count,
    change_layout,
    compact,
    migrate,
    overwrite_range,
    query_by_bucket,
    upsert,
)

STORAGE_FORMATS = ("parquet", "orc", "json", "csv")

item_quantities_v1 = Model(
    "item_quantities",
    "SELECT item_id, event_date, sum(quantity) AS quantity FROM {order_items} GROUP BY ALL",
    Full(),
    version=1,
)
item_quantities_v2 = replace(
    item_quantities_v1,
    query="""
    SELECT item_id, event_date, sum(quantity) AS quantity
    FROM (SELECT DISTINCT id, item_id, event_date, quantity FROM {order_items} WHERE quantity > 0)
    GROUP BY ALL
    """,
    version=2,
)


def create_table_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write purchases in four formats and return aggregates that verify a lossless round trip."""
    sale_month = trunc(to_date("transaction_timestamp"), "month")
    sales = read_table(spark, data_dir, "purchases").withColumn(
        "sale_month", sale_month
    )
    docs = Documentation(
        "Every delivery of a shop transaction",
        columns={"sale_month": "The first day of the month of the transaction"},
        properties={"team": "billing"},
    )
    warehouse = Warehouse.scratch(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        layout = Layout(partition_by="sale_month", format=file_format)
        table = warehouse.table(f"sales_{file_format}", layout, docs)
        table.replace(sales)
        return table.read().withColumn("storage_format", lit(file_format))

    copies = union_all(
        map_concurrently(spark, round_trip, STORAGE_FORMATS, len(STORAGE_FORMATS))
    )
    return copies.groupBy("storage_format", "sale_month").agg(
        expr("count(*) AS row_count"),
        expr("CAST(sum(transaction_amount) AS DECIMAL(20, 2)) AS amount"),
        expr("count_if(payment_method IS NULL) AS null_methods"),
        expr("count_if(payment_method = '') AS empty_methods"),
        expr("count(DISTINCT currency) AS currency_count"),
        expr("max(transaction_timestamp) AS last_timestamp"),
    )


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines partitioned by month and clustered by item, then aggregate by both."""
    layout = Layout.monthly("event_date", cluster_by="item_id")
    line_table = Warehouse.scratch(spark, "clustered").table("order_lines", layout)
    line_table.replace(read_table(spark, data_dir, "order_items"))
    return (
        line_table.read()
        .groupBy(trunc("event_date", "month").alias("event_month"), "item_id")
        .agg(count("*").alias("line_count"), F.sum("quantity").alias("quantity"))
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, widen, drop and retype a table's columns, then append the rows loaded from March on."""
    purchases = read_table(spark, data_dir, "purchases")
    payments = Warehouse.scratch(spark, "evolution").table("payments")
    old_columns = [
        "transaction_id",
        "transaction_amount",
        "payment_method",
        "loaded_at",
    ]
    payments.replace(loaded_before(purchases, MARCH.start).select(*old_columns))

    batch = loaded_since(purchases, MARCH.start).select(
        "transaction_id",
        "currency",
        col("transaction_amount").cast("decimal(14, 2)"),
        epoch_seconds("loaded_at").alias("loaded_at"),
    )
    migrate(payments, batch.schema, ALLOW_ALL_CHANGES)
    payments.append(batch)
    return payments.read()


def evolve_nested_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the model catalog's struct and array-of-struct columns and return it flattened."""
    catalog = Warehouse.scratch(spark, "evolution").table("model_catalog")
    catalog.replace(read_table(spark, data_dir, "model_catalog"))
    new_types = {
        "meta": "STRUCT<owner STRING, team STRING, retention_days INT, tags ARRAY<STRING>>",
        "column_specs": """ARRAY<STRUCT<is_key BOOLEAN, col_name STRING, col_type STRING,
            max_length STRING>>""",
    }
    fields = [
        (
            StructField(f.name, DataType.fromDDL(new_types[f.name]))
            if f.name in new_types
            else f
        )
        for f in catalog.schema
    ]
    migrate(catalog, StructType(fields), ALLOW_ALL_CHANGES)
    return (
        catalog.read()
        .selectExpr(
            "model_name",
            "meta",
            "array_size(column_specs) AS spec_count",
            "column_specs",
        )
        .selectExpr("*", "posexplode_outer(column_specs) AS (position, spec)")
        .selectExpr(
            "model_name",
            "meta IS NULL AS meta_is_null",
            "meta.owner",
            "meta.team",
            "meta.retention_days",
            "spec_count",
            "position + 1 AS spec_no",
            "spec.*",
        )
    )


def migrate_stage_and_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate orders to a view that unions frozen history with an incremental staging table."""
    orders = read_table(spark, data_dir, "dine_orders")
    warehouse = Warehouse.scratch(spark, "adoption")
    warehouse.table("orders_historical").replace(loaded_before(orders, MARCH.start))
    staging = warehouse.table("orders_staging", Layout.daily("event_date"))
    overwrite_range(staging, orders, Period.of("2024-02-25", "2024-03-31"))
    warehouse.create_view(
        "orders",
        """
        SELECT id, customer_id, waiter_id, event_date FROM {staging}
        UNION
        SELECT id, customer_id, waiter_id, event_date FROM {historical}
        """,
        inputs={"staging": "orders_staging", "historical": "orders_historical"},
    )
    return warehouse.read("orders")


def version_promote_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build version 2 of a model in 'dev', promote it, roll it back and summarize each stage."""
    warehouse = Warehouse.scratch(spark, "versions")
    sources = {"order_items": read_table(spark, data_dir, "order_items")}
    models = (item_quantities_v1, item_quantities_v2)
    old, new = (
        Project([model], sources, warehouse, FIRST_QUARTER.start) for model in models
    )
    version_by_table = {
        p.table_names[m.name]: m.version for p, m in zip((old, new), models)
    }
    prod = Environment(warehouse, "prod")
    dev = Environment(warehouse, "dev")

    def summarize_stage(stage: str) -> list[DataFrame]:
        return [
            environment.read("item_quantities").selectExpr(
                f"'{stage}' AS stage",
                f"'{environment.name}' AS environment",
                f"{version_by_table[environment.target_of('item_quantities')]} AS model_version",
                "count(*) AS row_count",
                "sum(quantity) AS total_quantity",
            )
            for environment in (prod, dev)
        ]

    map_concurrently(
        spark, lambda project: project.run(FIRST_QUARTER.end), [old, new], workers=2
    )
    old.publish(prod)
    new.publish(dev)
    summaries = summarize_stage("planned")
    new.publish(prod)
    summaries += summarize_stage("promoted")
    old.publish(prod)
    return union_all(summaries + summarize_stage("rolled_back"))


def _split_early_and_late_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_early = col("l_shipdate") < timestamp_literal("1998-01-01")
    return lines.filter(is_early), lines.filter(is_not_true(is_early))


def write_bucketed_tables(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame, buckets: int
) -> tuple[Table, Table]:
    """Write co-bucketed wholesale order and line tables, appending lines from 1998 on last."""
    order_table = warehouse.table("orders", Layout.bucketed("o_orderkey", buckets))
    line_table = warehouse.table("lineitem", Layout.bucketed("l_orderkey", buckets))
    early_lines, late_lines = _split_early_and_late_lines(lines)
    order_table.replace(orders)
    line_table.replace(early_lines)
    line_table.append(late_lines)
    return order_table, line_table


def bucketed_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per wholesale order, using bucketing to avoid a shuffle.

    A bucket is shuffled only if a very large order makes it too big for a single task.
    """

    def aggregate_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
        revenue = expr("sum(l_extendedprice * (1 - l_discount)) AS revenue")
        totals = lines.groupBy(col("l_orderkey").alias("o_orderkey"))
        totals = totals.agg(count("*").alias("line_count"), revenue)
        headers = orders.select("o_orderkey", "o_custkey")
        # Force a sort-merge join; otherwise Spark would broadcast a side it estimates to be small.
        return headers.join(totals.hint("merge"), "o_orderkey", "left").fillna(
            0, "line_count"
        )

    inputs = [read_table(spark, data_dir, name) for name in ("orders", "lineitem")]
    warehouse = Warehouse.scratch(spark, "buckets")
    return query_by_bucket(
        aggregate_totals,
        *write_bucketed_tables(warehouse, *inputs, bucket_count(*inputs)),
    )


def bucketed_order_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant order's latest state and line totals after incremental loads.

    Each load upserts orders per bucket and appends lines, preserving the bucketing. The resulting
    small files are then compacted, and the two tables still join without a shuffle.
    """

    def aggregate_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
        totals = lines.groupBy(col("order_id").alias("id"))
        totals = totals.agg(
            count("*").alias("line_count"), F.sum("quantity").alias("quantity")
        )
        headers = orders.select("id", "customer_id", "waiter_id", "event_date")
        return headers.join(totals.hint("merge"), "id", "left").fillna(0, "line_count")

    inputs = [
        read_table(spark, data_dir, name) for name in ("dine_orders", "order_items")
    ]
    warehouse = Warehouse.scratch(spark, "buckets")
    buckets = bucket_count(*inputs)
    order_table = warehouse.table("orders", Layout.bucketed("id", buckets))
    line_table = warehouse.table("lines", Layout.bucketed("order_id", buckets))
    for load_filter in (loaded_before, loaded_since):
        new_orders, new_lines = (load_filter(df, MARCH.start) for df in inputs)
        upsert(order_table, new_orders, Merge("id", order_by=desc("loaded_at")))
        line_table.append(new_lines)
    compact(line_table)
    return query_by_bucket(aggregate_totals, order_table, line_table)


def rebucketed_part_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, order count and quantity per part from a rebucketed table.

    The wholesale lines start in two buckets by order key. The table is rebucketed by part key with
    a bucket count sized to the data, receives a second load, and is aggregated without a shuffle.
    """

    def aggregate_totals(lines: DataFrame) -> DataFrame:
        return lines.groupBy("l_partkey").agg(
            count("*").alias("line_count"),
            count_distinct("l_orderkey").alias("order_count"),
            F.sum("l_quantity").alias("quantity"),
        )

    source = read_table(spark, data_dir, "lineitem")
    early_lines, late_lines = _split_early_and_late_lines(source)
    table = Warehouse.scratch(spark, "buckets").table(
        "lineitem", Layout.bucketed("l_orderkey", 2)
    )
    table.replace(early_lines)
    change_layout(table, Layout.bucketed("l_partkey", bucket_count(source)))
    table.append(late_lines)
    return query_by_bucket(aggregate_totals, table)


def hot_bucket_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and revenue at daily prices per menu item, using a skewed bucket key.

    Lines and menus are joined per bucket, but the best seller's hot bucket is split across tasks.
    """

    def aggregate_totals(lines: DataFrame, menus: DataFrame) -> DataFrame:
        daily = lines.groupBy("item_id", "event_date")
        daily = daily.agg(
            count("*").alias("lines"), F.sum("quantity").alias("quantity")
        )
        # Adding the date to the join key would need a shuffle, so map dates to prices per item.
        price_map = map_from_entries(collect_list(struct("event_date", "price"))).alias(
            "prices"
        )
        prices = menus.groupBy(col("id").alias("item_id")).agg(price_map)
        return (
            daily.join(prices.hint("merge"), "item_id", "left")
            .withColumn("price", try_element_at("prices", "event_date"))
            .groupBy("item_id")
            .agg(
                F.sum("lines").alias("line_count"),
                count("*").alias("day_count"),
                F.sum("quantity").alias("quantity"),
                expr("sum(if(price IS NULL, 0, lines)) AS priced_count"),
                expr("sum(quantity * price) AS revenue"),
            )
        )

    inputs = [
        read_table(spark, data_dir, name) for name in ("order_items", "menu_days")
    ]
    warehouse = Warehouse.scratch(spark, "buckets")
    buckets = bucket_count(*inputs)
    line_table = warehouse.table("lines", Layout.bucketed("item_id", buckets))
    menu_table = warehouse.table("menus", Layout.bucketed("id", buckets))
    for table, df in zip((line_table, menu_table), inputs):
        table.replace(df)
    return query_by_bucket(aggregate_totals, line_table, menu_table)
