"""Incremental loads: backfills, late-arriving data, restatements and write-audit-publish."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, datediff, desc, lit

from tablewright import audits, tables
from tablewright.functions import floor_time, timestamp_literal
from tablewright.jobs.datasets import FIRST_QUARTER, MARCH, loaded_before, read_table
from tablewright.operators.joins import lookup
from tablewright.operators.maintenance import (
    Merge,
    WhenMatched,
    adding,
    assign_from_source,
    sum_by_key,
)
from tablewright.operators.ordering import running_sum, scan
from tablewright.operators.rows import create_literal_df, union_all
from tablewright.operators.timerange import EPOCH_SECONDS, TimeColumn
from tablewright.periods import Period, Unit
from tablewright.plans import (
    Append,
    Microbatch,
    Model,
    Project,
    Run,
    TimeRange,
    UniqueKey,
    model,
)
from tablewright.tables import Layout, Warehouse


def _make_project(models: list[Model], **sources: DataFrame) -> Project:
    spark = next(iter(sources.values())).sparkSession
    return Project(
        models, sources, Warehouse.scratch(spark, "incremental"), FIRST_QUARTER.start
    )


@model(
    Append(layout=Layout.monthly("event_date")),
    variables={"run_no": 1},
    labels="run_no",
)
def waiter_days(run: Run, orders: DataFrame, *, run_no: int) -> DataFrame:
    """Count order rows per waiter and day, for the days after the stored high-water mark."""
    high_water_mark = (
        run.stored and run.stored.read().agg(F.max("event_date")).first()[0]
    )
    new_orders = (
        orders.filter(col("event_date") > high_water_mark)
        if high_water_mark
        else orders
    )
    counts = new_orders.groupBy("waiter_id", "event_date").agg(
        count("*").alias("order_rows")
    )
    return counts.withColumn("run_no", lit(run_no))


def high_water_mark_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an append-only table in three runs, skipping orders at or below the high-water mark."""
    orders = read_table(spark, data_dir, "dine_orders")
    project = _make_project([waiter_days], orders=orders)
    for run_no, execution_time in enumerate(
        ["2024-01-31 15:00", "2024-02-29 15:00"], start=1
    ):
        as_of_project = project.with_sources(
            orders=loaded_before(orders, execution_time)
        )
        as_of_project.with_variables(run_no=run_no).run(execution_time)
    project.with_variables(run_no=3).run(FIRST_QUARTER.end)
    return project.read("waiter_days")


@model(
    Microbatch("batch_date", keyed_by_time=True),
    event_times={
        "orders": TimeColumn("start_ts", EPOCH_SECONDS),
        "order_lines": "event_date",
    },
)
def order_sizes(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compute each order's line count and quantity, using only lines from the order's own day."""
    join_keys = ["batch_date", "order_id"]
    sizes = order_lines.groupBy(*join_keys).agg(
        count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )
    distinct_orders = orders.selectExpr("batch_date", "id AS order_id").distinct()
    return distinct_orders.join(sizes, join_keys, "left").fillna({"line_count": 0})


def microbatch_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order sizes in daily microbatches, each using only that day's orders and lines."""
    project = _make_project(
        [order_sizes],
        orders=read_table(spark, data_dir, "dine_orders"),
        order_lines=read_table(spark, data_dir, "order_items"),
    )
    project.run(FIRST_QUARTER.end)
    return project.read("order_sizes")


item_days = Model(
    "item_days",
    """
    SELECT event_date, item_id, count(*) AS line_count, sum(quantity) AS quantity,
           :built_by AS built_by
    FROM {order_lines}
    GROUP BY event_date, item_id
    """,
    TimeRange("event_date"),
    event_times={"order_lines": "event_date"},
    variables={"built_by": "backfill"},
    labels="built_by",
)


def backfill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the complete days that two earlier loads did not cover."""
    lines = read_table(spark, data_dir, "order_items")
    project = _make_project([item_days], order_lines=lines)
    as_of_project = project.with_sources(order_lines=loaded_before(lines, MARCH.start))
    for period in (
        Period.of("2024-01-01", "2024-01-20"),
        Period.of("2024-02-10", "2024-02-29"),
    ):
        as_of_project.with_variables(built_by="earlier").load("item_days", period)
    project.run("2024-03-31 15:00")
    return project.read("item_days")


@model(
    TimeRange("sale_hour", unit=Unit.HOUR),
    event_times={"purchases": "transaction_timestamp"},
    variables={"built_by": "repair"},
    labels="built_by",
)
def product_hours(purchases: DataFrame, *, built_by: str) -> DataFrame:
    """Aggregate sales by product and hour."""
    sale_hour = floor_time("transaction_timestamp", Unit.HOUR).alias("sale_hour")
    return purchases.groupBy(sale_hour, "product_id").agg(
        count("*").alias("purchase_count"),
        F.sum("transaction_amount").alias("amount"),
        lit(built_by).alias("built_by"),
    )


# Hours to reprocess each week, as offsets from Monday 00:00: two on Wednesday, plus the weekend.
SUSPECT_HOUR_RANGES = ((48, 49), (67, 68), (120, 168))


def repair_scattered_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess 39 ranges of hourly sales in one load, some shorter than a daily partition."""
    purchases = read_table(spark, data_dir, "purchases")
    project = _make_project([product_hours], purchases=purchases)
    on_time_df = purchases.filter(
        "loaded_at < transaction_timestamp + INTERVAL 6 HOURS"
    )
    project.with_sources(purchases=on_time_df).with_variables(built_by="earlier").run(
        FIRST_QUARTER.end
    )
    project.table("product_hours").progress.withdraw(
        Period(
            Unit.HOUR.shift(week.start, start_hour),
            Unit.HOUR.shift(week.start, end_hour),
        )
        for week in FIRST_QUARTER.batches(Unit.DAY, 7)
        for start_hour, end_hour in SUSPECT_HOUR_RANGES
    )
    project.run(FIRST_QUARTER.end)
    return project.read("product_hours")


waiter_orders = Model(
    "waiter_orders",
    """
    SELECT event_date, waiter_id, count(DISTINCT id) AS order_count, :execution_date AS run_date
    FROM {orders}
    GROUP BY event_date, waiter_id
    """,
    TimeRange("event_date", lookback=2),
    event_times={"orders": "event_date"},
)


def late_data_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per waiter and day after five nightly runs with a two-day lookback."""
    orders = read_table(spark, data_dir, "dine_orders")
    project = _make_project([waiter_orders], orders=orders)
    for run_date in (date(2024, 3, 28) + timedelta(days=n) for n in range(5)):
        project.with_sources(orders=loaded_before(orders, run_date)).run(run_date)
    return project.read("waiter_orders")


def restate_last_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per waiter and day after a weekly run restates the last 14 complete days."""
    orders = read_table(spark, data_dir, "dine_orders")
    project = _make_project(
        [waiter_orders.with_kind(TimeRange("event_date"))], orders=orders
    )
    project.with_sources(orders=loaded_before(orders, "2024-03-25")).run("2024-03-25")
    project.restate(
        "waiter_orders", Period.last(14, Unit.DAY, before=FIRST_QUARTER.end)
    )
    project.run(FIRST_QUARTER.end)
    return project.read("waiter_orders")


def partial_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders per waiter and day after two afternoon runs that include the partial day."""
    orders = read_table(spark, data_dir, "dine_orders")
    kind = TimeRange("event_date", allow_partials=True)
    project = _make_project([waiter_orders.with_kind(kind)], orders=orders)
    for execution_time in ("2024-03-20 15:00", "2024-03-31 15:00"):
        project.with_sources(orders=loaded_before(orders, execution_time)).run(
            execution_time
        )
    return project.read("waiter_orders")


customer_spending = Model(
    "customer_spending",
    """
    SELECT customer_id, count(*) AS purchase_count, sum(transaction_amount) AS amount,
           max(transaction_timestamp) AS last_purchase
    FROM {purchases}
    GROUP BY customer_id
    """,
    UniqueKey(
        Merge(
            "customer_id",
            [
                WhenMatched(
                    update=adding("purchase_count", "amount")
                    | assign_from_source("last_purchase")
                )
            ],
        ),
        unit=Unit.MONTH,
        batch_size=1,
    ),
    event_times={"purchases": "transaction_timestamp"},
)


def unique_key_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate each customer's totals by upserting one month at a time."""
    project = _make_project(
        [customer_spending], purchases=read_table(spark, data_dir, "purchases")
    )
    project.run(FIRST_QUARTER.end)
    return project.read("customer_spending")


_SALES_SCHEMA = (
    "period_start TIMESTAMP_NTZ, purchase_count BIGINT, amount DECIMAL(20, 2)"
)


def _make_sales_time_range(unit: Unit, depends_on_past: bool = False) -> TimeRange:
    layout = Layout(grain=Unit.MONTH)
    return TimeRange(
        "period_start", unit=unit, layout=layout, depends_on_past=depends_on_past
    )


def _roll_up_sales(sales: DataFrame, unit: Unit) -> DataFrame:
    truncated_df = sales.withColumn("period_start", floor_time("period_start", unit))
    return sum_by_key(truncated_df, "period_start")


@model(
    _make_sales_time_range(Unit.HOUR),
    event_times={"purchases": "transaction_timestamp"},
    columns=_SALES_SCHEMA,
)
def hour(purchases: DataFrame) -> DataFrame:
    """Aggregate sales by hour."""
    sales = purchases.selectExpr(
        "transaction_timestamp AS period_start",
        "1 AS purchase_count",
        "transaction_amount AS amount",
    )
    return _roll_up_sales(sales, Unit.HOUR)


@model(
    _make_sales_time_range(Unit.DAY),
    event_times={"hour": "period_start"},
    columns=_SALES_SCHEMA,
)
def day(hour: DataFrame) -> DataFrame:
    """Roll up hourly sales by day."""
    return _roll_up_sales(hour, Unit.DAY)


@model(
    _make_sales_time_range(Unit.MONTH),
    event_times={"day": "period_start"},
    columns=_SALES_SCHEMA,
)
def month(day: DataFrame) -> DataFrame:
    """Roll up daily sales by month."""
    return _roll_up_sales(day, Unit.MONTH)


@model(
    _make_sales_time_range(Unit.DAY, depends_on_past=True),
    event_times={"day": "period_start"},
    columns=_SALES_SCHEMA,
)
def running(run: Run, day: DataFrame) -> DataFrame:
    """Compute running sales totals through each day, continuing from the last stored total."""
    if run.stored:
        prior_df = run.stored.read().filter(
            col("period_start") < timestamp_literal(run.period.start)
        )
        day = day.unionByName(prior_df.orderBy(desc("period_start")).limit(1))
    running_totals = {name: running_sum(name) for name in ("purchase_count", "amount")}
    return scan(day, [], ["period_start"], running_totals)


def restate_range_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate part of February's hourly sales, cascading wider ranges to 3 downstream tables."""
    purchases = read_table(spark, data_dir, "purchases")
    project = _make_project([hour, day, month, running], purchases=purchases)
    project.with_sources(purchases=loaded_before(purchases, MARCH.start)).run(
        MARCH.start
    )
    restated_ranges = project.restate(
        "hour", Period.of("2024-02-20 10:20", "2024-02-28 13:40")
    )
    project.run(MARCH.start)

    def flag_restated_rows(name: str) -> DataFrame:
        df = project.read(name)
        is_restated = TimeColumn("period_start").within(
            restated_ranges[name], df.schema
        )
        return df.select(
            lit(name).alias("table_name"), "*", is_restated.alias("restated")
        )

    return union_all(map(flag_restated_rows, restated_ranges))


LINE_AUDITS = [
    audits.not_null("order_id", "item_id", "quantity").named("null_rows"),
    audits.accepted_range("quantity", low=0, inclusive=False).named("nonpositive_rows"),
    audits.unique_values("id").named("repeated_rows").non_blocking(),
]


def write_audit_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the order lines ten days at a time, publishing only batches that pass their audits."""
    days_per_batch = 10
    lines = read_table(spark, data_dir, "order_items")
    table = Warehouse.scratch(spark, "incremental").table(
        "order_lines", Layout.daily("event_date")
    )
    table.replace(loaded_before(lines, "2024-02-15"))

    def make_summary_row(period: Period, results: audits.AuditResults) -> tuple:
        violation_counts = [results.violations[audit.name] for audit in LINE_AUDITS]
        return (
            period.first_day,
            results.row_count,
            *violation_counts,
            not results.failed,
        )

    batches = FIRST_QUARTER.batches(Unit.DAY, days_per_batch)
    audit_results = tables.write_audit_publish_periods(
        table, lines, batches, LINE_AUDITS, workers=5
    )
    summary_df = create_literal_df(
        spark,
        [
            make_summary_row(period, results)
            for period, results in audit_results.items()
        ],
        """batch_start DATE, staged_rows BIGINT, null_rows BIGINT, nonpositive_rows BIGINT,
        repeated_rows BIGINT, published BOOLEAN""",
    )
    days_into_batch = (
        datediff("event_date", lit(FIRST_QUARTER.first_day)) % days_per_batch
    )
    live_row_counts = (
        table.read(FIRST_QUARTER)
        .groupBy(date_sub("event_date", days_into_batch).alias("batch_start"))
        .agg(count("*").alias("live_rows"))
    )
    return lookup(summary_df, live_row_counts, "batch_start").fillna({"live_rows": 0})
