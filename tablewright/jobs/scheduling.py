"""Jobs that schedule work by partition, start and end dates, readiness and source changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    MARCH,
    loaded_before,
    loaded_since,
    read_table,
)
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import running_sum, scan
from tablewright.operators.rows import deduplicate, create_literal_df, union_all
from tablewright.operators.timerange import filter_time_range
from tablewright.periods import Period, Unit, span
from tablewright.plans import (
    Model,
    Partitions,
    Project,
    Reason,
    Refreshed,
    Run,
    TimeRange,
    model,
)
from tablewright.plans.models import Signal
from tablewright.session import checkpoint, new_scratch_path
from tablewright.sources.files import Files
from tablewright.tables import Layout, Warehouse

SETTLING_TIME = timedelta(days=7)

_DAILY_TIME_RANGE = TimeRange("event_date")


def _make_project(
    spark: SparkSession, models: list[Model], **sources: DataFrame
) -> Project:
    return Project(
        models, sources, Warehouse.scratch(spark, "scheduling"), FIRST_QUARTER.start
    )


@model(Partitions(layout=Layout.daily("event_date"), batch_size=15))
def customer_days(run: Run, deliveries: DataFrame) -> DataFrame:
    """Daily order counts per customer, for the event dates that received rows in this batch."""
    batch_dates = (
        filter_time_range(deliveries, "loaded_at", run.period)
        .select("event_date")
        .distinct()
    )
    affected_df = lookup(
        loaded_before(deliveries, run.period.end),
        batch_dates,
        "event_date",
        "left_semi",
    )
    return (
        deduplicate(affected_df, ["event_date", "id"], desc("loaded_at"))
        .groupBy("event_date", "customer_id")
        .agg(
            count("*").alias("order_count"),
            lit(run.period.first_day).alias("batch_start"),
        )
    )


def partition_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per customer and day, recomputing only each batch's affected partitions."""
    project = _make_project(
        spark, [customer_days], deliveries=read_table(spark, data_dir, "dine_orders")
    )
    for execution_time in (MARCH.start, "2024-04-11"):
        project.run(execution_time)
    return project.read("customer_days")


def _make_line_count_model(name: str, count_expr: str, **date_bounds: str) -> Model:
    query = f"""
    SELECT event_date, item_id, {count_expr} AS line_count, :run_no AS run_no
    FROM {{lines}}
    GROUP BY event_date, item_id
    """
    event_times = {"lines": "event_date"}
    return Model(
        name,
        query,
        _DAILY_TIME_RANGE,
        event_times,
        variables={"run_no": 1},
        labels="run_no",
        **date_bounds,
    )


SUCCESSIVE_COUNT_MODELS = [
    _make_line_count_model("retired", "count(*)", start="2024-01-15", end="2024-02-29"),
    _make_line_count_model("launched", "count(DISTINCT id)", start="2024-03-01"),
    Model(
        "combined",
        """
        SELECT event_date, item_id, line_count, :run_no AS run_no
        FROM (SELECT * FROM {retired} UNION ALL SELECT * FROM {launched})
        """,
        _DAILY_TIME_RANGE,
        event_times={"retired": "event_date", "launched": "event_date"},
        variables={"run_no": 1},
        labels="run_no",
    ),
]


def model_start_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of a retired model, its replacement and their union after three runs."""
    lines = read_table(spark, data_dir, "order_items")
    project = _make_project(spark, SUCCESSIVE_COUNT_MODELS, lines=lines)
    for run_no, day in enumerate(["2024-02-15", "2024-03-10", "2024-03-31"], start=1):
        run_time = f"{day} 15:00"
        as_of_project = project.with_sources(lines=loaded_before(lines, run_time))
        as_of_project.with_variables(run_no=run_no).run(run_time)
    return union_all(
        project.read(name).select(lit(name).alias("model_name"), "*")
        for name in project.models
    )


def settled_days(days: list[Period], run: Run) -> list[Period]:
    """Return the days that started at least ``SETTLING_TIME`` before the execution time."""
    return [day for day in days if day.start + SETTLING_TIME <= run.execution_time]


def make_has_rows_signal(df: DataFrame) -> Signal:
    """Create a signal that marks a day as ready when ``df`` has at least one row for it."""

    def signal(days: list[Period], run: Run) -> list[Period]:
        dates_df = (
            filter_time_range(df, "event_date", span(days))
            .select("event_date")
            .distinct()
        )
        return [Period.of(day, day) for (day,) in dates_df.collect()]

    return signal


orders = Model(
    "orders",
    "SELECT * FROM {deliveries}",
    _DAILY_TIME_RANGE,
    {"deliveries": "event_date"},
)

waiters = Model(
    "waiters",
    "SELECT DISTINCT event_date, waiter_id FROM {orders} WHERE waiter_id IS NOT NULL",
    _DAILY_TIME_RANGE,
    event_times={"orders": "event_date"},
)


@model(
    TimeRange("event_date", depends_on_past=True), event_times={"orders": "event_date"}
)
def running(run: Run, orders: DataFrame) -> DataFrame:
    """Running count of order rows up to and including each day."""
    counts = orders.groupBy("event_date").agg(count("*").alias("total"))
    if run.stored:
        counts = counts.unionByName(
            run.stored.read(Period.last(1, Unit.DAY, run.period.start))
        )
    return scan(counts, [], ["event_date"], {"total": running_sum("total")})


def ready_days_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of two runs computed each day of three models, with signals gating orders."""
    deliveries = read_table(spark, data_dir, "dine_orders")
    project = _make_project(spark, [orders, waiters, running], deliveries=deliveries)
    computed_by = {}
    for run_no, run_time in enumerate([MARCH.start, FIRST_QUARTER.end], start=1):
        loaded_df = loaded_before(deliveries, run_time)
        gated_orders = replace(
            orders, signals=[settled_days, make_has_rows_signal(loaded_df)]
        )
        for load in (
            project.with_sources(deliveries=loaded_df)
            .with_models(gated_orders)
            .run(run_time)
        ):
            computed_by |= {
                (load.model, day): run_no for day in load.period.batches(Unit.DAY, 1)
            }

    def build_report(name: str) -> DataFrame:
        days = FIRST_QUARTER.batches(Unit.DAY, 1)
        date_spine = create_literal_df(
            spark,
            [(name, day.first_day, computed_by.get((name, day))) for day in days],
            "model_name STRING, event_date DATE, run_no INT",
        )
        metric = F.max("total") if name == "running" else count("*")
        daily_metrics = (
            project.read(name).groupBy("event_date").agg(metric.alias("figure"))
        )
        metric_if_computed = expr("if(run_no IS NULL, NULL, coalesce(figure, 0))")
        return lookup(date_spine, daily_metrics, "event_date").withColumn(
            "figure", metric_if_computed
        )

    return union_all(map(build_report, project.models))


def _make_row_count_model(
    name: str, key: str, source: str, count_expr: str = "sum(row_count)"
) -> Model:
    query = f"SELECT {key}, {count_expr} AS row_count FROM {source} GROUP BY ALL"
    return Model(name, query, Refreshed())


ACTIVITY_MODELS = [
    _make_row_count_model("line_days", "event_date", "{lines}", "count(*)"),
    _make_row_count_model("order_days", "event_date", "{deliveries}", "count(*)"),
    _make_row_count_model(
        "line_months", "trunc(event_date, 'month') AS month", "{line_days}"
    ),
    _make_row_count_model(
        "activity", "event_date", "(FROM {line_days} UNION ALL FROM {order_days})"
    ),
]


def changed_sources_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why five runs built or skipped each model as source files are added or overwritten."""
    lines, deliveries = (
        read_table(spark, data_dir, n) for n in ("order_items", "dine_orders")
    )
    landing_dir = new_scratch_path(spark, "landing")
    line_files = Files(f"{landing_dir}/lines", schema=lines.schema)
    delivery_files = Files(f"{landing_dir}/deliveries", schema=deliveries.schema)
    project = _make_project(
        spark, ACTIVITY_MODELS, lines=line_files, deliveries=delivery_files
    )

    def run_and_report(run_no: int) -> DataFrame:
        loads = project.run(Unit.DAY.shift(FIRST_QUARTER.end, run_no))
        reasons = dict.fromkeys(project.models, Reason.FRESH) | {
            load.model: load.reason for load in loads
        }
        model_metrics = (
            project.read(name).selectExpr(
                f"{run_no} AS run_no",
                f"'{name}' AS model_name",
                f"'{reason}' AS reason",
                "count(*) AS row_count",
                "coalesce(sum(row_count), 0) AS total",
            )
            for name, reason in reasons.items()
        )
        return checkpoint(union_all(model_metrics))

    loaded_before(lines, MARCH.start).write.parquet(line_files.path)
    deliveries.write.parquet(delivery_files.path)
    reports = [run_and_report(1), run_and_report(2)]
    loaded_since(lines, MARCH.start).write.parquet(line_files.path, mode="append")
    reports.append(run_and_report(3))
    deliveries.write.parquet(delivery_files.path, mode="overwrite")
    return union_all([*reports, run_and_report(4), run_and_report(5)])
