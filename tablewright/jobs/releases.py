"""Model release workflows: test changes in development, diff environments and audit stored data."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tablewright import audits
from tablewright.errors import AuditError
from tablewright.functions import floor_time
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    MARCH,
    get_latest_deliveries,
    loaded_before,
    read_table,
)
from tablewright.operators.maintenance import filter_by_batch_keys
from tablewright.operators.rows import (
    deduplicate,
    paginate_distinct_values,
    create_literal_df,
    union_all,
)
from tablewright.periods import Period, Unit
from tablewright.plans import (
    Append,
    Full,
    Model,
    Project,
    Rollout,
    Run,
    TimeRange,
    diff_environments,
    model,
)
from tablewright.session import checkpoint
from tablewright.tables import Environment, Warehouse


def _make_project(
    spark: SparkSession, models: list[Model], **sources: DataFrame
) -> Project:
    return Project(
        models, sources, Warehouse.scratch(spark, "releases"), FIRST_QUARTER.start
    )


def _make_daily_model(name: str, query: str) -> Model:
    daily_model = Model(
        name, query, TimeRange("event_date"), end=FIRST_QUARTER.last_day
    )
    return replace(
        daily_model, event_times=dict.fromkeys(daily_model.inputs, "event_date")
    )


DAILY_MODELS = [
    _make_daily_model("lines", "SELECT * FROM {order_items}"),
    _make_daily_model("orders", "SELECT * FROM {dine_orders}"),
    _make_daily_model(
        "item_days",
        "SELECT event_date, item_id, sum(quantity) quantity FROM {lines} GROUP BY ALL",
    ),
    _make_daily_model(
        "waiter_days",
        "SELECT event_date, waiter_id, count(*) order_rows FROM {orders} GROUP BY ALL",
    ),
]


def dev_change_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for production, development and production after promotion.

    Development applies one breaking and one non-breaking change to the last week of data.
    """
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("order_items", "dine_orders")
    }
    project = _make_project(spark, DAILY_MODELS, **sources)
    production, development = (
        Environment(project.warehouse, name) for name in ("prod", "dev")
    )

    def get_sources_as_of(cutoff: str) -> dict[str, DataFrame]:
        return {name: loaded_before(df, cutoff) for name, df in sources.items()}

    def summarize(stage: str, environment: Environment) -> DataFrame:
        def aggregate_by_day(model_name: str) -> DataFrame:
            df = environment.read(model_name)
            (measure,) = {"quantity", "duration", "order_rows"} & set(df.columns) or {
                "NULL"
            }
            label_cols = lit(stage).alias("stage"), lit(model_name).alias("model_name")
            return df.groupBy(*label_cols, "event_date").agg(
                count("*").alias("row_count"), expr(f"sum(bigint({measure})) AS total")
            )

        return union_all(map(aggregate_by_day, project.models))

    project.with_sources(**get_sources_as_of("2024-04-01")).run(
        "2024-04-01", publish_to=production
    )
    rollout = Rollout(
        project,
        breaking=[
            _make_daily_model("lines", "SELECT * FROM {order_items} WHERE quantity > 0")
        ],
        non_breaking=[
            _make_daily_model(
                "orders", "SELECT *, end_ts - start_ts duration FROM {dine_orders}"
            )
        ],
    )
    rollout.develop(
        development, "2024-03-25", "2024-04-03", **get_sources_as_of("2024-04-03")
    )
    pre_promotion_df = checkpoint(
        summarize("production", production).union(summarize("development", development))
    )
    rollout.promote(production, "2024-04-11")
    return pre_promotion_df.union(summarize("promoted", production))


@model(Full(), name="orders", grain="id")
def first_deliveries(dine_orders: DataFrame) -> DataFrame:
    """Return the earliest loaded record for each order."""
    earliest_df = deduplicate(dine_orders, "id", "loaded_at")
    return earliest_df.select("id", "customer_id", "waiter_id", "event_date")


@model(Full(), name="orders", grain="id")
def served_orders(dine_orders: DataFrame) -> DataFrame:
    """Return the latest loaded record for each order, excluding those without a waiter."""
    served_df = get_latest_deliveries(dine_orders, "id").filter("waiter_id IS NOT NULL")
    return served_df.select("id", "customer_id", "waiter_id", "event_date")


customer_days = Model(
    "customer_days",
    "SELECT customer_id, event_date, count(*) AS order_count FROM {orders} GROUP BY ALL",
    Full(),
    grain=["customer_id", "event_date"],
)

menu = Model("menu", "SELECT * FROM {menu_days}", Full())


def environment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level diff of every model affected by applying order corrections."""
    sources = {
        name: read_table(spark, data_dir, name) for name in ("dine_orders", "menu_days")
    }
    project = _make_project(spark, [first_deliveries, customer_days, menu], **sources)
    production, development = (
        Environment(project.warehouse, name) for name in ("prod", "dev")
    )
    project.run(FIRST_QUARTER.end, publish_to=production)
    rollout = Rollout(project, breaking=[served_orders])
    rollout.develop(development, FIRST_QUARTER.start, FIRST_QUARTER.end)
    return union_all(
        diff.overview()
        .select(lit(name).alias("model_name"), "*")
        .drop("partial_match_count")
        for name, diff in diff_environments(
            rollout.project, production, development
        ).items()
    )


_UNIQUE_ID_AUDIT = audits.unique_values("id").named("unique_id").non_blocking()

AUDITED_MODELS = [
    replace(
        _make_daily_model("lines", "SELECT * FROM {order_items}"),
        audits=[
            _UNIQUE_ID_AUDIT,
            audits.not_null("item_id").non_blocking(),
            audits.foreign_key("orders", {"order_id": "id"})
            .named("known_order")
            .non_blocking(),
        ],
    ),
    Model(
        "orders",
        lambda dine_orders: get_latest_deliveries(dine_orders, "id"),
        Full(),
        audits=[_UNIQUE_ID_AUDIT, audits.not_null("customer_id").non_blocking()],
    ),
    Model("customers", "SELECT * FROM {customer_details}", audits=[_UNIQUE_ID_AUDIT]),
]


def audit_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored data for February 10-29, even though the sources now have newer records."""
    sources = {
        name: read_table(spark, data_dir, name)
        for name in ("order_items", "dine_orders")
    }
    customers = read_table(spark, data_dir, "customer_details")
    project = _make_project(
        spark, AUDITED_MODELS, customer_details=customers, **sources
    )
    sources_before_march = {
        name: loaded_before(df, MARCH.start) for name, df in sources.items()
    }
    project.with_sources(**sources_before_march).run(MARCH.start)
    report_rows = [
        (
            model_name,
            audit_name,
            results.row_count,
            violation_count,
            violation_count == 0,
        )
        for model_name, results in project.audit(
            Period.of("2024-02-10", "2024-02-29")
        ).results.items()
        for audit_name, violation_count in results.violations.items()
    ]
    schema = """model_name STRING, audit_name STRING, audited_rows BIGINT, violations BIGINT,
        passed BOOLEAN"""
    return create_literal_df(spark, report_rows, schema)


@model(
    Append(unit=Unit.MONTH),
    event_times={"purchases": "loaded_at"},
    variables={"skip_stored": False},
    labels="skip_stored",
    audits=[audits.unique_values("transaction_id")],
)
def ledger(run: Run, purchases: DataFrame, *, skip_stored: bool) -> DataFrame:
    """Deduplicate purchases by transaction ID, keeping the earliest loaded record."""
    earliest_df = deduplicate(purchases, "transaction_id", "loaded_at")
    if skip_stored and run.stored:
        return filter_by_batch_keys(
            earliest_df, run.stored.read(), "transaction_id", present=False
        )
    return earliest_df


def _try_load_month(project: Project, month: datetime) -> audits.AuditResults:
    """Load a month into the ledger and return its audit results, even if an audit blocks the load."""
    try:
        (load,) = project.load("ledger", Period(month, Unit.MONTH.shift(month, 1)))
    except AuditError as error:
        return error.results
    return load.audits


def audited_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append monthly purchase batches to the ledger and return one row per load attempt.

    A batch blocked by the uniqueness audit is retried without the IDs that are already stored.
    """
    purchases = read_table(spark, data_dir, "purchases")
    project = _make_project(spark, [ledger], purchases=purchases)
    month_pages = paginate_distinct_values(
        purchases, floor_time("loaded_at", Unit.MONTH)
    )
    attempts, stored_row_count = [], 0
    for month in chain.from_iterable(month_pages):
        for attempt in (1, 2):
            results = _try_load_month(
                project.with_variables(skip_stored=attempt > 1), month
            )
            batch_row_count = results.row_count - stored_row_count
            duplicate_count = results.violations["unique_values"]
            totals = (
                project.read("ledger")
                .selectExpr("count(*)", "sum(transaction_amount)")
                .first()
            )
            stored_row_count = totals[0]
            attempts.append(
                (
                    month.date(),
                    attempt,
                    batch_row_count,
                    duplicate_count,
                    not duplicate_count,
                    *totals,
                )
            )
            if not results.failed:
                break
    schema = """batch_month DATE, attempt INT, offered_rows BIGINT, violations BIGINT,
        published BOOLEAN, live_rows BIGINT, live_amount DECIMAL(20, 2)"""
    return create_literal_df(spark, attempts, schema)
