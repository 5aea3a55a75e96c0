"""Deployment jobs: abandoned dev versions, crash recovery, restatements, forward-only changes."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, trunc

from tablewright.errors import RunError
from tablewright.jobs.datasets import (
    FIRST_QUARTER,
    MARCH,
    THROUGH_FEBRUARY,
    loaded_before,
    read_table,
)
from tablewright.operators.joins import lookup
from tablewright.operators.rows import union_all
from tablewright.periods import Period, TimeLike, Unit
from tablewright.plans import (
    ForwardOnly,
    Load,
    Model,
    Project,
    Rollout,
    TimeRange,
    View,
)
from tablewright.session import checkpoint
from tablewright.tables import Environment, Layout, Warehouse, recluster

FULLY_LOADED_DATE = "2024-04-11"
"""A date by which all late-arriving rows for the quarter have been loaded."""

_MONTHLY_LAYOUT = Layout(grain=Unit.MONTH)


def _make_daily_model(
    name: str, query: str, time_column: str = "event_date", **options: Any
) -> Model:
    model = Model(
        name, query, TimeRange(time_column, layout=_MONTHLY_LAYOUT), **options
    )
    return replace(
        model, event_times=dict.fromkeys(model.inputs, time_column) | model.event_times
    )


def _deploy_to_production(
    models: list[Model], source_name: str, source_df: DataFrame, built_at: TimeLike
) -> tuple[Project, Environment, Environment]:
    """Run and publish a project as of ``built_at``; return it with 'prod' and an empty 'dev'."""
    warehouse = Warehouse.scratch(source_df.sparkSession, "deployments")
    project = Project(models, {source_name: source_df}, warehouse, FIRST_QUARTER.start)
    production = Environment(warehouse, "prod")
    development = Environment(warehouse, "dev")
    project.with_sources(**{source_name: loaded_before(source_df, built_at)}).run(
        built_at, production
    )
    return project, production, development


def _make_label_columns(**labels: str) -> list[Column]:
    return [lit(value).alias(name) for name, value in labels.items()]


def _make_sales_model(amount_expr: str) -> Model:
    return _make_daily_model(
        "sales",
        f"""
        SELECT date(transaction_timestamp) AS sale_date, product_id, {amount_expr} AS amount
        FROM {{purchases}}
        WHERE currency = :currency
        """,
        "sale_date",
        event_times={"purchases": "transaction_timestamp"},
        variables={"currency": "USD"},
        end=FIRST_QUARTER.last_day,
    )


SALES_MODELS = [
    _make_sales_model("transaction_amount"),
    _make_daily_model(
        "products",
        "SELECT sale_date, product_id, sum(amount) AS amount FROM {sales} GROUP BY ALL",
        "sale_date",
        end=FIRST_QUARTER.last_day,
    ),
    Model(
        "days",
        "SELECT sale_date, sum(amount) AS amount FROM {products} GROUP BY ALL",
        View(),
    ),
]


def corrected_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily prod and dev metrics across three dev versions, a promotion and a rollback."""
    purchases = read_table(spark, data_dir, "purchases")
    project, *environments = _deploy_to_production(
        SALES_MODELS, "purchases", purchases, FIRST_QUARTER.end
    )
    production, development = environments
    original_model = project.models["sales"]
    stage_dfs = []

    def record_metrics(stage: str) -> None:
        def aggregate_by_day(environment: Environment, name: str) -> DataFrame:
            labels = _make_label_columns(
                stage=stage, environment=environment.name, model_name=name
            )
            amount = F.sum("amount").cast("decimal(20, 2)").alias("amount")
            grouped = environment.read(name).groupBy(*labels, "sale_date")
            return grouped.agg(count("*").alias("row_count"), amount)

        metric_dfs = (
            aggregate_by_day(env, name)
            for env in environments
            for name in project.models
        )
        stage_dfs.append(checkpoint(union_all(metric_dfs)))

    for stage, changed_model, start in (
        ("variable", original_model.with_variables(currency="EUR"), MARCH.start),
        ("wrong", _make_sales_model("transaction_amount * 10"), MARCH.start),
        ("corrected", _make_sales_model("transaction_amount * 100"), "2024-03-25"),
    ):
        rollout = Rollout(project, breaking=[changed_model])
        rollout.develop(development, start, FULLY_LOADED_DATE)
        record_metrics(stage)
    rollout.promote(production, FULLY_LOADED_DATE)
    record_metrics("promoted")
    Rollout(rollout.project, breaking=[original_model]).promote(
        production, FULLY_LOADED_DATE
    )
    record_metrics("reverted")
    return union_all(stage_dfs)


def _make_quantity_model(
    name: str, source: str, key: str, last_day: TimeLike, where: str = "true"
) -> Model:
    query = f"SELECT {key}, sum(quantity) AS quantity FROM {{{source}}} WHERE {where} GROUP BY ALL"
    return _make_daily_model(name, query, end=last_day)


class _SimulatedCrashError(Exception):
    """Aborts a promotion at a chosen step to simulate a process crash."""


def rollout_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production metrics as a promotion crashes twice, then resumes and completes."""
    order_items = read_table(spark, data_dir, "order_items")
    last_day = FIRST_QUARTER.last_day
    lines_model = _make_daily_model(
        "lines", "SELECT * FROM {order_items}", end=last_day
    )
    models = [
        lines_model,
        _make_quantity_model("item_days", "lines", "event_date, item_id", last_day),
        _make_quantity_model("days", "item_days", "event_date", last_day),
    ]
    cleaned_model = replace(
        lines_model,
        query="SELECT DISTINCT * FROM {order_items} WHERE quantity > 0",
        kind=replace(lines_model.kind, batch_size=12 * 7, batch_concurrency=1),
    )
    project, production, _ = _deploy_to_production(
        models, "order_items", order_items, FIRST_QUARTER.end
    )

    def attempt_promotion(
        stage: str, source_df: DataFrame, should_crash: Callable[[object], bool]
    ) -> DataFrame:
        def listener(step: object) -> None:
            if should_crash(step):
                raise _SimulatedCrashError

        warehouse = Warehouse(spark, project.warehouse.location)
        restarted_project = Project(
            models, {"order_items": source_df}, warehouse, FIRST_QUARTER.start
        )
        with suppress(_SimulatedCrashError):
            try:
                rollout = Rollout(restarted_project, breaking=[cleaned_model])
                rollout.promote(
                    Environment(warehouse, "prod"), FULLY_LOADED_DATE, listener
                )
            except RunError as error:
                raise error.__cause__ from None
        return checkpoint(
            union_all(aggregate_by_day(stage, name) for name in project.models)
        )

    def aggregate_by_day(stage: str, name: str) -> DataFrame:
        version = 1 if production.target_of(name) == project.table_names[name] else 2
        grouped = production.read(name).groupBy(
            *_make_label_columns(stage=stage, model_name=name), "event_date"
        )
        return grouped.agg(
            lit(version).alias("model_version"),
            count("*").alias("row_count"),
            F.sum("quantity").alias("quantity"),
        )

    initial_df = loaded_before(order_items, FIRST_QUARTER.end)
    return union_all(
        [
            attempt_promotion(
                "stopped_building", initial_df, lambda step: isinstance(step, Load)
            ),
            attempt_promotion(
                "stopped_switching",
                order_items,
                lambda step: step == "prepared item_days",
            ),
            attempt_promotion("resumed", order_items, lambda step: False),
        ]
    )


def restate_across_environments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report metrics and pending periods as a prod restatement propagates to dev-only tables."""
    order_items = read_table(spark, data_dir, "order_items")
    last_day = THROUGH_FEBRUARY.last_day
    models = [
        _make_daily_model("lines", "SELECT * FROM {order_items}", end=last_day),
        _make_quantity_model("item_days", "lines", "event_date, item_id", last_day),
    ]
    filtered_model = _make_quantity_model(
        "item_days", "lines", "event_date, item_id", last_day, "quantity > 0"
    )
    monthly_key = "trunc(event_date, 'month') AS event_date, item_id"
    monthly_model = _make_quantity_model(
        "item_months", "item_days", monthly_key, last_day
    )
    monthly_model = monthly_model.with_kind(
        replace(monthly_model.kind, unit=Unit.MONTH)
    )
    project, *environments = _deploy_to_production(
        models, "order_items", order_items, MARCH.start
    )
    production, development = environments

    def snapshot_metrics(stage: str) -> DataFrame:
        def aggregate_by_period(environment: Environment, name: str) -> DataFrame:
            df = environment.read(name)
            table = project.warehouse.table(environment.target_of(name))
            is_due = table.time_column.claimed_by(table.progress.withdrawn, df.schema)
            labels = _make_label_columns(
                stage=stage, environment=environment.name, model_name=name
            )
            return df.groupBy(*labels, col("event_date").alias("period_start")).agg(
                count("*").alias("row_count"),
                F.sum("quantity").alias("quantity"),
                bool_or(is_due).alias("is_due"),
            )

        metric_dfs = (
            aggregate_by_period(env, name)
            for env in environments
            for name in env.targets
        )
        return checkpoint(union_all(metric_dfs))

    rollout = Rollout(project, breaking=[filtered_model, monthly_model])
    initial_df = loaded_before(order_items, MARCH.start)
    rollout.develop(development, project.start, MARCH.start, order_items=initial_df)
    project.restate("lines", Period.of("2024-02-20", "2024-02-27"))
    project.run(FULLY_LOADED_DATE, production)
    stage_dfs = [snapshot_metrics("restated")]
    rollout.develop(development, project.start, FULLY_LOADED_DATE)
    stage_dfs.append(snapshot_metrics("caught_up"))
    rollout.promote(production, FULLY_LOADED_DATE)
    return union_all([*stage_dfs, snapshot_metrics("promoted")])


def forward_only_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prod line counts per item and day after adding a filter and a column in place."""
    order_items = read_table(spark, data_dir, "order_items")
    today = "2024-03-15"
    item_days = _make_daily_model(
        "item_days",
        "SELECT event_date, item_id, count(*) AS line_count FROM {order_items} GROUP BY ALL",
    )
    days = _make_daily_model(
        "days",
        "SELECT event_date, sum(line_count) AS day_lines FROM {item_days} GROUP BY ALL",
    )
    updated_query = """
    SELECT event_date, item_id, count(*) AS line_count, sum(quantity) AS quantity
    FROM {order_items}
    WHERE quantity > 0
    GROUP BY ALL
    """
    project, *environments = _deploy_to_production(
        [item_days, days], "order_items", order_items, today
    )
    production, development = environments

    change = ForwardOnly(
        project, [replace(item_days, query=updated_query)], effective_from="2024-03-11"
    )
    change.preview(
        development, "2024-03-04", today, order_items=loaded_before(order_items, today)
    )
    change.deploy(production)
    change.project.run(FULLY_LOADED_DATE, production)
    return lookup(production.read("item_days"), production.read("days"), "event_date")


def cluster_key_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prod line counts per month and item after changing the cluster key in place.

    No day is recomputed, so January and February lack their late-arriving rows. February is
    reclustered by item, January stays clustered by order, and later days are clustered by item
    on write.
    """

    def make_clustered_model(key: str) -> Model:
        kind = TimeRange("event_date", layout=replace(_MONTHLY_LAYOUT, cluster_by=key))
        return _make_daily_model("lines", "SELECT * FROM {order_items}").with_kind(kind)

    order_items = read_table(spark, data_dir, "order_items")
    original_model = make_clustered_model("order_id")
    project, production, _ = _deploy_to_production(
        [original_model], "order_items", order_items, MARCH.start
    )
    change = ForwardOnly(project, [make_clustered_model("item_id")])
    change.deploy(production)
    recluster(change.project.table("lines"), Period.of("2024-02-01", "2024-02-29"))
    change.project.run(FULLY_LOADED_DATE, production)
    month = trunc("event_date", "month").alias("event_month")
    grouped = production.read("lines").groupBy(month, "item_id")
    return grouped.agg(
        count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )


def retire_model_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report production metrics as a model is retired after a month without runs, then restored.

    The promotion first backfills the month missing from the unchanged upstream model. The rollback
    reuses the retired table and computes only that month for it.
    """
    order_items = read_table(spark, data_dir, "order_items")
    last_day = FIRST_QUARTER.last_day
    models = [
        _make_daily_model("lines", "SELECT * FROM {order_items}", end=last_day),
        _make_quantity_model("item_days", "lines", "event_date, item_id", last_day),
        _make_quantity_model("days", "item_days", "event_date", last_day),
    ]
    days_from_lines = _make_quantity_model(
        "days", "lines", "event_date", last_day, "quantity > 0"
    )
    project, production, _ = _deploy_to_production(
        models, "order_items", order_items, MARCH.start
    )

    def snapshot_metrics(stage: str) -> DataFrame:
        def aggregate_by_day(name: str) -> DataFrame:
            labels = _make_label_columns(stage=stage, model_name=name)
            grouped = production.read(name).groupBy(*labels, "event_date")
            return grouped.agg(
                count("*").alias("row_count"), F.sum("quantity").alias("quantity")
            )

        return checkpoint(union_all(map(aggregate_by_day, production.targets)))

    rollout = Rollout(project, breaking=[days_from_lines], removed="item_days")
    rollout.promote(production, FULLY_LOADED_DATE)
    retired_metrics = snapshot_metrics("retired")
    Rollout(rollout.project, breaking=models[1:]).promote(production, FULLY_LOADED_DATE)
    return retired_metrics.unionByName(snapshot_metrics("restored"))
