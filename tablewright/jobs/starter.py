"""Minimal example project: CSV ingestion, a daily incremental table and a rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import Model, Project, Warehouse, audits, model
from tablewright.jobs.datasets import filter_csv_folder, read_table
from tablewright.plans import Full, TimeRange
from tablewright.sources.csv import parse_csv


@model(Full())
def typed_orders(csv_lines: DataFrame) -> DataFrame:
    """Orders parsed from CSV files with an explicit schema."""
    schema = "id BIGINT, item_id BIGINT, event_date DATE"
    return parse_csv(filter_csv_folder(csv_lines, "starter_orders"), schema)


daily_orders = Model(
    "daily_orders",
    "SELECT * FROM {typed_orders} WHERE event_date BETWEEN :start_date AND :end_date",
    TimeRange("event_date"),
)

orders_per_item = Model(
    "orders_per_item",
    "SELECT item_id, count(DISTINCT id) AS num_orders FROM {daily_orders} GROUP BY item_id",
    Full(),
    audits=[audits.accepted_range("item_id", low=0)],
)


def starter_project_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three tables in dependency order and return the order count per item."""
    project = Project(
        [typed_orders, daily_orders, orders_per_item],
        sources={"csv_lines": read_table(spark, data_dir, "csv_lines")},
        warehouse=Warehouse.scratch(spark, "starter"),
        start="2020-01-01",
    )
    project.run(execution_time="2024-04-01")
    return project.read("orders_per_item")
