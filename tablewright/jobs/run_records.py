"""Jobs that analyze warehouse run metadata to find each model's processed and missing intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, to_date, when

from tablewright.jobs.datasets import FIRST_QUARTER, read_table
from tablewright.operators import graph, impact, intervals, slots
from tablewright.operators.joins import lookup
from tablewright.operators.slots import Alignment
from tablewright.operators.timerange import filter_time_range
from tablewright.periods import Period, to_epoch_millis
from tablewright.tables import Warehouse

# The key includes is_dev because a model version's dev table is logged separately.
TABLE_KEY = ["model_name", "model_version", "is_dev"]


def interval_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each interval log entry into calendar slots.

    A removal invalidates every slot it overlaps, while an addition counts only for slots it fully
    covers. A dev table's interval may end with a partial slot.
    """
    units = read_table(spark, data_dir, "model_catalog").select(
        "model_name", "interval_unit"
    )
    alignment = (
        when(col("is_removed"), Alignment.OUTWARD.value)
        .when(col("is_dev"), Alignment.PARTIAL.value)
        .otherwise(Alignment.INWARD.value)
    )
    entries = lookup(
        read_table(spark, data_dir, "interval_log"), units, "model_name", "inner"
    )
    with_alignment = entries.withColumn("alignment", alignment)
    slots_df = slots.split_into_slots(with_alignment, "interval_unit", "alignment")
    return slots_df.select("id", "alignment", "slot_start", "slot_end")


def interval_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's computed intervals into contiguous ranges, ignoring removals."""
    additions = read_table(spark, data_dir, "interval_log").filter("NOT is_removed")
    return intervals.merge_ranges(additions, TABLE_KEY)


def interval_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract all removed ranges from each computed range."""
    log = read_table(spark, data_dir, "interval_log")
    additions = log.filter("NOT is_removed").select(
        "id", *TABLE_KEY, "start_ts", "end_ts"
    )
    remaining = intervals.subtract_ranges(
        additions, log.filter("is_removed"), TABLE_KEY
    )
    return remaining.select("id", "model_name", "start_ts", "end_ts")


def interval_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to net coverage, store it, and return it with each table's latest end."""
    log = read_table(spark, data_dir, "interval_log")
    compacted_table = Warehouse.scratch(spark, "run-records").table("compacted_log")
    compacted_table.replace(intervals.net_coverage(log, TABLE_KEY))
    coverage = compacted_table.read()
    latest_ends = coverage.groupBy(*TABLE_KEY).agg(
        F.max("end_ts").alias("latest_end_ts")
    )
    return lookup(coverage, latest_ends, TABLE_KEY)


def _get_schedules_and_coverage(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each model's schedule through quarter end and the coverage of its live version."""
    models = read_table(spark, data_dir, "model_catalog").filter(
        "kind_name != 'external'"
    )
    schedules = models.select(
        "model_name", "interval_unit", "lookback", "batch_size", "start_ts"
    )
    log = read_table(spark, data_dir, "interval_log").filter("NOT is_dev")
    live_versions = models.select("model_name", "model_version")
    entries = lookup(log, live_versions, live_versions.columns, "left_semi")
    return (
        schedules.withColumn("end_ts", lit(to_epoch_millis(FIRST_QUARTER.end))),
        intervals.net_coverage(entries, "model_name"),
    )


def interval_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's missing slots, plus the slots added by its lookback window."""
    schedules, coverage = _get_schedules_and_coverage(spark, data_dir)
    return slots.due_slots(
        schedules, coverage, "model_name", "interval_unit", "lookback"
    )


def interval_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each model's missing slots into backfill batches."""
    schedules, coverage = _get_schedules_and_coverage(spark, data_dir)
    return slots.missing_batches(
        schedules, coverage, "model_name", "interval_unit", "batch_size"
    )


def interval_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which each product had a purchase loaded before 06:00 the next day."""
    purchases = read_table(spark, data_dir, "purchases")
    on_time_counts = (
        filter_time_range(purchases, "transaction_timestamp", FIRST_QUARTER)
        .withColumn("slot_date", to_date("transaction_timestamp"))
        .filter("loaded_at < CAST(slot_date AS TIMESTAMP_NTZ) + INTERVAL 30 HOURS")
        .groupBy("product_id", "slot_date")
        .agg(count_distinct("transaction_id").alias("arrived_count"))
    )
    return slots.ready_days(
        on_time_counts,
        "product_id",
        "slot_date",
        FIRST_QUARTER,
        is_ready="arrived_count >= 1",
    )


def model_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models are stale because of a changed source or an upstream dependency."""
    return impact.check_freshness(read_table(spark, data_dir, "model_catalog"))


def downstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's transitive downstream dependents and their distance in the DAG."""
    catalog = read_table(spark, data_dir, "model_catalog")
    edges = graph.parent_edges(catalog, "model_name", "parents")
    catalog_models = catalog.selectExpr("model_name AS upstream")
    closure = graph.transitive_closure(
        lookup(edges, catalog_models, "upstream", "left_semi")
    )
    return closure.toDF("upstream_model", "downstream_model", "distance")


def restatement_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges to recompute per model if billing models restate 80 minutes of March 14."""
    return impact.restatement_ranges(
        read_table(spark, data_dir, "model_catalog"),
        selected="array_contains(meta.tags, 'billing')",
        request=Period.of("2024-03-14 10:20", "2024-03-14 11:40"),
        now=FIRST_QUARTER.end,
    )
