"""Test the physical plan properties required to run at scale."""

import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablewright import Layout, Period, TimeColumn
from tablewright.jobs import all_jobs
from tablewright.jobs.datasets import FEBRUARY, read_table
from tablewright.jobs.transforms import TIME_COLUMNS
from tablewright.operators.joins import lookup
from tablewright.operators.rows import deduplicate, ensure_unique_key
from tablewright.operators.timerange import EPOCH_SECONDS, filter_time_range
from tablewright.session import session_settings
from tests.support import list_data_files, get_physical_plan

# Lower the thresholds so that Spark treats a few thousand rows as a large dataset.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield spark.range(0, 60_000, 1, 12).selectExpr(
            "if(id % 3 = 0, 0, id) k", "hash(id) v"
        )


@pytest.mark.parametrize(("table", "time"), TIME_COLUMNS)
def test_time_filters_are_pushed_down(spark, data_dir, table, time):
    df = filter_time_range(read_table(spark, data_dir, table), time, FEBRUARY)
    assert f"GreaterThanOrEqual({time.name}," in get_physical_plan(df)


def test_reading_a_period_prunes_derived_partitions(spark, data_dir, warehouse):
    table = warehouse.table(
        "orders", Layout.monthly(TimeColumn("start_ts", EPOCH_SECONDS))
    )
    table.replace(read_table(spark, data_dir, "dine_orders"))
    plan = get_physical_plan(table.read(Period.of("2024-02-10", "2024-02-12")))
    assert re.search(r"PartitionFilters: \[[^]]*start_ts_month#\d+ >= 2024-02-01", plan)


def test_deduplicate_applies_group_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        deduplicate(skewed, "k", "v")
    )


def test_ensure_unique_key_applies_group_limit_before_shuffle(skewed):
    assert "row_number(), 2, Partial" in get_physical_plan(
        ensure_unique_key(skewed, "k")
    )


def test_lookup_uses_skew_join_with_deduplicated_dimension(skewed):
    dimension_df = deduplicate(skewed, "k", "v").withColumnRenamed("v", "name")
    joined_df = lookup(skewed, dimension_df, "k")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(skewed, warehouse):
    table = warehouse.table("t", Layout(partition_by="p"))
    table.replace(skewed.selectExpr("k % 20 AS p", "v"))
    assert sum(name.startswith("p=0/") for name in list_data_files(table)) > 1


@pytest.mark.parametrize(
    "layout", [Layout.monthly("d", cluster_by="k"), Layout(cluster_by="k")]
)
def test_clustering_sorts_files_and_splits_hot_key_across_them(
    skewed, warehouse, layout
):
    table = warehouse.table("t", layout)
    table.replace(
        skewed.selectExpr("*", "date_add(DATE '2024-01-01', pmod(v, 30)) AS d")
    )
    keys_per_file = [
        pq.read_table(urlparse(f).path)["k"].to_pylist()
        for f in table.read().inputFiles()
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert sum(0 in keys for keys in keys_per_file) > 1


@pytest.mark.parametrize(
    "name",
    [
        "customer_order_sequence",
        "date_spine_fill",
        "diff_samples",
        "interval_batches",
        "interval_merge",
        "interval_missing",
        "interval_subtract",
        "point_in_time_join",
        "scd2_as_of",
        "user_function_contacts",
    ],
)
def test_jobs_avoid_single_partition_cross_join_and_python_udfs(spark, data_dir, name):
    plan = get_physical_plan(all_jobs()[name](spark, data_dir))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|EvalPython|MapInArrow", plan
    )


def test_global_ordering_shuffles_only_chunk_aggregates_to_single_partition(
    spark, data_dir
):
    plan = get_physical_plan(all_jobs()["audit_sequential_values"](spark, data_dir))
    assert "Exchange hashpartitioning(_piece" in plan
    (exchange_input,) = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert re.search(r"Aggregate\(key=\[[^]]*_piece", exchange_input)


@pytest.mark.parametrize(
    "name", ["audit_row_rules", "audit_text_rules", "unnest_model_columns"]
)
def test_row_level_checks_use_one_scan_and_no_shuffle(spark, data_dir, name):
    plan = get_physical_plan(all_jobs()[name](spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
