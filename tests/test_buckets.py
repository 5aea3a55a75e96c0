"""Tests for bucketed tables: shuffle-free joins, bucket pruning, and writes that preserve both."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, nullif, size, spark_partition_id

from tablewright import Environment, Layout, Table, TimeColumn, Warehouse, tables
from tablewright.errors import SchemaError
from tablewright.jobs.storage import bucketed_order_totals, hot_bucket_item_sales
from tablewright.operators.evolution import ALLOW_ALL_CHANGES
from tablewright.operators.maintenance import Merge
from tablewright.session import session_settings
from tablewright.tables.buckets import SKEWED_BUCKET_SETTING
from tests.support import bag, list_data_files, get_physical_plan, values


@pytest.fixture
def facts(spark):
    return spark.range(300).selectExpr(
        "id", "nullif(id % 40, 3) k", "DATE '2024' + int(id % 2) d"
    )


def test_all_write_operations_preserve_shuffle_free_joins(spark, warehouse, facts):
    keys_df = spark.range(50).selectExpr("id AS k", "-id AS label")
    warehouse.table("keys", Layout.bucketed("k", 4)).replace(keys_df)
    facts_table = warehouse.table("facts", Layout.daily("d", join_by="k", buckets=4))
    facts_table.replace(facts.filter("id < 100"))
    assert len(list_data_files(facts_table)) <= 8
    facts_table.append(facts.filter("id >= 100"))
    updates_df = facts.filter("id < 9").withColumn("k", facts.k + 7)
    tables.upsert(facts_table, updates_df, Merge("id"))
    tables.delete_where(facts_table, "id = 200")
    expected = bag(
        facts.filter("id >= 9 AND id != 200")
        .union(updates_df)
        .join(keys_df, "k", "full")
    )

    environment = Environment(
        Warehouse(spark, warehouse.location, "buckets_reopened"), "prod"
    )
    environment.switch({"facts": "facts", "keys": "keys"})
    for reader in (warehouse, environment):
        joined_df = reader.read("facts").join(reader.read("keys"), "k", "full")
        assert bag(joined_df) == expected
        assert "Exchange" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("time", [None, TimeColumn("d")])
def test_merge_on_bucket_key_does_not_shuffle_existing_rows(
    warehouse, facts, monkeypatch, time
):
    table = warehouse.table("facts", Layout.bucketed("id", 4, time=time))
    merge = Merge("id")
    existing_df = facts.filter("id < 200").withColumn("id", nullif("id", lit(5)))
    batch_df = facts.filter("id >= 150").selectExpr(
        "nullif(id, 160) id", "-k k", "d + 1 d"
    )
    table.replace(existing_df)
    plans, original_insert = [], Table._insert

    def spy_insert(self, df, overwrite):
        plans.append(df._jdf.queryExecution().executedPlan().initialPlan())
        original_insert(self, df, overwrite)

    def get_shuffle_subplans(plan):
        children = (plan.children().apply(n) for n in range(plan.children().size()))
        is_shuffle = plan.nodeName() == "Exchange"
        return (
            plan.toString()
            if is_shuffle
            else "".join(map(get_shuffle_subplans, children))
        )

    monkeypatch.setattr(Table, "_insert", spy_insert)
    tables.upsert(table, batch_df, merge)
    (shuffle_subplans,) = map(get_shuffle_subplans, plans)
    assert "Range" in shuffle_subplans and "FileScan" not in shuffle_subplans
    assert bag(table.read()) == bag(merge.apply(existing_df, batch_df))
    assert values(table.read().filter("id = 170"), "k") == [-10]


def test_compaction_merges_small_files_and_skips_other_partitions(warehouse, facts):
    table = warehouse.table("facts", Layout.daily("d", join_by="k", buckets=2))
    table.replace(facts)
    for _ in range(2):
        table.append(facts.filter("id % 2 = 1"))
    expected = bag(table.read())
    untouched_files = {name for name in list_data_files(table) if "01-01" in name}
    assert len(list_data_files(table)) == 8
    assert (tables.compact(table), tables.compact(table)) == (1, 0)
    assert bag(table.read()) == expected
    assert len(list_data_files(table)) == 4 and untouched_files < list_data_files(table)


def test_key_lookup_prunes_other_buckets(spark, warehouse, facts):
    table = warehouse.table("facts", Layout.bucketed("k", 4))
    table.replace(facts)
    (bucket_id,) = spark.sql("SELECT pmod(hash(7L), 4)").first()
    # Deliberately corrupt the other buckets so that any read of them fails.
    other_bucket_files = [
        name for name in list_data_files(table) if f"_0000{bucket_id}." not in name
    ]
    for name in other_bucket_files:
        (Path(urlparse(table.location).path) / name).write_bytes(b"unreadable")
    assert len(other_bucket_files) == 3
    assert values(table.read().filter("k = 7"), "id") == list(range(7, 300, 40))


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    table = warehouse.table("hot", Layout.bucketed("k", 2))
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    ):
        table.replace(
            spark.range(0, 40_000, numPartitions=8).selectExpr("id", "1 AS k")
        )
    assert len(list_data_files(table)) > 2


@pytest.mark.parametrize(("hot_key", "time"), [("7L", None), ("NULL", TimeColumn("d"))])
def test_only_skewed_bucket_is_read_by_multiple_tasks(spark, warehouse, hot_key, time):
    def aggregate_and_join(facts_df, keys_df):
        task_count = size(collect_set("task")).alias("tasks")
        grouped = facts_df.withColumn("task", spark_partition_id()).groupBy("k")
        return grouped.agg(F.sum("id"), F.max("d"), task_count).join(
            keys_df, "k", "full"
        )

    key_expr = f"if(id % 3 = 0, {hot_key}, id % 500) AS k"
    skewed_df = spark.range(60_000).selectExpr(
        "id", key_expr, "DATE '2024' + int(id % 2) AS d"
    )
    labels_df = spark.range(5, 600).selectExpr("id AS k", "-id AS label")
    facts_table = warehouse.table(
        "facts", Layout.bucketed("k", 8, time=time, max_rows_per_file=6_000)
    )
    keys_table = warehouse.table("keys", Layout.bucketed("k", 8))
    facts_table.replace(skewed_df)
    keys_table.replace(labels_df)
    assert not tables.hot_buckets(facts_table)

    with session_settings(spark, {SKEWED_BUCKET_SETTING: "1"}):
        assert tables.hot_buckets(facts_table) == {
            *spark.sql(f"SELECT pmod(hash({hot_key}), 8)").first()
        }
        result_df = tables.query_by_bucket(aggregate_and_join, facts_table, keys_table)
    actual_rows = result_df.collect()
    assert bag((*row[:3], row.label) for row in actual_rows) == bag(
        aggregate_and_join(skewed_df, labels_df).drop("tasks")
    )
    task_counts = {row.k: row.tasks for row in actual_rows}
    other_bucket_keys = values(
        skewed_df.filter(f"pmod(hash(k), 8) != pmod(hash({hot_key}), 8)"), "k"
    )
    assert task_counts[None if hot_key == "NULL" else 7] > 2
    assert {task_counts[k] for k in other_bucket_keys} == {1}


def test_non_skewed_buckets_avoid_shuffle_and_prune_skewed_files(spark, warehouse):
    def count_by_key(input_df):
        partial_results.append(input_df.groupBy("k").count())
        return partial_results[-1]

    table = warehouse.table("facts", Layout.bucketed("k", 4))
    partial_results = []
    skewed_df = spark.range(20_000).selectExpr("id", "least(id, 40) AS k")
    table.replace(skewed_df)
    with session_settings(spark, {SKEWED_BUCKET_SETTING: "1"}):
        (skewed_bucket,) = tables.hot_buckets(table)
        tables.query_by_bucket(count_by_key, table)
    # Deliberately corrupt the skewed bucket so that any read of it fails.
    for path in Path(urlparse(table.location).path).rglob(
        f"part-*_0000{skewed_bucket}.*"
    ):
        path.write_bytes(b"unreadable")
    assert bag(partial_results[0]) == bag(
        count_by_key(skewed_df.filter(f"pmod(hash(k), 4) != {skewed_bucket}"))
    )
    assert "Exchange" not in get_physical_plan(partial_results[0])


def test_rejects_tables_with_mismatched_bucketing(warehouse, facts):
    def create_table(name, layout, df=facts):
        table = warehouse.table(name, layout)
        table.create(df.schema)
        return table

    base_table = create_table("base", Layout.bucketed("k", 4))
    assert tables.query_by_bucket(lambda df: df, base_table).isEmpty()
    for mismatched_table in (
        create_table("more", Layout.bucketed("k", 8)),
        create_table(
            "narrower",
            Layout.bucketed("k", 4),
            facts.withColumn("k", facts.k.cast("int")),
        ),
        create_table("plain", Layout()),
    ):
        with pytest.raises(SchemaError, match="bucket"):
            tables.query_by_bucket(
                lambda left, right: left.join(right, "k"), base_table, mismatched_table
            )


def test_bucket_key_cannot_be_dropped_or_combined_with_clustering(warehouse, facts):
    table = warehouse.table("facts", Layout.bucketed("k", 2))
    table.create(facts.schema)
    with pytest.raises(SchemaError, match="laid out by"):
        tables.migrate(table, "id BIGINT", ALLOW_ALL_CHANGES)
    with pytest.raises(ValueError, match="no other hash or order"):
        Layout.bucketed("k", 2, cluster_by="id")


def test_bucketed_jobs_do_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(bucketed_order_totals(spark, data_dir))
    assert "Exchange" not in get_physical_plan(hot_bucket_item_sales(spark, data_dir))
    lineitem_df = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    assert (
        tables.bucket_count(lineitem_df, bucket_bytes=1_000)
        > tables.bucket_count(lineitem_df)
        >= 2
    )
