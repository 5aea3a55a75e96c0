"""Test changing a stored table's layout, including recovery from interrupted changes."""

import pytest
from pyspark.sql.functions import when

from tablewright import (
    Environment,
    Layout,
    Model,
    Period,
    Project,
    Table,
    Warehouse,
    tables,
)
from tablewright.errors import SchemaError
from tablewright.jobs.storage import rebucketed_part_sales
from tablewright.operators.evolution import ALLOW_ALL_CHANGES
from tablewright.plans import ForwardOnly, TimeRange
from tests.support import bag, list_data_files, day, get_physical_plan, values


@pytest.fixture
def facts(spark):
    date_expr = "DATE '2024' + int(nullif(id % 3, 2)) AS d"
    return spark.range(0, 90, numPartitions=2).selectExpr(
        "id", "nullif(id * 7 % 20, 3) AS k", date_expr
    )


def test_layout_change_preserves_rows_progress_and_existing_handles(warehouse, facts):
    existing_handle = warehouse.table("facts")
    tables.apply_once(existing_handle, facts, 5, Table.append, repeatable=True)
    for layout in (
        Layout.daily("d"),
        Layout.bucketed("k", 4),
        Layout.monthly("d", format="orc"),
    ):
        table = warehouse.table("facts")
        assert [tables.change_layout(table, layout) for _ in range(2)] == [True, False]
        existing_handle.replace(existing_handle.read())
        assert bag(warehouse.table("facts", layout).read()) == bag(facts)
    assert existing_handle.progress.last_batch == 5


def test_cluster_key_change_rewrites_no_files_until_recluster(warehouse, facts):
    def is_sorted(date):
        keys = [row.k for row in table.read(Period.of(date, date)).dropna().collect()]
        return keys == sorted(keys)

    table = warehouse.table("facts", Layout.daily("d", cluster_by="id"))
    table.replace(facts)
    files_before = list_data_files(table)
    assert tables.change_layout(table, Layout.daily("d", cluster_by="k"))
    assert list_data_files(table) == files_before
    assert tables.recluster(table, Period.of(day(2), day(2))) == 1
    assert files_before - list_data_files(table) == {
        name for name in files_before if "2024-01-02" in name
    }
    assert (is_sorted(day(1)), is_sorted(day(2))) == (False, True)
    assert bag(table.read()) == bag(facts)
    with pytest.raises(SchemaError, match="laid out by"):
        tables.change_layout(table, Layout(cluster_by="absent"))


@pytest.mark.parametrize("reopened", [False, True])
@pytest.mark.parametrize("renames_done", [0, 1, 2])
def test_interrupted_swap_completes_on_next_access(
    spark, warehouse, facts, monkeypatch, renames_done, reopened
):
    table = warehouse.table("facts", Layout.daily("d"))
    table.replace(facts)
    completed_renames = []
    original_rename = Warehouse._rename_once

    def rename_until_failure(self, old, new):
        if len(completed_renames) < renames_done:
            original_rename(self, old, new)
            completed_renames.append(new)
        if len(completed_renames) == renames_done:
            raise OSError("made to stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to stop"):
        patch.setattr(Warehouse, "_rename_once", rename_until_failure)
        tables.change_layout(table, Layout.bucketed("k", 4))
    if reopened:
        table = Warehouse(spark, warehouse.location, f"swapped_{renames_done}").table(
            "facts"
        )
    assert bag(table.read()) == bag(facts)
    assert table.layout == Layout.bucketed("k", 4)
    assert values(table.read().filter("k = 7"), "id") == list(range(1, 90, 20))


def test_interrupted_batch_completes_before_schema_migration(
    warehouse, frame, monkeypatch
):
    def failing_insert(*args, **kwargs):
        raise OSError("made to stop")

    table = warehouse.table("t")
    batch_df = frame("id INT, v STRING", (2, "b"))
    table.replace(frame("id INT, v STRING", (1, "a")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to stop"):
        patch.setattr(Table, "_insert", failing_insert)
        tables.apply_once(table, batch_df, 1, tables.overwrite_partitions)
    tables.migrate(table, "id INT, v DATE", ALLOW_ALL_CHANGES)
    assert bag(table.read()) == bag([(2, None)])
    assert not table.progress.get("unfinished")


def test_forward_only_deployment_can_bucket_by_new_column(warehouse, facts):
    def make_lines_model(columns, **options):
        return Model(
            "lines", f"SELECT {columns} FROM {{facts}}", TimeRange("d", **options)
        )

    counts_model = Model(
        "counts", "SELECT d, count(*) AS n FROM {lines} GROUP BY d", TimeRange("d")
    )
    live_project = Project(
        [make_lines_model("id, d"), counts_model], {"facts": facts}, warehouse, day(1)
    )
    prod = Environment(warehouse, "prod")
    live_project.run(day(2), prod)
    with pytest.raises(SchemaError, match="laid out by"):
        ForwardOnly(
            live_project, [make_lines_model("id, d", layout=Layout.bucketed("k", 2))]
        ).deploy(prod)
    assert live_project.run(day(2)) == []

    change = ForwardOnly(
        live_project, [make_lines_model("id, k, d", layout=Layout.bucketed("k", 2))]
    )
    for _ in range(2):
        change.deploy(prod)
    assert {load.period for load in change.project.run(day(3), prod)} == {
        Period.of(day(2), day(2))
    }
    expected_df = facts.dropna(subset="d").withColumn(
        "k", when(facts.d == day(2), facts.k)
    )
    assert bag(prod.read("lines")) == bag(expected_df)
    assert "Exchange" not in get_physical_plan(prod.read("lines").groupBy("k").count())


def test_rebucketed_part_sales_aggregates_without_shuffle(spark, data_dir):
    assert "Exchange" not in get_physical_plan(rebucketed_part_sales(spark, data_dir))
