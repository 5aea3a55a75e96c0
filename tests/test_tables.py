"""Test table writers: the rows they produce and the data files they leave untouched."""

import re
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, lit

from tablewright import (
    Environment,
    Layout,
    Period,
    Table,
    Unit,
    Warehouse,
    audits,
    tables,
)
from tablewright.errors import SchemaError
from tablewright.operators.maintenance import (
    Merge,
    WhenMatched,
    adding,
    assign_from_source,
)
from tablewright.operators.timerange import TimeColumn
from tablewright.tables.batches import recover_interrupted_write
from tablewright.tables.table import Documentation, PartitionHints
from tests.support import at, bag, list_data_files, day, get_physical_plan, values

SCHEMA = "id INT, d DATE, v INT"
STORED_ROWS = [(1, day(1), 10), (2, day(2), 20), (3, day(3), None), (4, None, 40)]


@pytest.fixture
def table(warehouse, frame):
    daily_table = warehouse.table("t", Layout.daily("d"))
    daily_table.replace(frame(SCHEMA, *STORED_ROWS))
    return daily_table


@pytest.fixture
def untouched(table):
    """Return a function listing the days of ``table`` that still have their original files."""
    files_before = list_data_files(table)

    def get_untouched_days():
        partitions = {
            path.split("/")[0] for path in files_before & list_data_files(table)
        }
        return {
            None if "DEFAULT" in partition else int(partition[-2:])
            for partition in partitions
        }

    return get_untouched_days


def test_overwrite_range_clears_days_missing_from_batch(table, untouched, frame):
    batch = frame(SCHEMA, (5, day(2), 50), (6, day(9), 60), (7, None, 70))
    for _ in range(2):
        tables.overwrite_range(table, batch, Period.of(day(2), day(3)))
    assert values(table.read(), "id") == [1, 4, 5]
    assert untouched() == {1, None}
    assert not any(
        "01-03" in name for name in list_data_files(table) | table.partitions()
    )


def test_overwrite_range_keeps_out_of_range_rows_in_coarse_partition(warehouse, frame):
    table = warehouse.table("t", Layout.monthly("t"))
    table.replace(
        frame("id INT, t TIMESTAMP_NTZ", (1, at(1)), (2, at(2, 5)), (3, at(2, 6)))
    )
    tables.overwrite_range(table, table.read().limit(0), Period(at(2), at(2, 6)))
    assert values(table.read(), "id") == [1, 3]


def test_malformed_date_strings_are_preserved_for_any_batch_size(warehouse, frame):
    days = ["2024-01-01", "2024-01-02 00:00", "2024-01-0x", "2024-01-10"]
    table = warehouse.table("t", Layout.daily("ds"))
    df = frame("ds STRING", *zip(days))
    for batch_size in (9, 2):
        for period in Period.of(day(1), day(10)).batches(Unit.DAY, batch_size):
            tables.overwrite_range(table, df, period)
        assert values(table.read(), "ds") == days
    assert values(table.read(Period.of(day(2), day(9))), "ds") == days[1:3]


def test_edge_case_partition_values_do_not_collide(warehouse, frame):
    codes = [
        None,
        "",
        " ",
        "EUR",
        "EUR ",
        "eur",
        "a/b=c",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    table = warehouse.table("t", Layout(partition_by="code"))
    table.replace(frame("code STRING, v INT", *((code, 0) for code in codes)))
    tables.overwrite_partitions(
        table, frame("code STRING, v INT", (None, 1), ("EUR", 1))
    )
    assert bag(table.read()) == bag(
        (code, int(code in (None, "EUR"))) for code in codes
    )


def test_overwrite_where_keeps_rows_when_condition_is_null(table, untouched, frame):
    batch = frame(SCHEMA, (5, day(1), 25), (6, day(1), 99))
    tables.overwrite_where(table, batch, "v BETWEEN 20 AND 30")
    assert values(table.read(), "id") == [1, 3, 4, 5]
    assert untouched() == {3, None}


def test_delete_drops_emptied_partitions_including_null_partition(table, untouched):
    tables.delete_where(table, "v > 15")
    assert values(table.read(), "id") == [1, 3]
    assert untouched() == {1, 3}
    assert len(table.partitions()) == len(list_data_files(table)) == 2


def test_delete_without_condition_keeps_schema(table):
    tables.delete_where(table)
    assert (table.read().columns, table.read().count()) == (["id", "d", "v"], 0)
    assert not list_data_files(table)


def test_update_uses_old_values_and_moves_rows_between_partitions(table, untouched):
    tables.update_where(table, {"id": "v", "v": "id", "d": "date_add(d, 1)"}, "id = 1")
    assert bag(table.read()) == bag([(10, day(2), 1), *STORED_ROWS[1:]])
    assert untouched() == {3, None}
    with pytest.raises(SchemaError, match="Cannot assign"):
        tables.update_where(table, {"typo": "1"})


def test_upsert_moves_key_between_partitions_and_inserts_null_keys(
    table, untouched, frame
):
    batch = [(1, day(2), None), (None, day(2), 0), (None, day(2), 0), (9, day(9), 90)]
    tables.upsert(table, frame(SCHEMA, *batch), Merge("id"))
    assert bag(table.read()) == bag(STORED_ROWS[1:] + batch)
    assert untouched() == {3, None}


def test_upsert_rejects_duplicate_keys_without_order_by(table, untouched, frame):
    batch = frame(SCHEMA, (1, day(1), 1), (1, day(1), 2))
    with pytest.raises(Exception, match="Repeated key"):
        tables.upsert(table, batch, Merge("id"))
    assert untouched() == {1, 2, 3, None}
    tables.upsert(table, batch, Merge("id", order_by=desc("v")))
    assert bag(table.read()) == bag([(1, day(1), 2), *STORED_ROWS[1:]])


def test_merge_applies_only_first_matching_clause(table, frame):
    clauses = [
        WhenMatched("source.action = 'drop'", delete=True),
        WhenMatched("source.action = 'move'", {"d": "date_add(target.d, 1)"}),
        WhenMatched("source.v > 0", adding("v")),
    ]
    batch = frame(
        f"{SCHEMA}, action STRING",
        *[
            (1, None, 1, "drop"),
            (2, None, 1, "move"),
            (4, None, 2, None),
            (5, None, 5, "drop"),
        ],
    )
    tables.upsert(table, batch, Merge("id", clauses))
    assert bag(table.read()) == bag(
        [(2, day(3), 20), STORED_ROWS[2], (4, None, 42), (5, None, 5)]
    )


def test_merge_keys_can_be_expressions(table, frame):
    merge = Merge(["id % 100"], [WhenMatched(update=assign_from_source("v"))])
    tables.upsert(table, frame(SCHEMA, (101, day(1), 0)), merge)
    assert bag(table.read()) == bag([(1, day(1), 0), *STORED_ROWS[1:]])


@pytest.mark.parametrize(
    "limit", [{"search": "v >= 20"}, {"match_if": "target.v > source.v"}]
)
def test_upsert_inserts_existing_key_that_fails_match_filter(table, frame, limit):
    tables.upsert(
        table, frame(SCHEMA, (1, day(1), 15), (2, day(2), 15)), Merge("id", **limit)
    )
    assert bag(table.read().filter("id < 3").select("id", "v")) == bag(
        [(1, 10), (1, 15), (2, 15)]
    )


def test_upsert_changed_skips_unchanged_partitions(table, untouched, frame):
    batch = frame(
        SCHEMA, STORED_ROWS[0], (2, day(2), None), STORED_ROWS[2], (9, day(9), 0)
    )
    outcomes_df = tables.upsert_changed(table, batch, "id").select("id", "outcome")
    assert dict(outcomes_df.collect()) == {
        1: "unchanged",
        2: "updated",
        3: "unchanged",
        9: "inserted",
    }
    assert untouched() == {1, 3, None}
    files_before = list_data_files(table)
    tables.upsert_changed(table, batch, "id")
    assert list_data_files(table) == files_before


@pytest.mark.parametrize(("order_by", "kept"), [(None, [1, 2, 2]), ("v", [1])])
def test_replace_by_key(table, untouched, frame, order_by, kept):
    batch = frame(SCHEMA, *((2, day(5), v) for v in (2, 1, 2)))
    tables.replace_by_key(table, batch, "id", order_by)
    assert values(table.read().filter("id = 2"), "v") == kept
    assert untouched() == {1, 3, None}


def test_add_totals_matches_null_keys(table, frame):
    batch = frame(SCHEMA, (4, None, 1), (4, None, 1), (3, day(3), 5))
    tables.add_totals(table, batch, ["id", "d"])
    assert bag(table.read()) == bag([*STORED_ROWS[:2], (3, day(3), 5), (4, None, 42)])


def test_append_matches_columns_by_name(table, frame):
    table.append(frame("v LONG, id INT, d DATE", (11, 1, day(1))))
    assert bag(table.read()) == bag([*STORED_ROWS, (1, day(1), 11)])
    with pytest.raises(SchemaError, match="has the columns"):
        table.append(frame("id INT, d DATE, typo INT"))


def test_replace_can_read_from_target_and_keeps_data_on_failure(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("v INT", (1,), (2,)))
    table.replace(table.read().selectExpr("v * 10 AS v"))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            table.read().selectExpr("int(if(v = 20, raise_error('on purpose'), v)) v")
        )
    assert values(table.read(), "v") == [10, 20]
    table.replace(table.read().filter("v < 0"))
    assert table.read().isEmpty()


def test_confined_rewrite_rejects_rows_outside_target_partitions(table, frame):
    with pytest.raises(Exception, match="outside the partitions"):
        table.rewrite(
            frame(SCHEMA, (9, day(2), 0)), {"d=2024-01-01"}, PartitionHints.CONFINED
        )
    assert bag(table.read()) == bag(STORED_ROWS)


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_values_round_trip_in_every_format(warehouse, frame, file_format):
    strings = [
        None,
        "",
        " padded ",
        'a "quote", a\nline',
        "back\\slash",
        "\\N",
        "null",
        "#1",
        "é🍜",
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123_456)
    records = [(text, timestamp, Decimal("-0.10")) for text in strings] + [
        (None, None, None)
    ]
    table = warehouse.table("t", Layout(format=file_format))
    table.replace(frame("s STRING, t TIMESTAMP_NTZ, n DECIMAL(10, 2)", *records))
    assert bag(table.read()) == bag(records)


def test_documentation_is_stored_in_catalog(spark, warehouse, frame):
    docs = Documentation("It's a table", {"v": "It's a value"}, {"team": "data"})
    table = warehouse.table("t", docs=docs)
    table.replace(frame("v INT", (1,)))
    assert spark.catalog.getTable(table.qualified_name).description == "It's a table"
    assert (
        spark.catalog.listColumns(table.qualified_name)[0].description == "It's a value"
    )
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table.qualified_name} ('team')").first().value
        == "data"
    )


def test_duplicate_rows_are_split_by_max_rows_per_file(spark, warehouse):
    table = warehouse.table("t", Layout(max_rows_per_file=100))
    table.replace(spark.range(300, numPartitions=1).selectExpr("'copy' AS v"))
    assert len(list_data_files(table)) == 3


def test_upsert_rewrites_only_affected_buckets(spark, warehouse, frame):
    table = warehouse.table("t", Layout(bucket_by="id", buckets=4))
    table.replace(spark.range(100).withColumn("v", lit(0)))
    files_before = list_data_files(table)
    tables.upsert(table, frame("id INT, v INT", (7, 1)), Merge("id"))
    assert len(files_before & list_data_files(table)) == 3
    assert tuple(table.read().selectExpr("count(*)", "sum(v)").first()) == (100, 1)


def test_warehouse_can_be_reopened_in_new_catalog(spark, warehouse, table):
    table.progress.mark_done(Period(at(1), at(4)))
    reopened = Warehouse(
        spark, warehouse.location, database=f"{warehouse.database}_again"
    )
    reopened_table = reopened.table("t")
    assert bag(reopened_table.read()) == bag(STORED_ROWS)
    assert reopened_table.progress.done == [Period(at(1), at(4))]
    tables.delete_where(reopened_table, "id = 1")
    assert len(list_data_files(reopened_table)) == 3
    reopened.table("u").replace(reopened_table.read())
    assert list_data_files(reopened.table("u"))


def test_progress_is_saved_when_file_system_rename_does_not_overwrite(
    table, monkeypatch
):
    monkeypatch.setattr(table.warehouse.folder, "_is_local", False)
    for start_day in (1, 2):
        table.progress.mark_done(Period(at(start_day), at(start_day + 1)))
    assert table.progress.done == [Period(at(1), at(3))]


def test_database_is_bound_to_one_location(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "with space"))
    assert (
        Warehouse(spark, other_warehouse.location + "/").database
        == other_warehouse.database
    )
    with pytest.raises(ValueError, match="exists, but not at"):
        Warehouse(spark, other_warehouse.location, database=warehouse.database)


def test_rejects_layout_mismatch_and_invalid_table_names(warehouse, table):
    with pytest.raises(SchemaError, match="is stored as"):
        warehouse.table("t", Layout())
    with pytest.raises(ValueError, match="Names are"):
        warehouse.table("../t")
    assert tables.plain_name("../t") != tables.plain_name("./t")


def test_environments_switch_views_without_moving_rows(warehouse, frame):
    prod = Environment(warehouse, "prod")
    for version in (1, 2):
        warehouse.table(f"t_v{version}").replace(frame("v INT", (version,)))
    for version in (1, 2, 1):
        prod.publish("t", f"t_v{version}")
        assert (bag(prod.read("t")), prod.target_of("t")) == (
            bag([(version,)]),
            f"t_v{version}",
        )
    prod.withdraw("t")
    assert values(warehouse.read("t_v1"), "v") == [1]


@pytest.mark.parametrize(("value", "is_published"), [(1, True), (None, False)])
def test_batch_is_published_only_if_blocking_audits_pass(
    table, frame, value, is_published
):
    checks = [audits.not_null("v"), audits.number_of_rows(5).non_blocking()]
    batch = frame(SCHEMA, (9, day(9), value))
    results = tables.write_audit_publish(table, batch, checks, Table.append)
    assert (not results.failed) == (9 in values(table.read(), "id")) == is_published
    assert not list(
        (Path(urlparse(table.warehouse.location).path) / "_staging").iterdir()
    )


def test_periods_are_audited_and_published_independently(table, untouched, frame):
    df = frame(SCHEMA, (5, day(1), 50), (6, day(2), None), (7, day(9), None))
    periods = Period.of(day(1), day(3)).batches(Unit.DAY, 1)
    results = tables.write_audit_publish_periods(
        table, df, periods, [audits.not_null("v")]
    )
    assert [(r.row_count, len(r.failed)) for r in results.values()] == [
        (1, 0),
        (1, 1),
        (0, 0),
    ]
    assert values(table.read(), "id") == [2, 4, 5]
    assert untouched() == {2, None}


@pytest.mark.parametrize("stops_after_the_write", [False, True])
def test_batch_is_applied_exactly_once_after_interruption(
    table, frame, monkeypatch, stops_after_the_write
):
    additive_upsert = partial(
        tables.upsert, merge=Merge("id", [WhenMatched(update=adding("v"))])
    )
    batch = frame(SCHEMA, (1, day(1), 5))
    original_rewrite = Table.rewrite

    def interrupted_rewrite(self, *args, **kwargs):
        if stops_after_the_write:
            original_rewrite(self, *args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Table, "rewrite", interrupted_rewrite)
        with pytest.raises(KeyboardInterrupt):
            tables.apply_once(table, batch, 1, additive_upsert)
    assert not tables.apply_once(table, batch, 1, additive_upsert)
    assert bag(table.read()) == bag([(1, day(1), 15), *STORED_ROWS[1:]])


def test_batches_are_applied_in_order_and_only_once(warehouse, frame):
    df = frame("t DATE, v INT", (date(2024, 2, 1), 3), (day(1), 1), (day(31), 2))
    table, applied_batches = warehouse.table("t"), []

    def write(target, batch):
        applied_batches.append(values(batch, "v"))
        target.append(batch)

    for source_df in (df.filter("v < 3"), df, df):
        tables.apply_in_order(table, source_df, "t", write, unit=Unit.MONTH)
    assert applied_batches == [[1, 2], [3]]
    assert values(table.read(), "v") == [1, 2, 3]


def test_apply_in_order_rejects_null_batch_time(warehouse, frame):
    df = frame("t DATE, v INT", (day(1), 1), (None, 2))
    with pytest.raises(ValueError, match="null"):
        tables.apply_in_order(warehouse.table("t"), df, "t", Table.append)


@pytest.mark.parametrize("as_stored", ["t", "string(t) AS t"])
def test_overwrite_range_does_not_read_fully_covered_partitions(
    warehouse, frame, as_stored
):
    table = warehouse.table("t", Layout.daily(TimeColumn("t", "%Y-%m-%d %H:%M:%S")))
    df = frame("id INT, t TIMESTAMP_NTZ", (1, at(1)), (2, at(2)), (3, at(3, 20)))
    table.replace(df.selectExpr("id", as_stored))
    for file_uri in (
        table.read_partitions({"t_day=2024-01-02"})
        .select("_metadata.file_path")
        .first()
    ):
        Path(urlparse(file_uri).path).write_text(
            "corrupted for the test, so that reading it fails"
        )
    tables.overwrite_range(
        table, df.selectExpr("-id id", as_stored), Period(at(1, 6), at(3, 6))
    )
    assert values(table.read(), "id") == [-2, 1, 3]


RECENT_ONLY_MERGE = Merge(
    "id",
    [WhenMatched(update=adding("v") | assign_from_source("d"))],
    search="d >= '2024-01-02'",
)
LATE_BATCH = [(1, day(1), 1), (2, None, 2), (9, day(2), 9)]
EXPECTED_AFTER_LATE_BATCH = [
    STORED_ROWS[0],
    *STORED_ROWS[2:],
    (1, day(1), 1),
    (2, None, 22),
    (9, day(2), 9),
]


def test_filtered_upsert_rewrites_only_matched_partitions(table, untouched, frame):
    tables.upsert(table, frame(SCHEMA, *LATE_BATCH), RECENT_ONLY_MERGE)
    assert bag(table.read()) == bag(EXPECTED_AFTER_LATE_BATCH)
    assert untouched() == {1, 3, None}


@pytest.mark.parametrize("writes_before_the_stop", [1, 2])
def test_filtered_upsert_recovers_after_interruption(
    table, frame, monkeypatch, writes_before_the_stop
):
    original_insert, writes = Table._insert, []

    def interrupted_insert(self, df, overwrite):
        writes.append(original_insert(self, df, overwrite))
        if len(writes) == writes_before_the_stop:
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Table, "_insert", interrupted_insert)
        with pytest.raises(KeyboardInterrupt):
            tables.upsert(table, frame(SCHEMA, *LATE_BATCH), RECENT_ONLY_MERGE)
    recover_interrupted_write(table)
    assert bag(table.read()) == bag(EXPECTED_AFTER_LATE_BATCH)


def test_partition_pruning_uses_typed_values(warehouse, frame):
    table = warehouse.table("t", Layout.daily("d", partition_by="v"))
    table.replace(frame(SCHEMA, *STORED_ROWS, (5, day(1), None)))
    pruned_df = table.read_partitions(
        table.partitions_of(frame(SCHEMA, STORED_ROWS[0], *STORED_ROWS[2:]))
    )
    assert values(pruned_df, "id") == [1, 3, 4]
    assert re.search(
        r"PartitionFilters: .*d#\d+ IN \(2024-01-01,2024-01-03\)",
        get_physical_plan(pruned_df),
    )


def test_append_matches_nested_fields_by_name(warehouse, frame):
    table = warehouse.table("t")
    table.replace(frame("teams ARRAY<STRUCT<owner STRING, tier STRING, size INT>>"))
    table.append(
        frame(
            "teams ARRAY<STRUCT<tier STRING, OWNER STRING>>", ([("gold", "bob"), None],)
        )
    )
    assert table.read().first().teams == [("bob", "gold", None), None]
