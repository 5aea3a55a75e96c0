from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tablewright import Layout
from tablewright.errors import SchemaError
from tablewright.operators import evolution
from tablewright.operators.evolution import ALLOW_ALL_CHANGES, OnChange, SchemaPolicy
from tablewright.tables import migrate, preview_change
from tests.support import bag, list_data_files, day

OLD_SCHEMA = "kept INT, dropped INT, retyped INT, d DATE"
NEW_SCHEMA = "added INT, kept BIGINT, retyped STRING, d DATE"


@pytest.fixture
def table(warehouse, frame):
    daily_table = warehouse.table("t", Layout.daily("d"))
    daily_table.replace(frame(OLD_SCHEMA, (1, 2, 3, day(1))))
    return daily_table


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (ALLOW_ALL_CHANGES, NEW_SCHEMA),
        (evolution.IGNORE_ALL_CHANGES, OLD_SCHEMA),
        (
            evolution.ONLY_ADD_COLUMNS,
            "added INT, kept BIGINT, dropped INT, retyped INT, d DATE",
        ),
        (
            SchemaPolicy(OnChange.IGNORE, OnChange.ALLOW),
            "kept INT, retyped STRING, d DATE",
        ),
    ],
)
def test_resolved_schema_excludes_ignored_changes(spark, policy, expected):
    old_schema = StructType.fromDDL(OLD_SCHEMA)
    new_schema = StructType.fromDDL(NEW_SCHEMA)
    assert policy.resolve(old_schema, new_schema, "t") == StructType.fromDDL(expected)


def test_warn_policy_logs_destructive_changes(spark, caplog):
    SchemaPolicy(destructive=OnChange.WARN).resolve(
        *map(StructType.fromDDL, (OLD_SCHEMA, NEW_SCHEMA)), "t"
    )
    assert "drop dropped" in caplog.text
    assert "add added" not in caplog.text


def test_default_policy_rejects_destructive_changes_without_modifying_table(table):
    files = list_data_files(table)
    with pytest.raises(
        SchemaError, match="change retyped from int to string, drop dropped"
    ):
        migrate(table, NEW_SCHEMA)
    with pytest.raises(SchemaError, match="add added"):
        migrate(table, f"{OLD_SCHEMA}, added INT", evolution.REFUSE_ALL_CHANGES)
    assert (table.schema, list_data_files(table)) == (
        StructType.fromDDL(OLD_SCHEMA),
        files,
    )


def test_migration_preserves_widened_values_and_is_idempotent(table, frame):
    assert migrate(table, NEW_SCHEMA, ALLOW_ALL_CHANGES)
    table.append(frame(NEW_SCHEMA, (1, 2**40, "x", day(2))))
    assert not migrate(table, NEW_SCHEMA, ALLOW_ALL_CHANGES)
    assert bag(table.read()) == bag([(None, 1, None, day(1)), (1, 2**40, "x", day(2))])


def test_partition_column_cannot_be_dropped(table):
    with pytest.raises(SchemaError, match="laid out by"):
        migrate(table, "kept INT", ALLOW_ALL_CHANGES)


def test_adding_column_does_not_rewrite_data_files(table, frame):
    files = list_data_files(table)
    migrate(table, f"added INT, {OLD_SCHEMA}")
    assert list_data_files(table) == files
    table.append(frame(f"added INT, {OLD_SCHEMA}", (9, 8, 7, 6, day(1))))
    assert bag(table.read()) == bag([(None, 1, 2, 3, day(1)), (9, 8, 7, 6, day(1))])


def test_re_adding_dropped_column_does_not_restore_values(table):
    migrate(table, "kept INT, retyped INT, d DATE", ALLOW_ALL_CHANGES)
    migrate(table, OLD_SCHEMA)
    assert bag(table.read()) == bag([(1, None, 3, day(1))])


@pytest.mark.parametrize(
    ("new", "expected"), [("(7, 3)", Decimal("1.5")), ("(6, 4)", None)]
)
def test_decimal_widens_only_if_all_digits_fit(frame, new, expected):
    df = frame("n DECIMAL(5, 2)", (Decimal("1.5"),))
    assert (
        evolution.migrate_rows(df, StructType.fromDDL(f"n DECIMAL{new}")).first().n
        == expected
    )


def test_nested_migration_preserves_null_structs_and_empty_arrays(frame):
    def nested_schema(fields):
        return f"s STRUCT<{fields}>, l ARRAY<STRUCT<{fields}>>, m MAP<STRING, STRUCT<{fields}>>"

    old = {"a": 1, "gone": 2}
    new = {"first": None, "a": 1}
    df = frame(
        nested_schema("a INT, gone INT"),
        (old, [old, None], {"k": old}),
        (None, [], None),
    )
    migrated_df = evolution.migrate_rows(
        df, StructType.fromDDL(nested_schema("first INT, a BIGINT"))
    )
    assert [row.asDict(recursive=True) for row in migrated_df.collect()] == [
        {"s": new, "l": [new, None], "m": {"k": new}},
        {"s": None, "l": [], "m": None},
    ]


def test_preview_recomputes_only_from_effective_date(warehouse, table, frame):
    files = list_data_files(table)
    preview = warehouse.table("preview", table.layout)
    recomputed_df = frame(
        f"{OLD_SCHEMA}, added INT", (0, 0, 0, day(1), 0), (0, 0, 0, day(2), 0)
    )
    preview_change(table, preview, recomputed_df, effective_from=day(2))
    assert bag(preview.read()) == bag([(1, 2, 3, day(1), None), (0, 0, 0, day(2), 0)])
    assert list_data_files(table) == files
