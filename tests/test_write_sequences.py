"""Test that random write sequences match a pure-Python reference model in every layout."""

import random

import pytest

from tablewright import Layout, Period, TimeColumn, tables
from tablewright.operators.maintenance import Merge
from tablewright.operators.timerange import EPOCH_MILLIS
from tablewright.periods import to_epoch_millis
from tests.support import at, bag, day

SCHEMA = "k INT, ds STRING, ms BIGINT, code STRING, v INT"
MILLIS_TIME_COLUMN = TimeColumn("ms", EPOCH_MILLIS)
LAYOUTS = {
    "text days": Layout.daily("ds"),
    "epoch months, buckets": Layout.monthly(
        MILLIS_TIME_COLUMN, bucket_by="k", buckets=3
    ),
    "epoch days, codes": Layout.daily(MILLIS_TIME_COLUMN, partition_by="code"),
    "text months, clustered": Layout.monthly("ds", cluster_by="k", format="orc"),
}


def make_random_rows(rng):
    rows = []
    for key in [None, None, *rng.sample(range(14), 8)]:
        day_number = rng.choice([None, 1, 2, 3, 4])
        time_values = (
            (str(day(day_number)), to_epoch_millis(at(day_number, 5)))
            if day_number
            else (None, None)
        )
        rows.append(
            (
                key,
                *time_values,
                rng.choice([None, "", "a"]),
                rng.choice([None, 0, 1, 2]),
            )
        )
    return rows


def append(table, batch, stored, new):
    table.append(batch)
    return stored + new


def overwrite_range(table, batch, stored, new):
    tables.overwrite_range(table, batch, Period.of(day(2), day(3)))
    days = (str(day(2)), str(day(3)))
    return [row for row in stored if row[1] not in days] + [
        row for row in new if row[1] in days
    ]


def overwrite_where(table, batch, stored, new):
    tables.overwrite_where(table, batch, "v = 1")
    return [row for row in stored if row[4] != 1] + [row for row in new if row[4] == 1]


def upsert(table, batch, stored, new):
    tables.upsert(table, batch, Merge("k"))
    new_by_key = {row[0]: row for row in new if row[0] is not None}
    matched_keys = {row[0] for row in stored} & set(new_by_key)
    return [new_by_key.get(row[0], row) for row in stored] + [
        r for r in new if r[0] not in matched_keys
    ]


def replace_by_key(table, batch, stored, new):
    tables.replace_by_key(table, batch, "k")
    keys = {row[0] for row in new} - {None}
    return [row for row in stored if row[0] not in keys] + new


def delete(table, batch, stored, new):
    tables.delete_where(table, "v = 0 OR code = ''")
    return [row for row in stored if row[4] != 0 and row[3] != ""]


def update(table, batch, stored, new):
    tables.update_where(table, {"k": "v", "code": "NULL"}, "code = 'a'")
    return [
        (row[4], *row[1:3], None, row[4]) if row[3] == "a" else row for row in stored
    ]


@pytest.mark.parametrize("name", LAYOUTS)
def test_write_results_are_independent_of_layout(warehouse, frame, name):
    rng = random.Random(name)
    table = warehouse.table("t", LAYOUTS[name])
    expected = []
    writers = [
        overwrite_range,
        overwrite_where,
        upsert,
        replace_by_key,
        delete,
        update,
        append,
    ]
    for write in [append, *rng.sample(writers, len(writers))]:
        new_rows = make_random_rows(rng)
        expected = write(table, frame(SCHEMA, *new_rows), expected, new_rows)
        assert bag(table.read()) == bag(expected), write.__name__
