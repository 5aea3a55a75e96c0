"""Test single-pass SCD Type 2 builds against a snapshot-by-snapshot Python reference."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import dayofmonth, desc

from tablewright.errors import SchemaError
from tablewright.operators import history
from tablewright.operators.history import ScdByColumn, ScdByTime, ValidityColumns
from tablewright.periods import EPOCH
from tablewright.tables import HISTORY_LAYOUT, extend_history, read_history
from tests.support import at, bag, list_data_files, day

SNAPSHOT_SCHEMA = "k INT, v STRING, updated_at TIMESTAMP_NTZ, taken TIMESTAMP_NTZ"
TRACKING_CONFIGS = [
    scd_class(
        "k",
        change_col,
        snapshot_time="taken",
        close_missing=close_missing,
        start_at_epoch=from_epoch,
    )
    for scd_class, change_col in ((ScdByTime, "updated_at"), (ScdByColumn, "v"))
    for close_missing, from_epoch in ((False, True), (True, True), (True, False))
]


def make_random_snapshots(seed):
    rng = random.Random(seed)
    return [
        (
            key,
            rng.choice(["a", "b", "", None]),
            at(rng.randint(1, 12), 6),
            at(snapshot_day),
        )
        for snapshot_day in range(1, 11)
        for key in [None, *range(40)]
        if rng.random() < 0.7
    ]


def reference_history(snapshots, tracking):
    by_time = isinstance(tracking, ScdByTime)
    versions = []
    snapshot_times = sorted({row[3] for row in snapshots})
    for snapshot_time in snapshot_times:
        snapshot = {row[0]: row[1:3] for row in snapshots if row[3] == snapshot_time}
        for version in versions:
            if (
                tracking.close_missing
                and version[4] is None
                and version[0] not in snapshot
            ):
                version[4] = snapshot_time
        for key, (value, updated_at) in snapshot.items():
            key_versions = [version for version in versions if version[0] == key]
            start = updated_at if by_time else snapshot_time
            if not key_versions:
                use_epoch = tracking.start_at_epoch and (
                    by_time or snapshot_time == snapshot_times[0]
                )
                start = EPOCH if use_epoch else start
            elif key_versions[-1][4] is not None:
                start = max(start, *(version[4] for version in key_versions))
            elif (
                updated_at > key_versions[-1][2]
                if by_time
                else value != key_versions[-1][1]
            ):
                key_versions[-1][4] = start
            else:
                continue
            versions.append([key, value, updated_at, start, None])
    return bag(versions)


@pytest.mark.parametrize("tracking", TRACKING_CONFIGS)
def test_single_pass_build_matches_reference(frame, tracking):
    snapshots = make_random_snapshots(1)
    history_df = tracking.build(frame(SNAPSHOT_SCHEMA, *snapshots))
    assert bag(history_df) == reference_history(snapshots, tracking)


@pytest.mark.parametrize("tracking", TRACKING_CONFIGS)
def test_stored_history_is_independent_of_batch_boundaries(frame, warehouse, tracking):
    snapshots = make_random_snapshots(2)
    snapshots_df = frame(SNAPSHOT_SCHEMA, *snapshots)
    table = warehouse.table("h", HISTORY_LAYOUT)
    for last_day in (3, 4, 8, 10):
        extend_history(
            table, snapshots_df.filter(dayofmonth("taken") <= last_day), tracking
        )
    assert bag(read_history(table)) == reference_history(snapshots, tracking)


def test_long_snapshot_series_is_merged_in_batches(frame, monkeypatch):
    monkeypatch.setattr(history, "SNAPSHOTS_PER_MERGE", 4)
    snapshots = make_random_snapshots(3)
    history_df = TRACKING_CONFIGS[1].build(frame(SNAPSHOT_SCHEMA, *snapshots))
    assert bag(history_df) == reference_history(snapshots, TRACKING_CONFIGS[1])


def test_closed_versions_are_not_rewritten_and_replay_is_noop(frame, warehouse):
    table = warehouse.table("h", HISTORY_LAYOUT)
    tracking = ScdByColumn("k")
    for snapshot_day in (1, 2):
        extend_history(
            table,
            frame("k INT, v INT", (1, snapshot_day)),
            tracking,
            taken_at=at(snapshot_day),
        )
    files_before = list_data_files(table)
    extend_history(table, frame("k INT, v INT", (1, 2)), tracking, taken_at=at(2))
    assert list_data_files(table) == files_before
    extend_history(table, frame("k INT, v INT", (1, 3)), tracking, taken_at=at(3))
    assert {name for name in files_before if "DEFAULT" not in name} < list_data_files(
        table
    )


def test_empty_snapshot_closes_all_open_versions(frame, warehouse):
    table = warehouse.table("h", HISTORY_LAYOUT)
    tracking = ScdByColumn(
        "k", close_missing=True, validity=ValidityColumns("since", "until")
    )
    extend_history(table, frame("k INT", (1,)), tracking, taken_at=at(1))
    extend_history(table, frame("k INT"), tracking, taken_at=at(2))
    extend_history(table, frame("k INT", (1,)), tracking, taken_at=at(3))
    versions_df = read_history(table).select("k", "since", "until")
    assert bag(versions_df) == bag([(1, EPOCH, at(2)), (1, at(3), None)])


def test_rejects_snapshot_with_mismatched_schema(frame, warehouse):
    table = warehouse.table("h", HISTORY_LAYOUT)
    tracking = ScdByColumn("k")
    extend_history(table, frame("k INT, v INT", (1, 1)), tracking, taken_at=at(1))
    with pytest.raises(SchemaError, match="has the columns"):
        extend_history(table, frame("k INT", (1,)), tracking, taken_at=at(2))


def test_maps_are_compared_by_content(frame):
    snapshots_df = frame(
        "k INT, m MAP<STRING, INT>, d DATE",
        (1, {"a": 1, "b": 2}, day(1)),
        (1, {"b": 2, "a": 1}, day(2)),
        (1, {"a": 2}, day(3)),
    )
    versions_df = (
        ScdByColumn("k", snapshot_time="d")
        .build(snapshots_df)
        .select("valid_from", "valid_to")
    )
    assert bag(versions_df) == bag([(EPOCH, at(3)), (at(3), None)])


def test_duplicate_key_requires_order_by(frame):
    df = frame("k INT, v INT, d DATE", (1, 1, day(1)), (1, 2, day(1)))
    tracking = ScdByColumn("k", snapshot_time="d")
    with pytest.raises(PySparkException, match="Repeated key"):
        tracking.build(df).collect()
    assert replace(tracking, order_by=desc("v")).build(df).first().v == 2


VERSION_SCHEMA = "id INT, v STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
VERSIONS = [
    (1, "old", at(2), at(4)),
    (1, "empty", at(4), at(4)),
    (1, "new", at(4), None),
    (2, "first", at(2), at(3)),
    (2, "last", at(5), at(6)),
    (None, "nobody", at(1), None),
]


def test_as_of_includes_start_and_excludes_end(frame):
    as_of_df = history.as_of(frame(VERSION_SCHEMA, *VERSIONS), [at(3), at(4)]).filter(
        "id > 0"
    )
    assert bag(as_of_df.select("as_of", "v")) == bag([(at(3), "old"), (at(4), "new")])


def test_deleted_keys_excludes_updated_keys(frame):
    deleted_df = history.deleted_keys(frame(VERSION_SCHEMA, *VERSIONS), "id")
    assert bag(deleted_df) == bag([(2, "last", at(5), at(6), 2)])


def test_point_in_time_join(frame, any_key_size):
    facts = [(k, t) for k in (1, 1, 2, 3, None) for t in (None, *map(at, range(1, 8)))]

    def get_value_as_of(key, time):
        for version_key, value, start, end in VERSIONS:
            if (
                None not in (key, time)
                and version_key == key
                and start <= time < (end or at(31))
            ):
                return value
        return None

    input_dfs = (
        frame("k INT, t TIMESTAMP_NTZ", *facts),
        frame(VERSION_SCHEMA, *VERSIONS),
    )
    expected = [(key, time, get_value_as_of(key, time)) for key, time in facts]
    left_join_df = history.point_in_time_join(
        *input_dfs, {"k": "id"}, "t", keep_unmatched=True
    )
    assert bag(left_join_df.select("k", "t", "v")) == bag(expected)
    inner_join_df = history.point_in_time_join(*input_dfs, {"k": "id"}, "t")
    assert bag(inner_join_df.select("k", "t", "v")) == bag(
        row for row in expected if row[2]
    )


@pytest.mark.parametrize("versions_of_another_key", [64, 65])
def test_overlapping_versions_resolve_independently_of_other_keys(
    frame, versions_of_another_key
):
    timestamps = [
        at(1) + timedelta(minutes=n) for n in range(versions_of_another_key + 1)
    ]
    other_versions = [(2, "other", start, end) for start, end in pairwise(timestamps)]
    key_versions = [
        (1, "old", at(1), at(9)),
        (1, "brief", at(2), at(8)),
        (1, "new", at(2), None),
    ]
    facts_df = frame("id INT, t TIMESTAMP_NTZ", (1, at(1)), (1, at(5)))
    joined_df = history.point_in_time_join(
        facts_df, frame(VERSION_SCHEMA, *key_versions, *other_versions), "id", "t"
    )
    assert dict(joined_df.select("t", "v").collect()) == {at(1): "old", at(5): "new"}


def test_deduplicates_identical_rows_and_rejects_conflicting_latest_rows(frame):
    tracking = ScdByTime("k", snapshot_time="taken")
    rows = [
        (1, "a", at(2), at(3)),
        (1, "a", at(2), at(3)),
        (1, "x", at(1), at(3)),
        (1, "y", at(1), at(3)),
    ]
    assert [
        row.v for row in tracking.build(frame(SNAPSHOT_SCHEMA, *rows)).collect()
    ] == ["a"]
    with pytest.raises(PySparkException, match="Repeated key"):
        tracking.build(frame(SNAPSHOT_SCHEMA, *rows, (1, "b", at(2), at(3)))).collect()


def test_rejects_null_snapshot_time(frame):
    with pytest.raises(ValueError, match="null"):
        TRACKING_CONFIGS[0].build(
            frame(SNAPSHOT_SCHEMA, (1, "a", at(1), at(1)), (2, "b", at(1), None))
        )
