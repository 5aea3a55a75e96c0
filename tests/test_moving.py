"""Test moving window aggregates against a row-by-row reference, with and without key splitting."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import count_if, expr

from tablewright.operators import moving
from tablewright.operators.moving import RowFrame, RangeFrame, with_moving_aggregates
from tablewright.periods import EPOCH
from tests.support import bag

SCHEMA = "k INT, t TIMESTAMP_NTZ, id INT, v INT"
HOUR = timedelta(hours=1)
FRAMES_INCLUDING_CURRENT_ROW = [
    RowFrame(4),
    RowFrame(0, 2),
    RangeFrame(5 * HOUR),
    RangeFrame(0 * HOUR, HOUR),
]
FRAMES_EXCLUDING_CURRENT_ROW = [RowFrame(5, -2), RangeFrame(-HOUR, 3 * HOUR)]


def get_frame_rows(record, records, window_frame):
    key, time, *_ = record
    partition = [r for r in records if r[0] == key]
    partition.sort(key=lambda r: (r[1] is not None, r[1] or EPOCH, r[2]))
    if isinstance(window_frame, RowFrame):
        index = partition.index(record)
        return partition[
            max(index - window_frame.preceding, 0) : max(
                index + window_frame.following + 1, 0
            )
        ]
    if time is None:
        return [r for r in partition if r[1] is None]
    return [
        r
        for r in partition
        if r[1]
        and time - window_frame.preceding <= r[1] <= time + window_frame.following
    ]


def reference_aggregates(rows):
    values = [row[3] for row in rows]
    non_null = [value for value in values if value is not None]
    aggregates = [
        agg_func(non_null) if non_null else None for agg_func in (sum, min, max)
    ]
    padded_values = values or [None]
    return (
        len(values),
        len(non_null),
        *aggregates,
        padded_values[0],
        (non_null or [None])[0],
        padded_values[-1],
    )


@pytest.mark.parametrize(
    "moves", FRAMES_INCLUDING_CURRENT_ROW + FRAMES_EXCLUDING_CURRENT_ROW
)
def test_moving_aggregates_match_row_by_row_reference(frame, any_key_size, moves):
    rng = random.Random(4)
    times = [
        None,
        *(
            EPOCH + n // 2 * HOUR + timedelta(microseconds=n % 2)
            for n in range(-14, 14)
        ),
    ]
    records = [
        (
            rng.choice([1, 1, 1, 2, None]),
            rng.choice(times),
            n,
            rng.choice([None, n, -n]),
        )
        for n in range(70)
    ]
    aggregates = {
        "rows": moving.count(),
        "known": moving.count("v"),
        "total": moving.total("v"),
        "least": moving.least("v"),
        "greatest": moving.greatest("v"),
        "first": moving.first("v"),
        "first_known": moving.first("v", ignore_nulls=True),
        "last": moving.last("v"),
    }
    result_df = with_moving_aggregates(
        frame(SCHEMA, *records), "k", ["t", "id"], moves, aggregates
    )
    assert bag(result_df) == bag(
        (*r, *reference_aggregates(get_frame_rows(r, records, moves))) for r in records
    )


def test_large_frames_on_single_key_have_constant_per_row_cost(spark):
    # Recomputing the frame for every row would take five billion steps.
    df = spark.range(120_000).selectExpr("1 AS k", "timestamp_seconds(id) AS t", "id")
    window_frame = RangeFrame(timedelta(seconds=59_999))
    result_df = with_moving_aggregates(
        df, "k", ["t"], window_frame, {"n": moving.count(), "since": moving.first("id")}
    )
    is_correct = expr("n = least(id + 1, 60000) AND since = id + 1 - n")
    assert result_df.agg(count_if(is_correct)).first()[0] == 120_000


def test_handles_empty_input_and_rejects_inverted_frame(frame):
    assert (
        with_moving_aggregates(
            frame(SCHEMA), [], ["t"], RowFrame(1), {"n": moving.count()}
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="before it begins"):
        with_moving_aggregates(frame(SCHEMA), "k", ["t"], RangeFrame(-HOUR), {})
