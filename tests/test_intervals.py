"""Test range and slot operators against a set-based Python reference."""

import random
from itertools import groupby

import pytest

from tablewright import Period
from tablewright.operators import intervals, slots
from tablewright.periods import to_epoch_millis
from tests.support import bag, day

LOG_SCHEMA = "id INT, k STRING, start_ts BIGINT, end_ts BIGINT, created_ts INT, is_removed BOOLEAN"
DAY_MILLIS = 86_400_000


def make_random_log(seed):
    """Generate a key-skewed log with long, empty and inverted ranges and tied timestamps."""
    rng, entries = random.Random(seed), []
    for entry_id in range(300):
        start = rng.randrange(-200, 900)
        length = rng.choice([-2, 0, *range(1, 6)] * 9 + [300])
        key = rng.choice(["hot"] * 8 + ["a", "b", None])
        created_ts = rng.randrange(9)
        is_removed = rng.random() < 0.3
        entries.append((entry_id, key, start, start + length, created_ts, is_removed))
    return entries


def collapse_to_ranges(instants):
    """Yield a half-open range for each run of consecutive integers."""
    for _, pairs in groupby(
        enumerate(sorted(instants)), key=lambda pair: pair[1] - pair[0]
    ):
        numbers = [number for _, number in pairs]
        yield numbers[0], numbers[-1] + 1


def get_covered_instants(entries, key):
    return {
        t for entry in entries if entry[1] == key for t in range(entry[2], entry[3])
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_merge_ranges(frame, any_key_size, seed):
    log = make_random_log(seed)
    expected = [
        (key, start, end, sum(e[1] == key and start <= e[2] < e[3] <= end for e in log))
        for key in {entry[1] for entry in log}
        for start, end in collapse_to_ranges(get_covered_instants(log, key))
    ]
    assert bag(intervals.merge_ranges(frame(LOG_SCHEMA, *log), "k")) == bag(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_subtract_ranges(frame, any_key_size, seed):
    log = [*make_random_log(seed), (-1, "untouched", 0, 9, 0, False)]
    additions = [e for e in log if not e[5]]
    removals = [e for e in log if e[5]]
    expected = [
        (entry_id, *bounds)
        for entry_id, key, start, end, *_ in additions
        for bounds in collapse_to_ranges(
            set(range(start, end)) - get_covered_instants(removals, key)
        )
    ]
    remaining_df = intervals.subtract_ranges(
        frame(LOG_SCHEMA, *additions), frame(LOG_SCHEMA, *removals), "k"
    )
    assert bag(remaining_df.select("id", "start_ts", "end_ts")) == bag(expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_net_coverage(frame, any_key_size, seed):
    log, covered = make_random_log(seed), {}
    for _, key, start, end, _, is_removed in sorted(log, key=lambda entry: entry[4:]):
        set_op = set.difference if is_removed else set.union
        covered[key] = set_op(covered.get(key, set()), range(start, end))
    expected = [
        (key, *bounds)
        for key, instants in covered.items()
        for bounds in collapse_to_ranges(instants)
    ]
    assert bag(intervals.net_coverage(frame(LOG_SCHEMA, *log), "k")) == bag(expected)


def test_net_coverage_of_deeply_nested_entries(spark, any_key_size):
    nested_df = spark.range(2_000).selectExpr(
        "id AS start_ts",
        "4000 - id AS end_ts",
        "id AS created_ts",
        "id % 2 = 1 AS is_removed",
    )
    expected = collapse_to_ranges(t for t in range(4_000) if min(t, 3_999 - t) % 2 == 0)
    assert bag(intervals.net_coverage(nested_df, [])) == bag(expected)


@pytest.mark.parametrize(
    ("alignment", "expected"),
    [
        ("outward", ["2023-12-01", "2024-01-01", "2024-02-01", "2024-03-01"]),
        ("inward", ["2024-01-01", "2024-02-01"]),
        ("partial", ["2023-12-01", "2024-01-01", "2024-02-01", "2024-02-10"]),
    ],
)
def test_slot_alignment(frame, alignment, expected):
    bounds = (to_epoch_millis("2023-12-20"), to_epoch_millis("2024-02-10"))
    ranges_df = frame(
        "u STRING, start_ts LONG, end_ts LONG", ("month", *bounds), ("week", *bounds)
    )
    slots_df = slots.split_into_slots(ranges_df, "u", f"'{alignment}'").select(
        "slot_start", "slot_end"
    )
    boundaries = [to_epoch_millis(boundary) for boundary in expected]
    assert bag(slots_df) == bag(zip(boundaries, boundaries[1:]))


@pytest.fixture(scope="module")
def schedules(frame):
    """Build 60 keys requesting days 3 to 14, each with a random setting and covered days."""
    rng = random.Random(4)
    settings = {key: rng.choice([None, -1, 0, 1, 2, 5, 20]) for key in range(60)}
    covered_days = {
        key: {n for n in range(18) if rng.random() < rng.choice([0.3, 0.9, 2, 2])}
        for key in settings
    }
    requested_df = frame(
        "k INT, setting INT, u STRING, start_ts LONG, end_ts LONG",
        *(
            (k, n, "day", 3 * DAY_MILLIS + 5, 15 * DAY_MILLIS + 5)
            for k, n in settings.items()
        ),
    )
    covered_df = frame(
        "k INT, start_ts LONG, end_ts LONG",
        *(
            (key, start * DAY_MILLIS - 7, end * DAY_MILLIS + 7)
            for key, days in covered_days.items()
            for start, end in collapse_to_ranges(days)
        ),
    )
    missing_days = {key: set(range(3, 15)) - days for key, days in covered_days.items()}
    return requested_df, covered_df, settings, missing_days


def test_due_slots_with_lookback(schedules):
    requested_df, covered_df, lookbacks, missing_days = schedules
    expected = [
        (
            key,
            n * DAY_MILLIS,
            (n + 1) * DAY_MILLIS,
            "missing" if n in days else "lookback",
        )
        for key, days in missing_days.items()
        for n in range(3, 15)
        for lookahead_day in [n + max(lookbacks[key] or 0, 0)]
        if days and (n in days or lookahead_day in days or lookahead_day >= 15)
    ]
    assert bag(slots.due_slots(requested_df, covered_df, "k", "u", "setting")) == bag(
        expected
    )


def test_missing_batches(schedules):
    requested_df, covered_df, batch_sizes, missing_days = schedules
    expected = []
    for key, days in missing_days.items():
        size = batch_sizes[key] if (batch_sizes[key] or 0) >= 1 else 99
        batches = [
            (n, min(n + size, b))
            for a, b in collapse_to_ranges(days)
            for n in range(a, b, size)
        ]
        expected += [
            (key, batch_number, start * DAY_MILLIS, end * DAY_MILLIS, end - start)
            for batch_number, (start, end) in enumerate(batches, start=1)
        ]
    assert bag(
        slots.missing_batches(requested_df, covered_df, "k", "u", "setting")
    ) == bag(expected)


def test_in_order_flag_is_false_after_first_unready_day(frame):
    arrivals_df = frame(
        "k INT, d DATE, n INT", *((1, day(d), n) for d, n in [(1, 5), (2, 0), (3, 5)])
    )
    ready_df = slots.ready_days(
        arrivals_df, "k", "d", Period.of(day(1), day(9)), "n > 0"
    )
    assert bag(ready_df.select("d", "in_order")) == bag(
        [(day(1), True), (day(3), False)]
    )
