from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import Period, Unit
from tablewright.periods import to_utc_datetime, merge_periods
from tests.support import at, day

datetime_strategy = st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1))
january_period_strategy = st.builds(
    lambda a, b: Period(at(a), at(b)), *[st.integers(1, 31)] * 2
)


def expand_to_days(periods):
    return [
        day_number
        for period in periods
        for day_number in range(period.start.day, period.end.day)
    ]


def test_end_date_is_inclusive_and_end_timestamp_is_exclusive():
    assert Period.of("2024-01-01", "2024-01-03").end == at(4)
    assert Period.of(day(1), day(3)).end == at(4)
    assert Period.of("2024-01-01", "2024-01-03 00:00").end == at(3)


def test_rejects_start_after_end():
    with pytest.raises(ValueError, match="after its end"):
        Period.of(at(3), at(2))


def test_converts_timezone_aware_datetimes_to_utc():
    assert to_utc_datetime(
        datetime(2024, 1, 1, 3, tzinfo=timezone(timedelta(hours=2)))
    ) == at(1, 1)
    assert to_utc_datetime(datetime(2024, 1, 1, tzinfo=UTC)) == at(1)


def test_last_includes_only_complete_units():
    assert Period.last(2, Unit.DAY, before=at(5, 15)) == Period(at(3), at(5))
    assert Period.last(2, Unit.MONTH, before=at(5)) == Period(
        datetime(2023, 11, 1), at(1)
    )


@given(datetime_strategy, st.sampled_from(Unit))
def test_floor_and_ceil_return_enclosing_unit_boundaries(timestamp, unit):
    lower = unit.floor(timestamp)
    upper = unit.ceil(timestamp)
    assert lower <= timestamp <= upper
    assert upper == (lower if lower == timestamp else unit.shift(lower, 1))


@given(january_period_strategy, st.integers(1, 9))
def test_batches_cover_period_without_gaps_or_overlaps(period, batch_size):
    batches = period.batches(Unit.DAY, batch_size)
    assert expand_to_days(batches) == expand_to_days([period])
    assert all(len(expand_to_days([batch])) == batch_size for batch in batches[:-1])


@given(january_period_strategy, st.lists(january_period_strategy))
def test_union_and_difference_match_set_operations_on_days(period, others):
    merged = merge_periods(others)
    assert expand_to_days(merged) == sorted(set(expand_to_days(others)))
    assert all(earlier.end < later.start for earlier, later in zip(merged, merged[1:]))
    assert expand_to_days(period.without(others)) == sorted(
        set(expand_to_days([period])) - set(expand_to_days(others))
    )
