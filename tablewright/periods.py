"""Calendar units and time ranges used to parameterize loads.

All instants are naive datetimes in UTC. For tables that store ranges as rows, see
:mod:`tablewright.operators.intervals`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from enum import StrEnum

TimeLike = datetime | date | str

EPOCH = datetime(1970, 1, 1)
END_OF_TIME = datetime(9999, 1, 1)


def _parse(value: TimeLike) -> datetime | date:
    if not isinstance(value, str):
        return value
    try:
        return date.fromisoformat(value)
    except ValueError:
        return datetime.fromisoformat(value)


def to_utc_datetime(value: TimeLike) -> datetime:
    """Convert a datetime, a date (at midnight) or an ISO string to a naive UTC datetime."""
    parsed = _parse(value)
    if not isinstance(parsed, datetime):
        return datetime.combine(parsed, time.min)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def to_epoch_millis(value: TimeLike) -> int:
    """Convert a time to whole milliseconds since the Unix epoch."""
    return (to_utc_datetime(value) - EPOCH) // timedelta(milliseconds=1)


class Unit(StrEnum):
    """The time granularity at which a table is computed."""

    FIVE_MINUTE = "five_minute"
    QUARTER_HOUR = "quarter_hour"
    HALF_HOUR = "half_hour"
    HOUR = "hour"
    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def floor(self, dt: datetime) -> datetime:
        """Round a datetime down to a unit boundary."""
        if self in UNIT_LENGTHS:
            return dt - (dt - EPOCH) % UNIT_LENGTHS[self]
        return datetime(dt.year, dt.month if self is Unit.MONTH else 1, 1)

    def ceil(self, dt: datetime) -> datetime:
        """Round a datetime up to a unit boundary."""
        boundary = self.floor(dt)
        return boundary if boundary == dt else self.shift(boundary, 1)

    def shift(self, boundary: datetime, steps: int) -> datetime:
        """Shift a unit boundary by ``steps`` units."""
        if self in UNIT_LENGTHS:
            return boundary + steps * UNIT_LENGTHS[self]
        years, month = divmod(boundary.month - 1 + steps * UNIT_MONTHS[self], 12)
        return datetime(boundary.year + years, month + 1, 1)


UNIT_LENGTHS = {
    Unit.FIVE_MINUTE: timedelta(minutes=5),
    Unit.QUARTER_HOUR: timedelta(minutes=15),
    Unit.HALF_HOUR: timedelta(minutes=30),
    Unit.HOUR: timedelta(hours=1),
    Unit.DAY: timedelta(days=1),
}
UNIT_MONTHS = {Unit.MONTH: 1, Unit.YEAR: 12}


@dataclass(frozen=True, order=True)
class Period:
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def of(cls, start: TimeLike, end: TimeLike) -> Period:
        """Create a period. A date ``end`` includes that whole day; a timestamp is exclusive."""
        end_is_date = not isinstance(_parse(end), datetime)
        period = cls(
            to_utc_datetime(start),
            to_utc_datetime(end) + timedelta(days=1 if end_is_date else 0),
        )
        if period.start > period.end:
            raise ValueError(f"The period starts at {start}, after its end at {end}")
        return period

    @classmethod
    def last(cls, count: int, unit: Unit, before: TimeLike) -> Period:
        """Return the period covering the last ``count`` complete units as of ``before``."""
        end = unit.floor(to_utc_datetime(before))
        return cls(unit.shift(end, -count), end)

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @property
    def is_empty(self) -> bool:
        return self.start >= self.end

    @property
    def last_instant(self) -> datetime:
        return self.end - timedelta(microseconds=1)

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return self.last_instant.date()

    def widened(self, unit: Unit) -> Period:
        """Return this period aligned outward to unit boundaries."""
        return Period(unit.floor(self.start), unit.ceil(self.end))

    def narrowed(self, unit: Unit) -> Period:
        """Return this period aligned inward to unit boundaries. The result may be empty."""
        return Period(unit.ceil(self.start), unit.floor(self.end))

    def shifted(self, unit: Unit, steps: int) -> Period:
        """Return this period aligned outward to unit boundaries and shifted by ``steps`` units."""
        aligned = self.widened(unit)
        return Period(unit.shift(aligned.start, steps), unit.shift(aligned.end, steps))

    def clipped(self, bounds: Period) -> Period:
        """Return the intersection with ``bounds``, which may be empty."""
        return Period(max(self.start, bounds.start), min(self.end, bounds.end))

    def batches(self, unit: Unit, size: int | None) -> list[Period]:
        """Split this period into consecutive batches of ``size`` units. The last may be shorter."""
        if size is not None and size < 1:
            raise ValueError("A batch holds at least one unit")
        batches, start = [], self.start
        while start < self.end:
            end = (
                self.end
                if size is None
                else min(unit.shift(unit.floor(start), size), self.end)
            )
            batches.append(Period(start, end))
            start = end
        return batches

    def without(self, others: Iterable[Period]) -> list[Period]:
        """Return the parts of this period that are not covered by ``others``."""
        overlaps = merge_periods(other.clipped(self) for other in others)
        starts = [self.start, *(overlap.end for overlap in overlaps)]
        ends = [*(overlap.start for overlap in overlaps), self.end]
        return [part for part in map(Period, starts, ends) if not part.is_empty]


ALL_TIME = Period(EPOCH, END_OF_TIME)
"""Sentinel for an unbounded period: no time filter is applied to a model's inputs."""

Periods = Period | Iterable[Period]
"""A single period or an iterable of periods."""


def as_periods(periods: Periods) -> list[Period]:
    """Normalize one or more periods to a sorted list, merging overlapping and adjacent ones."""
    return merge_periods([periods] if isinstance(periods, Period) else periods)


def span(periods: Iterable[Period]) -> Period:
    """Return the shortest period that contains all the given periods."""
    starts, ends = zip(*((period.start, period.end) for period in periods))
    return Period(min(starts), max(ends))


def subtract_periods(
    periods: Iterable[Period], others: Collection[Period]
) -> list[Period]:
    """Return the parts of ``periods`` that are not covered by ``others``."""
    return [part for period in periods for part in period.without(others)]


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping and adjacent periods into a sorted list, dropping empty ones."""
    merged: list[Period] = []
    for period in sorted(period for period in periods if not period.is_empty):
        should_merge = merged and period.start <= merged[-1].end
        merged.append(span([merged.pop(), period]) if should_merge else period)
    return merged
