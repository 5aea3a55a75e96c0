"""Date and time expressions that are independent of the session time zone.

Timestamps are ``TIMESTAMP_NTZ`` values in UTC. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert such values through the session time zone and shift those that fall in a
daylight-saving gap, so they are not used here.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    hour,
    lit,
    month,
    pmod,
    rpad,
    substring,
    timestamp_add,
    trunc,
    try_element_at,
    unix_date,
    unix_micros,
    when,
    year,
)
from pyspark.sql.types import DataType, TimestampType

from tablewright.expressions import Expression, as_column
from tablewright.functions.arithmetic import floor_div, trunc_div
from tablewright.periods import (
    EPOCH,
    UNIT_LENGTHS,
    UNIT_MONTHS,
    TimeLike,
    Unit,
    to_utc_datetime,
)

# Options for the JSON and CSV writers, which default to millisecond precision.
LOSSLESS_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_UNIT_MILLIS = {
    unit: length // timedelta(milliseconds=1) for unit, length in UNIT_LENGTHS.items()
}
_SECONDS_TEXT_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def timestamp_literal(value: TimeLike) -> Column:
    """Build a UTC timestamp literal. ``lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_utc_datetime(value).isoformat(' ')}'")


def from_epoch_seconds(seconds: Expression) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_add("SECOND", as_column(seconds), timestamp_literal(EPOCH))


def from_epoch_millis(millis: Expression) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_add("MILLISECOND", as_column(millis), timestamp_literal(EPOCH))


def from_epoch_micros(micros: Expression) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", as_column(micros), timestamp_literal(EPOCH))


def epoch_micros(timestamp: Expression) -> Column:
    """Convert a timestamp to epoch microseconds."""
    since_epoch = as_column(timestamp) - timestamp_literal(EPOCH)
    return trunc_div(since_epoch, expr("INTERVAL '0.000001' SECOND"))


def epoch_millis(timestamp: Expression) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_div(epoch_micros(timestamp), 1_000)


def epoch_seconds(timestamp: Expression) -> Column:
    """Convert a timestamp to epoch seconds, rounding down."""
    return floor_div(epoch_micros(timestamp), 1_000_000)


def utc_timestamp(value: Column, data_type: DataType) -> Column:
    """Convert a ``DATE``, ``TIMESTAMP`` or ``TIMESTAMP_NTZ`` to a UTC ``TIMESTAMP_NTZ``."""
    if isinstance(data_type, TimestampType):
        return from_epoch_micros(unix_micros(value))
    return value.cast("timestamp_ntz")


def whole_days_between(start: Expression, end: Expression) -> Column:
    """Count the full 24-hour periods between two timestamps, truncating toward zero."""
    return trunc_div(as_column(end) - as_column(start), expr("INTERVAL 1 DAY")).cast(
        "int"
    )


def floor_time(timestamp: Expression, unit: Unit) -> Column:
    """Truncate a timestamp to the start of its calendar unit."""
    value = as_column(timestamp)
    if unit in UNIT_MONTHS:
        return trunc(value.cast("date"), unit.value).cast("timestamp_ntz")
    micros = epoch_micros(value)
    return from_epoch_micros(micros - pmod(micros, lit(_UNIT_MILLIS[unit] * 1_000)))


def format_timestamp(timestamp: Expression, digits: int = 6) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` with exactly ``digits`` fractional digits."""
    if not 0 <= digits <= 6:
        raise ValueError("Timestamps have between 0 and 6 fractional digits")
    text = as_column(timestamp).cast("string")
    seconds = substring(text, 1, _SECONDS_TEXT_LENGTH)
    if not digits:
        return seconds
    fraction = rpad(substring(text, _SECONDS_TEXT_LENGTH + 2, digits), digits, "0")
    return concat(seconds, lit("."), fraction)


def time_encodings(timestamp: Expression, prefix: str) -> dict[str, Column]:
    """Return a timestamp in every encoding that models compare, keyed by ``<prefix>_<suffix>``."""
    value = as_column(timestamp)
    has_fraction = epoch_micros(value) % 1_000_000 != 0
    text = when(has_fraction, format_timestamp(value)).otherwise(value.cast("string"))
    millis = epoch_millis(value)
    encodings = {
        "dt": value,
        "date": value.cast("date"),
        "ds": value.cast("date").cast("string"),
        "ts": text,
        "tstz": concat(text, lit("+00:00")),
        "millis": millis,
        "epoch": millis / 1_000,
        "hour": hour(value),
    }
    return {f"{prefix}_{suffix}": column for suffix, column in encodings.items()}


class SlotCalendar:
    """Maps times to numbered calendar intervals (slots), using a unit that can vary by row.

    Slot 0 starts at the epoch, and times are epoch milliseconds. All methods return null for rows
    with an unknown unit.
    """

    def __init__(self, unit: Expression):
        self._millis = self._size_of(as_column(unit), _UNIT_MILLIS)
        self._months = self._size_of(as_column(unit), UNIT_MONTHS)

    @staticmethod
    def _size_of(unit: Column, sizes: dict[Unit, int]) -> Column:
        entries = ", ".join(f"'{name}', {size}L" for name, size in sizes.items())
        return try_element_at(expr(f"map({entries})"), unit)

    def containing(self, millis: Column) -> Column:
        """Return the index of the slot that contains the given time."""
        day = date_from_unix_date(floor_div(millis, _UNIT_MILLIS[Unit.DAY]).cast("int"))
        epoch_month = year(day) * 12 + month(day) - (EPOCH.year * 12 + EPOCH.month)
        return coalesce(
            floor_div(millis, self._millis), floor_div(epoch_month, self._months)
        )

    def first_from(self, millis: Column) -> Column:
        """Return the index of the first slot that starts at or after the given time."""
        return self.containing(millis - 1) + 1

    def start_of(self, slot: Column) -> Column:
        """Return the start time of a slot in epoch milliseconds."""
        first_day = add_months(lit(EPOCH.date()), (slot * self._months).cast("int"))
        month_start_millis = unix_date(first_day).cast("long") * _UNIT_MILLIS[Unit.DAY]
        return coalesce(slot * self._millis, month_start_millis)
