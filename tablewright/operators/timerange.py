"""Time range filtering on date, timestamp, string and numeric columns."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    floor,
    lit,
    substring,
    try_to_date,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.errors import SchemaError
from tablewright.expressions import quoted, sql_string_literal
from tablewright.functions.times import from_epoch_micros, utc_timestamp
from tablewright.periods import END_OF_TIME, EPOCH, Period, Periods, as_periods, span

ISO_DAY = "%Y-%m-%d"
EPOCH_SECONDS = "epoch_seconds"
EPOCH_MILLIS = "epoch_millis"

_MICROS_PER_TICK = {EPOCH_SECONDS: 1_000_000, EPOCH_MILLIS: 1_000}

# Spark's datetime pattern for each supported ``strftime`` directive.
_SPARK_PATTERNS = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}


def _to_spark_pattern(strftime_format: str) -> str:
    tokens = re.findall(r"%.|[^%]+", strftime_format)
    unsupported = [
        token
        for token in tokens
        if token.startswith("%") and token not in _SPARK_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Time formats may use {sorted(_SPARK_PATTERNS)}, not {unsupported}"
        )
    return "".join(_SPARK_PATTERNS.get(token, f"'{token}'") for token in tokens)


def in_any_period(periods: Periods, predicate: Callable[[Period], str]) -> Column:
    """Return a condition that is true if a SQL predicate holds for any of the periods.

    The predicates are nested as a binary search, so only a few are evaluated per row even with
    many periods. Unlike a join with the periods, the whole condition is pushed down to the file scan.
    """

    def build_search_sql(subset: list[Period]) -> str:
        if len(subset) <= 1:
            return f"({predicate(subset[0])})" if subset else "false"
        left = subset[: len(subset) // 2]
        right = subset[len(subset) // 2 :]
        return f"(({predicate(span(subset))}) AND ({build_search_sql(left)} OR {build_search_sql(right)}))"

    return expr(build_search_sql(as_periods(periods)))


@dataclass(frozen=True)
class TimeColumn:
    """A table's time column and its format.

    Dates and timestamps need no ``format``. For strings and numbers it is a ``strftime`` pattern
    whose values sort chronologically, or :data:`EPOCH_SECONDS` or :data:`EPOCH_MILLIS`.

    Filters convert the bounds to the column's type and format instead of casting the column, which
    preserves predicate pushdown.
    """

    name: str
    format: str = ISO_DAY

    @classmethod
    def of(cls, column: TimeColumn | str) -> TimeColumn:
        return cls(column) if isinstance(column, str) else column

    def is_formatted(self, schema: StructType) -> bool:
        """Return whether values are pattern-formatted strings or numbers, which may be malformed."""
        is_string_or_numeric = isinstance(
            self._type_in(schema), StringType | NumericType
        )
        return is_string_or_numeric and self.format not in _MICROS_PER_TICK

    def within(self, period: Period, schema: StructType) -> Column:
        """Return a predicate for values from the period's first through its last instant.

        Both bounds are truncated to the column's precision, so a period that ends at noon includes
        that whole day when the column has day precision.
        """
        return in_any_period(
            period, lambda p: self._between(p, "<=", p.last_instant, schema)
        )

    def claimed_by(self, periods: Periods, schema: StructType) -> Column:
        """Like :meth:`within`, but without gaps between consecutive periods.

        A string such as ``2024-01-31 00:00`` sorts after the last day of January and before the
        first of February. Loads use this predicate so that batch boundaries never affect which
        rows are stored.
        """

        def build_predicate(period: Period) -> str:
            if self._literal(period.end, schema) == self._literal(
                period.last_instant, schema
            ):
                return self._between(period, "<=", period.last_instant, schema)
            return self._between(period, "<", period.end, schema)

        return in_any_period(periods, build_predicate)

    def timestamp(self, schema: StructType) -> Column:
        """Convert the value to a UTC timestamp, or null if it is malformed or out of range."""
        value = col(quoted(self.name))
        data_type = self._type_in(schema)
        if self.is_formatted(schema):
            utc_text = concat(value.cast("string"), lit(" Z"))
            parsed = try_to_timestamp(
                utc_text, lit(_to_spark_pattern(self.format + " ") + "X")
            )
            return utc_timestamp(parsed, TimestampType())
        if isinstance(data_type, NumericType):
            micros_per_tick = lit(_MICROS_PER_TICK[self.format]).cast("long")
            converted = from_epoch_micros(floor(value * micros_per_tick).cast("long"))
            return when(
                self.within(Period(datetime.min, END_OF_TIME), schema), converted
            )
        return utc_timestamp(value, data_type)

    def day(self, schema: StructType) -> Column:
        """Extract the UTC date. Formatted values only need a valid date prefix."""
        if isinstance(self._type_in(schema), DateType):
            return col(quoted(self.name))
        if not self.is_formatted(schema):
            return self.timestamp(schema).cast("date")
        day_format = "".join(self.format.partition("%d")[:2])
        text = col(quoted(self.name)).cast("string")
        date_prefix = substring(text, 1, len(EPOCH.strftime(day_format)))
        return try_to_date(date_prefix, _to_spark_pattern(day_format))

    def _type_in(self, schema: StructType) -> DataType:
        if self.name not in schema.names:
            raise SchemaError(
                f"The time column {self.name} is not among {schema.names}"
            )
        return schema[self.name].dataType

    def _between(
        self, period: Period, upper_op: str, upper: datetime, schema: StructType
    ) -> str:
        lower_sql = self._literal(period.start, schema)
        upper_sql = self._literal(upper, schema)
        return f"{quoted(self.name)} >= {lower_sql} AND {quoted(self.name)} {upper_op} {upper_sql}"

    def _literal(self, dt: datetime, schema: StructType) -> str:
        """Render a datetime as a SQL literal in the column's format, truncated to its precision."""
        data_type = self._type_in(schema)
        is_epoch = self.format in _MICROS_PER_TICK
        micros = (dt - EPOCH) // timedelta(microseconds=1)
        match data_type:
            case DateType():
                return f"DATE '{dt.date()}'"
            case TimestampNTZType():
                return f"TIMESTAMP_NTZ '{dt}'"
            case TimestampType():
                return f"TIMESTAMP_LTZ '{dt}Z'"
            case IntegralType() if is_epoch:
                return str(micros // _MICROS_PER_TICK[self.format])
            case FractionalType() if is_epoch:
                return f"{micros}BD / {_MICROS_PER_TICK[self.format]}"
            case NumericType() if dt.strftime(self.format).isdigit():
                return dt.strftime(self.format)
            case StringType() if not is_epoch:
                return sql_string_literal(dt.strftime(self.format))
        raise SchemaError(
            f"{self.name} is {data_type.simpleString()}, which cannot hold times as {self.format}"
        )


def filter_time_range(
    df: DataFrame, time_col: TimeColumn | str, period: Period
) -> DataFrame:
    """Keep the rows whose time falls within a period. Rows with a null time are dropped."""
    return df.filter(TimeColumn.of(time_col).within(period, df.schema))
