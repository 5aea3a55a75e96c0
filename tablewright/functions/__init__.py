"""Column expressions based on Spark's built-in functions, and helpers for declaring UDFs."""

from tablewright.functions.arithmetic import haversine, safe_add, safe_div, safe_sub
from tablewright.functions.canonical import canonical_row, canonical_value
from tablewright.functions.conversion import (
    convert_or_fail,
    convert_or_null,
    text_is_true,
)
from tablewright.functions.documents import parse_document, typed_member
from tablewright.functions.hashing import mask, surrogate_key
from tablewright.functions.pivot import pivot_columns
from tablewright.functions.predicates import all_of, any_of, comparable, is_not_true
from tablewright.functions.times import (
    SlotCalendar,
    epoch_micros,
    epoch_millis,
    epoch_seconds,
    floor_time,
    from_epoch_micros,
    from_epoch_millis,
    from_epoch_seconds,
    time_encodings,
    timestamp_literal,
    utc_timestamp,
    whole_days_between,
)
from tablewright.functions.user import (
    PythonFunction,
    PythonTableFunction,
    SqlFunction,
    python_function,
    python_table_function,
)

__all__ = [
    "SlotCalendar",
    "PythonFunction",
    "PythonTableFunction",
    "SqlFunction",
    "all_of",
    "any_of",
    "canonical_row",
    "canonical_value",
    "comparable",
    "convert_or_fail",
    "convert_or_null",
    "epoch_micros",
    "epoch_millis",
    "epoch_seconds",
    "floor_time",
    "from_epoch_micros",
    "from_epoch_millis",
    "from_epoch_seconds",
    "haversine",
    "is_not_true",
    "mask",
    "parse_document",
    "pivot_columns",
    "python_function",
    "python_table_function",
    "safe_add",
    "safe_div",
    "safe_sub",
    "surrogate_key",
    "text_is_true",
    "time_encodings",
    "timestamp_literal",
    "typed_member",
    "utc_timestamp",
    "whole_days_between",
]
