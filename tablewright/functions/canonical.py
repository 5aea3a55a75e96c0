"""Engine-independent string representations of values, for comparing data across systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.expressions import quoted
from tablewright.functions.predicates import comparable
from tablewright.functions.times import format_timestamp, utc_timestamp


def canonical_value(
    value: Column, data_type: DataType, decimals: int = 3, timestamp_digits: int = 6
) -> Column:
    """Convert a value to its canonical string representation.

    Booleans become 0 or 1, fractional numbers use a fixed scale, timestamps are formatted in UTC,
    and nested types are serialized as JSON.
    """
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if isinstance(data_type, BooleanType):
        return value.cast("int").cast("string")
    if isinstance(data_type, FractionalType) and not is_integral_decimal:
        fixed_point = value.try_cast(DecimalType(38, decimals)).cast("string")
        return coalesce(fixed_point, value.cast("string"))
    if isinstance(data_type, TimestampType | TimestampNTZType):
        return format_timestamp(utc_timestamp(value, data_type), timestamp_digits)
    if isinstance(data_type, BinaryType):
        return lower(F.hex(value))
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json(comparable(value, data_type), {"timeZone": "UTC"})
    return value.cast("string")


def canonical_row(
    schema: StructType,
    decimals: int = 3,
    timestamp_digits: int = 6,
    delimiter: str = ",",
) -> Column:
    """Concatenate each column's canonical value in schema order, with nulls as empty strings."""
    values = (
        canonical_value(
            col(quoted(field.name)), field.dataType, decimals, timestamp_digits
        )
        for field in schema
    )
    return concat_ws(delimiter, *(coalesce(value, lit("")) for value in values))
