"""Type conversion with the same strictness whether or not the session is in ANSI mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    raise_error,
    struct,
    transform,
    transform_keys,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablewright.expressions import Expression, as_column

# Lowercase strings that parse as true. Any other string is false.
TRUE_STRINGS = ("true", "1", "t", "y", "yes", "on")

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"
_NUMBER_PATTERN = "[+-]?([0-9]++[.]?[0-9]*+|[.][0-9]++)([eE][+-]?[0-9]+)?"

# Accepted string format per type. Spark's casts are far more lenient and guess at malformed input.
_PATTERNS_BY_TYPE = (
    (IntegralType, "[+-]?[0-9]+"),
    (DecimalType, _NUMBER_PATTERN),
    (FractionalType, f"{_NUMBER_PATTERN}|(?i:nan|[+-]?inf(inity)?)"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _DATE_PATTERN + _TIME_PATTERN),
    (TimestampType, f"{_DATE_PATTERN}{_TIME_PATTERN}(Z|[+-][0-9]{{2}}:[0-9]{{2}})?"),
    (DataType, "(?s:.*)"),
)


def text_is_true(text: Expression) -> Column:
    """Return whether a string is in ``TRUE_STRINGS``, ignoring case. Null is treated as false."""
    return coalesce(lower(as_column(text)).isin(*TRUE_STRINGS), lit(False))


def parse_or_null(text: Column, target_type: DataType) -> Column:
    """Parse a string in the target type's exact format, with no padding; otherwise return null."""
    pattern = next(
        regex
        for base_type, regex in _PATTERNS_BY_TYPE
        if isinstance(target_type, base_type)
    )
    return when(text.rlike(rf"\A({pattern})\z"), text.try_cast(target_type))


def parse_or_fail(text: Column, target_type: DataType, column_name: str) -> Column:
    """Like :func:`parse_or_null`, but fail the job on invalid input and report the value."""
    return _raise_if_unconverted(
        parse_or_null(text, target_type), text, target_type, column_name
    )


def convert_or_null(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value, returning null on failure. Date strings must be exactly ``yyyy-MM-dd``."""

    def convert_leaf(leaf: Column, from_type: DataType, to_type: DataType) -> Column:
        is_string_to_date = isinstance(from_type, StringType) and isinstance(
            to_type, DateType
        )
        return (
            parse_or_null(leaf, to_type)
            if is_string_to_date
            else leaf.try_cast(to_type)
        )

    return _convert_nested(value, source_type, target_type, convert_leaf)


def convert_or_fail(
    value: Column, source_type: DataType, target_type: DataType, column_name: str
) -> Column:
    """Cast a value, failing the job and reporting the value if it cannot be converted."""
    return _convert_nested(
        value,
        source_type,
        target_type,
        lambda leaf, _, to_type: _raise_if_unconverted(
            leaf.try_cast(to_type), leaf, to_type, column_name
        ),
    )


def _raise_if_unconverted(
    converted: Column, value: Column, target_type: DataType, column_name: str
) -> Column:
    error_prefix = (
        f"Column {column_name} holds a value that is no {target_type.simpleString()}: "
    )
    message = concat(lit(error_prefix), value.cast("string"))
    return coalesce(converted, when(value.isNotNull(), raise_error(message)))


def _convert_nested(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    convert_leaf: Callable[[Column, DataType, DataType], Column],
) -> Column:
    """Recursively convert structs, arrays and maps. Fields match by name; missing ones are null."""

    def convert(column: Column, from_type: DataType, to_type: DataType) -> Column:
        match from_type, to_type:
            case _ if from_type.simpleString() == to_type.simpleString():
                return column
            case NullType(), _:
                return column.cast(to_type)
            case StructType(), StructType():
                source_fields = {
                    f.name.lower(): (column[f.name], f.dataType) for f in from_type
                }
                null_field = lit(None), NullType()
                fields = (
                    convert(*source_fields.get(f.name.lower(), null_field), f.dataType)
                    for f in to_type
                )
                aliased_fields = (
                    field.alias(name) for field, name in zip(fields, to_type.names)
                )
                return when(column.isNotNull(), struct(*aliased_fields))
            case ArrayType(), ArrayType():
                return transform(
                    column,
                    lambda item: convert(
                        item, from_type.elementType, to_type.elementType
                    ),
                )
            case MapType(), MapType():
                column = transform_keys(
                    column,
                    lambda key, _: convert(key, from_type.keyType, to_type.keyType),
                )
                return transform_values(
                    column,
                    lambda _, v: convert(v, from_type.valueType, to_type.valueType),
                )
        return convert_leaf(column, from_type, to_type)

    return convert(value, source_type, target_type)
