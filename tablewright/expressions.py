"""Helpers for normalizing column, condition and schema arguments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

Expression = Column | str
"""A Column, or a SQL expression string such as a column name."""

Names = str | Sequence[str]
"""One or more column names."""

KeyPairs = Names | Mapping[str, str]
"""Join keys: shared column names, or a mapping from one table's column names to the other's."""

Schema = StructType | str
"""A StructType, or a DDL string such as ``"id BIGINT, name STRING"``."""


def as_column(expression: Expression) -> Column:
    """Parse a SQL expression string into a Column. A Column is returned unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def as_list(values: Expression | Iterable[Expression]) -> list:
    """Wrap a single name or Column in a list, or convert an iterable to a list."""
    return [values] if isinstance(values, str | Column) else list(values)


def as_key_mapping(keys: KeyPairs) -> dict[str, str]:
    """Normalize join keys to a mapping from one table's column names to the other's."""
    return (
        dict(keys)
        if isinstance(keys, Mapping)
        else {name: name for name in as_list(keys)}
    )


def as_schema(schema: Schema) -> StructType:
    """Parse a DDL string into a StructType. A StructType is returned unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def quoted(name: str) -> str:
    """Escape and backtick-quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
