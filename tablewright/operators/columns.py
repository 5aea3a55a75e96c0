"""Helpers for selecting, renaming and casting columns in bulk."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructField

from tablewright.errors import SchemaError
from tablewright.expressions import Names, Schema, as_list, as_schema, quoted
from tablewright.functions.conversion import convert_or_fail, convert_or_null


def same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring nullability and comments."""
    return left.simpleString() == right.simpleString()


def choose_columns(
    df: DataFrame, of_type: type[DataType] = DataType, exclude: Names = ()
) -> list[str]:
    """Return the names of the columns of a given type in schema order, omitting ``exclude``."""
    excluded = {name.lower() for name in as_list(exclude)}
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, of_type) and field.name.lower() not in excluded
    ]


def map_columns(
    names: Iterable[str],
    func: Callable[[Column], Column],
    prefix: str = "",
    suffix: str = "",
) -> dict[str, Column]:
    """Apply ``func`` to each named column and return a mapping for ``withColumns``."""
    return {f"{prefix}{name}{suffix}": func(col(quoted(name))) for name in names}


def star(
    df: DataFrame, exclude: Names = (), prefix: str = "", suffix: str = ""
) -> list[Column]:
    """Return all columns except ``exclude``, aliased with the given prefix and suffix."""
    names = choose_columns(df, exclude=exclude)
    return [df[quoted(name)].alias(f"{prefix}{name}{suffix}") for name in names]


def conform(df: DataFrame, schema: Schema, *, lenient: bool = False) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null.

    Nested struct fields are matched by name in the same way, at any depth.
    A value that cannot be cast to its target type fails the job, or becomes null if ``lenient``.
    """
    target_schema = as_schema(schema)
    if same_type(df.schema, target_schema):
        return df
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType)
        column = col(quoted(source.name))
        if lenient:
            return convert_or_null(column, source.dataType, target.dataType)
        return convert_or_fail(column, source.dataType, target.dataType, target.name)

    return df.select(*map(conform_column, target_schema)).toDF(*target_schema.names)


def require_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Validate that each column in ``schema`` exists with its exact type, and select them."""
    expected_schema = as_schema(schema)
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df.select(*map(quoted, expected_schema.names))
