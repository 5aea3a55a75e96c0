"""Helpers for combining optional predicates and for null-safe comparison."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    lit,
    map_entries,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablewright.expressions import Expression, as_column


def _combine_conditions(
    logical_op: Callable[[Column, Column], Column],
    conditions: tuple[Expression | None, ...],
) -> Column:
    predicates = [
        as_column(condition) for condition in conditions if condition is not None
    ]
    return reduce(logical_op, predicates) if predicates else lit(True)


def all_of(*conditions: Expression | None) -> Column:
    """Combine conditions with AND, skipping ``None``. Return true if there are none."""
    return _combine_conditions(operator.and_, conditions)


def any_of(*conditions: Expression | None) -> Column:
    """Combine conditions with OR, skipping ``None``. Return true if empty, to keep all rows."""
    return _combine_conditions(operator.or_, conditions)


def is_not_true(condition: Expression) -> Column:
    """Return true where a condition is false or null, i.e. for the rows a filter would drop."""
    return ~as_column(condition).eqNullSafe(True)


def case_when(branches: Iterable[tuple[Expression, Expression]]) -> Column:
    """Build a CASE expression from (condition, result) pairs. The first true condition applies."""
    pairs = list(branches)
    if all(isinstance(expr, str) for pair in pairs for expr in pair):
        when_clauses = " ".join(
            f"WHEN ({condition}) THEN ({result})" for condition, result in pairs
        )
        return F.expr(f"CASE {when_clauses} END")
    case_expr = when(*map(as_column, pairs[0]))
    for pair in pairs[1:]:
        case_expr = case_expr.when(*map(as_column, pair))
    return case_expr


def comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays so Spark can compare and group the value."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: comparable(item, data_type.valueType)
        )
        return array_sort(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda item: comparable(item, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
