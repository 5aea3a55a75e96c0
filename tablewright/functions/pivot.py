"""Conditional aggregates that pivot the values of one column into multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tablewright.expressions import Expression, as_column


def pivot_columns(
    column: Expression,
    values: Iterable[Any],
    *,
    then: Expression = "1",
    otherwise: Expression = "0",
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    prefix: str = "",
    suffix: str = "",
) -> list[Column]:
    """Build one aggregate expression per value, for use in ``agg``.

    Rows where ``compare(column, value)`` is true contribute ``then``; all others contribute
    ``otherwise``. Unlike ``GroupedData.pivot``, a row can match multiple values and multiple pivots
    can share one aggregation. For distinct values, pass an aggregate such as ``F.count_distinct``.
    """
    pivot_col = as_column(column)
    then_col = as_column(then)
    otherwise_col = as_column(otherwise)
    return [
        aggregate(
            when(compare(pivot_col, value), then_col).otherwise(otherwise_col)
        ).alias(f"{prefix}{value}{suffix}")
        for value in values
    ]
