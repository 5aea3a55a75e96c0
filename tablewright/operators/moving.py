"""Moving aggregates over row-based or time-based window frames, for keys and frames of any size.

A standard window sorts all rows of a key in one task and recomputes a bounded frame for every row.
This module splits each key into blocks of the frame's length, so a frame is always a suffix of one
block plus a prefix of the next. Each row is added to its own block and, as overlap, to the next
one. One running aggregate then goes forward over a block's own rows and another goes backward over
its overlap. The cost per row is independent of the frame length, and a block that is too large for
one task is split further by :func:`~tablewright.operators.ordering.scan`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, struct, when

from tablewright.expressions import Expression, Names, as_column, as_list, quoted
from tablewright.functions.arithmetic import floor_div, safe_add
from tablewright.functions.times import epoch_micros, utc_timestamp
from tablewright.operators.ordering import (
    ChunkedOrdering,
    min_chunk_rows,
    row_number,
    running,
    scan,
)

_OWN, _OVERLAP, _ASKING = range(3)


@dataclass(frozen=True)
class RowFrame:
    """A frame of rows before and after the current row. Ties are ordered arbitrarily.

    A negative bound falls on the opposite side of the current row: ``RowFrame(5, -1)`` is the five
    preceding rows.
    """

    preceding: int
    following: int = 0


@dataclass(frozen=True)
class RangeFrame:
    """A frame of the rows within a time range around the current row, with inclusive bounds.

    The timestamp is the first ordering column. Rows with a null timestamp form a separate frame. As
    in :class:`RowFrame`, a negative bound excludes the current row's timestamp.
    """

    preceding: timedelta
    following: timedelta = timedelta(0)


@dataclass(frozen=True)
class Aggregate:
    """A commutative and associative aggregate."""

    entry: Callable[[Column], Column]
    """Builds a row's input to the aggregate, given its sort key. Null inputs are ignored."""
    fold: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = lambda acc: acc


def total(value: Expression) -> Aggregate:
    """Sum the non-null values, returning null if there are none."""
    return Aggregate(lambda sort_key: as_column(value), F.sum, safe_add)


def count(value: Expression = "1") -> Aggregate:
    """Count the rows, or the non-null values if ``value`` is given."""
    non_null_count = total(as_column(value).isNotNull().cast("long"))
    return replace(non_null_count, finish=lambda acc: coalesce(acc, lit(0)))


def least(value: Expression) -> Aggregate:
    """Return the minimum non-null value."""
    return Aggregate(lambda sort_key: as_column(value), F.min, F.least)


def greatest(value: Expression) -> Aggregate:
    """Return the maximum non-null value."""
    return Aggregate(lambda sort_key: as_column(value), F.max, F.greatest)


def first(value: Expression, *, ignore_nulls: bool = False) -> Aggregate:
    """Return the first value in the frame, skipping nulls if ``ignore_nulls`` is set."""
    return Aggregate(
        _placed(value, ignore_nulls), F.min, F.least, lambda acc: acc["value"]
    )


def last(value: Expression, *, ignore_nulls: bool = False) -> Aggregate:
    """Return the last value in the frame, skipping nulls if ``ignore_nulls`` is set."""
    return Aggregate(
        _placed(value, ignore_nulls), F.max, F.greatest, lambda acc: acc["value"]
    )


def _placed(value: Expression, ignore_nulls: bool) -> Callable[[Column], Column]:
    column = as_column(value)
    is_included = column.isNotNull() if ignore_nulls else lit(True)
    return lambda sort_key: when(
        is_included, struct(sort_key.alias("place"), column.alias("value"))
    )


def with_moving_aggregates(
    df: DataFrame,
    key: Names,
    order_by: Sequence[Expression],
    frame: RowFrame | RangeFrame,
    aggregates: Mapping[str, Aggregate],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over each row's frame and partitioned by ``key``.

    The order is ascending with nulls first, null is treated as a regular key value, and an empty
    key makes the whole table one partition. For an empty frame, counts are 0 and other aggregates
    are null. If ``df`` is expensive to compute, pass as ``like`` a cheaper DataFrame with the same
    key and ordering columns, which is sampled to choose the chunk boundaries.
    """
    keys = as_list(key)
    order = [as_column(column) for column in order_by]
    if isinstance(frame, RowFrame):
        before, after, position = frame.preceding, frame.following, col("_number")
        positioned = scan(df, keys, order, {"_number": row_number()}, like=like)
    else:
        microsecond = timedelta(microseconds=1)
        before, after, positioned = (
            frame.preceding // microsecond,
            frame.following // microsecond,
            df,
        )
        position = epoch_micros(
            utc_timestamp(order[0], df.select(order[0]).schema[0].dataType)
        )
    if before + after < 0:
        raise ValueError("A frame cannot end before it begins")
    length, role = before + after + 1, col("_role")

    def assign_blocks(input_df: DataFrame, *extra_cols: Column) -> DataFrame:
        """Explode each row into its three roles and assign each copy a block and an offset.

        The ``_ASKING`` copy reads the result at the frame's end, after all entries at that position.
        """
        shifted = position + when(role == _ASKING, after).when(
            role == _OVERLAP, length
        ).otherwise(0)
        return input_df.withColumn(
            "_role", explode(lit([_OWN, _OVERLAP, _ASKING]))
        ).select(
            *map(quoted, keys),
            floor_div(shifted, length).alias("_block"),
            pmod(shifted, lit(length)).alias("_offset"),
            role,
            *extra_cols,
        )

    sort_key = struct(
        *(column.alias(f"c{index}") for index, column in enumerate(order))
    )
    payload = [when(role == _ASKING, struct(*map(quoted, df.columns))).alias("_row")]
    funcs, results = {}, []
    for index, (name, agg) in enumerate(aggregates.items()):
        entry, head, tail = (f"_{part}_{index}" for part in ("entry", "head", "tail"))
        payload.append(when(role != _ASKING, agg.entry(sort_key)).alias(entry))
        funcs[head] = running(when(role == _OWN, col(entry)), agg.fold, agg.combine)
        funcs[tail] = running(when(role == _OVERLAP, col(entry)), agg.fold, agg.combine)
        funcs[tail] = funcs[tail].reversed()
        results.append(agg.finish(agg.combine(col(head), col(tail))).alias(name))

    entries = assign_blocks(positioned, *payload)
    block_key = [*keys, "_block"]
    block_order = ["_offset", "_role"]
    if isinstance(frame, RowFrame) and 3 * length <= min_chunk_rows(df.sparkSession):
        scanned = ChunkedOrdering.uncut(entries, block_key, block_order).scan(
            entries, funcs
        )
    else:
        sample = (
            assign_blocks(like)
            if like is not None and isinstance(frame, RangeFrame)
            else None
        )
        scanned = scan(entries, block_key, block_order, funcs, like=sample)
    return scanned.filter(role == _ASKING).select("_row.*", *results)
