"""Window functions for skewed keys that are too large for one task.

A standard window sorts all rows of a key in one task, or the whole table if there is no key. This
module uses a small sample to find oversized keys and splits each into consecutive *chunks*. The
window is evaluated within each chunk. The *carry* that a chunk needs from its neighbours, such as
the value before its first row or the running sum, is computed from one summary row per chunk and
joined back.

Results are exact regardless of the chunk boundaries. If no key is oversized, the plan is a
standard window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    from_json,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tablewright.expressions import Expression, Names, as_column, as_list
from tablewright.functions.arithmetic import safe_add
from tablewright.functions.times import LOSSLESS_TIMESTAMP_FORMATS
from tablewright.session import checkpoint, get_parallelism

CHUNK_ROWS_SETTING = "spark.tablewright.minPieceRows"
DEFAULT_CHUNK_ROWS = 25_000

# These limits bound the sample, the boundary list and the broadcast summaries for any input size.
MAX_CHUNKS = 8_192
SAMPLES_PER_CHUNK = 32


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four phases so that it can be evaluated per chunk."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value over the rows of one chunk."""
    summary: Callable[[Column], Column]
    """Aggregates a chunk into a summary for its neighbours, given each row's sort key."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a chunk's carry as a window function over the summaries."""
    finish: Callable[[Column, Column], Column]
    """Combines the local value and the carry into the final result."""
    is_reversed: bool = False

    def reversed(self) -> ChunkedWindowFunction:
        """Return this function evaluated in reverse order. Its summary must not use the sort key."""
        return replace(self, is_reversed=not self.is_reversed)


def min_chunk_rows(spark: SparkSession) -> int:
    """Return the configured number of rows per key that one task can safely process."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def _window(
    partition_cols: Sequence[str], order: Sequence[Column], func: ChunkedWindowFunction
) -> WindowSpec:
    sort_cols = [column.desc() for column in order] if func.is_reversed else order
    return Window.partitionBy(*partition_cols).orderBy(*sort_cols)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _wrap_in_struct(value: Expression) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing row."""
    return struct(as_column(value).alias("value"))


def _offset_function(
    value: Expression, offset_fn: Callable, summary_fn: Callable
) -> ChunkedWindowFunction:
    wrapped = _wrap_in_struct(value)
    return ChunkedWindowFunction(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: summary_fn(wrapped, sort_key),
        across=lambda summary, window: offset_fn(summary).over(window),
        finish=lambda local, carry: coalesce(local, carry)["value"],
    )


def previous_value(value: Expression) -> ChunkedWindowFunction:
    """Return the value in the previous row, like ``lag``."""
    return _offset_function(value, lag, max_by)


def following(value: Expression) -> ChunkedWindowFunction:
    """Return the value in the next row, like ``lead``."""
    return _offset_function(value, lead, min_by)


def running(
    value: Expression,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> ChunkedWindowFunction:
    """Aggregate up to and including the current row. ``agg_fn`` must also merge its partial results."""
    aggregated = agg_fn(as_column(value))
    return ChunkedWindowFunction(
        within=lambda window: aggregated.over(_cumulative_frame(window)),
        summary=lambda sort_key: aggregated,
        across=lambda summary, window: agg_fn(summary).over(_earlier(window)),
        finish=combine_fn,
    )


def running_sum(value: Expression) -> ChunkedWindowFunction:
    """Sum the non-null values up to and including the current row."""
    return running(value, F.sum, safe_add)


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number within the key, as a 64-bit integer."""
    return running_sum("1")


def first_known(value: Expression) -> ChunkedWindowFunction:
    """Return the first non-null value up to and including the current row."""
    column = as_column(value)
    return ChunkedWindowFunction(
        within=lambda window: first(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: min_by(column, when(column.isNotNull(), sort_key)),
        across=lambda summary, window: first(summary, ignorenulls=True).over(
            _earlier(window)
        ),
        finish=lambda local, carry: coalesce(carry, local),
    )


def forward_fill(value: Expression) -> ChunkedWindowFunction:
    """Return the last non-null value up to and including the current row."""
    column = as_column(value)
    return ChunkedWindowFunction(
        within=lambda window: last(column, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, ignorenulls=True).over(
            _earlier(window)
        ),
        finish=coalesce,
    )


def first_value(value: Expression) -> ChunkedWindowFunction:
    """Return the value in the key's first row, even if it is null."""
    func = first_known(_wrap_in_struct(value))
    return replace(func, finish=lambda local, carry: func.finish(local, carry)["value"])


def _position(keys: Sequence[str], order: Sequence[Column]) -> Column:
    key = struct(*keys) if keys else lit(0)
    sort_key = struct(
        *(column.alias(f"c{index}") for index, column in enumerate(order))
    )
    return struct(key.alias("key"), sort_key.alias("place"))


@dataclass(frozen=True)
class ChunkedOrdering:
    """An ascending order (nulls first) within each key, with chunk boundaries for oversized keys.

    A row's *position* consists of its key and its sort key. Its chunk ID is the number of
    boundaries at or before that position.
    """

    keys: list[str]
    order: list[Column]
    position_type: StructType
    cuts: Sequence[str] = ()
    """The chunk boundaries: the sorted positions at which chunks start, serialized as JSON."""

    @classmethod
    def uncut(
        cls, df: DataFrame, key: Names, order_by: Sequence[Expression]
    ) -> ChunkedOrdering:
        """Create an ordering without chunk boundaries, for keys that are known to be small."""
        keys = as_list(key)
        order = [as_column(column) for column in order_by]
        return cls(keys, order, df.select(_position(keys, order)).schema[0].dataType)

    @classmethod
    def sampled(
        cls, df: DataFrame, key: Names, order_by: Sequence[Expression]
    ) -> ChunkedOrdering:
        """Create an ordering with chunk boundaries chosen by counting and sampling ``df``."""
        spark = df.sparkSession
        unchunked = cls.uncut(df, key, order_by)
        positions = df.select(
            _position(unchunked.keys, unchunked.order).alias("position")
        )

        row_count = positions.count()
        rows_per_task = math.ceil(
            row_count / min(2 * get_parallelism(spark), MAX_CHUNKS)
        )
        min_rows = min_chunk_rows(spark)
        # Without keys, a single task would leave all other cores idle, so use a lower threshold.
        chunk_rows = max(
            min_rows if unchunked.keys else min_rows // 10, rows_per_task, 1
        )
        if row_count <= chunk_rows:
            return unchunked

        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        row_num = F.row_number().over(
            Window.partitionBy("position.key").orderBy("position.place")
        )
        sorted_positions = sort_array(collect_list("position"))
        (boundaries,) = (
            positions.sample(stride / chunk_rows, seed=0)
            .withColumn("number", row_num)
            .filter(f"number % {stride} = 0")
            .agg(
                transform(
                    sorted_positions,
                    lambda pos: to_json(pos, LOSSLESS_TIMESTAMP_FORMATS),
                )
            )
            .first()
        )
        return replace(unchunked, cuts=boundaries)

    @property
    def has_heavy_ties(self) -> bool:
        """Whether more rows share a single position than fit in one chunk."""
        return len(set(self.cuts)) < len(self.cuts)

    def with_piece(
        self, df: DataFrame, name: str, sort_cols: Sequence[Column]
    ) -> DataFrame:
        """Add column ``name`` with the ID of the chunk containing ``sort_cols`` within the row's key.

        This is an unrolled binary search with one projection per level, each adding one bit to the
        ID. Unlike a loop in a higher-order function, it supports whole-stage code generation.
        """
        position = _position(self.keys, sort_cols)
        chunk_id = col(name)
        df = df.withColumn(name, lit(0))
        for power in reversed(range(max(len(self.cuts).bit_length(), 1))):
            midpoints = self._literal(self.cuts[2**power - 1 :: 2 ** (power + 1)])
            in_upper_half = (get(midpoints, chunk_id) <= position).eqNullSafe(True)
            df = df.withColumn(name, chunk_id * 2 + in_upper_half.cast("int"))
        return df

    def start_of(self, chunk_id: Column) -> Column:
        """Return the value of the first ordering column at a chunk's lower boundary."""
        return get(self._literal(self.cuts)["place"]["c0"], chunk_id - 1)

    def scan(
        self, df: DataFrame, funcs: Mapping[str, ChunkedWindowFunction]
    ) -> DataFrame:
        """Add one column per window function to any DataFrame with the key and ordering columns."""
        scanned, partition_cols = df, self.keys
        if self.cuts or not self.keys:
            scanned, partition_cols = self.with_piece(df, "_piece", self.order), [
                *self.keys,
                "_piece",
            ]
        local_cols = {
            f"_own_{name}": func.within(_window(partition_cols, self.order, func))
            for name, func in funcs.items()
        }
        scanned = scanned.withColumns(local_cols)

        carry_cols = [f"_carried_{name}" for name in funcs]
        if self.cuts:
            scanned = scanned.withColumn(
                "_key", _position(self.keys, self.order)["key"]
            )
            carry_df = self._taken_over(df, funcs).toDF("_key", "_piece", *carry_cols)
            scanned = scanned.join(broadcast(carry_df), ["_key", "_piece"], "left")
        else:
            scanned = scanned.withColumns(dict.fromkeys(carry_cols, lit(None)))
        results = {
            name: func.finish(col(f"_own_{name}"), col(f"_carried_{name}"))
            for name, func in funcs.items()
        }
        return scanned.withColumns(results).drop(
            "_key", "_piece", *local_cols, *carry_cols
        )

    def _taken_over(
        self, df: DataFrame, funcs: Mapping[str, ChunkedWindowFunction]
    ) -> DataFrame:
        """Compute the carry for each chunk of an oversized key, with at most two rows per boundary."""
        position = _position(self.keys, self.order)
        chunked_keys = array_distinct(self._literal(self.cuts)["key"])
        chunked_rows = df.filter(array_contains(chunked_keys, position["key"]))
        summaries = [
            func.summary(position["place"]).alias(name) for name, func in funcs.items()
        ]
        carry_cols = (
            func.across(col(name), _window(["_key"], [col("_piece")], func))
            for name, func in funcs.items()
        )
        return (
            self.with_piece(chunked_rows, "_piece", self.order)
            .groupBy(position["key"].alias("_key"), "_piece")
            .agg(*summaries)
            .select("_key", "_piece", *carry_cols)
        )

    def _literal(self, boundaries: Sequence[str]) -> Column:
        json_array = lit(f"[{','.join(boundaries)}]")
        return from_json(
            json_array, ArrayType(self.position_type), LOSSLESS_TIMESTAMP_FORMATS
        )


def scan(
    df: DataFrame,
    key: Names,
    order_by: Sequence[Expression],
    funcs: Mapping[str, ChunkedWindowFunction],
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply window functions partitioned by ``key``, or over the whole table if the key is empty.

    The order is ascending with nulls first; for nulls last, order by ``x IS NULL`` before ``x``.
    Choosing the chunk boundaries reads the input once or twice, so if ``df`` is expensive to
    compute, pass as ``like`` a cheaper DataFrame with a similar key distribution.
    """
    ordering = ChunkedOrdering.sampled(df if like is None else like, key, order_by)
    if not ordering.has_heavy_ties:
        return ordering.scan(df, funcs)
    # Add a unique ID as a tiebreaker. The checkpoint keeps each row's ID stable when a lost task
    # is retried.
    with_ids = checkpoint(df.withColumn("_tie", monotonically_increasing_id()))
    return (
        ChunkedOrdering.sampled(with_ids, key, [*order_by, "_tie"])
        .scan(with_ids, funcs)
        .drop("_tie")
    )
