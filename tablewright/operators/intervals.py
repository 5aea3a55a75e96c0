"""Set operations on tables of time ranges.

A range is a row with a key and the half-open interval from ``start_ts`` to ``end_ts``, given as
integers such as epoch milliseconds. Empty and inverted ranges are ignored. No operator compares
the ranges of a key pairwise, and keys with very many ranges are processed in chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, struct

from tablewright.expressions import Names, as_list
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import (
    ChunkedOrdering,
    following,
    row_number,
    running_sum,
    scan,
)
from tablewright.operators.rows import expand_range, union_all
from tablewright.session import checkpoint

_IS_NON_EMPTY = "start_ts < end_ts"
_MIN_TIME_SQL = f"{-(2**63) + 1}L"

# Decompose [low, high) into the minimal set of aligned blocks of size 2^level.
_DYADIC_BLOCKS_SQL = """
    filter(
      flatten(transform(sequence(0, length(bin(high - low)) - 1), level -> array(
        struct(level AS level, shiftright(low - 1, level) + 1 AS block, 1 AS parity),
        struct(level AS level, shiftright(high, level) - 1 AS block, 0 AS parity)))),
      b -> pmod(b.block, 2) = b.parity
        AND shiftleft(b.block, b.level) >= low AND shiftleft(b.block + 1, b.level) <= high)
"""


def _endpoints(ranges: DataFrame, keys: list[str], *extra_points: str) -> DataFrame:
    """Return one row per endpoint, with its time ``at`` and the ``change`` in the open range count."""
    points = ", ".join(["(bigint(start_ts), 1)", "(bigint(end_ts), -1)", *extra_points])
    return ranges.filter(_IS_NON_EMPTY).selectExpr(
        *keys, f"inline(array({points})) AS (at, change)"
    )


def _merge(ranges: DataFrame, ordering: ChunkedOrdering) -> DataFrame:
    keys = ordering.keys
    points = _endpoints(ranges, keys).groupBy(*keys, "at")
    points = points.agg(
        expr("sum(change) AS change"), expr("count_if(change > 0) AS starts")
    )
    totals = ordering.scan(
        points, {"open": running_sum("change"), "begun": running_sum("starts")}
    )
    # Keep only the points where the open count leaves or returns to zero, so starts and ends alternate.
    boundaries = totals.filter("open = change OR open = 0")
    paired = ordering.scan(
        boundaries, {"end_ts": following("at"), "begun_by_end": following("begun")}
    )
    return paired.filter("open > 0").selectExpr(
        *keys,
        "at AS start_ts",
        "end_ts",
        "begun_by_end - begun + starts AS entry_count",
    )


def merge_ranges(ranges: DataFrame, key: Names) -> DataFrame:
    """Merge overlapping or adjacent ranges per key; ``entry_count`` is the number of ranges merged."""
    keys = as_list(key)
    return _merge(
        ranges, ChunkedOrdering.sampled(_endpoints(ranges, keys), keys, ["at"])
    )


def subtract_ranges(ranges: DataFrame, removals: DataFrame, key: Names) -> DataFrame:
    """Subtract ``removals`` from the ranges with the same key, returning one row per remaining part.

    Other columns of ``ranges`` are preserved, and identical rows are deduplicated. The gaps between
    removals are numbered in time order. Each range looks up the gap numbers at its two endpoints
    and joins only the gaps between them, so the cost scales with the input and output sizes only.
    """
    keys = as_list(key)
    removal_points = _endpoints(removals, keys)
    points = _endpoints(removals, keys, f"({_MIN_TIME_SQL}, 0)")
    points = points.groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    funcs = {"open": running_sum("change"), "until": following("at")}
    gaps = (
        ChunkedOrdering.sampled(removal_points, keys, ["at"])
        .scan(points, funcs)
        .filter("open = 0")
    )

    range_points = ranges.filter(_IS_NON_EMPTY).selectExpr(
        *keys,
        "struct(*) AS range",
        "explode(array(bigint(start_ts), end_ts - 1)) AS at",
    )
    numbered = scan(
        union_all([range_points, gaps.select(*keys, "at", "until")], fill_missing=True),
        keys,
        ["at", "range IS NOT NULL"],
        {"stretch": running_sum("int(range IS NULL)")},
        like=union_all([range_points, removal_points], fill_missing=True),
    ).select(struct(*keys).alias("key"), "stretch", "range", "at", "until")
    spans = numbered.filter("range IS NOT NULL").groupBy("key", "range")
    spans = spans.agg(F.min("stretch").alias("first"), F.max("stretch").alias("last"))
    numbered_gaps = numbered.filter("range IS NULL").drop("range")

    clipped = (
        col("range")
        .withField("start_ts", greatest("range.start_ts", "at"))
        .withField("end_ts", least("range.end_ts", "until"))
    )
    parts = lookup(
        expand_range(spans, "first", "last", "stretch"),
        numbered_gaps,
        ["key", "stretch"],
    )
    return parts.select(clipped.alias("part")).select("part.*").filter(_IS_NON_EMPTY)


def net_coverage(
    log: DataFrame,
    key: Names,
    created_col: str = "created_ts",
    removed_col: str = "is_removed",
) -> DataFrame:
    """Replay a log of added and removed ranges and return the maximal ranges that remain covered.

    An instant is covered if the most recently created entry containing it is an addition; removals
    take precedence on ties. The segments between a key's endpoints are numbered, and each entry is
    decomposed into O(log n) aligned blocks of segments, as in a segment tree. Each block takes its
    highest-priority entry and each segment its highest-priority block, so n entries cost
    O(n log n) regardless of how they overlap.
    """
    keys = as_list(key)
    entries = log.filter(_IS_NON_EMPTY).selectExpr(
        *keys,
        "bigint(start_ts) AS start_ts",
        "bigint(end_ts) AS end_ts",
        f"bigint({created_col}) * 2 + int({removed_col}) AS priority",
    )
    ordering = ChunkedOrdering.sampled(_endpoints(entries, keys), keys, ["at"])
    blocks = _max_priority_per_block(entries, keys, ordering)
    first = "shiftleft(block, level)"
    last = "shiftleft(block + 1, level) - 1"
    if ordering.cuts:
        segments = expand_range(blocks, first, last, "stretch")
    else:
        segments = blocks.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS stretch"
        )
    covered = (
        segments.groupBy(*keys, "stretch")
        .agg(*(F.max(name).alias(name) for name in ("priority", "start_ts", "end_ts")))
        .filter("pmod(priority, 2) = 0")
    )
    # Checkpoint when keys are chunked, because the merge then reads its input more than once.
    merged = _merge(checkpoint(covered) if ordering.cuts else covered, ordering)
    return merged.select(*keys, "start_ts", "end_ts")


def _max_priority_per_block(
    entries: DataFrame, keys: list[str], ordering: ChunkedOrdering
) -> DataFrame:
    """Return the maximum ``priority`` per ``level`` and ``block``, with segment bounds at level 0."""
    points = _endpoints(entries, keys).select(*keys, "at").distinct()
    points = checkpoint(
        ordering.scan(points, {"number": row_number(), "until": following("at")})
    )

    def with_point_number(
        df: DataFrame, endpoint_col: str, output_col: str
    ) -> DataFrame:
        numbers = points.select(
            struct(*keys, "at").alias("point"), col("number").alias(output_col)
        )
        keyed = df.withColumn("point", struct(*keys, col(endpoint_col).alias("at")))
        return lookup(keyed, numbers, "point", "inner")

    numbered = with_point_number(
        with_point_number(entries, "start_ts", "low"), "end_ts", "high"
    )
    entry_blocks = numbered.selectExpr(
        *keys, "priority", f"inline({_DYADIC_BLOCKS_SQL})"
    )
    segments = points.selectExpr(
        *keys, "0 AS level", "number AS block", "at AS start_ts", "until AS end_ts"
    )
    return (
        union_all([entry_blocks, segments], fill_missing=True)
        .groupBy(*keys, "level", "block")
        .agg(*(F.max(name).alias(name) for name in ("priority", "start_ts", "end_ts")))
    )
