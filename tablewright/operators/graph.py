"""Dependency graph traversal to any depth.

Edges are rows of ``upstream`` and ``downstream`` node names. Cycles are allowed. Each iteration is
checkpointed to the shared directory, which keeps query plans small and limits recomputation after
an executor failure to one iteration.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, expr

from tablewright.functions.predicates import any_of
from tablewright.session import cached, checkpoint_and_check_any


def parent_edges(
    nodes: DataFrame, name_col: str, parents_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each node's array of parents into distinct parent-to-node edges.

    Null parents and self-loops are dropped. Edges include the node columns listed in ``keep``.
    """
    upstream = explode(array_distinct(parents_col)).alias("upstream")
    edges = nodes.select(upstream, col(name_col).alias("downstream"), *keep)
    return edges.filter("upstream != downstream")


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes connected by a path, with the shortest ``distance``.

    Uses path doubling: each iteration joins the longest known paths to all known paths, so the
    number of iterations is logarithmic in the depth of the graph.
    """
    candidates = edges.selectExpr("upstream", "downstream", "1 AS distance")
    depth = 1
    while True:
        grouped = candidates.filter("upstream != downstream").groupBy(
            "upstream", "downstream"
        )
        shortest_paths = grouped.agg(F.min("distance").alias("distance"))
        paths, can_extend = checkpoint_and_check_any(
            shortest_paths, f"distance = {depth}"
        )
        if not can_extend:
            return paths
        frontier = paths.filter(f"distance = {depth}").selectExpr(
            "upstream", "downstream AS via"
        )
        suffixes = paths.selectExpr(
            "upstream AS via", "downstream", f"distance + {depth} distance"
        )
        candidates = paths.unionByName(frontier.join(suffixes, "via").drop("via"))
        depth = 2 * depth


def propagate_values(
    seeds: DataFrame,
    edges: DataFrame,
    lowest: Mapping[str, Column] | None = None,
    highest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the seeds and every ``node`` reachable from them, with their propagated values.

    ``seeds`` has a ``node`` column and one column per value. ``lowest`` and ``highest`` map each
    value to the message sent along an edge, an expression over the upstream node's values and the
    edge's columns. Each node keeps the minimum or maximum it receives, respectively. Expressions
    must be monotonic and non-null, and must converge on cycles. Only nodes that changed in the
    previous iteration send messages.
    """
    lowest, highest = lowest or {}, highest or {}
    agg_funcs = {**dict.fromkeys(lowest, "min"), **dict.fromkeys(highest, "max")}
    change_conditions = [
        f"{fn}({c}) != {fn}(if(_known, {c}, NULL))" for c, fn in agg_funcs.items()
    ]
    agg_exprs = [
        any_of("NOT max(_known)", *change_conditions).alias("_changed"),
        *(expr(f"{fn}({name})").alias(name) for name, fn in agg_funcs.items()),
    ]
    message_exprs = {"node": col("downstream"), **lowest, **highest}

    def add_known_flag(df: DataFrame, is_known: bool) -> DataFrame:
        return df.selectExpr("node", *agg_funcs, f"{is_known} AS _known")

    candidates = add_known_flag(seeds, is_known=False)
    with cached(edges) as cached_edges:
        while True:
            aggregated = candidates.groupBy("node").agg(*agg_exprs)
            state, has_changes = checkpoint_and_check_any(aggregated, "_changed")
            if not has_changes:
                return state.drop("_changed")
            active_edges = cached_edges.join(
                state.filter("_changed"), expr("upstream = node")
            )
            messages = add_known_flag(
                active_edges.withColumns(message_exprs), is_known=False
            )
            candidates = add_known_flag(state, is_known=True).unionByName(messages)
