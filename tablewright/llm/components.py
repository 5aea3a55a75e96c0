"""Connected components of a document graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tablewright.llm.frames import Store
from tablewright.operators.joins import lookup

LINK_SCHEMA = "node BIGINT, parent BIGINT"
"""Edge schema. An edge always points from the larger id to the smaller."""


def build_spanning_forest(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce edges, given as index pairs into ``ids``, to a forest with at most one parent per id.

    The forest has the same connected components as the input.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    roots = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def connected_components(edges_df: DataFrame, store: Store) -> DataFrame:
    """Map each node to the smallest node in its component. The smallest node itself has no row.

    Each iteration links all parents of a node to its minimum parent (hooking), then redirects every
    edge to its parent's minimum parent (pointer jumping), so long chains shrink geometrically. A
    component is never collected into one partition: aggregations combine map-side before the
    shuffle, and Spark can split skewed keys in both joins.
    """
    edges_df = store(edges_df.distinct())
    while True:
        min_parents_df = edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        hooked_df = lookup(edges_df, min_parents_df, "node", "inner").selectExpr(
            "if(parent = least, node, parent) AS node",
            "least AS parent",
            "parent != least AS moved",
        )
        next_edges_df = store(
            lookup(hooked_df, min_parents_df, {"parent": "node"})
            .groupBy("node", coalesce("least", "parent").alias("parent"))
            .agg(expr("bool_or(moved OR least IS NOT NULL) AS moved"))
        )
        edges_df = next_edges_df.drop("moved")
        if next_edges_df.filter("moved").isEmpty():
            return edges_df
