"""Near-duplicate document detection and removal.

1. Documents with identical shingle sets are deduplicated to one representative.
2. An LSH forest generates candidates. Where a bucket is too large to compare all pairs, a prefix filter
   adds every pair that could be similar. The connected components of both form the candidate
   *clusters* (the ``family`` column).
3. Links within each cluster are verified against the full shingle sets, in blocks of bounded size.

No step materializes all document pairs: each task reduces its matches to one link per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from tablewright.llm.arrays import list_array, lengths_to_row_indices
from tablewright.llm.components import (
    LINK_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from tablewright.llm.frames import (
    Store,
    broadcast_if_small,
    select_id_and_text,
    scratch_tables,
    stored,
)
from tablewright.llm.lsh_forest import LshForest
from tablewright.llm.prefix_filter import prefix_filter_links
from tablewright.llm.text import chunk_batches, shingle_sets
from tablewright.operators.joins import lookup
from tablewright.operators.rows import deduplicate

_SHINGLES_PER_SLOT = 500
"""A document with more shingles than this counts as multiple documents when sizing blocks."""

_MATRIX_COLUMNS = 2_048


def group_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest(), block_size: int = 1_000
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace and ASCII-lowercased. Each document is represented by its distinct
    shingles, stored as 64-bit hashes; a text with too few words forms a single shingle. ``component_id``
    is the smallest ID in the connected component, and only that document is kept. ``block_size`` is the
    approximate number of documents a task compares at once, and does not affect the result.

    Null or blank text has an empty shingle set and is never linked. Rows with a null ID are not linked
    either, and are kept with a null component. Rows with a duplicate ID each produce an output row and
    share their links.
    """
    texts_df = select_id_and_text(docs)
    with scratch_tables() as store:
        signatures_df = store(forest.signatures(texts_df))
        is_linkable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        linkable_df = signatures_df.filter(is_linkable)
        deduped_df = store(deduplicate(linkable_df, "fingerprint", "doc_id"))

        clusters_df = connected_components(
            _find_candidate_links(texts_df, deduped_df, forest, store), store
        )
        members_df = broadcast_if_small(
            store(_add_cluster_stats(clusters_df, deduped_df, block_size))
        )
        members_df = store(texts_df.join(members_df, "doc_id").distinct())
        components_df = _verify_clusters(members_df, forest, block_size, store)

        component_lookup_df = lookup(
            deduped_df, components_df, {"doc_id": "node"}
        ).selectExpr("fingerprint", "coalesce(parent, doc_id) AS component_id")
        assigned_df = lookup(linkable_df, component_lookup_df, "fingerprint").select(
            "doc_id", "n_shingles", "component_id"
        )
        unlinkable_df = signatures_df.filter(~is_linkable).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id"
        )
        groups_df = assigned_df.unionByName(unlinkable_df)
        return stored(groups_df.withColumn("kept", expr("doc_id <=> component_id")))


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep only the document with the smallest ID in each group, also dropping repeats of its row."""
    duplicate_ids_df = stored(
        group_near_duplicates(docs, forest)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("copies"))
        .filter("NOT kept OR copies > 1")
    )
    rows_df = docs.select("doc_id", struct("*").alias("row"))
    unique_df = rows_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left_anti"
    )
    repeated_df = rows_df.join(
        broadcast_if_small(duplicate_ids_df.filter("kept")), "doc_id", "left_semi"
    )
    deduped_df = deduplicate(repeated_df, ["doc_id", "row.text"], to_json("row"))
    return unique_df.union(deduped_df).select("row.*")


def _find_candidate_links(
    texts_df: DataFrame, signatures_df: DataFrame, forest: LshForest, store: Store
) -> DataFrame:
    """Return the LSH forest's links, plus those from an exact search over its unresolved documents."""
    lsh_links_df = store(forest.candidate_links(signatures_df).distinct())
    unresolved_ids_df = lsh_links_df.filter("parent IS NULL").selectExpr(
        "node AS doc_id"
    )
    unresolved_df = texts_df.join(
        broadcast_if_small(unresolved_ids_df), "doc_id", "left_semi"
    )
    prefix_links_df = prefix_filter_links(
        unresolved_df, forest.min_percent, forest.shingle_words, store
    )
    return lsh_links_df.filter("parent IS NOT NULL").union(prefix_links_df)


def _blocks_needed(block_size: int) -> Column:
    effective_size = greatest(col("n_shingles"), lit(_SHINGLES_PER_SLOT))
    return ceil(F.sum(effective_size) / (_SHINGLES_PER_SLOT * block_size))


def _assign_block(num_blocks_col: str, deal: int = 0) -> Column:
    return pmod(xxhash64("text", lit(deal)), col(num_blocks_col))


def _add_cluster_stats(
    clusters_df: DataFrame, representatives_df: DataFrame, block_size: int
) -> DataFrame:
    """Return each member's cluster, with that cluster's block count and minimum shingle set size."""
    nodes_df = clusters_df.selectExpr(
        "explode(array(node, parent)) AS doc_id", "parent AS family"
    )
    members_df = nodes_df.distinct().join(representatives_df, "doc_id")
    cluster_stats_df = members_df.groupBy("family").agg(
        _blocks_needed(block_size).alias("blocks"),
        F.min("n_shingles").alias("smallest"),
    )
    doc_sizes_df = members_df.groupBy("doc_id", "family").agg(
        F.min("n_shingles").alias("n_shingles")
    )
    return lookup(doc_sizes_df, cluster_stats_df, "family", "inner")


def _verify_clusters(
    members_df: DataFrame, forest: LshForest, block_size: int, store: Store
) -> DataFrame:
    """Compute the exact connected components within each candidate cluster.

    A cluster that fits in one block is resolved there. A larger one is hash-partitioned into blocks
    twice, with different salts, which merges most of it into one component in linear time. Only the
    outliers outside that component that could still have a link are then compared with the rest of
    their cluster.
    """
    first_block = _assign_block("blocks")
    second_block = -1 - _assign_block("blocks", deal=1)
    block_ids = when(col("blocks") > 1, array(first_block, second_block)).otherwise(
        array(first_block)
    )
    links_df = _link_block_pairs(
        members_df.withColumn("cell", explode(block_ids)), forest
    )
    large_clusters_df = members_df.filter("blocks > 1")
    if large_clusters_df.isEmpty():
        return links_df

    components_df = connected_components(links_df, store)
    assigned_df = lookup(large_clusters_df, components_df, {"doc_id": "node"})
    assigned_df = assigned_df.withColumn("component", coalesce("parent", "doc_id"))
    largest_components_df = (
        assigned_df.groupBy("family", "component")
        .count()
        .groupBy("family")
        .agg(max_by("component", struct("count", "component")).alias("bulk"))
    )
    assigned_df = store(lookup(assigned_df, largest_components_df, "family", "inner"))
    outliers_df = store(_find_unresolved_outliers(assigned_df, forest))
    if outliers_df.isEmpty():
        return components_df

    block_counts_df = outliers_df.groupBy("family").agg(
        _blocks_needed(block_size).alias("height")
    )
    candidates_df = assigned_df.filter("component = bulk").unionByName(outliers_df)
    outlier_tiles_df = lookup(
        outliers_df, block_counts_df, "family", "inner"
    ).withColumns(
        {
            "row": _assign_block("height"),
            "column": expr("explode(sequence(0, blocks - 1))"),
        }
    )
    candidate_tiles_df = lookup(
        candidates_df, block_counts_df, "family", "inner"
    ).withColumns(
        {
            "row": expr("explode(sequence(0, height - 1))"),
            "column": _assign_block("blocks"),
        }
    )
    tiles_df = outlier_tiles_df.unionByName(candidate_tiles_df).withColumn(
        "cell", expr("row * blocks + column")
    )
    return connected_components(
        components_df.union(_link_block_pairs(tiles_df, forest)), store
    )


def _find_unresolved_outliers(assigned_df: DataFrame, forest: LshForest) -> DataFrame:
    """Return the outliers that share enough shingles with other components to possibly be linked.

    This exact bound prunes documents that only have a long passage in common, so a passage quoted
    by millions of documents does not trigger comparisons between them.
    """

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], forest.shingle_words)
        shingle_lists = list_array(offsets, shingles.view(np.int64))
        return batch.drop_columns("text").append_column("shingles", shingle_lists)

    def explode_shingles(df: DataFrame, key_col: str) -> DataFrame:
        return (
            df.select(key_col, "text")
            .mapInArrow(
                lambda batches: map(shingle_batch, chunk_batches(batches)),
                f"{key_col} BIGINT, shingles ARRAY<BIGINT>",
            )
            .select(key_col, explode("shingles").alias("shingle"))
        )

    outliers_df = assigned_df.filter("component != bulk")
    shared_shingles_df = (
        explode_shingles(assigned_df, "component")
        .groupBy("shingle")
        .agg(expr("min(component) != max(component) AS is_shared"))
        .filter("is_shared")
    )
    overlaps_df = (
        lookup(
            explode_shingles(outliers_df, "doc_id"),
            shared_shingles_df,
            "shingle",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(count("*").alias("overlap"))
    )
    min_union_size = expr("n_shingles + greatest(smallest - overlap, 0)")
    may_link = 100 * col("overlap") >= forest.min_percent * min_union_size
    return outliers_df.join(overlaps_df, "doc_id").filter(may_link).drop("overlap")


def _link_block_pairs(blocks_df: DataFrame, forest: LshForest) -> DataFrame:
    def link_block(block: pa.Table) -> pa.Table:
        shingles, offsets = shingle_sets(
            block["text"].combine_chunks(), forest.shingle_words
        )
        set_sizes = np.diff(offsets)
        intersections = _intersection_sizes(shingles, set_sizes)
        is_link = 100 * intersections >= forest.min_percent * (
            np.add.outer(set_sizes, set_sizes) - intersections
        )
        left, right = np.nonzero(np.triu(is_link, 1))
        return pa.table(build_spanning_forest(block["doc_id"].to_numpy(), left, right))

    grouped = blocks_df.select("family", "cell", "doc_id", "text").groupBy(
        "family", "cell"
    )
    return grouped.applyInArrow(link_block, LINK_SCHEMA)


def _intersection_sizes(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes for a block's shingle sets by multiplying incidence matrices."""
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    is_repeat = np.append(False, equals_next)
    is_shared = is_repeat | np.append(equals_next, False)
    rows = lengths_to_row_indices(set_sizes)[order[is_shared]]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    intersections = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (len(set_sizes), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections
