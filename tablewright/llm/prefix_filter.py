"""Candidate generation for similar documents by prefix filtering, with no false negatives.

Under a global shingle ordering, the first shingle that two similar sets share must be in a prefix
of both, or too few would remain to reach the required overlap (Xiao, Wang, Lin and Yu, 2008).
Shingles are ordered rarest first, so a widely quoted passage only generates candidates for
documents that contain little else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    size,
    struct,
)

from tablewright.llm.arrays import list_array, reduce_rows
from tablewright.llm.frames import Store, broadcast_if_small
from tablewright.llm.text import chunk_batches, shingle_sets
from tablewright.operators.joins import lookup

_SHINGLE_SET_SCHEMA = (
    "doc_id BIGINT, set_hash BIGINT, n_shingles BIGINT, shingles ARRAY<BIGINT>"
)


def prefix_filter_links(
    texts: DataFrame, min_percent: int, shingle_words: int, store: Store
) -> DataFrame:
    """Return edges that connect any two ``texts`` with Jaccard similarity of at least ``min_percent``.

    Documents that could match on a prefix shingle are each linked to the smallest document with that
    shingle in its prefix, which avoids enumerating pairs. Less similar documents may be connected too.
    """
    doc_shingles = _explode_shingles(store(texts.distinct()), shingle_words)
    shared_shingles = store(
        doc_shingles.groupBy("shingle").agg(count("*").alias("uses")).filter("uses > 1")
    )

    # Shingles unique to one document sort first and cannot contribute to an overlap.
    min_overlap = expr(f"({min_percent} * n_shingles + 99) DIV 100")
    prefix_length = greatest(size("ordered") - min_overlap + 1, lit(0)).cast("int")
    prefix = posexplode(F.slice("ordered", 1, prefix_length)).alias("place", "shingle")
    # Positional filter: the remaining shingles bound the overlap, and so the combined set size.
    max_combined_size = (
        f"bigint(shared - place) * {100 + min_percent} DIV {min_percent}"
    )
    prefixes = store(
        lookup(doc_shingles, broadcast_if_small(shared_shingles), "shingle", "inner")
        .groupBy("doc_id", "set_hash", "n_shingles")
        .agg(expr("sort_array(collect_list((uses, shingle))).shingle AS ordered"))
        .select("doc_id", "n_shingles", size("ordered").alias("shared"), prefix)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "shingle",
            f"{max_combined_size} - n_shingles AS max_partner",
        )
    )
    shingle_bounds = prefixes.groupBy("shingle").agg(
        F.min(struct("n_shingles", "doc_id")).alias("smallest"),
        F.max("max_partner").alias("max_size"),
    )
    return (
        lookup(prefixes, shingle_bounds, "shingle", "inner")
        .filter("smallest.n_shingles <= max_partner AND n_shingles <= max_size")
        .filter("doc_id != smallest.doc_id")
        .selectExpr(
            "greatest(doc_id, smallest.doc_id) AS node",
            "least(doc_id, smallest.doc_id) AS parent",
        )
    )


def _explode_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per text and distinct shingle. ``set_hash`` distinguishes texts sharing an id."""

    def compute_shingle_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "set_hash": reduce_rows(np.add, shingles, offsets).view(np.int64),
                "n_shingles": np.diff(offsets),
                "shingles": list_array(offsets, shingles.view(np.int64)),
            }
        )

    sets = texts.mapInArrow(
        lambda batches: map(compute_shingle_sets, chunk_batches(batches)),
        _SHINGLE_SET_SCHEMA,
    )
    return sets.select(
        "doc_id", "set_hash", "n_shingles", explode("shingles").alias("shingle")
    )
