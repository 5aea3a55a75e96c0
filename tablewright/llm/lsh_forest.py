"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, built with one distributed sort.

Each tree labels a document with a different sequence of MinHash values. Sorting by label puts the
tree's leaves in order, so each document is adjacent to those that share its longest prefix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tablewright.llm.arrays import (
    list_array,
    splitmix64,
    lengths_to_offsets,
    reduce_rows,
    struct_array,
)
from tablewright.llm.components import LINK_SCHEMA, build_spanning_forest
from tablewright.llm.text import chunk_batches, min_hashes, shingle_sets

# A label is a 64-bit hash of the tree's first MinHash values, followed by 16 bits of each remaining one.
ROOT_LEVELS = 2
PATH_LEVELS = 4

# A sketch stores two bits of each MinHash value (b-bit MinHash).
SKETCH_HASHES = 256
SKETCH_WORDS = SKETCH_HASHES // 32

SIGNATURE_SCHEMA = """doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY,
    labels ARRAY<STRUCT<root: BIGINT, path: BIGINT>>, sketch ARRAY<BIGINT>"""


def _min_sketch_matches(similarity: float, false_negative_rate: float) -> int:
    """Return the sketch match count that sets this similar miss with at most ``false_negative_rate``."""
    match_prob = similarity + (1 - similarity) / 4
    binomial_pmf = (
        math.comb(SKETCH_HASHES, matches)
        * match_prob**matches
        * (1 - match_prob) ** (SKETCH_HASHES - matches)
        for matches in range(SKETCH_HASHES + 1)
    )
    return next(
        matches
        for matches, cdf in enumerate(accumulate(binomial_pmf))
        if cdf > false_negative_rate
    )


@dataclass(frozen=True)
class LshForest:
    """An LSH forest, configured with a similarity threshold and search parameters.

    With 16 trees, two documents at similarity 0.75 share no root with a probability of about 2e-6.
    """

    min_percent: int = 75
    """Minimum Jaccard similarity for linking two shingle sets, in percent."""
    shingle_words: int = 5
    trees: int = 16
    region_size: int = 32
    """Maximum documents per search region. Larger subtrees are searched one level deeper."""
    neighbours: int = 4
    """Number of adjacent documents on each side that are candidates even outside a document's region."""

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must lie between 1 and 100")

    def signatures(self, docs: DataFrame) -> DataFrame:
        """Compute each document's shingle count, 128-bit set fingerprint, per-tree labels and sketch."""
        return docs.mapInArrow(
            lambda batches: map(self._sign, chunk_batches(batches)), SIGNATURE_SCHEMA
        )

    def candidate_links(self, signatures_df: DataFrame) -> DataFrame:
        """Return links that connect each document to the candidates that pass the sketch filter.

        ``doc_id`` is the last sort key, so a skewed subtree can be split across any number of partitions.

        If a root is oversized or may span a partition boundary, not all of its pairs are compared. Its
        documents are also emitted with a null ``parent``, meaning that they still need a pairwise search.
        """
        sort_keys = ["root", "path", "doc_id"]
        return (
            signatures_df.select("doc_id", "sketch", inline("labels"))
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._sweep, LINK_SCHEMA)
        )

    def _sign(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = shingle_sets(batch["text"], self.shingle_words)
        set_sizes = np.diff(offsets)
        is_nonempty = set_sizes > 0
        num_levels = ROOT_LEVELS + PATH_LEVELS
        num_hashes = max(SKETCH_HASHES, self.trees * num_levels)
        hashes = np.stack(
            list(min_hashes(shingles, offsets[:-1][is_nonempty], num_hashes)), axis=1
        )
        hashes = splitmix64(hashes + (np.arange(num_hashes, dtype=np.uint64) << 32))

        tree_hashes = hashes[:, : self.trees * num_levels].reshape(-1, num_levels)
        roots = tree_hashes[:, :ROOT_LEVELS].sum(axis=1)
        paths = (
            tree_hashes[:, ROOT_LEVELS:]
            .astype(">u2")
            .view(">i8")
            .astype(np.int64)
            .ravel()
        )
        sketch_entries = (hashes[:, :SKETCH_HASHES] & 3).reshape(-1, 32)
        sketches = (sketch_entries << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1)
        labels = struct_array(root=roots.view(np.int64), path=paths)
        fingerprints = reduce_rows(
            np.add, np.stack([shingles, splitmix64(shingles)], axis=1), offsets
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": set_sizes,
                "fingerprint": [fingerprint.tobytes() for fingerprint in fingerprints],
                "labels": list_array(
                    lengths_to_offsets(is_nonempty * self.trees), labels
                ),
                "sketch": list_array(
                    lengths_to_offsets(is_nonempty * SKETCH_WORDS),
                    sketches.view(np.int64),
                ),
            }
        )

    def _sweep(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan the sorted leaves, overlapping batches so that no region is split at a batch boundary."""
        overlap: list[pa.RecordBatch] = []
        for batch in batches:
            leaves = pa.concat_batches([*overlap, batch])
            yield self._link_leaves(leaves)
            roots, leaf_counts = np.unique(
                leaves["root"].to_numpy(), return_counts=True
            )
            yield _unresolved_links(leaves, roots[leaf_counts > self.region_size])
            if not overlap:
                yield _unresolved_links(leaves, roots[:1])
            overlap = [leaves[-self.region_size :]]
        if overlap:
            yield _unresolved_links(overlap[0], roots[-1:])

    def _link_leaves(self, leaves: pa.RecordBatch) -> pa.RecordBatch:
        sketches = (
            leaves["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_WORDS)
        )
        prefix_lengths = _common_prefix_lengths(
            leaves["root"].to_numpy(), leaves["path"].to_numpy()
        )
        depths = self.region_depths(prefix_lengths)
        min_matches = _min_sketch_matches(self.min_percent / 100, 1e-6)

        indices = np.flatnonzero(prefix_lengths)
        pair_prefix_lengths = prefix_lengths[indices]
        left_indices, right_indices = [], []
        for distance in range(1, max(self.region_size, self.neighbours) + 1):
            pair_prefix_lengths = np.minimum(
                pair_prefix_lengths, prefix_lengths[indices - distance + 1]
            )
            is_candidate = pair_prefix_lengths >= (
                1 if distance <= self.neighbours else depths[indices]
            )
            indices = indices[is_candidate]
            pair_prefix_lengths = pair_prefix_lengths[is_candidate]
            diff_bits = sketches[indices] ^ sketches[indices - distance]
            mismatches = np.bitwise_count(
                (diff_bits | diff_bits >> 1) & 0x5555555555555555
            ).sum(1)
            right_indices.append(indices[SKETCH_HASHES - mismatches >= min_matches])
            left_indices.append(right_indices[-1] - distance)
        doc_ids = leaves["doc_id"].to_numpy()
        return build_spanning_forest(
            doc_ids, np.concatenate(left_indices), np.concatenate(right_indices)
        )

    def region_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the first depth at which each leaf's subtree fits ``region_size``, or the maximum depth.

        ``prefix_lengths`` holds each leaf's common prefix length with the previous leaf. The root is depth 1.
        """
        depths = np.ones(len(prefix_lengths), np.int64)
        for depth in range(1, PATH_LEVELS + 1):
            subtree_ids = np.cumsum(prefix_lengths < depth)
            depths += np.bincount(subtree_ids)[subtree_ids] > self.region_size
        return depths


def _unresolved_links(leaves: pa.RecordBatch, roots: np.ndarray) -> pa.RecordBatch:
    """Return the documents under the given roots as links with a null parent."""
    doc_ids = np.unique(
        leaves["doc_id"].to_numpy()[np.isin(leaves["root"].to_numpy(), roots)]
    )
    return pa.record_batch(
        {"node": doc_ids, "parent": pa.nulls(len(doc_ids), pa.int64())}
    )


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the number of levels each label shares with the previous one, counting the root as one."""
    diff_bits = (paths[1:] ^ paths[:-1]).view(np.uint64)
    shared_levels = 1 + sum(
        diff_bits >> 16 * level == 0 for level in range(PATH_LEVELS)
    )
    return np.append(0, shared_levels * (roots[1:] == roots[:-1]))
