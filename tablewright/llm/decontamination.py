"""Detect benchmark contamination in training documents.

A 30-word item is a tiny fraction of a long document, so Jaccard similarity between the two is not
useful. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and each partition
converts the containment threshold into its own MinHash collision rate. Documents are searched in
windows sized to the partition's largest item, which keeps that rate high regardless of document
length. Each candidate is then verified against all shingles of the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, regexp_count, xxhash64

from tablewright.expressions import quoted
from tablewright.llm.arrays import (
    BitmapHashIndex,
    unique_per_row,
    find,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from tablewright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    release_memory,
    stored,
    with_memory_release,
    sanitize_text,
)
from tablewright.llm.text import (
    TextBuffer,
    chunk_batches,
    is_letter_or_digit,
    min_hashes,
    shingles,
)
from tablewright.operators.rows import union_all

FALSE_NEGATIVE_RATE = 1e-6
"""Maximum probability that candidate generation misses an item at the containment threshold."""

_MATCH_SCHEMA = "doc_id BIGINT, item_id BIGINT, n_item_shingles BIGINT, n_shared BIGINT"
_BITMAP_SPARSITY = 4


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each document-item pair with a shingle containment of at least ``min_percent``.

    ``benchmark`` must have an integer ``item_id`` column and a ``text`` column. The output columns
    are ``doc_id``, ``item_id``, ``n_item_shingles``, ``n_shared`` and ``containment``.

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and line
    breaks. An item shorter than one shingle must appear as a complete phrase. Texts that are null
    or have no words never match. Items are deduplicated, but duplicate documents produce duplicate
    rows. Ids may be null, other columns are ignored, and the result is empty if either input is.

    Documents are never shuffled. The item index is sent to the tasks in shards that each use up to
    about ``shard_bytes`` of memory, and the documents are scanned once per shard.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitize_text().alias("text")
    ).distinct()
    num_shards = (
        items_df.agg(F.sum(_estimate_index_bytes(min_percent))).first()[0] or 0
    ) // shard_bytes + 1

    def search_shard(shard: int) -> DataFrame:
        shard_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = ContainmentIndex(shard_df.toArrow(), min_percent, shingle_words)
        release_memory()
        return stored(
            select_id_and_text(docs).mapInArrow(
                with_memory_release(index.search), _MATCH_SCHEMA
            )
        )

    matches_df = union_all(search_shard(shard) for shard in range(num_shards))
    return matches_df.withColumn("containment", expr("n_shared / n_item_shingles"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents that :func:`find_benchmark_items` matches to a benchmark item.

    Rows with the same ``doc_id``, including null, are kept or dropped together.
    """
    contaminated_df = find_benchmark_items(docs, benchmark, **options).select("doc_id")
    clean_df = docs.join(
        broadcast_if_small(contaminated_df),
        docs.doc_id.eqNullSafe(contaminated_df.doc_id),
        "left_anti",
    )
    return clean_df.select(*map(quoted, docs.columns))


def _get_num_permutations(collision_rate: float) -> int:
    return math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - collision_rate))


def _estimate_index_bytes(min_percent: int) -> Column:
    """Return an upper bound on an item's index size: its shingles plus an entry per MinHash table.

    An item and a window combined are under three times the item's size, which bounds the number of
    tables.
    """
    entry_bytes = _get_num_permutations(min_percent / 300) * (8 + 2 * _BITMAP_SPARSITY)
    return (
        8 * regexp_count("text", lit(r"[\p{L}\p{M}\p{N}]+")).cast("long")
        + entry_bytes
        + 32
    )


def _hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.words(is_letter_or_digit)
    return texts.hashes(words.starts, words.ends), words.offsets


class SizePartition:
    """MinHash tables for items whose sizes differ by less than a factor of two."""

    def __init__(
        self,
        ids: pa.Array,
        shingle_sets: np.ndarray,
        sizes: np.ndarray,
        min_percent: int,
    ):
        self.ids = ids
        self.sets = shingle_sets
        self.sizes = sizes
        self.starts = lengths_to_offsets(sizes)[:-1]
        self.needed = -(-min_percent * sizes // 100)
        self.window = int(sizes.max()) + 1

        # Any shared shingle can have the minimum hash in the union of the item and that shingle's
        # window, so this rate holds even if an item's shingles are spread across many windows.
        collision_rate = (self.needed / (sizes + self.window - 1)).min()
        self.tables = []
        for minhashes in min_hashes(
            shingle_sets, self.starts, _get_num_permutations(collision_rate)
        ):
            order = np.argsort(minhashes).astype(np.int32)
            self.tables.append(
                (BitmapHashIndex(minhashes[order], _BITMAP_SPARSITY), order)
            )

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(row, items)`` for each document with a window whose MinHash matches an item's."""
        window_counts = -(-np.diff(offsets) // self.window)
        window_starts = concat_ranges(offsets[:-1], window_counts, self.window)
        window_rows = lengths_to_row_indices(window_counts)
        buckets_by_row: dict[int, list[np.ndarray]] = {}
        signatures = min_hashes(hashes, window_starts, len(self.tables))
        for (index, order), minhashes in zip(self.tables, signatures):
            hits, starts = index(minhashes)
            ends = np.searchsorted(index.table, minhashes[hits], side="right")
            for row, start, end in set(
                zip(window_rows[hits].tolist(), starts.tolist(), ends.tolist())
            ):
                buckets_by_row.setdefault(row, []).append(order[start:end])
        return (
            (row, np.unique(np.concatenate(buckets)))
            for row, buckets in buckets_by_row.items()
        )

    def shared_with(self, doc_shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Count how many of each item's shingles occur anywhere in the document."""
        item_shingles = self.sets[concat_ranges(self.starts[items], self.sizes[items])]
        hits, _ = find(np.sort(doc_shingles), item_shingles)
        return np.bincount(
            lengths_to_row_indices(self.sizes[items])[hits], minlength=len(items)
        )

    def matches(
        self, doc_ids: pa.Array, hashes: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        """Return the candidate document-item pairs that meet the containment threshold."""
        results = [np.empty((3, 0), np.int64)]
        for row, items in self.candidates(hashes, offsets):
            shared_counts = self.shared_with(
                hashes[offsets[row] : offsets[row + 1]], items
            )
            is_match = shared_counts >= self.needed[items]
            results.append(
                np.stack([np.full(len(items), row), items, shared_counts])[:, is_match]
            )
        rows, items, shared_counts = np.concatenate(results, axis=1)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(rows),
                "item_id": self.ids.take(items),
                "n_item_shingles": self.sizes[items],
                "n_shared": shared_counts,
            }
        )


class ContainmentIndex:
    """Index of one benchmark shard, partitioned by shingle width and then by set size."""

    def __init__(self, items: pa.Table, min_percent: int, shingle_words: int):
        ids = items["item_id"].combine_chunks()
        word_hashes, offsets = _hash_words(items["text"].combine_chunks())
        widths = np.minimum(np.diff(offsets), shingle_words)
        self.partitions: dict[int, list[SizePartition]] = {}
        for width in np.unique(widths[widths > 0]).tolist():
            shingle_sets, set_offsets = unique_per_row(
                *shingles(word_hashes, offsets, width)
            )
            sizes = np.diff(set_offsets)
            _, size_classes = np.frexp(sizes)
            for size_class in np.unique(size_classes[widths == width]):
                item_indices = np.flatnonzero(
                    (widths == width) & (size_classes == size_class)
                )
                partition_sets = shingle_sets[
                    concat_ranges(set_offsets[item_indices], sizes[item_indices])
                ]
                partition = SizePartition(
                    ids.take(item_indices),
                    partition_sets,
                    sizes[item_indices],
                    min_percent,
                )
                self.partitions.setdefault(width, []).append(partition)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search batches of documents and yield the verified matches."""
        for batch in chunk_batches(batches):
            hashed_words = _hash_words(batch["text"])
            for width, partitions in self.partitions.items():
                hashes, offsets = shingles(*hashed_words, width)
                for partition in partitions:
                    yield partition.matches(batch["doc_id"], hashes, offsets)
