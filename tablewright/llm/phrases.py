"""Exact counts of all frequent phrases in a corpus, without shuffling rare phrases as text.

The corpus is stored in *blocks* of a few megabytes. The first pass hashes each block's phrases to
32-bit keys and hash-partitions them into *buckets*. Each bucket builds a Misra-Gries summary whose
capacity exceeds its key count divided by the threshold, so no frequent phrase is missed, and
returns the candidate keys to their source blocks. The second pass materializes only the candidate
phrases, and Spark counts them as text. Hash collisions therefore add work but never affect results.

The number of buckets equals the number of blocks, and nothing is broadcast or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, when

from tablewright.llm.arrays import (
    BitmapHashIndex,
    list_array,
    splitmix64,
    packed_array,
    concat_ranges,
    find_run_offsets,
    slices_by_weight,
    unpack_array,
)
from tablewright.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    release_memory,
    scratch_tables,
    stored,
    with_memory_release,
    sanitize_text,
)
from tablewright.llm.misra_gries import MisraGriesSummary
from tablewright.llm.text import TextBuffer, blocks, hash_strings
from tablewright.session import get_parallelism, session_settings

UNKNOWN_LANGUAGE = "und"
BLOCK_BYTES = 6 << 20

# Phrases never span these characters.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
_KEYS_PER_BATCH = 1 << 20
_BLOCKS_PER_TASK = 4
_WEIGH, _SUMMARIZE, _ANSWER = range(3)


def count_frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase`` and the occurrence count ``uses``. Texts are split into segments on
    ``.,;:!?`` and line breaks, and segments into words on spaces and tabs, with A-Z lowercased. A
    phrase is consecutive words of a segment joined by single spaces, and its occurrences may
    overlap. The row for the empty phrase holds the total word count of its language.

    Null text is treated as empty and null ``lang`` as 'und'. Duplicate rows are each counted, other
    columns are ignored, and empty input gives empty output. ``block_bytes`` does not affect results.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase has at least one word and occurs at least once")
    spark = docs.sparkSession
    lang = sanitize_text(coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    with scratch_tables() as store:
        assign_block_ids = with_memory_release(
            partial(_assign_block_ids, size=block_bytes)
        )
        corpus = store(
            texts.mapInArrow(assign_block_ids, "lang STRING, text STRING, block BIGINT")
        )
        buckets = max(corpus.select("block").distinct().count(), 1)
        num_partitions = max(get_parallelism(spark), buckets // _BLOCKS_PER_TASK)

        def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, group in _group_batches(batches, "block"):
                yield _partition_keys(
                    pa.concat_batches(list(group)), buckets, min_count, max_words
                )

        def count_candidates(block: pa.Table, block_candidates: pa.Table) -> pa.Table:
            counts = _count_candidate_phrases(
                block, block_candidates, buckets, max_words
            )
            release_memory()
            return counts

        # Replicate the rows for each of the three phases, so a bucket is streamed, not buffered.
        keys_by_phase = (
            corpus.mapInArrow(
                with_memory_release(emit_keys),
                "bucket BIGINT, block BIGINT, keys BINARY",
            )
            .repartition(num_partitions, "bucket")
            .withColumn("turn", explode(lit([_WEIGH, _SUMMARIZE, _ANSWER])))
            .withColumn("mass", expr("length(keys) DIV 4"))
            .withColumn("keys", when(col("turn") != _WEIGH, col("keys")))
            .sortWithinPartitions("bucket", "turn")
        )
        find_candidates = with_memory_release(
            partial(_find_candidate_keys, min_count=min_count)
        )
        # The key shuffle is the largest, and is no longer needed once the candidates are stored.
        with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            candidates = store(
                keys_by_phase.mapInArrow(
                    find_candidates, "bucket BIGINT, block BIGINT, keys BINARY"
                )
            )
        return stored(
            corpus.repartition(num_partitions, "block")
            .groupBy("block")
            .cogroup(candidates.repartition(num_partitions, "block").groupBy("block"))
            .applyInArrow(count_candidates, "lang STRING, phrase STRING, uses BIGINT")
            .groupBy("lang", "phrase")
            .agg(F.sum("uses").alias("uses"))
            .filter((col("uses") >= min_count) | (col("phrase") == ""))
        )


class _BlockWords:
    """A tokenized block: its words by position, with their languages and segment boundaries."""

    def __init__(self, langs: pa.Array, column: pa.Array):
        texts = TextBuffer(pc.ascii_lower(column))
        words = texts.words(
            lambda character: character not in f" \t{_PHRASE_DELIMITERS}"
        )
        self.vocabulary, self.places = texts.vocabulary(words)
        self.hashes = hash_strings(self.vocabulary)[self.places]
        encoded = langs.dictionary_encode()
        self.langs = encoded.dictionary
        self.lang = np.repeat(encoded.indices.to_numpy(), np.diff(words.offsets))
        self.goes_on = np.ones(len(self.places) + 1, bool)
        """Whether the word at each position is in the same segment as the previous word."""
        delimiter_positions = np.flatnonzero(
            texts.bytes_in(_PHRASE_DELIMITERS.encode())
        )
        self.goes_on[np.searchsorted(words.starts, delimiter_positions)] = False
        self.goes_on[words.offsets] = False

    def empty_phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and hash of a zero-length phrase before each word."""
        return (
            np.arange(len(self.places)),
            splitmix64(hash_strings(self.langs))[self.lang],
        )

    def extended(
        self, ends: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each phrase by one word and return the new end positions and hashes."""
        return ends + 1, splitmix64(hashes + self.hashes[ends])


def _pack_bucket_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Pack each hash's bucket id into the high 32 bits and its key into the low 32 bits."""
    return (hashes >> 32) * np.uint64(
        buckets
    ) & 0xFFFFFFFF00000000 | hashes & 0xFFFFFFFF


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block_id, block in enumerate(
        blocks(batches, size), TaskContext.get().partitionId() << 32
    ):
        yield block.append_column("block", pa.array(np.full(len(block), block_id)))


def _group_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by ``column``, yielding each value with an iterator of its batches."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(find_run_offsets(batch[column].to_numpy()).tolist())
    )
    return groupby(runs, lambda run: run[column][0].as_py())


def _partition_keys(
    block: pa.RecordBatch, buckets: int, min_count: int, max_words: int
) -> pa.RecordBatch:
    """Partition a block's phrase keys by bucket, one per occurrence and capped at ``min_count``.

    That many occurrences already make a phrase frequent, and the cap keeps hot keys from skewing
    a bucket.
    """
    words = _BlockWords(block["lang"], block["text"])
    key_arrays = []
    ends, hashes = words.empty_phrases()
    for _ in range(max_words):
        ends, hashes = words.extended(ends, hashes)
        key_arrays.append(_pack_bucket_keys(hashes, buckets))
        can_extend = words.goes_on[ends]
        ends = ends[can_extend]
        hashes = hashes[can_extend]
    bucket_keys = np.concatenate(key_arrays)
    bucket_keys.sort()
    within_cap = np.ones(len(bucket_keys), bool)
    within_cap[min_count:] = bucket_keys[min_count:] != bucket_keys[:-min_count]
    bucket_keys = bucket_keys[within_cap]
    offsets = find_run_offsets(bucket_keys >> 32)
    return pa.record_batch(
        {
            "bucket": (bucket_keys[offsets[:-1]] >> 32).astype(np.int64),
            "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
            "keys": packed_array(offsets, bucket_keys),
        }
    )


def _find_candidate_keys(
    batches: Iterator[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's keys, build its Misra-Gries summary, and emit candidate keys per block."""
    for phase, group in _group_batches(batches, "turn"):
        if phase == _WEIGH:
            capacity = (
                sum(pc.sum(batch["mass"]).as_py() for batch in group) // min_count + 1
            )
            summary = MisraGriesSummary.of(np.empty(0, np.uint32), capacity)
        elif phase == _SUMMARIZE:
            for batch in _limit_batch_size(group):
                summary = summary.merged(
                    MisraGriesSummary.of(unpack_array(batch["keys"])[0], capacity)
                )
        else:
            lookup_candidates = BitmapHashIndex(summary.may_reach(min_count))
            for batch in _limit_batch_size(group):
                keys, offsets = unpack_array(batch["keys"])
                is_first = np.ones(len(keys), bool)
                is_first[1:] = keys[1:] != keys[:-1]
                is_first[offsets[:-1]] = True
                first_indices = np.flatnonzero(is_first)
                candidate_indices = first_indices[
                    lookup_candidates(keys[first_indices])[0]
                ]
                offsets = np.searchsorted(candidate_indices, offsets)
                candidates = batch.select(["bucket", "block"])
                candidates = candidates.append_column(
                    "keys", packed_array(offsets, keys[candidate_indices])
                )
                yield candidates.filter(np.diff(offsets) > 0)


def _limit_batch_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slices_by_weight(batch["mass"].to_numpy(), _KEYS_PER_BATCH)
        )


def _count_candidate_phrases(
    block: pa.Table, candidates: pa.Table, buckets: int, max_words: int
) -> pa.Table:
    """Return a block's candidate phrases as text, with their exact counts in the block.

    Only candidates are extended, because every prefix of a frequent phrase is also frequent.
    """
    words = _BlockWords(block["lang"].combine_chunks(), block["text"].combine_chunks())
    keys, offsets = unpack_array(candidates["keys"])
    bucket_ids = np.repeat(
        candidates["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    lookup_candidates = BitmapHashIndex(np.sort(bucket_ids << 32 | keys))

    def build_count_table(
        lang_ids: np.ndarray, phrases: pa.Array, counts: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {"lang": words.langs.take(lang_ids), "phrase": phrases, "uses": counts}
        )

    word_counts = np.bincount(words.lang)
    nonempty_langs = np.flatnonzero(word_counts)
    tables = [
        build_count_table(
            nonempty_langs,
            pa.repeat("", len(nonempty_langs)),
            word_counts[nonempty_langs],
        )
    ]
    (ends, hashes), phrase_ids = words.empty_phrases(), words.lang
    for width in range(1, max_words + 1):
        # Identify phrases by their words rather than their hashes, which can collide.
        prefix_word_pairs = (
            phrase_ids.astype(np.int64) * len(words.vocabulary) + words.places[ends]
        )
        phrase_ids = pa.array(prefix_word_pairs).dictionary_encode().indices.to_numpy()
        (ends, hashes), counts = words.extended(ends, hashes), np.bincount(phrase_ids)
        representatives = np.empty(len(counts), np.int64)
        representatives[phrase_ids] = np.arange(len(phrase_ids))
        candidate_ids = lookup_candidates(
            _pack_bucket_keys(hashes[representatives], buckets)
        )[0]

        starts = ends[representatives[candidate_ids]] - width
        tokens = words.vocabulary.take(
            words.places[concat_ranges(starts, np.full(len(candidate_ids), width))]
        )
        phrases = pc.binary_join(
            list_array(np.arange(len(candidate_ids) + 1) * width, tokens), " "
        )
        tables.append(
            build_count_table(words.lang[starts], phrases, counts[candidate_ids])
        )

        is_candidate = np.zeros(len(counts), bool)
        is_candidate[candidate_ids] = True
        can_extend = is_candidate[phrase_ids] & words.goes_on[ends]
        ends = ends[can_extend]
        hashes = hashes[can_extend]
        phrase_ids = phrase_ids[can_extend]
    return pa.concat_tables(tables)
