"""Ranked lexical search with integer BM25 over an impact-sorted inverted index, sharded by document.

A *term* is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
A term that occurs ``tf`` times in a document has the *impact* ``10^9 tf / (1000 tf + 20 m)``,
where ``m`` is 50 plus 50 times the document's length relative to the mean. This is BM25 with
k1 = 2 and b = 0.5, using floor division throughout.

Each shard holds a bounded amount of text, so frequent terms cause neither long posting lists nor
task skew. Each shard finds its top-k documents with :mod:`~tablewright.llm.nra`, using corpus-wide
term weights, and Spark merges them. The result is identical to scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import (
    list_array,
    lengths_to_row_indices,
    packed_array,
    find_run_offsets,
    unpack_array,
)
from tablewright.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    stored,
    apply_text_udf,
    with_memory_release,
    top_n_per_key,
    sanitize_text,
)
from tablewright.llm.nra import Postings, top_k_documents
from tablewright.llm.text import TextBuffer, blocks, chunk_batches
from tablewright.session import get_parallelism

SHARD_BYTES = 12 << 20
ITEMS_PER_BLOCK = 1_000

_GROUPS_PER_TASK = 8
_DOC_IDS_TERM = ""
"""Sentinel term whose row holds a shard's document ids and each document's minimum impact."""
_INDEX_SCHEMA = "shard BIGINT, term STRING, size INT, documents BINARY, impacts BINARY, ids ARRAY<BIGINT>"


@dataclass(frozen=True)
class SearchIndex:
    """A stored inverted index with one posting list per shard and term, in descending impact order."""

    lists: DataFrame
    documents: int
    """Number of documents with at least one term."""


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> SearchIndex:
    """Build an inverted index of all terms in ``text``, in two scans and without a shuffle.

    Null text has no terms, and documents without terms are neither counted nor retrieved. Each row
    is a document, so ``doc_id`` may be null or duplicated. Other columns are ignored. Empty input
    gives an index that matches nothing, and ``shard_bytes`` does not affect results.
    """
    texts = select_id_and_text(docs)
    lengths = texts.select(
        apply_text_udf(_count_terms, "BIGINT", "text").alias("length")
    )
    num_docs, total_terms = lengths.selectExpr(
        "count_if(length > 0)", "sum(length)"
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, shard in enumerate(blocks(batches, shard_bytes), first_shard_id):
            yield from _build_posting_lists(shard, shard_id, num_docs, total_terms or 1)

    return SearchIndex(
        stored(texts.mapInArrow(with_memory_release(index_partition), _INDEX_SCHEMA)),
        num_docs,
    )


def search(
    index: SearchIndex,
    items: DataFrame,
    count: int = 50,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``count`` documents per item as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    The score is the sum of weight times impact over the distinct terms in the item's whole ``text``.
    A term in ``df`` of ``N`` documents has the IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``.
    Only positive scores are returned, and ties are broken by ascending ``doc_id``, nulls first.

    Rows with the same integer ``item_id``, including null, form one query with all their terms. An
    item whose text is null or matches nothing returns no rows. Other columns are ignored. Shards are
    queried in blocks of about ``items_per_block`` items, so the number of items is not limited.
    """
    if count < 1:
        raise ValueError("A search returns at least one document per item")
    items = items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
    num_item_blocks = max(math.ceil(items.count() / items_per_block), 1)
    query_terms = stored(
        items.mapInArrow(_extract_item_terms, "item_id BIGINT, term STRING")
        .groupBy(pmod(xxhash64("item_id"), lit(num_item_blocks)).alias("block"), "term")
        .agg(collect_set(struct("item_id"))["item_id"].alias("items"))
    )
    idf_ratio = lit(2.0 * index.documents + 2) / (2.0 * F.sum("size") + 1)
    weighted_terms = stored(
        index.lists.join(
            broadcast_if_small(query_terms.select("term")), "term", "left_semi"
        )
        .groupBy("term")
        .agg(floor(1000 * log(idf_ratio)).alias("weight"), F.count("*").alias("shards"))
        .filter((col("weight") > 0) | (col("term") == _DOC_IDS_TERM))
        .join(query_terms, "term")
    )
    num_groups = num_item_blocks * (weighted_terms.agg(F.max("shards")).first()[0] or 0)
    num_partitions = max(
        get_parallelism(items.sparkSession), num_groups // _GROUPS_PER_TASK
    )

    def search_shard(rows: pa.Table) -> pa.Table:
        return _search_shard(rows, count)

    shard_hits = (
        index.lists.join(broadcast_if_small(weighted_terms.drop("shards")), "term")
        .repartition(num_partitions, "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(search_shard, "item_id BIGINT, doc_id BIGINT, score BIGINT")
    )
    top_hits = top_n_per_key(shard_hits, "item_id", [desc("score"), "doc_id"], count)
    return top_hits.select("item_id", "rank", "doc_id", "score")


def _is_term_character(character: str) -> bool:
    return character.isalnum() or not character.isascii()


def _count_terms(column: pa.Array) -> pa.Array:
    return pa.array(np.diff(TextBuffer(column).words(_is_term_character).offsets))


def _tokenize(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and the token count of each text."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words(_is_term_character)
    return *texts.vocabulary(words), np.diff(words.offsets)


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items in chunk_batches(batches):
        vocabulary, token_ids, lengths = _tokenize(items["text"])
        item_ids = items["item_id"]
        yield pa.record_batch(
            {"item_id": item_ids, "term": pa.repeat(_DOC_IDS_TERM, len(item_ids))}
        )
        terms = vocabulary.take(token_ids)
        yield pa.record_batch(
            {"item_id": item_ids.take(lengths_to_row_indices(lengths)), "term": terms}
        )


def _impact_scores(term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * term_freqs // (1_000 * term_freqs + 20 * norms)


def _build_posting_lists(
    shard: pa.RecordBatch, shard_id: int, num_docs: int, total_terms: int
) -> list[pa.RecordBatch]:
    """Build a shard's document id row and posting lists.

    Documents are indexed in ``doc_id`` order, so their shard-local indices can break ties.
    """
    shard = shard.sort_by("doc_id", null_placement="at_start")
    vocabulary, token_ids, lengths = _tokenize(shard["text"])
    # Use Python integers because the products can overflow 64 bits in a large corpus.
    norms = (50 + lengths.astype(object) * (50 * num_docs) // total_terms).astype(
        np.int64
    )

    occurrences = token_ids.astype(np.int64) << 32 | lengths_to_row_indices(lengths)
    occurrences.sort()
    run_offsets = find_run_offsets(occurrences)
    term_doc_pairs = occurrences[run_offsets[:-1]]
    term_ids = term_doc_pairs >> 32
    doc_indices = term_doc_pairs & 0xFFFFFFFF
    impacts = _impact_scores(np.diff(run_offsets), norms[doc_indices])
    order = np.argsort((term_ids << 32) - impacts)
    offsets = find_run_offsets(term_ids)

    def build_batch(
        terms: pa.Array,
        doc_ids: pa.Array,
        list_offsets: np.ndarray,
        *posting_arrays: np.ndarray,
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(terms), shard_id),
            terms,
            np.diff(list_offsets).astype(np.int32),
        ]
        columns += [
            *(packed_array(list_offsets, values) for values in posting_arrays),
            doc_ids,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "size", "documents", "impacts", "ids"]
        )

    all_docs_offsets = np.array([0, len(shard)])
    doc_ids = list_array(all_docs_offsets, shard["doc_id"])
    null_ids = pa.nulls(len(vocabulary), doc_ids.type)
    return [
        build_batch(
            pa.array([_DOC_IDS_TERM]),
            doc_ids,
            all_docs_offsets,
            np.arange(len(shard)),
            _impact_scores(1, norms),
        ),
        build_batch(vocabulary, null_ids, offsets, doc_indices[order], impacts[order]),
    ]


def _search_shard(rows: pa.Table, count: int) -> pa.Table:
    """Return one shard's top ``count`` documents for each item in a block."""
    is_doc_ids_row = pc.equal(rows["term"], _DOC_IDS_TERM)
    doc_ids_row = rows.filter(is_doc_ids_row)
    term_rows = rows.filter(pc.invert(is_doc_ids_row))
    (doc_indices, offsets), (impacts, _) = unpack_array(
        term_rows["documents"]
    ), unpack_array(term_rows["impacts"])
    min_impacts, _ = unpack_array(doc_ids_row["impacts"])
    postings = Postings(
        doc_indices.astype(np.intp), impacts, offsets, min_impacts.astype(np.int64)
    )

    items_per_term = term_rows["items"].combine_chunks()
    weights = term_rows["weight"].to_numpy()
    items = items_per_term.flatten().dictionary_encode(null_encoding="encode")
    order = np.argsort(items.indices.to_numpy())
    term_indices = pc.list_parent_indices(items_per_term).to_numpy()[order]
    terms_per_item = (
        term_indices[start:end]
        for start, end in pairwise(find_run_offsets(items.indices.to_numpy()[order]))
    )
    results = [
        top_k_documents(postings, terms, weights[terms], count)
        for terms in terms_per_item
    ]

    def concat_arrays(arrays: Iterator[np.ndarray]) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int64), *arrays])

    hit_counts = np.array([len(result.documents) for result in results], np.int64)
    return pa.table(
        {
            "item_id": items.dictionary.take(lengths_to_row_indices(hit_counts)),
            "doc_id": doc_ids_row["ids"][0].values.take(
                concat_arrays(result.documents for result in results)
            ),
            "score": concat_arrays(result.scores for result in results),
        }
    )
