"""BPE encoding and decoding, implemented as joins against a word table and a vocabulary table.

Spark splits the texts into words, and each distinct word is encoded exactly once. The most frequent
words (the *head*) are broadcast. Joining them produces a partially encoded document (the ``draft``
column) with a placeholder id for every other word. Those words (the *tail*) are shuffled by word
and encoded, and their token ids are joined back to the partial encodings. The partial encodings are
materialized in a bucketed table, so documents are never shuffled.

A broadcast join keeps each document's rows contiguous and ordered, so documents can be reassembled
within their partition. Per-row overhead far exceeds the cost of a lookup, so each row holds a small
chunk of consecutive words or ids (the ``run`` column) and is joined once per position in the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from tablewright.functions.predicates import any_of
from tablewright.llm.arrays import (
    list_array,
    lengths_to_offsets,
    packed_array,
    concat_ranges,
    slices_by_weight,
    unpack_array,
)
from tablewright.llm.frames import (
    SHUFFLE_CLEANUP_SETTINGS,
    bind,
    select_id_and_text,
    most_frequent_words,
    release_memory,
    scratch_tables,
    stored,
    materialize_bucketed,
    with_memory_release,
)
from tablewright.llm.text import CHUNK_BYTES
from tablewright.llm.tokenizer import ByteBpe, WordEncoder, split_words
from tablewright.session import get_parallelism, session_settings

MAX_HEAD_WORDS = 400_000
MAX_HEAD_WORD_BYTES = 32
HEAD_SAMPLE_BYTES = 100 << 20
TOKEN_IDS_PER_BLOCK = 4_000_000
"""Approximate number of ids per block. A task fills in the placeholders one block at a time."""

_RUN_WORDS, _RUN_IDS = 8, 16
_CHUNKS_PER_BATCH = 30_000
_BUCKET_BYTES = 24 << 20


def build_word_table(words_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Add a column with the packed token ``ids`` of ``word``, encoding each distinct word once."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        last_word = None
        table = pa.array([], pa.binary())
        for batch in batches:
            words = batch["word"].dictionary_encode()
            # Rows are sorted, so only the first word can also appear in the previous batch.
            overlap = int(words.dictionary[0] == last_word)
            ids = encoder.encode_new(words.dictionary[overlap:])
            packed = packed_array(
                ids.offsets.to_numpy(), ids.values.to_numpy(), tokenizer.id_type
            )
            table = pa.concat_arrays([table[len(table) - overlap :], packed])
            last_word = words.dictionary[-1]
            yield batch.append_column("ids", table.take(words.indices))

    sorted_df = words_df.repartition("word").sortWithinPartitions("word")
    return sorted_df.mapInArrow(
        with_memory_release(encode_batches), f"{words_df.schema.toDDL()}, ids BINARY"
    )


def build_vocab_table(spark: SparkSession, tokenizer: ByteBpe) -> DataFrame:
    """Build a lookup table from each token ``id`` to the bytes of its ``piece``.

    The table is materialized because rows inlined in a query plan would be copied for every join.
    """
    ids = np.arange(len(tokenizer.pieces), dtype=np.int32)
    return stored(
        spark.createDataFrame(pa.table({"id": ids, "piece": tokenizer.pieces}))
    )


def encode(
    docs: DataFrame,
    tokenizer: ByteBpe,
    head_words: int = MAX_HEAD_WORDS,
    block_ids: int = TOKEN_IDS_PER_BLOCK,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, its token ``ids`` and their ``packed`` form.

    ``packed`` holds the ids as little-endian 32-bit integers. No special tokens are added. The
    broadcast table holds the ``head_words`` most frequent words of up to 32 bytes in a sample of
    the texts, with ties broken by hash. ``head_words`` only determines which join encodes a word;
    neither it nor ``block_ids`` affects the result.

    Null or empty text produces no ids. Rows are encoded independently, so ``doc_id`` may be null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    texts_df = select_id_and_text(docs)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_buckets = max(
        total_bytes // _BUCKET_BYTES,
        min(get_parallelism(spark), total_bytes // CHUNK_BYTES),
        1,
    )
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        head_df = _build_head_table(
            texts_df.sample(min(HEAD_SAMPLE_BYTES / total_bytes, 1.0), 0),
            tokenizer,
            head_words,
        )
        partial_df = materialize_bucketed(
            _encode_head_words(texts_df, head_df, tokenizer, block_ids),
            "block",
            num_buckets,
        )
        # Deduplicate words per block so that even the most frequent long word is not a hot key.
        tail_words_df = partial_df.select(
            "block", explode("tail").alias("word")
        ).distinct()
        tail_ids_df = stored(build_word_table(tail_words_df, tokenizer))

    id_type = tokenizer.id_type
    placeholder_id = len(tokenizer.pieces)

    def fill_block(block: pa.Table, tail: pa.Table) -> pa.Table:
        filled = pa.Table.from_batches(
            list(_fill_tail_ids(block, tail, id_type, placeholder_id))
        )
        release_memory()
        return filled

    cogrouped = partial_df.groupBy("block").cogroup(tail_ids_df.groupBy("block"))
    return cogrouped.applyInArrow(
        fill_block, "doc_id BIGINT, ids ARRAY<INT>, packed BINARY"
    )


def decode(
    encoded_df: DataFrame, tokenizer: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids``, including special tokens, returning the ``keep`` columns and ``text``.

    A null list is treated as empty, and null or out-of-vocabulary ids are skipped. Invalid UTF-8,
    such as from a list that ends mid-character, is replaced with U+FFFD. Rows are decoded
    independently, other columns are ignored, and empty input produces empty output.
    """

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, doc_offsets in _rebatch_by_document(batches):
            separator = pa.scalar(b"", chunks["bytes"].type)
            doc_bytes = pc.binary_join(
                list_array(doc_offsets, chunks["bytes"]), separator
            ).to_pylist()
            texts = pa.array([text.decode(errors="replace") for text in doc_bytes])
            yield _get_passthrough_columns(chunks, doc_offsets).append_column(
                "text", texts
            )

    chunks_df = _split_into_chunks(
        encoded_df, col("ids").cast("array<int>"), _RUN_IDS, keep
    )
    chunks_df, _, pieces = _broadcast_join_by_position(
        chunks_df, build_vocab_table(encoded_df.sparkSession, tokenizer), _RUN_IDS
    )
    chunk_bytes = concat(*(coalesce(piece, lit(b"")) for piece in pieces)).alias(
        "bytes"
    )
    schema = encoded_df.select(*keep).schema.add("text", "string")
    return chunks_df.select("position", "carried", chunk_bytes).mapInArrow(
        assemble_documents, schema
    )


def _build_head_table(
    sample_df: DataFrame, tokenizer: ByteBpe, limit: int
) -> DataFrame:
    words_df = sample_df.select(explode(split_words(col("text"))).alias("word"))
    short_words_df = words_df.filter(octet_length("word") <= MAX_HEAD_WORD_BYTES)
    with scratch_tables() as store:
        top_words_df = most_frequent_words(
            store(short_words_df.groupBy("word").agg(count("*").alias("uses"))), limit
        )
        return stored(build_word_table(top_words_df.select("word"), tokenizer))


def _encode_head_words(
    texts_df: DataFrame, head_df: DataFrame, tokenizer: ByteBpe, block_ids: int
) -> DataFrame:
    """Encode the head words of each text and assign the text to a ``block``.

    ``draft`` holds the packed ids, with a placeholder for each word listed in ``tail``.
    """
    id_type = tokenizer.id_type
    placeholder_id = len(tokenizer.pieces)

    def assemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        ids_written = 0
        for chunks, doc_offsets in _rebatch_by_document(batches):
            ids, offsets = unpack_array(chunks["ids"], id_type)
            offsets = offsets[doc_offsets]
            tail_offsets = np.searchsorted(
                np.flatnonzero(ids == placeholder_id), offsets
            )
            yield pa.record_batch(
                {
                    "block": first_block + (offsets[:-1] + ids_written) // block_ids,
                    "doc_id": _get_passthrough_columns(chunks, doc_offsets)["doc_id"],
                    "draft": packed_array(offsets, ids, id_type),
                    "tail": list_array(
                        tail_offsets, chunks["tail"].flatten().drop_null()
                    ),
                }
            )
            ids_written += len(ids)

    chunks_df = _split_into_chunks(
        texts_df, split_words(col("text")), _RUN_WORDS, ["doc_id"]
    )
    chunks_df, words, head_ids = _broadcast_join_by_position(
        chunks_df, head_df, _RUN_WORDS
    )
    tail_flags = [word.isNotNull() & ids.isNull() for word, ids in zip(words, head_ids)]
    placeholders = [
        when(is_tail, np.array(placeholder_id, id_type).tobytes()).otherwise(b"")
        for is_tail in tail_flags
    ]
    joined_df = chunks_df.select(
        "position",
        "carried",
        concat(*map(coalesce, head_ids, placeholders)).alias("ids"),
        when(any_of(*tail_flags), F.array(*map(when, tail_flags, words))).alias("tail"),
    )
    schema = "block BIGINT, doc_id BIGINT, draft BINARY, tail ARRAY<STRING>"
    return joined_df.mapInArrow(with_memory_release(assemble_documents), schema)


def _fill_tail_ids(
    block: pa.Table, tail: pa.Table, id_type: str, placeholder_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield a block's documents with each placeholder replaced by the ids of its tail word."""
    (docs,), word_ids = (
        block.combine_chunks().to_batches(),
        tail["ids"].combine_chunks(),
    )
    word_indices = pc.index_in(
        docs["tail"].flatten(), tail["word"].combine_chunks()
    ).to_numpy()
    word_offsets = lengths_to_offsets(pc.list_value_length(docs["tail"]).to_numpy())
    for doc_slice in slices_by_weight(
        pc.binary_length(docs["draft"]).to_numpy(), CHUNK_BYTES
    ):
        partial_ids, partial_offsets = unpack_array(docs["draft"][doc_slice], id_type)
        tail_ids, tail_offsets = unpack_array(
            word_ids.take(
                word_indices[
                    word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]
                ]
            ),
            id_type,
        )
        repeats = np.ones(len(partial_ids), np.int32)
        repeats[partial_ids == placeholder_id] = np.diff(tail_offsets)
        ids = np.repeat(partial_ids, repeats).astype(np.int32)
        offsets = lengths_to_offsets(repeats)[partial_offsets]
        ids[ids == placeholder_id] = tail_ids
        encoded = {
            "ids": list_array(offsets, ids),
            "packed": packed_array(offsets, ids),
        }
        yield pa.record_batch({"doc_id": docs["doc_id"][doc_slice], **encoded})


def _split_into_chunks(
    rows: DataFrame, items: Column, chunk_size: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Explode each row's items into one or more chunks (``run``), numbered by ``position``.

    Only the first chunk holds the passthrough columns, in the ``carried`` struct.
    """

    def split_array(array: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            passthrough = when(start == 1, struct(*passthrough_cols)).alias("carried")
            return struct(F.slice(array, start, chunk_size).alias("run"), passthrough)

        last_index = greatest(array_size(array), lit(1))
        return transform(sequence(lit(1), last_index, lit(chunk_size)), build_chunk)

    exploded_df = rows.select(
        posexplode(bind(items, split_array)).alias("position", "part")
    )
    return exploded_df.select("position", "part.*")


def _broadcast_join_by_position(
    chunks_df: DataFrame, table: DataFrame, chunk_size: int
) -> tuple[DataFrame, list[Column], list[Column]]:
    """Left join each chunk position against a key-value table, which is broadcast only once.

    Returns the joined DataFrame, and the join key and value columns for each position.
    """
    join_keys = [get("run", i) for i in range(chunk_size)]
    for i, join_key in enumerate(join_keys):
        lookup_df = broadcast(table.toDF(f"key_{i}", f"value_{i}"))
        chunks_df = chunks_df.join(lookup_df, join_key == col(f"key_{i}"), "left")
    return chunks_df, join_keys, [col(f"value_{i}") for i in range(chunk_size)]


def _get_passthrough_columns(
    chunks: pa.RecordBatch, doc_offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(chunks["carried"].take(doc_offsets[:-1]))


def _rebatch_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch exploded rows on document boundaries, yielding each batch and its document offsets."""

    def get_positions(rows: pa.RecordBatch) -> np.ndarray:
        return rows["position"].fill_null(0).to_numpy()

    def merge_batches(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.concat_batches(parts)
        positions = get_positions(rows)
        doc_offsets = np.append(np.flatnonzero(positions == 0), len(rows))
        if not np.array_equal(positions, concat_ranges(0, np.diff(doc_offsets))):
            raise RuntimeError(
                "The join did not keep the rows of each document in order"
            )
        return rows, doc_offsets

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if (
            sum(map(len, buffered)) >= _CHUNKS_PER_BATCH
            and not get_positions(batch).all()
        ):
            split_index = int(get_positions(batch).argmin())
            yield merge_batches([*buffered, batch[:split_index]])
            buffered, batch = [], batch[split_index:]
        buffered.append(batch)
    if buffered:
        yield merge_batches(buffered)
