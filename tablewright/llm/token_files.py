"""Store token ids in compact binary shards that a training job can read with only NumPy.

Token ids are replaced by their frequency rank, so the most common ones take one byte. Ranks are
encoded with Stream VByte (Lemire, Kurz and Rupp, 2018): one to four data bytes each, with the
lengths of four values in a separate control byte. Each shard stores its own rank table, so shards
are written in one pass and can be read independently. All numbers are little-endian:

    header      magic bytes, then the document, token and rank counts as uint64
    doc_ids     int64 per document, ascending
    lengths     uint32 per document
    id_of_rank  uint32 per rank
    control     one byte per four tokens; the lowest two bits hold the first one's length minus 1
    data        variable-length encoded ranks

The output directory also holds a Parquet ``manifest`` of its shards, committed by Spark. Each task
attempt writes to unique file names, and files not listed in the manifest are never read.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, isnull, when, xxhash64
from pyspark.taskcontext import TaskContext

from tablewright.llm.arrays import list_array, lengths_to_offsets, packed_array
from tablewright.llm.frames import select_id_and_text
from tablewright.llm.text import chunk_batches
from tablewright.llm.tokenizer import ByteBpe, WordEncoder
from tablewright.operators.ordering import running_sum, scan
from tablewright.session import get_parallelism
from tablewright.tables.storage import MetadataStore

_MAGIC = b"TWTOKEN1"
_HEADER_FORMAT = "<8sQQQ"
_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Maps each control byte to a mask of which of its four values' 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def _is_stored(control: np.ndarray) -> np.ndarray:
    return _STORED_BYTE_MASKS.take(control, axis=0).ravel()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 32-bit values as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra_bytes = sum((padded >> bits > 0).view(np.uint8) for bits in (8, 16, 24))
    control = sum(extra_bytes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    return control, padded.view(np.uint8)[_is_stored(control)]


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` values, using a control byte lookup table to scatter the data."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[_is_stored(control)] = data
    return decoded.view("<u4")[:count]


@dataclass(frozen=True)
class Shard:
    """A group of documents with their token ids concatenated into one array."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the shard. Ties in frequency rank are broken by token id."""
        counts = np.bincount(self.ids)
        id_of_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_of_id = np.zeros(len(counts), np.uint32)
        rank_of_id[id_of_rank] = np.arange(len(id_of_rank))
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(self.ids), len(id_of_rank)
        )
        tables = (
            self.doc_ids.astype("<i8"),
            self.lengths.astype("<u4"),
            id_of_rank.astype("<u4"),
        )
        return b"".join([header, *tables, *pack(rank_of_id[self.ids])])

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard, raising an error if it is truncated or in another format."""
        magic, n_docs, n_tokens, n_ranks = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        body = np.frombuffer(content, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        section_ends = np.cumsum(
            [8 * n_docs, 4 * n_docs, 4 * n_ranks, -(-n_tokens // 4)]
        )
        doc_ids, lengths, id_of_rank, control, data = np.split(body, section_ends)
        ids = id_of_rank.view("<u4")[unpack(control, data, n_tokens)]
        return cls(doc_ids.view("<i8"), lengths.view("<u4"), ids)


def write_token_files(
    docs: DataFrame,
    tokenizer: ByteBpe,
    output_dir: str,
    eos_id: int,
    shard_ids: int = 2_000_000,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write shards ordered by ``doc_id``.

    ``output_dir`` must not already contain a manifest, and must be accessible to both Spark and
    PyArrow. A shard is flushed at the next batch boundary once it has ``shard_ids`` tokens.

    A null or empty text is encoded as just ``eos_id``. Rows with a duplicate ``doc_id`` are all
    written, ordered by text. Rows with a null ``doc_id`` come last, and the manifest records their
    count per shard. Other columns are ignored, and empty input produces an empty manifest.
    """
    location = MetadataStore(docs.sparkSession, output_dir).location

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(location)
        file_system.create_dir(f"{root}/shards")
        partition_id = TaskContext.get().partitionId()
        shards = _build_shards(batches, tokenizer, eos_id, shard_ids)
        for shard_idx, (shard, n_null_ids) in enumerate(shards):
            name = f"shards/{partition_id:06}-{shard_idx:04}-{uuid.uuid4().hex}.tokens"
            with file_system.open_output_stream(f"{root}/{name}") as file:
                file.write(shard.to_bytes())
            entry = {
                "place": partition_id << 32 | shard_idx,
                "file": name,
                "n_ids": len(shard.ids),
            }
            yield pa.RecordBatch.from_pylist([entry | {"n_unnamed": n_null_ids}])

    sort_keys = [asc_nulls_last("doc_id"), when(isnull("doc_id"), xxhash64("text"))]
    (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "text")
        .mapInArrow(
            write_partition, "place BIGINT, file STRING, n_ids BIGINT, n_unnamed BIGINT"
        )
        .write.parquet(f"{location}/manifest")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global token offset) and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``packed``.
    """
    location = MetadataStore(spark, input_dir).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(location)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_stream(f"{root}/{entry['file']}") as file:
                shard = Shard.from_bytes(file.read())
            offsets = lengths_to_offsets(shard.lengths)
            reverse_idx = np.arange(len(shard.lengths))[::-1]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        shard.doc_ids, mask=reverse_idx < entry["n_unnamed"]
                    ),
                    "start": entry["end"] - entry["n_ids"] + offsets[:-1],
                    "ids": (packed_array if packed else list_array)(
                        offsets, shard.ids.view("<i4")
                    ),
                }
            )

    id_type = "BINARY" if packed else "ARRAY<INT>"
    manifest = spark.read.parquet(f"{location}/manifest")
    return (
        scan(manifest, [], ["place"], {"end": running_sum("n_ids")})
        .repartition(get_parallelism(spark))
        .mapInArrow(read_partition, f"doc_id BIGINT, start BIGINT, ids {id_type}")
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _build_shards(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpe, eos_id: int, shard_ids: int
) -> Iterator[tuple[Shard, int]]:
    """Tokenize the batches and yield each shard with its count of null document ids."""
    encoder, n_null_ids = WordEncoder(tokenizer), 0
    buffered: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for batch in chunk_batches(batches, 2 << 20):
        encoded = encoder.encode_texts(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
        buffered.append(
            (batch["doc_id"].fill_null(0).to_numpy(), np.diff(offsets) + 1, ids)
        )
        n_null_ids += batch["doc_id"].null_count
        if sum(len(ids) for _, _, ids in buffered) >= shard_ids:
            yield Shard(*map(np.concatenate, zip(*buffered))), n_null_ids
            buffered, n_null_ids = [], 0
    if buffered:
        yield Shard(*map(np.concatenate, zip(*buffered))), n_null_ids
