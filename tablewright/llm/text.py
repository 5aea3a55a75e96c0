"""Byte-level tokenization, hashing and shingling of Arrow text columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    unique_per_row,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
    slices_by_weight,
)

CHUNK_BYTES = 1 << 20
"""Target bytes of text per chunk. Only a single oversized document makes a chunk much larger."""

CharacterPredicate = Callable[[str], bool]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def is_not_blank(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in " \t\n\v\f\r"


def is_letter(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether the character is a Unicode letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


def text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that each cover about ``size`` bytes, without splitting any text."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes in its ``text`` column."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], size)
    )


def blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Split batches like :func:`chunk_batches`, but also coalesce small ones to ``size`` bytes."""
    pending, pending_bytes = [], 0
    for chunk in chunk_batches(batches, max(size // 8, 1)):
        pending.append(chunk)
        pending_bytes += chunk.nbytes
        if pending_bytes >= size:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges, where ranges ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """The concatenated UTF-8 bytes of a text column. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array):
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.offsets = bounds - bounds[0]
        self._padded = bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]) + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self._eight_from = np.ndarray(
            len(self.data) + 1, "<u8", self._padded, strides=(1,)
        )

    def bytes_in(self, byte_values: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``byte_values``."""
        table = bytes(value in byte_values for value in range(256))
        return np.frombuffer(bytearray(self._padded.translate(table)), bool)[:-8]

    def characters_that(self, predicate: CharacterPredicate) -> np.ndarray:
        """Return a mask of the bytes whose character satisfies ``predicate``."""
        mask = self.bytes_in(bytes(code for code in range(128) if predicate(chr(code))))
        non_ascii = np.flatnonzero(self.data >= 0x80)
        lead_indices = np.flatnonzero(self.data[non_ascii] >= 0xC0)
        widths = np.diff(lead_indices, append=len(non_ascii))
        codes, inverse = np.unique(
            self.head(non_ascii[lead_indices], widths), return_inverse=True
        )
        characters = (code.to_bytes(4, "little").decode()[0] for code in codes.tolist())
        mask[non_ascii] = np.repeat(
            np.fromiter(map(predicate, characters), bool)[inverse], widths
        )
        return mask

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of each character, followed by the length of the data."""
        return np.flatnonzero(np.append((self.data & 0xC0) != 0x80, True))

    def words(self, is_word_character: CharacterPredicate) -> Spans:
        """Return the spans of maximal runs of characters that satisfy ``is_word_character``."""
        in_word = self.characters_that(is_word_character)
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def vocabulary(self, words: Spans) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct strings and each word's index."""
        boundaries = np.zeros(2 * len(words.starts) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = words.starts, words.ends
        buffers = pa.py_buffer(boundaries), pa.py_buffer(self.data)
        gaps_and_words = pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        encoded = gaps_and_words.take(
            np.arange(1, len(gaps_and_words), 2)
        ).dictionary_encode()
        return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy()

    def head(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        return self._eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        lengths = ends - starts
        hashes = (
            splitmix64(self.head(starts, lengths))
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_indices = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_indices] - 1) // 8
        block_starts = concat_ranges(starts[long_indices] + 8, block_counts, 8)
        remaining = np.repeat(ends[long_indices], block_counts) - block_starts
        block_hashes = splitmix64(
            splitmix64(self.head(block_starts, remaining)) + remaining.astype(np.uint64)
        )
        hashes[long_indices] += reduce_rows(
            np.add, block_hashes, lengths_to_offsets(block_counts)
        )
        return hashes


def hash_strings(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    texts = TextBuffer(column)
    return texts.hashes(texts.offsets[:-1], texts.offsets[1:])


def shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each window of ``width`` words, and the per-text offsets.

    A text shorter than ``width`` has one shingle of all its words. A text without words has none.
    """
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width - 1, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return splitmix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, lowercasing A-Z and splitting on ASCII whitespace."""
    texts = TextBuffer(pc.ascii_lower(column))
    words = texts.words(is_not_blank)
    return unique_per_row(
        *shingles(texts.hashes(words.starts, words.ends), words.offsets, width)
    )


def min_hashes(
    hashes: np.ndarray, starts: np.ndarray, num_permutations: int
) -> Iterator[np.ndarray]:
    """Yield each set's 32-bit MinHash under the first ``num_permutations`` of a fixed family.

    The sets are concatenated in ``hashes`` and begin at the offsets in ``starts``. None may be empty.
    """
    hashes32 = hashes.astype(np.uint32)
    permuted = np.empty_like(hashes32)
    for multiplier in (
        splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    ):
        yield np.minimum.reduceat(
            np.multiply(hashes32, multiplier, out=permuted), starts
        )
