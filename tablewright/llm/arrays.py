"""Task-local ragged array utilities. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(
    starts: np.ndarray | int, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``lengths[i]`` elements from ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1] * step, lengths) + np.arange(
        0, offsets[-1] * step, step
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with a ufunc such as ``np.add``. Empty rows reduce to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    reduced[non_empty_rows] = ufunc.reduceat(values, offsets[non_empty_rows])
    return reduced


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search a sorted table, returning the matches' indices in ``values`` and in ``table``."""
    table_indices = np.searchsorted(table, values)
    matches = np.flatnonzero(table_indices < len(table))
    matches = matches[table[table_indices[matches]] == values[matches]]
    return matches, table_indices[matches]


class BitmapHashIndex:
    """:func:`find` with a bitmap prefilter, for hash lookups that mostly miss.

    ``sparsity`` must be a power of two. The bitmap uses between ``sparsity`` and ``2 * sparsity``
    bytes per hash.
    """

    def __init__(self, table: np.ndarray, sparsity: int = 32):
        self.table = table
        self.mask = (sparsity << len(table).bit_length()) - 1
        self.bitmap = np.zeros(self.mask + 1, bool)
        self.bitmap[table & self.mask] = True

    def __call__(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(self.bitmap[(values & self.mask).astype(np.intp)])
        matches, table_indices = find(self.table, values[candidates])
        return candidates[matches], table_indices


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def packed_array(
    offsets: np.ndarray, values: np.ndarray, item: str = "<u4"
) -> pa.BinaryArray:
    """Pack a ragged array into an Arrow binary array, as little-endian uint32 by default."""
    offsets_buffer = pa.array(np.dtype(item).itemsize * offsets, pa.int32()).buffers()[
        1
    ]
    buffers = [None, offsets_buffer, pa.py_buffer(values.astype(item))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_array(
    column: pa.Array | pa.ChunkedArray, item: str = "<u4"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`packed_array` into values and offsets."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    byte_offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], item
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that each total at most ``max_weight``, excluding the last item."""
    bins = lengths_to_offsets(weights)[:-1] // max_weight
    boundaries = np.flatnonzero(np.diff(bins, prepend=-1, append=-1))
    return (slice(start, end) for start, end in pairwise(boundaries.tolist()))
