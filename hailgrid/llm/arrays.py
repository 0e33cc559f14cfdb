"""Vectorized NumPy and Arrow helpers for segmented arrays, shared by the Python-side operators."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to zero."""
    dtype = np.uint64 if values.dtype == np.uint64 else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    nonempty = np.flatnonzero(np.diff(offsets))
    sums[nonempty] = np.add.reduceat(values, offsets[nonempty], dtype=dtype)
    return sums


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any ``[start, start + width)``."""
    window_ends = np.zeros(size, np.int64)
    np.maximum.at(window_ends, np.maximum(starts, 0), starts + width)
    return np.maximum.accumulate(window_ends) > np.arange(size)


def seen_before(keys: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate keys, excluding first occurrences."""
    return pd.Series(keys, copy=False).duplicated().to_numpy()


def duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate keys, including first occurrences."""
    return pd.Series(keys, copy=False).duplicated(keep=False).to_numpy()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    column: ArrowColumn, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a string or binary column."""
    column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
    if len(column) == 0:
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column, treating null as empty."""
    column = _combine_chunks(column)
    return column.flatten().to_numpy(), counts_to_offsets(
        column.value_lengths().fill_null(0).to_numpy()
    )


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose size exceeds ``limit`` by at most their last row."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
