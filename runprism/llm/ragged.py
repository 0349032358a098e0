"""Task-local ragged arrays: variable-length rows stored as a flat `values` array and row offsets (`bounds`)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has `lengths[i]` values beginning at `starts[i]` and spaced by `step`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(0, bounds[-1] * step, step) + np.repeat(
        starts - bounds[:-1] * step, lengths
    )


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reduce each row to a single value with `ufunc`. Empty rows give 0."""
    is_nonempty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the new values and bounds."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    run_starts = run_bounds(values, row_indices(bounds))[:-1]
    return values[run_starts], np.searchsorted(run_starts, bounds)


def stretches(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size exceeds `limit` by at most the size of their last row."""
    slice_bounds = run_bounds(lengths_to_bounds(sizes)[:-1] // limit).tolist()
    return map(slice, slice_bounds, slice_bounds[1:])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value so that Spark can transfer it without per-element serialization."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
