"""Helpers for ragged arrays, stored as a flat array of values and an array of row lengths."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths), np.result_type(values, np.int64))
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=sums.dtype
    )
    return sums


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first position and every position where any of ``columns`` changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def sorted_unique_per_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning the values and the new row lengths."""
    values = values.copy()
    for start, end in pairwise(lengths_to_offsets(lengths).tolist()):
        values[start:end].sort()
    is_first = is_run_start(values, lengths_to_row_indices(lengths))
    return values[is_first], row_sums(is_first, lengths)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield one or more consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(weights)])
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_list_array(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )


def to_binary_array(records: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, so Spark can move it without deserializing the records."""
    record_bytes = records.itemsize * int(np.prod(records.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * record_bytes),
        pa.py_buffer(records.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary_array(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and per-value byte lengths of a string or binary array, which must not contain nulls."""
    large_binary = values.cast(pa.large_binary())
    combined = (
        large_binary.combine_chunks()
        if isinstance(large_binary, pa.ChunkedArray)
        else large_binary
    )
    _, offsets, data = combined.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        combined.offset : combined.offset + len(combined) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )
