"""Content-defined chunking: boundaries depend on local bytes, so an edit does not affect distant chunks."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from revlake.kernels.values import python_values

WINDOW_BYTES = 16

# The gear hash shifts left and adds one entry per byte, so each byte drops out of the 16-bit hash after one window.
_GEAR_TABLE = np.array([zlib.crc32(bytes([byte])) for byte in range(256)]).astype(
    np.uint16
)
_BYTES_PER_BATCH = 1 << 20


def content_defined_chunks(text: Column, chunk_bytes: int) -> Column:
    """Split the UTF-8 bytes of ``text`` into contiguous chunks. Null or empty text yields no chunks.

    A *candidate* boundary follows each window whose hash is below a threshold, about one in ``chunk_bytes``. It is
    skipped if the previous candidate is less than ``chunk_bytes // 4`` away. Chunks longer than ``4 * chunk_bytes``
    are then split at multiples of that length.
    """
    if not WINDOW_BYTES <= chunk_bytes <= 1 << 16:
        raise ValueError(
            f"chunk_bytes must be from {WINDOW_BYTES} to {1 << 16}, not {chunk_bytes}"
        )

    def chunk_batch(texts: pa.Array) -> pa.Array:
        contents = [text or b"" for text in python_values(texts)]
        sizes = np.array([len(text) for text in contents], np.int64)
        starts = np.unique(sizes.cumsum() // _BYTES_PER_BATCH, return_index=True)[
            1
        ].tolist()
        sub_batches = (
            slice(start, end)
            for start, end in zip(starts, [*starts[1:], len(contents)])
        )
        return pa.concat_arrays(
            [
                _split_into_chunks(b"".join(contents[batch]), sizes[batch], chunk_bytes)
                for batch in sub_batches
            ]
        )

    return arrow_udf(chunk_batch, "array<binary>").asNondeterministic()(
        text.cast("binary")
    )


def _split_into_chunks(data: bytes, sizes: np.ndarray, chunk_bytes: int) -> pa.Array:
    hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    span = 1
    while span < WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    text_offsets = np.cumsum([0, *sizes])
    candidates = np.flatnonzero(hashes < (1 << 16) // chunk_bytes) + 1
    text_ids = np.searchsorted(text_offsets, candidates) - 1
    candidates, text_ids = (
        values[candidates - text_offsets[text_ids] >= WINDOW_BYTES]
        for values in (candidates, text_ids)
    )
    is_boundary = (np.diff(candidates, prepend=0) >= chunk_bytes // 4) | (
        np.diff(text_ids, prepend=-1) > 0
    )

    boundaries, max_bytes = (
        np.union1d(text_offsets, candidates[is_boundary]),
        4 * chunk_bytes,
    )
    forced_boundaries = (
        np.arange(boundaries[i], boundaries[i + 1], max_bytes)
        for i in np.flatnonzero(np.diff(boundaries) > max_bytes)
    )
    boundaries = np.unique(np.concatenate([boundaries, *forced_boundaries])).astype(
        np.int32
    )
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets).astype(np.int32), chunks
    )
