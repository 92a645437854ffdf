"""Helpers for vectors of equal dimension stored as matrix rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from revlake.llm.kernels.arrays import from_list_array

_ELEMENTS_PER_BATCH = 1 << 17


def embeddings_to_matrix(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty embedding column to a float64 matrix."""
    values, lengths = from_list_array(embeddings)
    return values.reshape(len(lengths), lengths[0]).astype(float)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm, avoiding overflow and underflow when squaring. Zero vectors stay zero."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(vectors.dtype).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def paired_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute ``(left @ right.T)[rows, columns]`` without materializing the full product."""
    products = np.empty(len(rows), left.dtype)
    for batch in batch_slices(len(rows), _ELEMENTS_PER_BATCH // max(left.shape[1], 1)):
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(rows[batch], axis=0),
            right.take(columns[batch], axis=0),
        )
    return products


def batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    batch_size = max(batch_size, 1)
    return (
        slice(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )
