"""Vectorized tokenization and shingling of texts into 64-bit hashes, without creating a Python string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm.kernels.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slices_by_weight,
)

WHITESPACE = b" \t\n\v\f\r"

# Process text in slices of this size so that the working set fits in the CPU cache.
_SLICE_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """Byte offsets of the words in each text, split on ``separators``. A null text has no words."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ) -> None:
        empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
        data, sizes = from_binary_array(
            pc.binary_join_element_wise(texts.fill_null(empty), empty, space)
        )
        self.data = data.tobytes()
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, lengths_to_offsets(sizes)))

    def cut(self, max_bytes: int) -> np.ndarray:
        """Split words longer than ``max_bytes`` in place, and return a mask of the words produced by a split."""
        n_pieces = (self.ends - self.starts - 1) // max_bytes + 1
        self.starts = np.repeat(self.starts, n_pieces) + max_bytes * concat_ranges(
            0, n_pieces
        )
        self.ends = np.minimum(np.repeat(self.ends, n_pieces), self.starts + max_bytes)
        self.counts = row_sums(n_pieces, self.counts)
        return np.repeat(n_pieces > 1, n_pieces)

    def hashes(self) -> np.ndarray:
        """Hash each word after ASCII lowercasing. Words are read in 8-byte chunks."""
        sizes = self.ends - self.starts
        n_chunks = (sizes + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        windows = np.ndarray(
            len(self.data), "<u8", self.data.lower() + bytes(8), strides=(1,)
        )
        chunks = windows[np.repeat(self.starts, n_chunks) + chunk_offsets]
        excess_bytes = np.maximum(chunk_offsets + 8 - np.repeat(sizes, n_chunks), 0)
        chunks <<= (excess_bytes << 3).view(np.uint64)
        sums = np.add.reduceat(
            combine(chunk_offsets.view(np.uint64), chunks),
            lengths_to_offsets(n_chunks)[:-1],
        )
        return combine(sizes.view(np.uint64), sums)


def text_slices(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split ``texts`` into slices of about ``n_bytes`` to bound memory use. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in slices_by_weight(sizes, n_bytes))


def word_hashes(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    slices = (Words(text_slice, separators) for text_slice in text_slices(texts))
    hashes, counts = zip(*((words.hashes(), words.counts) for words in slices))
    return np.concatenate(hashes), np.concatenate(counts)


def shingle_hashes(
    words: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, and the shingle count of each text.

    A text with at least one word but fewer than ``width`` yields a single shingle.
    """
    starts = lengths_to_offsets(counts + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], counts)] = words
    rolling_hashes = padded[:-width].copy()
    for offset in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[offset : offset - width]
    n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
    return (
        _splitmix64_finalize(rolling_hashes[concat_ranges(starts[:-1], n_shingles)]),
        n_shingles,
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return an order-sensitive hash of each pair of elements."""
    return _splitmix64_finalize(first * _HASH_MULTIPLIER + second)


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
