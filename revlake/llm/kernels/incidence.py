"""Build rows of the document-by-n-gram incidence matrix and multiply its blocks to find similar documents."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from revlake.kernels.union_find import find_component_roots
from revlake.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    slices_by_weight,
    sorted_unique_per_row,
    to_list_array,
)
from revlake.llm.kernels.words import shingle_hashes, word_hashes

ROWS_SCHEMA = (
    "doc_id long, n_shingles long, shared array<long>, n_rarest int, anchor long"
)
LINKS_SCHEMA = "doc_id long, root long, n_links long"

# A dense product computes this many cells in the time a sparse product takes for one pair of entries.
_DENSE_SPEEDUP = 128
_DENSE_COLUMNS = 2048
_PAIRS_PER_BATCH = 1 << 20


def column_sums(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ``docs`` and their document frequencies."""
    _, shingles, _ = _build_shingle_sets(docs, width)
    return np.unique(shingles, return_counts=True)


def shared_rows(
    docs: pa.Table, totals: np.ndarray, width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingles that also occur in another document, rarest first.

    A link requires an overlap of at least ``threshold`` times the document's shingle count, so rows with fewer shared
    shingles are left empty. Every other row shares one of its first ``n_rarest`` shingles with each match (prefix
    filtering). ``anchor`` is the minimum hash of the row's more frequent shingles, which near-duplicates tend to share.
    """
    doc_ids, shingles, sizes = _build_shingle_sets(docs, width)
    frequencies = totals[np.unique(shingles, return_inverse=True)[1]]
    n_shared = row_sums(frequencies > 1, sizes)
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    can_link = n_shared >= min_overlap
    lengths = n_shared * can_link

    shared_idx = np.flatnonzero((frequencies > 1) & np.repeat(can_link, sizes))
    shared_idx = shared_idx[
        np.lexsort((frequencies[shared_idx], lengths_to_row_indices(lengths)))
    ]
    shingles = shingles[shared_idx].view(np.int64)
    frequencies = frequencies[shared_idx]

    starts = lengths_to_offsets(lengths)[:-1][can_link]
    is_frequent = 2 * frequencies >= np.repeat(
        frequencies[starts + lengths[can_link] // 2], lengths[can_link]
    )
    anchors = np.zeros(len(doc_ids), np.int64)
    anchors[can_link] = np.minimum.reduceat(
        np.where(is_frequent, shingles, np.iinfo(np.int64).max), starts
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_shingles": sizes,
            "shared": to_list_array(shingles, lengths),
            "n_rarest": ((n_shared - min_overlap + 1) * can_link).astype(np.int32),
            "anchor": anchors,
        }
    )


def compute_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link a tile's two blocks by Jaccard similarity. Return each linked row's link count and its component's minimum id."""
    tile = tile.sort_by("doc_id")
    doc_ids, sizes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "n_copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    overlaps = overlap_counts(
        from_list_array(tile["shared"].take(left)),
        from_list_array(tile["shared"].take(right)),
    )

    rows, columns = np.nonzero(overlaps)
    a = left[rows]
    b = right[columns]
    n_common = overlaps[rows, columns]
    is_similar = (
        n_common * threshold.denominator
        >= (sizes[a] + sizes[b] - n_common) * threshold.numerator
    )
    is_link = is_similar & ((a < b) | (blocks[a] != blocks[b]))
    a, b = a[is_link], b[is_link]

    n_links = (
        np.bincount(a, n_copies[b], len(tile)) + np.bincount(b, n_copies[a], len(tile))
    ).astype(np.int64)
    roots = doc_ids[find_component_roots(len(tile), a, b)]
    return pa.table({"doc_id": doc_ids, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def overlap_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices, each given as values and row lengths.

    The product is accumulated by column. Sparse columns are expanded into pairs of entries, while columns that are
    frequent in both blocks are multiplied as dense stripes.
    """
    columns = np.intersect1d(left[0], right[0])
    a = _CscBlock(*left, columns)
    b = _CscBlock(*right, columns)
    overlaps = np.zeros((a.n_rows, b.n_rows), np.int64)
    is_dense = a.counts * b.counts * _DENSE_SPEEDUP > overlaps.size
    sparse = np.flatnonzero(~is_dense)
    dense = np.flatnonzero(is_dense)

    for batch in slices_by_weight(
        a.counts[sparse] * b.counts[sparse], _PAIRS_PER_BATCH
    ):
        entry_columns = np.repeat(sparse[batch], a.counts[sparse[batch]])
        flat_idx = np.repeat(
            a.rows_of(sparse[batch]) * b.n_rows, b.counts[entry_columns]
        ) + b.rows_of(entry_columns)
        overlaps += np.bincount(flat_idx, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    for start in range(0, len(dense), _DENSE_COLUMNS):
        stripe = dense[start : start + _DENSE_COLUMNS]
        overlaps += (a.stripe(stripe) @ b.stripe(stripe).T).astype(np.int64)
    return overlaps


class _CscBlock:
    """The selected ``columns`` of a block in compressed sparse column (CSC) format."""

    def __init__(
        self, shingles: np.ndarray, lengths: np.ndarray, columns: np.ndarray
    ) -> None:
        order = np.argsort(shingles)
        self.n_rows = len(lengths)
        self._rows = lengths_to_row_indices(lengths)[order]
        self._starts = np.searchsorted(shingles[order], columns)
        self.counts = (
            np.searchsorted(shingles[order], columns, side="right") - self._starts
        )

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.counts[columns])]

    def stripe(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_rows, len(columns)), np.float32)
        matrix[self.rows_of(columns), lengths_to_row_indices(self.counts[columns])] = 1
        return matrix


def _build_shingle_sets(
    docs: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct document ids, each id's sorted shingle set across all its rows, and the set sizes."""
    docs = docs.sort_by("doc_id")
    doc_ids, n_rows = np.unique(docs["doc_id"].to_numpy(), return_counts=True)
    shingles, counts = shingle_hashes(*word_hashes(docs["text"]), width)
    return doc_ids, *sorted_unique_per_row(shingles, row_sums(counts, n_rows))
