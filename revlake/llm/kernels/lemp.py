"""Exact maximum inner product search (LEMP) over one shard, within score bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from revlake.llm.kernels.matrices import (
    batch_slices,
    embeddings_to_matrix,
    paired_dot_products,
    l2_normalize,
)

RESULTS_SCHEMA = "anchor_id long, band int, vec_id long, score long"

_FOCUS_COORDINATES = 4
# A bucket ends where norms drop below this fraction of its maximum. The first buckets are small to set thresholds early.
_MIN_NORM_RATIO = 0.9
_LEAST_BUCKET_ROWS, _MOST_BUCKET_ROWS = 32, 2048
_PAIRS_PER_BATCH = 1 << 19
# Once an anchor's ranges cover this fraction of a bucket, a masked matrix product is faster than scoring individual pairs.
_DENSITY_THRESHOLD = 1 / 16
# Widen cosine bounds by far more than their rounding error, so vectors on a range boundary are never pruned.
_TOLERANCE = 1e-9
_FLOAT64_EXACT_LIMIT = 2.0**52


class Bucket:
    """Integer vectors of similar norm, indexed by one sorted list of normalized values per coordinate."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._integers = vectors.astype(np.int64)
        self._longest = np.linalg.norm(vectors, axis=1).max()
        coordinates = np.ascontiguousarray(l2_normalize(vectors).T)
        self._members = np.argsort(coordinates, axis=1)
        self._places = np.empty(coordinates.shape, np.int16)
        np.put_along_axis(self._places, self._members, np.arange(len(vectors)), axis=1)
        values = np.take_along_axis(coordinates, self._members, axis=1)
        self._lists = _offset_by_coordinate(
            np.arange(len(coordinates))[:, None], values
        ).ravel()

    def scores_from(
        self, anchors: np.ndarray, focus: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, member index and score of every pair that meets the anchor's threshold."""
        starts, ends = self.feasible_ranges(anchors, focus, thresholds)
        is_dense = (ends - starts).min(axis=1) > _DENSITY_THRESHOLD * len(self._vectors)
        results = []
        for mask, verify in (
            (is_dense, self._verify_masked),
            (~is_dense, self._verify_listed),
        ):
            rows, members, scores = verify(
                *(values[mask] for values in (anchors, thresholds, focus, starts, ends))
            )
            results.append((np.flatnonzero(mask)[rows], members, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def feasible_ranges(
        self, anchors: np.ndarray, focus: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the [start, end) range of each ``focus`` coordinate's sorted list whose members can meet the threshold.

        Even the member with the largest norm must lie within a maximum angle of the anchor. Its angle to a coordinate
        axis differs from the anchor's by at most that much, which bounds its value on that coordinate.
        """
        norms = np.maximum(np.linalg.norm(anchors, axis=1, keepdims=True), 1)
        min_cosines = thresholds[:, None] / (norms * max(self._longest, 1)) - _TOLERANCE
        min_cosines[thresholds <= 0] = -1
        max_delta = np.arccos(np.clip(min_cosines, -1, 1))
        angles = np.arccos(
            np.clip(np.take_along_axis(anchors, focus, axis=1) / norms, -1, 1)
        )
        bounds = (
            np.cos(np.minimum(angles + max_delta, np.pi)) - _TOLERANCE,
            np.cos(np.maximum(angles - max_delta, 0)) + _TOLERANCE,
        )
        starts, ends = (
            np.searchsorted(self._lists, _offset_by_coordinate(focus, bound))
            for bound in bounds
        )
        list_offsets = focus * len(self._vectors)
        return (
            starts - list_offsets,
            np.where(min_cosines > 1, starts, ends) - list_offsets,
        )

    def candidates(
        self, focus: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each anchor with the members that lie in all its ranges, scanning only the narrowest range."""
        narrowest = np.arange(len(focus)), (ends - starts).argmin(axis=1)
        sizes = (ends - starts)[narrowest]
        rows = lengths_to_row_indices(sizes)
        members = self._members[
            focus[narrowest][rows], concat_ranges(starts[narrowest], sizes)
        ]
        for coordinate, start, end in zip(focus.T, starts.T, ends.T):
            ranks = self._places[coordinate[rows], members]
            in_range = (start[rows] <= ranks) & (ranks < end[rows])
            rows, members = rows[in_range], members[in_range]
        return rows, members

    def _verify_listed(
        self, anchors: np.ndarray, thresholds: np.ndarray, *ranges: np.ndarray
    ) -> tuple:
        rows, members = self.candidates(*ranges)
        scores = paired_dot_products(
            anchors.astype(np.int64), rows, self._integers, members
        )
        meets_threshold = scores >= thresholds[rows]
        return rows[meets_threshold], members[meets_threshold], scores[meets_threshold]

    def _verify_masked(
        self, anchors: np.ndarray, thresholds: np.ndarray, *ranges: np.ndarray
    ) -> tuple:
        is_candidate = np.ones((len(anchors), len(self._vectors)), bool)
        for coordinate, start, end in zip(*(values.T for values in ranges)):
            ranks = self._places[coordinate]
            is_candidate &= (start.astype(np.int16)[:, None] <= ranks) & (
                ranks < end.astype(np.int16)[:, None]
            )
        if (
            np.linalg.norm(anchors, axis=1).max(initial=0) * self._longest
            < _FLOAT64_EXACT_LIMIT
        ):
            scores = anchors @ self._vectors.T
        else:
            scores = anchors.astype(np.int64) @ self._integers.T
        flat_idx = np.flatnonzero(
            is_candidate & (scores >= thresholds.astype(scores.dtype)[:, None])
        )
        return *np.divmod(flat_idx, len(self._vectors)), scores.ravel()[
            flat_idx
        ].astype(np.int64)


class _TopKTracker:
    """Track the running top ``k`` per anchor and band. Once a band is full, its lower bound rises to the k-th score."""

    def __init__(self, anchors: pa.Table, k: int) -> None:
        (floors, self._n_bands), (self._ceilings, _) = from_list_array(
            anchors["floors"]
        ), from_list_array(anchors["ceilings"])
        self._floors, self._first_bands, self._k = (
            floors.copy(),
            lengths_to_offsets(self._n_bands)[:-1],
            k,
        )
        self._anchor_ids = anchors["vec_id"].to_numpy()
        self._entries = np.empty((3, 0), np.int64)

    def thresholds(self) -> np.ndarray:
        """Return, for each anchor, the minimum score that can still enter one of its bands."""
        return np.minimum.reduceat(self._floors, self._first_bands)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        bands = concat_ranges(self._first_bands[anchor_idx], self._n_bands[anchor_idx])
        ids, scores = (
            np.repeat(values, self._n_bands[anchor_idx]) for values in (ids, scores)
        )
        in_band = (self._floors[bands] <= scores) & (scores <= self._ceilings[bands])
        bands, ids, scores = entries = np.hstack(
            [self._entries, [bands[in_band], ids[in_band], scores[in_band]]]
        )
        order = np.lexsort((ids, -scores, bands))
        ranks = concat_ranges(1, np.bincount(bands))
        self._entries, kth_idx = (
            entries[:, order[ranks <= self._k]],
            order[ranks == self._k],
        )
        self._floors[bands[kth_idx]] = scores[kth_idx]

    def table(self) -> pa.Table:
        bands, ids, scores = self._entries
        anchor_idx = lengths_to_row_indices(self._n_bands)[bands]
        band_numbers = (bands - self._first_bands[anchor_idx]).astype(np.int32)
        return pa.table(
            {
                "anchor_id": self._anchor_ids[anchor_idx],
                "band": band_numbers,
                "vec_id": ids,
                "score": scores,
            }
        )


def search_shard(
    shard: pa.Table, anchors: pa.Table, *, scale: float, k: int, differing: str
) -> pa.Table:
    """Return the top ``k`` rows per anchor and band, excluding rows that match the anchor on the ``differing`` column."""
    if not len(shard) or not len(anchors):
        return _TopKTracker(anchors.slice(0, 0), k).table()
    vectors = _quantize_vectors(shard, scale)
    ids = shard["vec_id"].to_numpy()
    categories = shard[differing].unique()
    labels, anchor_labels = (
        pc.index_in(table[differing], categories).fill_null(-1).to_numpy()
        for table in (shard, anchors)
    )
    candidates = _prune_duplicate_vectors(vectors, ids, labels, k)
    buckets = [
        (members, Bucket(vectors[members]))
        for members in _bucket_by_norm(vectors, candidates)
    ]

    results = []
    for batch in batch_slices(
        len(anchors), _PAIRS_PER_BATCH // min(len(shard), _MOST_BUCKET_ROWS)
    ):
        queries = _quantize_vectors(anchors[batch], scale)
        top_k = _TopKTracker(anchors[batch], k)
        focus = select_focus_coordinates(queries)
        for members, bucket in buckets:
            rows, member_idx, scores = bucket.scores_from(
                queries, focus, top_k.thresholds()
            )
            label_differs = anchor_labels[batch][rows] != labels[members[member_idx]]
            top_k.offer(
                rows[label_differs],
                ids[members[member_idx[label_differs]]],
                scores[label_differs],
            )
        results.append(top_k.table())
    return pa.concat_tables(results)


def select_focus_coordinates(anchors: np.ndarray) -> np.ndarray:
    """Select each anchor's largest-magnitude coordinates, since those give the narrowest ranges."""
    return np.argsort(-np.abs(anchors), axis=1)[:, :_FOCUS_COORDINATES]


def _quantize_vectors(rows: pa.Table, scale: float) -> np.ndarray:
    """Quantize embeddings to integers stored as doubles. Empty vectors become a single zero, which leaves scores unchanged."""
    vectors = np.floor(embeddings_to_matrix(rows["embedding"]) * scale)
    return vectors if vectors.shape[1] else np.zeros((len(rows), 1))


def _prune_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the row indices of the ``k`` lowest ids per (vector, label). Other duplicates cannot reach the top ``k``."""
    rows = np.column_stack([vectors, labels])
    _, group_ids = np.unique(
        rows.view(f"V{rows.itemsize * rows.shape[1]}").ravel(), return_inverse=True
    )
    return np.lexsort((ids, group_ids))[concat_ranges(0, np.bincount(group_ids)) < k]


def _bucket_by_norm(vectors: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield buckets of ``rows`` in descending order of norm."""
    neg_norms = -np.linalg.norm(vectors[rows], axis=1)
    rows = rows[np.argsort(neg_norms)]
    neg_norms = np.sort(neg_norms)
    start = 0
    while start < len(rows):
        n_similar = (
            np.searchsorted(neg_norms, neg_norms[start] * _MIN_NORM_RATIO, side="right")
            - start
        )
        size = max(_LEAST_BUCKET_ROWS, min(n_similar, 3 * start, _MOST_BUCKET_ROWS))
        yield rows[start : start + size]
        start += size


def _offset_by_coordinate(coordinates: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Shift values in [-1, 1] into a disjoint range per coordinate, so one binary search covers all sorted lists."""
    return values + 4 * coordinates
