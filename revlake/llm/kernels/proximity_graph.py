"""Per-shard vector kernels: k-means clustering, proximity graph construction with RobustPrune, and range search."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from revlake.kernels.union_find import find_component_roots
from revlake.llm.kernels.arrays import (
    from_list_array,
    is_run_start,
    lengths_to_row_indices,
    row_sums,
    to_list_array,
)
from revlake.llm.kernels.matrices import (
    batch_slices,
    embeddings_to_matrix,
    paired_dot_products,
    l2_normalize,
)

CENTROIDS_SCHEMA = "cluster long, centres binary"
ASSIGNMENTS_SCHEMA = "children array<long>, is_central boolean"
ADJACENCY_SCHEMA = "neighbours array<long>, n_close int"
LINKS_SCHEMA = "vec_id long, root long, n_links long"

_K_MEANS_STEPS = 6
# Prune a candidate if a selected neighbour is closer to it than the source node is, by this factor.
_ALPHA = 1.2
# Size of the pruning candidate pool, as a multiple of the maximum degree.
_CANDIDATES_PER_EDGE = 2
# Search radius as a multiple of the threshold angle. It is wider because the path to a match may leave the range.
_RADIUS_FACTOR = 1.5
_FLOAT32_TOLERANCE = 1e-4
_ELEMENTS_PER_BATCH = 1 << 18


def fit_centroids(sample: pa.Table, threshold: float) -> pa.Table:
    """Fit spherical k-means centroids to a sample of one cluster.

    To avoid splitting a group of near-duplicates, no two seeds may meet the similarity threshold, and the centroids
    of compact clusters must be more than twice the threshold angle apart.
    """
    points = _to_unit_vectors(
        sample.sort_by([(name, "ascending") for name in ("core", "draw", "vec_id")])
    )
    centroids = _select_dissimilar_points(
        points, sample["n_centres"][0].as_py(), _min_cosine_for_hops(1, threshold)
    )
    for _ in range(_K_MEANS_STEPS):
        nearest = (points @ centroids.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(is_run_start(nearest[order]))
        means = (
            np.add.reduceat(points[order], starts)
            / np.diff(starts, append=len(points)).astype(np.float32)[:, None]
        )
        is_compact = np.linalg.norm(means, axis=1) >= _min_cosine_for_hops(1, threshold)
        compact = _select_dissimilar_points(
            l2_normalize(means[is_compact]),
            len(means),
            _min_cosine_for_hops(2, threshold),
        )
        centroids = np.vstack([compact, l2_normalize(means[~is_compact])])
    return pa.table(
        {"cluster": sample["cluster"][:1], "centres": [centroids.tobytes()]}
    )


def assign_nearest_centroids(
    rows: pa.Table, centroid_table: pa.Table, overlap: int, threshold: float
) -> pa.Table:
    """Add a ``children`` column with the child clusters assigned to each row, nearest first.

    A row gets at most ``overlap`` assignments in its home cluster and half as many elsewhere. Child clusters too far
    away to contain a match are skipped. ``is_central`` flags rows within half the threshold angle of the nearest
    centroid.
    """
    if not len(rows) or not len(centroid_table):
        single_child = to_list_array(
            np.zeros(len(rows), np.int64), np.ones(len(rows), np.int64)
        )
        return rows.append_column("children", single_child).append_column(
            "is_central", [np.zeros(len(rows), bool)]
        )
    points = _to_unit_vectors(rows)
    centroids = np.frombuffer(centroid_table["centres"][0].as_py(), np.float32).reshape(
        -1, points.shape[1]
    )
    cosines = points @ centroids.T
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
    cosines = np.take_along_axis(cosines, nearest, axis=1)
    centroid_distances = _cosine_to_euclidean(
        (centroids @ centroids.T)[nearest[:, :1], nearest]
    )
    is_assigned = (
        cosines[:, :1] - cosines
        <= centroid_distances * _cosine_to_euclidean(threshold) + _FLOAT32_TOLERANCE
    )
    is_assigned[~rows["is_home"].to_numpy(), max(overlap // 2, 1) :] = False
    is_central = (
        cosines[:, 0] >= math.cos(math.acos(threshold) / 2) + _FLOAT32_TOLERANCE
    )
    children = to_list_array(nearest[is_assigned], is_assigned.sum(axis=1))
    return rows.append_column("children", children).append_column(
        "is_central", [is_central]
    )


def build_adjacency_lists(shard: pa.Table, degree: int, threshold: float) -> pa.Table:
    """Replace each embedding with its ``neighbours`` in the shard, nearest first.

    ``n_close`` counts the neighbours within the threshold angle. Most edges come from the nearest vectors. A quarter
    are long-range edges chosen from a random sample, so that a search can cross the shard quickly.
    """
    shard = shard.sort_by("vec_id")
    points = _to_unit_vectors(shard)
    ids = shard["vec_id"].to_numpy()
    rng = np.random.default_rng(0)
    n_random = degree // 4
    n_nearest = min(_CANDIDATES_PER_EDGE * (degree - n_random) + 1, len(points))
    neighbours, n_close = [], []
    for batch in batch_slices(
        len(points),
        4 * _ELEMENTS_PER_BATCH // max(len(points), n_nearest * points.shape[1]),
    ):
        nodes, cosines = np.arange(batch.start, batch.stop), points[batch] @ points.T
        nearest = np.argpartition(cosines, -n_nearest, axis=1)[:, -n_nearest:]
        sampled = rng.integers(
            len(points), size=(len(nodes), _CANDIDATES_PER_EDGE * n_random)
        )
        edges = np.hstack(
            [
                robust_prune(points, nodes, *args)
                for args in ((nearest, degree - n_random), (sampled, n_random))
            ]
        )
        rows, targets = edges[:, np.lexsort((-cosines[tuple(edges)], edges[0]))]
        neighbours.append(
            to_list_array(ids[targets], np.bincount(rows, minlength=len(nodes)))
        )
        n_close.append(
            np.bincount(
                rows[cosines[rows, targets] >= _min_cosine_for_hops(1, threshold)],
                minlength=len(nodes),
            )
        )
    adjacency = shard.drop_columns("embedding").append_column(
        "neighbours", pa.concat_arrays(neighbours)
    )
    return adjacency.append_column(
        "n_close", [np.concatenate(n_close).astype(np.int32)]
    )


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select up to ``degree`` edges per node, returned as two rows: indices into ``nodes``, and edge targets.

    Candidates are visited nearest first. Each selected one prunes the later candidates that are closer to it than
    to the source node by a factor of ``_ALPHA``.
    """
    distances = _cosine_to_euclidean(
        (points[candidates] @ points[nodes, :, None])[..., 0]
    )
    order = np.argsort(distances, axis=1, kind="stable")
    candidates, distances = (
        np.take_along_axis(values, order, axis=1) for values in (candidates, distances)
    )
    vectors = points[candidates]
    dominates = (
        _ALPHA * _cosine_to_euclidean(vectors @ vectors.transpose(0, 2, 1))
        < distances[:, None, :]
    )
    is_selected = candidates != nodes[:, None]
    for rank in range(candidates.shape[1]):
        is_selected[:, rank + 1 :] &= ~(
            is_selected[:, rank, None] & dominates[:, rank, rank + 1 :]
        )
    rows, ranks = np.nonzero(is_selected & (is_selected.cumsum(axis=1) <= degree))
    return np.stack([rows, candidates[rows, ranks]])


class Graph:
    """Undirected graph of the merged adjacency lists, restricted to a shard's ``nodes``, with one bitset per node."""

    def __init__(self, nodes: pa.Table) -> None:
        self._ids = nodes["vec_id"].to_numpy()
        self._points = _to_unit_vectors(nodes)
        self._medoid = (self._points @ self._points.mean(axis=0)).argmax()
        is_edge = _membership_matrix(nodes["neighbours"], self._ids)
        self._edges = _pack_bits(is_edge | is_edge.T)

    def range_search(
        self, queries: pa.Table, beam: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of pairs found within the search radius, using single precision.

        Each query runs a beam search from the medoid, expanding its best candidate until that is no better than the
        top ``beam`` nodes already expanded. Nodes within the radius are always expanded, so the search scales with
        the number of matches and results are not capped. The query's close neighbours are additional entry points.
        """
        points = _to_unit_vectors(queries)
        min_cosine = _min_cosine_for_hops(_RADIUS_FACTOR, threshold)
        frontier = np.full((len(points), len(self._ids)), -np.inf, np.float32)
        beam_scores = np.full((len(points), beam), -np.inf, np.float32)
        is_entry_point = _membership_matrix(queries["close"], self._ids)
        is_entry_point[:, self._medoid] = True
        visited = _pack_bits(is_entry_point)
        active = np.arange(len(points))
        matches = []
        rows, nodes = np.nonzero(is_entry_point)
        while len(rows) or len(active):
            cosines = paired_dot_products(points, rows, self._points, nodes)
            in_range = cosines >= min_cosine
            frontier[rows, nodes] = np.where(in_range, -np.inf, cosines)
            rows, nodes = rows[in_range], nodes[in_range]
            matches.append((rows, nodes))

            best = frontier[active].argmax(axis=1)
            worst = beam_scores[active].argmin(axis=1)
            improves_beam = frontier[active, best] > beam_scores[active, worst]
            active = active[improves_beam]
            best = best[improves_beam]
            worst = worst[improves_beam]
            beam_scores[active, worst], frontier[active, best] = (
                frontier[active, best],
                -np.inf,
            )

            neighbours = np.zeros_like(visited)
            starts = np.flatnonzero(is_run_start(rows))
            neighbours[rows[starts]] = np.bitwise_or.reduceat(
                self._edges[nodes], starts
            )
            neighbours[active] |= self._edges[best]
            rows, nodes = _set_bit_indices(neighbours & ~visited)
            visited |= neighbours
        return tuple(map(np.concatenate, zip(*matches)))


def compute_tile_links(tile: pa.Table, beam: int, threshold: float) -> pa.Table:
    """Return the link count and connected component root of each vector with a link owned by this tile.

    Links are weighted by the other vector's ``n_copies``. The root is the smallest id in the component.
    """
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for queries, nodes in _iter_verified_links(tile, beam, threshold):
        np.add.at(n_links, queries, n_copies[nodes])
        np.add.at(n_links, nodes, n_copies[queries])
        roots = find_component_roots(len(ids), roots[queries], roots[nodes])[roots]
    return pa.table({"vec_id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def brute_force_links(
    rows: pa.Table, ids: np.ndarray, query_vectors: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Count each query's exact links to other ``rows``, weighted by ``n_copies``, omitting queries with none."""
    vectors = l2_normalize(embeddings_to_matrix(rows["embedding"]))
    n_links = np.zeros(len(ids), np.int64)
    row_ids = rows["vec_id"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    for batch in batch_slices(len(rows), 4 * _ELEMENTS_PER_BATCH // len(ids)):
        matches, queries = np.divmod(
            np.flatnonzero(vectors[batch] @ query_vectors.T >= threshold), len(ids)
        )
        np.add.at(
            n_links,
            queries,
            n_copies[batch][matches] * (row_ids[batch][matches] != ids[queries]),
        )
    return pa.record_batch(
        {"vec_id": ids[n_links > 0], "n_links": n_links[n_links > 0]}
    )


def _iter_verified_links(
    tile: pa.Table, beam: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) row indices whose exact cosine similarity meets ``threshold``.

    To avoid double counting, a link belongs to the lowest-numbered cluster in which either endpoint can find the
    other. If both can, the endpoint with the smaller id reports it.
    """
    node_rows, query_rows = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_node", "is_query")
    )
    if not len(node_rows):
        return
    cluster, (clusters, n_clusters) = tile["cluster"][0].as_py(), from_list_array(
        tile["clusters"]
    )
    is_non_member = row_sums(clusters == cluster, n_clusters) == 0
    lower_clusters = np.unique(clusters[clusters < cluster])
    member_bits, probe_bits = (
        _pack_bits(_membership_matrix(tile[name], lower_clusters))
        for name in ("clusters", "visits")
    )
    # Links within a core are counted without a search. Vectors with no core get NaN, which never compares equal.
    cores = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy(zero_copy_only=False)
    )
    vectors = embeddings_to_matrix(tile["embedding"])
    # Scaling by a power of two is exact and keeps the squared norms of extreme vectors finite.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    graph = Graph(tile.take(node_rows))

    for batch in batch_slices(len(query_rows), _ELEMENTS_PER_BATCH // len(node_rows)):
        query_indices, node_indices = graph.range_search(
            tile.take(query_rows[batch]), beam, threshold
        )
        queries = query_rows[batch][query_indices]
        nodes = node_rows[node_indices]
        is_owned = ((queries < nodes) | is_non_member[queries]) & (
            cores[queries] != cores[nodes]
        )
        for member_of, probes in zip(member_bits.T, probe_bits.T):
            is_owned &= (
                probes[queries] & member_of[nodes] | probes[nodes] & member_of[queries]
                == 0
            )
        queries = queries[is_owned]
        nodes = nodes[is_owned]
        cosines = paired_dot_products(vectors, queries, vectors, nodes) / np.sqrt(
            sq_norms[queries] * sq_norms[nodes]
        )
        yield queries[cosines >= threshold], nodes[cosines >= threshold]


def _select_dissimilar_points(
    points: np.ndarray, max_points: int, max_cosine: float
) -> np.ndarray:
    """Greedily select up to ``max_points`` points in order, keeping pairwise similarity below ``max_cosine``."""
    is_eligible = np.ones(len(points), bool)
    selected = []
    while len(selected) < max_points and is_eligible.any():
        selected.append(is_eligible.argmax())
        is_eligible &= points @ points[selected[-1]] < max_cosine
        is_eligible[selected[-1]] = False
    return points[selected]


def _membership_matrix(lists: pa.ChunkedArray, sorted_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking which of ``sorted_ids`` each list contains."""
    values, lengths = from_list_array(lists)
    is_match = np.isin(values, sorted_ids)
    is_member = np.zeros((len(lengths), len(sorted_ids)), bool)
    is_member[
        lengths_to_row_indices(lengths)[is_match],
        np.searchsorted(sorted_ids, values[is_match]),
    ] = True
    return is_member


def _to_unit_vectors(rows: pa.Table) -> np.ndarray:
    return l2_normalize(embeddings_to_matrix(rows["embedding"])).astype(np.float32)


def _cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _min_cosine_for_hops(n_hops: float, threshold: float) -> float:
    """Return the cosine of ``n_hops`` times the threshold angle, minus a float32 rounding tolerance."""
    return math.cos(min(n_hops * math.acos(threshold), math.pi)) - _FLOAT32_TOLERANCE


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64))), axis=1).view(
        np.uint64
    )


def _set_bit_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the set bits in the output of :func:`_pack_bits`, in row-major order."""
    word_indices = np.flatnonzero(words)
    bits = np.flatnonzero(
        np.unpackbits(words.ravel()[word_indices].view(np.uint8)).view(bool)
    )
    return np.divmod(word_indices[bits >> 6] * 64 + (bits & 63), 64 * words.shape[1])
