"""Random-projection trees: a routing tree that assigns vectors to cells, and per-shard forests for ANN search."""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    to_list_array,
)
from revlake.llm.kernels.matrices import l2_normalize

FORESTS_SCHEMA = "cell int, shard int, n_dimensions int, n_vectors long, forest binary"
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, n_leaves long, cell int"
ALL_LEAVES = 1 << 62

_FORESTS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["cell", "shard", "n_dimensions"], pa.int32())
    | {"n_vectors": pa.int64(), "forest": pa.binary()}
)
_NEIGHBOURS_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "n_leaves": pa.int64(),
    }
)
# Number of queries sampled to calibrate recall, and number of array elements held in memory per batch.
_CALIBRATION_QUERIES = 128
_ELEMENTS_PER_BATCH = 1 << 22
# The routing tree does not split a cell with this many sampled vectors or fewer.
_SAMPLES_PER_CELL = 8


class Forest(NamedTuple):
    """Balanced trees of equal depth in heap layout: the root is node 1 and the children of node n are 2n and 2n + 1."""

    vectors: np.ndarray
    """Deduplicated vectors, so all duplicates of a vector share one slot in a tree."""
    n_copies: np.ndarray
    ids: np.ndarray
    """Ids grouped in the order of ``vectors``, ascending within each group."""
    normals: np.ndarray
    """Normals of the splitting hyperplanes, indexed by tree and node."""
    cuts: np.ndarray
    leaves: np.ndarray
    """Vector indices for each leaf of every tree, padded with -1."""


def build_routing_tree(sample: pa.Table, n_cells: int, seed: int) -> Forest:
    """Fit one tree's hyperplanes to the normalized sample vectors of the most common dimension. Each leaf is a cell."""
    fallback = 1, np.zeros(1, np.int64), np.ones((1, 1))
    _, ids, vectors = max(
        _group_by_dimension(sample), key=lambda group: len(group[1]), default=fallback
    )
    leaf_size = max(_SAMPLES_PER_CELL, math.ceil(len(ids) / n_cells))
    tree = build_forest(
        ids, l2_normalize(vectors), 1, leaf_size, np.random.default_rng(seed)
    )
    return tree._replace(
        vectors=vectors[:0], n_copies=ids[:0], ids=ids[:0], leaves=tree.leaves[:, :0]
    )


def find_nearest_cells(
    embeddings: pa.Array, routing_tree: Forest, n_probes: int
) -> pa.Array:
    """Return each vector's top ``n_probes`` cells, its own first. Vectors of other dimensions share one overflow cell."""
    values, lengths = from_list_array(pa.chunked_array([embeddings]))
    is_routable = lengths == routing_tree.vectors.shape[1]
    vectors = (
        values[np.repeat(is_routable, lengths)]
        .reshape(-1, routing_tree.vectors.shape[1])
        .astype(float)
    )
    cell_counts = np.where(is_routable, n_probes, 1)
    cells = np.full(cell_counts.sum(), len(routing_tree.leaves), np.int32)
    if len(vectors):
        batches = slices_by_weight(
            np.full(len(vectors), n_probes * len(routing_tree.leaves).bit_length()),
            _ELEMENTS_PER_BATCH,
        )
        top_cells = np.vstack(
            [
                _select_top_leaves(routing_tree, vectors[batch], n_probes)
                for batch in batches
            ]
        )
        cells[np.repeat(is_routable, cell_counts)] = top_cells.ravel()
    return to_list_array(cells, cell_counts)


def serialize_routing_tree(routing_tree: Forest) -> pa.Table:
    """Serialize the routing tree as a row of the forests table with a null cell."""
    return pa.Table.from_pylist(
        [_serialize_forest(routing_tree)], _FORESTS_ARROW_SCHEMA
    )


def build_forests(rows: pa.Table, n_trees: int, leaf_size: int, seed: int) -> pa.Table:
    """Build one forest for each distinct vector dimension in a shard."""
    shard_key = {name: rows[name][0].as_py() for name in ("cell", "shard")}
    records = []
    for _, ids, vectors in _group_by_dimension(rows):
        rng = np.random.default_rng([seed, *shard_key.values()])
        records.append(
            shard_key
            | _serialize_forest(build_forest(ids, vectors, n_trees, leaf_size, rng))
        )
    return pa.Table.from_pylist(records, _FORESTS_ARROW_SCHEMA)


def deserialize_forest(serialized: bytes) -> Forest:
    return Forest(**np.load(io.BytesIO(serialized)))


def search_forests(
    cell: pa.Scalar,
    forests: pa.Table,
    queries: pa.Table,
    k: int,
    *,
    n_leaves: int = 0,
    recall: float = 1,
) -> pa.Table:
    """Return each query's approximate top ``k`` in one shard of ``cell``, with the number of leaves visited to find each.

    Each query visits ``n_leaves`` leaves if set, and otherwise enough leaves to reach ``recall`` within this shard.
    """
    forests_by_dim = dict(
        zip(forests["n_dimensions"].to_pylist(), forests["forest"].to_pylist())
    )
    results = [_NEIGHBOURS_ARROW_SCHEMA.empty_table()]
    for n_dimensions, ids, vectors in _group_by_dimension(queries):
        if n_dimensions in forests_by_dim:
            forest = deserialize_forest(forests_by_dim[n_dimensions])
            sample = vectors[:: math.ceil(len(ids) / _CALIBRATION_QUERIES)]
            # Search for k + 1 neighbours, since the query may match its own row.
            n_visited = max(
                n_leaves or calibrate_leaf_count(forest, sample, k + 1, recall),
                _min_leaf_count(forest, k + 1),
            )
            for batch, visited in _iter_query_batches(forest, vectors, n_visited):
                candidates = _find_top_candidates(
                    forest, vectors[batch], visited, k + 1
                )
                results.append(
                    _rerank(forest, ids[batch], vectors[batch], candidates, k)
                )
    neighbours = pa.concat_tables(results)
    return neighbours.append_column("cell", pa.repeat(cell, len(neighbours)))


def iter_leaves_by_priority(
    forest: Forest, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's next leaf in best-first order across all trees, until the leaves are exhausted.

    Each query has one priority queue, seeded with the roots of all trees. Each step pops the lowest-cost node and
    descends to a leaf, pushing every skipped branch at the popped cost plus the squared distance to its
    hyperplane. The queues are stored as rows of two arrays, so the traversal is vectorized across queries.
    """
    n_trees, first_leaf = forest.cuts.shape
    queries = l2_normalize(queries)
    query_idx = np.arange(len(queries))
    costs = np.zeros((len(queries), n_trees))
    queues = np.tile(np.arange(n_trees) * 2 * first_leaf + 1, (len(queries), 1))
    tails = np.full(len(queries), n_trees)
    for _ in range(len(forest.leaves)):
        if (min_capacity := tails.max() + first_leaf.bit_length()) > costs.shape[1]:
            costs = np.pad(costs, ((0, 0), (0, min_capacity)), constant_values=np.inf)
            queues = np.pad(queues, ((0, 0), (0, min_capacity)))
        min_idx = costs.argmin(axis=1)
        cost = costs[query_idx, min_idx]
        costs[query_idx, min_idx] = np.inf
        trees, nodes = np.divmod(queues[query_idx, min_idx], 2 * first_leaf)
        while len(active := np.flatnonzero(nodes < first_leaf)):
            node_idx = trees[active], nodes[active]
            margins = (
                np.einsum("ij,ij->i", forest.normals[node_idx], queries[active])
                - forest.cuts[node_idx]
            )
            nodes[active] = 2 * nodes[active] + (margins > 0)
            queues[active, tails[active]] = trees[active] * 2 * first_leaf + (
                nodes[active] ^ 1
            )
            costs[active, tails[active]] = cost[active] + margins**2
            tails[active] += 1
        yield (trees - 1) * first_leaf + nodes


def calibrate_leaf_count(
    forest: Forest, queries: np.ndarray, k: int, recall: float
) -> int:
    """Return the number of leaves ``queries`` must visit to reach ``recall`` against their brute-force top ``k``."""
    k = min(k, len(forest.vectors))
    is_missing = np.zeros((len(queries), len(forest.vectors) + 1), bool)
    np.put_along_axis(
        is_missing,
        np.argpartition(queries @ forest.vectors.T, -k)[:, -k:],
        True,
        axis=1,
    )
    n_found = 0
    for n_leaves, leaves in enumerate(
        iter_leaves_by_priority(forest, queries), start=1
    ):
        n_found += np.take_along_axis(is_missing, forest.leaves[leaves], axis=1).sum()
        np.put_along_axis(is_missing, forest.leaves[leaves], False, axis=1)
        if n_found >= recall * k * len(queries):
            return n_leaves
    return len(forest.leaves)


def _min_leaf_count(forest: Forest, k: int) -> int:
    """Return the number of leaf visits that guarantees ``k`` vectors from a single tree, if that many exist."""
    return len(forest.cuts) * math.ceil(
        k / max((forest.leaves >= 0).sum(axis=1).min(), 1)
    )


def _iter_query_batches(
    forest: Forest, queries: np.ndarray, n_leaves: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield query batches with the leaves to visit. ``ALL_LEAVES`` scans only one tree, since it holds every vector."""
    first_tree_leaves = np.arange(forest.cuts.shape[1])
    n_candidates = (
        len(first_tree_leaves) if n_leaves == ALL_LEAVES else n_leaves
    ) * forest.leaves.shape[1]
    for batch in slices_by_weight(
        np.full(len(queries), n_candidates), _ELEMENTS_PER_BATCH
    ):
        vectors = queries[batch]
        yield batch, (
            np.tile(first_tree_leaves, (len(vectors), 1))
            if n_leaves == ALL_LEAVES
            else _select_top_leaves(forest, vectors, n_leaves)
        )


def _select_top_leaves(
    forest: Forest, queries: np.ndarray, n_leaves: int
) -> np.ndarray:
    return np.column_stack(
        list(islice(iter_leaves_by_priority(forest, queries), n_leaves))
    )


def _serialize_forest(forest: Forest) -> dict:
    buffer = io.BytesIO()
    np.savez(buffer, **forest._asdict())
    return {
        "n_dimensions": forest.vectors.shape[1],
        "n_vectors": len(forest.ids),
        "forest": buffer.getvalue(),
    }


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(rows["embedding"])
    for dim in dims.unique().to_pylist():
        group = rows.filter(pc.equal(dims, dim)).sort_by("vec_id")
        yield dim, group["vec_id"].to_numpy(), from_list_array(group["embedding"])[
            0
        ].reshape(-1, dim).astype(float)


def build_forest(
    ids: np.ndarray,
    vectors: np.ndarray,
    n_trees: int,
    leaf_size: int,
    rng: np.random.Generator,
) -> Forest:
    vectors, vector_idx = np.unique(vectors, axis=0, return_inverse=True)
    vector_idx, ids = np.unique(np.column_stack([vector_idx.ravel(), ids]), axis=0).T
    # Add a coordinate that puts all points on a sphere, reducing maximum inner product to nearest neighbour search
    # (Bachrach et al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation", 2014).
    points = vectors / np.abs(vectors).max()
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    points = (
        np.hstack([points, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    ).astype(np.float32)
    depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
    normals, thresholds, leaves = map(
        np.stack, zip(*(_build_tree(points, depth, rng) for _ in range(n_trees)))
    )
    return Forest(
        vectors,
        np.bincount(vector_idx),
        ids,
        normals[..., :-1],
        thresholds,
        np.concatenate(leaves),
    )


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each node at the median along the line through two of its random points.

    Padding slots keep the splits even. They hold randomly sampled points and are replaced with -1 in the leaves.
    """
    normals = np.zeros((1 << depth, points.shape[1]), np.float32)
    thresholds = np.zeros(1 << depth, np.float32)
    n_points = len(points)
    slots = np.arange(math.ceil(n_points / (1 << depth)) << depth, dtype=np.int32)[None]
    points = np.vstack([points, rng.choice(points, slots.size - n_points)])
    for _ in range(depth):
        (n_nodes, size), members = slots.shape, points[slots]
        nodes = np.arange(n_nodes)
        pivots = rng.integers(size, size=n_nodes)
        directions = l2_normalize(
            members[nodes, pivots]
            - members[nodes, pivots - rng.integers(1, size, size=n_nodes)]
        )
        projections = (members @ directions[..., None])[..., 0]
        order = np.argsort(projections, axis=1)
        normals[n_nodes + nodes] = directions
        thresholds[n_nodes + nodes] = np.take_along_axis(
            projections, order[:, size // 2 - 1 : size // 2 + 1], 1
        ).mean(axis=1)
        slots = np.take_along_axis(slots, order, axis=1).reshape(2 * n_nodes, -1)
    return normals, thresholds, np.where(slots < n_points, slots, -1)


def _find_top_candidates(
    forest: Forest, queries: np.ndarray, visited: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (query, vector) index pairs that contain each query's top ``k`` in the visited leaves, including ties.

    The third array holds the number of leaves the query had visited when it first found the vector.
    """
    scores = np.empty((visited.size, forest.leaves.shape[1]))
    order = np.argsort(visited, axis=None)
    leaves, first_idx = np.unique(visited.ravel()[order], return_index=True)
    for leaf, visits in zip(leaves, np.split(order, first_idx[1:])):
        scores[visits] = (
            queries[visits // visited.shape[1]] @ forest.vectors[forest.leaves[leaf]].T
        )

    vector_idx = forest.leaves[visited].reshape(len(queries), -1)
    scores = scores.reshape(vector_idx.shape)
    scores[vector_idx < 0] = -np.inf
    # A vector appears at most once per tree, so k * n_trees entries cover the top k distinct vectors.
    n_top = min(k * len(forest.cuts), vector_idx.shape[1])
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, -n_top)[:, [-n_top]]) & (vector_idx >= 0)
    )
    pairs, first_idx = np.unique(
        rows * len(forest.vectors) + vector_idx[rows, columns], return_index=True
    )
    return (
        *np.divmod(pairs, len(forest.vectors)),
        columns[first_idx] // forest.leaves.shape[1] + 1,
    )


def _rerank(
    forest: Forest,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: tuple,
    k: int,
) -> pa.Table:
    """Return each query's top ``k``, excluding itself. A fixed summation order makes duplicates tie exactly across shards."""
    rows, vector_idx, n_leaves = candidates
    batches = slices_by_weight(
        np.full(len(rows), queries.shape[1]), _ELEMENTS_PER_BATCH
    )
    scores = np.concatenate(
        [
            (queries[rows[batch]] * forest.vectors[vector_idx[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
    # Among duplicates of a vector, only those with the lowest ids can reach the top k.
    n_copies = np.minimum(forest.n_copies[vector_idx], k + 1)
    ids = forest.ids[
        concat_ranges(lengths_to_offsets(forest.n_copies)[vector_idx], n_copies)
    ]
    rows, scores, n_leaves = (
        np.repeat(values, n_copies) for values in (rows, scores, n_leaves)
    )

    order = np.lexsort((ids, -scores, rows))
    order = order[ids[order] != query_ids[rows[order]]]
    top_k = order[concat_ranges(0, np.bincount(rows[order])) < k]
    return pa.table(
        [query_ids[rows[top_k]], ids[top_k], scores[top_k], n_leaves[top_k]],
        schema=_NEIGHBOURS_ARROW_SCHEMA,
    )
