"""Partition-local connected components using union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def contract_partitions(edges: DataFrame) -> DataFrame:
    """Within each partition of edges (``a``, ``b``), map every ``node`` to its component's smallest node, ``root``."""
    endpoints = edges.select("a", "b")
    return endpoints.mapInArrow(
        _contract_partition, endpoints.toDF("node", "root").schema
    )


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges between the zero-based ids ``a`` and ``b``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        a, b = roots[a], roots[b]
        a, b = a[a != b], b[a != b]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    all_batches = list(batches)
    if all_batches:
        endpoints = pa.chunked_array(
            [batch.column(name) for name in ("a", "b") for batch in all_batches]
        )
        # Arrow orders strings by their bytes, as Spark does.
        nodes = endpoints.unique().sort()
        a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        yield pa.record_batch(
            {"node": nodes, "root": nodes.take(find_component_roots(len(nodes), a, b))}
        )
