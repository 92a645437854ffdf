"""Connected components by iterative contraction, for graphs of any size and topology."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from revlake.kernels.union_find import contract_partitions
from revlake.plans.salting import look_up
from revlake.session import hot_group_rows, materialize

# Edges are narrow, so this many count as one table row when sizing a task.
_EDGES_PER_ROW = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in edge columns ``a`` and ``b`` to its ``root``, the minimum node in its component.

    Each iteration splits the edges into bounded partitions and finds local roots within each one. If a node gets
    different roots in different partitions, those roots are connected by edges, and only these edges enter the next
    iteration, so the graph shrinks geometrically. Every iteration is checkpointed, so losing an executor requires
    recomputing at most one.
    """
    edges = materialize(edges.select("a", "b"))
    n_edges, root_mappings = edges.count(), []
    while n_edges or not root_mappings:
        local_roots = materialize(
            _assign_local_roots(edges, n_edges, seed=len(root_mappings))
        )
        root_mappings.append(local_roots.select("node", "root"))
        edges = local_roots.select(
            col("root").alias("a"), explode("other_roots").alias("b")
        ).distinct()
        n_edges = local_roots.agg(F.sum(array_size("other_roots"))).first()[0]

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        resolved = look_up(
            mapping,
            roots.toDF("root", "final_root"),
            ["root"],
            spread_by=["node"],
            how="left",
        )
        roots = materialize(
            resolved.select("node", coalesce("final_root", "root").alias("root"))
        )
    return roots


def _assign_local_roots(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Return each node's minimum local root and its other roots. A node has one root per partition it appears in.

    Edges are partitioned by their smaller endpoint hash, which co-locates all edges of many nodes. Range
    partitioning lets the edges of a high-degree node span as many partitions as needed.
    """
    n_partitions = max(
        1, math.ceil(n_edges / (_EDGES_PER_ROW * hot_group_rows(edges.sparkSession)))
    )
    hashes = [xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")]
    contracted = contract_partitions(
        edges.repartitionByRange(n_partitions, least(*hashes), greatest(*hashes))
    )
    min_root = F.min("root")
    return contracted.groupBy("node").agg(
        min_root.alias("root"),
        array_remove(collect_set("root"), min_root).alias("other_roots"),
    )
