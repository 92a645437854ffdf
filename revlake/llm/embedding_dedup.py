"""Find near-duplicate embeddings using a flat proximity graph.

Graph construction follows DiskANN's approach for data too large for one machine (Subramanya et al., "Fast Accurate
Billion-point Nearest Neighbor Search on a Single Node", 2019):

1. Collapse exact duplicates into one weighted point, and partition the points into overlapping cluster shards.
2. Build a short adjacency list for each point in each shard by robust pruning, then merge each point's lists.
3. For every point, greedily search the merged graph from the medoid of each shard of its clusters, expanding the
   search while it finds more points in range. Also search any other cluster that a short edge leads to.
4. Verify candidates in double precision. Pairs never leave a task, which returns one row per linked point.
5. Estimate recall by comparing a sample with all other points by brute force. If it is too low, retry with a wider search.

Counting links within a large group of distinct vectors takes quadratic time. This is skipped for the group's core,
whose links follow from the triangle inequality.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
    xxhash64,
)

from revlake.llm.cluster_shards import (
    PLACEMENT_COLUMNS,
    assign_cluster_shards,
    shard_in_cluster,
)
from revlake.llm.kernels import proximity_graph
from revlake.llm.kernels.matrices import embeddings_to_matrix, l2_normalize
from revlake.llm.vectors import (
    group_by_task,
    all_part_ids,
    is_finite,
    deduplicate_labelled_vectors,
    extend_schema,
)
from revlake.plans.components import connected_components
from revlake.plans.salting import look_up, with_group_totals
from revlake.session import materialize

# Maximum total number of vector components in the audit sample, which is capped because it is broadcast.
AUDIT_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class VectorGroups:
    """The result of :func:`near_duplicate_vectors`."""

    table: DataFrame
    """One row per ``vec_id``: ``n_links`` (direct links), ``component_id`` (minimum reachable id) and a ``kept`` flag."""
    recall: float
    """The mean fraction of true links found per audited vector; 1 if no audited vector has any."""
    n_audited: int
    """The number of audited vectors that have a link and therefore contribute to ``recall``."""


def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    degree: int = 16,
    overlap: int = 2,
    beam: int = 8,
    least_recall: float = 0.97,
    audit_rows: int = 2_048,
    attempts: int = 4,
) -> VectorGroups:
    """Link vectors with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Links are symmetric, there are no false positives, and exact duplicates are always linked. Other links may be missed,
    so a hash-based sample of ``audit_rows`` distinct vectors is checked by brute force. While recall is below
    ``least_recall``, ``overlap`` (clusters per vector) and ``beam`` (search width) are doubled. After ``attempts`` tries,
    the last result is returned with a warning. Each vector gets at most ``degree`` edges per shard.

    The output has one row per ``vec_id`` and is empty for empty input. A vector gets no links if it or its label is null,
    or if it is zero, empty, or has a null or non-finite component. Any dimension is supported, but only vectors of equal
    dimension are compared. For duplicate ids, the greatest row is used. Rows with a null id and extra columns are
    ignored. To compare all vectors, give them the same label.
    """
    if not 0 < threshold <= 1 or min(degree, overlap, beam, audit_rows, attempts) < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and all counts must be positive"
        )
    fingerprinted = deduplicate_labelled_vectors(vectors).withColumn(
        "fingerprint", _embedding_fingerprint()
    )
    points = materialize(_deduplicate_points(fingerprinted))
    exact_counts = _sample_exact_link_counts(points, threshold, audit_rows)
    for attempt in range(attempts):
        nodes = points.join(
            _build_merged_graph(points, threshold, degree, overlap << attempt), "vec_id"
        )
        links = materialize(
            _search_graph(nodes, threshold, beam << attempt).union(
                _links_within_cores(nodes)
            )
        )
        link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
        if (recall := _estimate_recall(link_counts, exact_counts)) >= least_recall:
            break
    else:
        warnings.warn(
            f"the audited vectors have only {recall:.1%} of their links",
            RuntimeWarning,
            stacklevel=2,
        )

    roots = connected_components(links.select("vec_id", "root").toDF("a", "b")).toDF(
        "vec_id", "root"
    )
    component_lookup = points.join(
        roots.join(link_counts, "vec_id"), "vec_id", "left"
    ).select(
        "fingerprint",
        (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
        coalesce("root", "vec_id").alias("root"),
    )
    members = materialize(fingerprinted.select("vec_id", "fingerprint"))
    component_id = coalesce("root", "vec_id")
    table = look_up(
        members,
        component_lookup.filter("n_links > 0"),
        ["fingerprint"],
        ["vec_id"],
        "left",
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )
    return VectorGroups(table, recall, len(exact_counts))


def _embedding_fingerprint() -> Column:
    """Return a 128-bit fingerprint shared by exact duplicates, or null if the label or embedding is invalid."""
    embedding = col("embedding")
    is_valid = (
        col("label").isNotNull()
        & is_finite(embedding)
        & exists(embedding, lambda value: value != 0)
    )
    return when(
        is_valid,
        struct(*(xxhash64(lit(seed), "label", embedding) for seed in range(2))),
    )


def _deduplicate_points(vectors: DataFrame) -> DataFrame:
    grouped = vectors.dropna(subset="fingerprint").groupBy(
        "fingerprint", "label", "n_dimensions", "embedding"
    )
    return grouped.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n_copies"))


def _build_merged_graph(
    points: DataFrame, threshold: float, degree: int, overlap: int
) -> DataFrame:
    """Return each point's merged ``neighbours``, their ``close`` subset, its ``clusters`` and those to search (``visits``)."""
    assignments = assign_cluster_shards(points, threshold, overlap)
    adjacency_lists = group_by_task(assignments, "cluster", "shard").applyInArrow(
        lambda shard: proximity_graph.build_adjacency_lists(shard, degree, threshold),
        extend_schema(assignments.drop("embedding"), proximity_graph.ADJACENCY_SCHEMA),
    )
    placement = struct(*PLACEMENT_COLUMNS)
    graph = materialize(
        adjacency_lists.groupBy("vec_id").agg(
            _collect_array_union(col("neighbours")).alias("neighbours"),
            _collect_array_union(F.slice("neighbours", 1, col("n_close"))).alias(
                "close"
            ),
            collect_list(placement).alias("clusters"),
            max_by(placement, "is_home").alias("home"),
            F.max("core").alias("core"),
        )
    )
    short_edges = graph.select("vec_id", explode("close").alias("end"))
    edge_targets = short_edges.join(
        graph.select(col("vec_id").alias("end"), "home"), "end"
    )
    neighbour_clusters = edge_targets.groupBy("vec_id").agg(
        collect_set("home").alias("onward")
    )
    search_clusters = array_union("clusters", coalesce("onward", "clusters"))
    return (
        graph.join(neighbour_clusters, "vec_id", "left")
        .withColumn("visits", search_clusters)
        .drop("home", "onward")
    )


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _search_graph(nodes: DataFrame, threshold: float, beam: int) -> DataFrame:
    """Search one *tile* (a shard and a query block) per task. Each cluster has as many query blocks as shards."""
    placement = col("visit")
    own_shard = col("own")
    is_member = array_contains("clusters", placement)
    target_shards = all_part_ids(
        when(col("core") == placement["cluster"], placement["n_outer"]).otherwise(
            placement["n_shards"]
        )
    )
    query_tiles = transform(
        target_shards,
        lambda shard: struct(shard.alias("shard"), own_shard.alias("block")),
    )
    node_tiles = transform(
        target_shards,
        lambda block: struct(own_shard.alias("shard"), block.alias("block")),
    )
    tiles = when(is_member, array_union(query_tiles, node_tiles)).otherwise(query_tiles)
    tile_assignments = (
        nodes.withColumn("visit", explode("visits"))
        .withColumn("own", shard_in_cluster(placement))
        .select("*", inline(tiles))
        .select(
            *(
                "vec_id",
                "embedding",
                "n_copies",
                "close",
                "core",
                "visit.cluster",
                "shard",
                "block",
                "neighbours",
            ),
            col("clusters.cluster").alias("clusters"),
            col("visits.cluster").alias("visits"),
            (is_member & (col("shard") == own_shard)).alias("is_node"),
            (col("block") == own_shard).alias("is_query"),
        )
    )
    return group_by_task(tile_assignments, "cluster", "shard", "block").applyInArrow(
        lambda tile: proximity_graph.compute_tile_links(tile, beam, threshold),
        proximity_graph.LINKS_SCHEMA,
    )


def _links_within_cores(nodes: DataFrame) -> DataFrame:
    members = materialize(nodes.select("vec_id", "n_copies", "core").dropna())
    with_totals = with_group_totals(
        members,
        ["core"],
        ["vec_id"],
        root=(F.min, "vec_id"),
        n_members=(F.sum, "n_copies"),
    )
    return with_totals.select(
        "vec_id", "root", (col("n_members") - col("n_copies")).alias("n_links")
    )


def _sample_exact_link_counts(
    points: DataFrame, threshold: float, audit_rows: int
) -> dict[int, int]:
    """Return exact link counts for a bounded sample of points, omitting those with no links to other points."""
    points = points.select(
        "vec_id",
        "embedding",
        "n_copies",
        xxhash64("label", "n_dimensions").alias("scope"),
    )
    sample_size = min(
        audit_rows,
        AUDIT_COMPONENTS
        // (points.agg(F.max(array_size("embedding"))).first()[0] or 1),
    )
    sample = points.sort(xxhash64(lit("audit"), "vec_id")).limit(sample_size).toArrow()
    scopes = sample["scope"].to_numpy()
    samples_by_scope = {
        scope: sample.filter(scopes == scope) for scope in np.unique(scopes).tolist()
    }
    broadcast_sample = points.sparkSession.sparkContext.broadcast(
        {
            scope: (
                rows["vec_id"].to_numpy(),
                l2_normalize(embeddings_to_matrix(rows["embedding"])),
            )
            for scope, rows in samples_by_scope.items()
        }
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in map(pa.table, batches):
            row_scopes = rows["scope"].to_numpy()
            for scope in broadcast_sample.value.keys() & row_scopes.tolist():
                ids, unit_vectors = broadcast_sample.value[scope]
                yield proximity_graph.brute_force_links(
                    rows.filter(row_scopes == scope), ids, unit_vectors, threshold
                )

    return dict(
        points.mapInArrow(count_links, "vec_id long, n_links long")
        .groupBy("vec_id")
        .sum("n_links")
        .collect()
    )


def _estimate_recall(link_counts: DataFrame, exact_counts: dict[int, int]) -> float:
    """Return recall macro-averaged over the audited vectors, so that one large group cannot mask many missed pairs."""
    if not exact_counts:
        return 1.0
    observed_counts = link_counts.filter(
        f"vec_id IN ({', '.join(map(str, exact_counts))})"
    ).collect()
    return sum(
        min(count / exact_counts[vec_id], 1) for vec_id, count in observed_counts
    ) / len(exact_counts)
