"""Partition vectors into overlapping clusters, and clusters into shards of bounded size.

Vectors with the same label and dimension start in one cluster. Clusters too large for a shard are split recursively by
k-means on a bounded per-cluster sample, so the centroids are never collected in one place. Each vector has one *home*
cluster, given by the nearest centroid at every level, and is replicated to a few clusters whose boundary is nearby.
A group of near duplicates cannot be split without losing links, so it stays one cluster and is sharded by id.
Its *core* is the set of vectors within half the threshold angle of its centroid. All pairs in a core are linked, so
core vectors get dedicated shards that never need to be compared with each other.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from revlake.llm.kernels import proximity_graph
from revlake.llm.vectors import group_by_task, all_part_ids, assign_part, extend_schema
from revlake.plans.joins import look_up_with_auto_broadcast
from revlake.session import materialize

# Approximate per-shard limits on rows and vector components; whichever is reached first applies.
SHARD_ROWS = 2_048
SHARD_COMPONENTS = 1 << 22

# Maximum number of centroids fitted by one task, and the approximate sample size per centroid.
MOST_CENTRES = 256
SAMPLES_PER_CENTROID = 48

PLACEMENT_COLUMNS = ("cluster", "n_outer", "n_shards")

_MIN_CENTROIDS = 8
# Child clusters are skewed and overlap, so fit several centroids for each shard the parent would fill.
_CENTROIDS_PER_SHARD = 4
# Stop splitting a cluster that retains more than this fraction of its parent's rows, excluding cores.
_STALLED_SPLIT_RATIO = 0.75
_HASH_RANGE = 1 << 53


def assign_cluster_shards(
    points: DataFrame, threshold: float, overlap: int
) -> DataFrame:
    """Return one row per vector and assigned ``cluster``, with ``is_home``, ``shard`` and ``core`` columns.

    Each cluster has ``n_shards`` shards, of which the first ``n_outer`` hold its non-core vectors. ``threshold`` is the
    minimum cosine similarity for a link. At each level, a vector is assigned to at most ``overlap`` clusters.
    """
    assignments = points.select(
        "vec_id",
        "embedding",
        xxhash64("label", "n_dimensions").alias("cluster"),
        lit(True).alias("is_home"),
        lit(False).alias("is_central"),
        lit(math.inf).alias("parent_rows"),
    )
    core = when(col("is_central") & (col("n_shards") > 1), col("cluster"))
    leaf_assignments = []
    while True:
        sizes = materialize(_sizes(assignments))
        with_sizes = (
            look_up_with_auto_broadcast(assignments, sizes, ["cluster"], ["vec_id"])
            .withColumn("core", core)
            .drop("is_central")
        )
        with_sizes = with_sizes.withColumn(
            "shard", shard_in_cluster(struct(*PLACEMENT_COLUMNS))
        )
        leaf_assignments.append(with_sizes.filter("NOT is_split"))
        if not sizes.filter("is_split").count():
            return reduce(DataFrame.union, leaf_assignments).drop(
                "parent_rows", "core_rows", "outer_rows", "is_split"
            )
        assignments = materialize(
            _split_clusters(
                with_sizes.filter("is_split"),
                sizes.filter("is_split"),
                threshold,
                overlap,
            )
        )


def shard_in_cluster(place: Column) -> Column:
    """Return a vector's shard id in the cluster described by the ``place`` struct, whether or not it is a member."""
    n_outer = place["n_outer"]
    core_shard = n_outer + assign_part(greatest(place["n_shards"] - n_outer, lit(1)))
    return when(col("core") == place["cluster"], core_shard).otherwise(
        assign_part(n_outer)
    )


def _sizes(assignments: DataFrame) -> DataFrame:
    shard_rows = least(
        lit(SHARD_ROWS), ceil(SHARD_COMPONENTS / F.max(array_size("embedding")))
    )
    core_rows = when(count("*") > shard_rows, count_if("is_central")).otherwise(0)
    outer_rows = count("*") - core_rows
    n_outer = greatest(ceil(outer_rows / shard_rows), lit(1))
    return assignments.groupBy("cluster").agg(
        core_rows.alias("core_rows"),
        outer_rows.alias("outer_rows"),
        n_outer.alias("n_outer"),
        (n_outer + ceil(core_rows / shard_rows)).alias("n_shards"),
        (
            (n_outer > 1) & (outer_rows <= _STALLED_SPLIT_RATIO * F.max("parent_rows"))
        ).alias("is_split"),
    )


def _split_clusters(
    assignments: DataFrame, sizes: DataFrame, threshold: float, overlap: int
) -> DataFrame:
    """Reassign vectors to child clusters, replicating each parent's fitted centroids to all of its shards."""
    n_centroids = least(
        greatest(col("n_shards") * _CENTROIDS_PER_SHARD, lit(_MIN_CENTROIDS)),
        lit(MOST_CENTRES),
    )
    sample_key = pmod(xxhash64("cluster", "vec_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    # A core needs only one centroid, regardless of its size.
    rows_per_centroid = when(
        col("core").isNull(), col("outer_rows") / n_centroids
    ).otherwise(col("core_rows"))
    sample = assignments.withColumns(
        {"n_centres": n_centroids, "draw": sample_key}
    ).filter(sample_key * rows_per_centroid < SAMPLES_PER_CENTROID)
    centroids = group_by_task(sample, "cluster").applyInArrow(
        lambda cluster_sample: proximity_graph.fit_centroids(cluster_sample, threshold),
        proximity_graph.CENTROIDS_SCHEMA,
    )
    replicated_centroids = centroids.join(sizes, "cluster").withColumn(
        "shard", explode(all_part_ids(col("n_shards")))
    )
    shards = group_by_task(assignments, "cluster", "shard").cogroup(
        group_by_task(replicated_centroids, "cluster", "shard")
    )
    with_children = shards.applyInArrow(
        lambda shard, shard_centroids: proximity_graph.assign_nearest_centroids(
            shard, shard_centroids, overlap, threshold
        ),
        extend_schema(assignments, proximity_graph.ASSIGNMENTS_SCHEMA),
    )
    is_home = col("is_home") & (col("choice") == 0)
    return with_children.select(
        "*", posexplode("children").alias("choice", "child")
    ).select(
        "vec_id",
        "embedding",
        xxhash64("cluster", "child").alias("cluster"),
        is_home.alias("is_home"),
        (is_home & col("is_central")).alias("is_central"),
        col("outer_rows").cast("double").alias("parent_rows"),
    )
