"""Approximate nearest neighbour search by inner product, using forests of random-projection trees.

All trees share their top levels, the *routing tree*, which partitions the space into *cells*. A cell's vectors are
hash-partitioned by id into *shards* of bounded size, each with its own forest. Every vector is therefore indexed, and a
dense cluster or a heavily duplicated vector is spread across as many shards as it needs.

A query is routed to its nearest cells only. A task searches one shard for one *block* of queries: each query traverses
all trees with a single priority queue, and the vectors in the visited leaves are ranked exactly. The per-shard results
are then merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    greatest,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from revlake.llm.kernels import forest
from revlake.session import materialize, get_shuffle_partitions

# Target size of a vector shard or query block, in rows or vector components, whichever limit is reached first.
SHARD_ROWS = 16_384
SHARD_COMPONENTS = 1 << 22

# About this many queries probe all cells to calibrate the search budget for the rest.
CALIBRATION_QUERIES = 256

# Tasks are hash-partitioned, so over-provision partitions to keep collisions rare.
_PARTITIONS_PER_TASK = 4
_HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class ForestIndex:
    """An index over ``vec_id`` and ``embedding``. Its table can be saved, reloaded and passed to the constructor.

    For both indexing and queries, a row is skipped if its id is null or if its vector is null, zero, or has a null
    or non-finite component. Duplicate rows count once. Vectors may have any dimension, but are only compared with
    vectors of the same dimension. Extra columns are ignored. An empty index or query set produces an empty result.
    """

    table: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_trees: int = 16,
        leaf_size: int = 64,
        seed: int = 0,
    ) -> ForestIndex:
        """Index all ``vectors``. The routing tree is fitted to a shard-sized sample of at most ``SHARD_ROWS`` rows.

        More trees make the index larger but let a search reach its target recall with fewer leaves.
        """
        if n_trees < 1 or leaf_size < 2:
            raise ValueError(
                f"a forest needs a tree and leaves of two or more, not {n_trees} and {leaf_size}"
            )
        valid = _filter_valid_vectors(vectors)
        min_shards = valid.agg(_count_required_parts()).first()[0] or 1
        routing_tree = forest.build_routing_tree(
            _sample_deterministically(valid, 1 / min_shards, SHARD_ROWS).toArrow(),
            min_shards,
            seed,
        )
        routed = valid.withColumn("cell", _nearest_cells(valid, routing_tree, 1)[0])
        n_shards = _aggregate_by_cell(routed, _count_required_parts(), routing_tree)
        shards = _group_by_task(
            routed.withColumn("shard", _assign_part(n_shards)),
            ["cell", "shard"],
            n_shards.sum(),
        )
        forests = shards.applyInArrow(
            lambda shard: forest.build_forests(shard, n_trees, leaf_size, seed),
            forest.FORESTS_SCHEMA,
        )
        return cls(
            materialize(
                forests.union(
                    vectors.sparkSession.createDataFrame(
                        forest.serialize_routing_tree(routing_tree)
                    )
                )
            )
        )

    def search(self, queries: DataFrame, k: int, *, recall: float = 0.96) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query, excluding the row with the query's own id.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product.
        Ties go to the smaller id. The search budget needed for the target ``recall`` depends on the data, so it is
        calibrated on about ``CALIBRATION_QUERIES`` queries, which search all shards and are checked against brute force
        in each. A ``recall`` of 1 is exact: every query probes all cells and visits all leaves of one tree per shard.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                f"k must be positive and recall above 0 and at most 1, not {k} and {recall}"
            )
        routing_tree = forest.deserialize_forest(
            self.table.filter(col("cell").isNull()).first().forest
        )
        valid = _filter_valid_vectors(queries).distinct()
        exhaustive_budget = len(routing_tree.leaves), forest.ALL_LEAVES
        n_cells, n_leaves = (
            exhaustive_budget
            if recall == 1
            else self._effort_needed(valid, routing_tree, k, recall)
        )
        routed = materialize(
            valid.withColumn("cells", _nearest_cells(valid, routing_tree, n_cells))
        )
        return self._search_cells(routed, routing_tree, k, n_leaves=n_leaves).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _effort_needed(
        self, queries: DataFrame, routing_tree: forest.Forest, k: int, recall: float
    ) -> tuple[int, int]:
        """Estimate the search budget as (cells per query, leaves per shard), covering more than ``k`` vectors."""
        # Recall can be lost at three stages: the calibration search, cell selection and leaf selection.
        stage_recall = recall ** (1 / 3)
        total_cells = len(routing_tree.leaves)
        sample = _sample_deterministically(
            queries,
            CALIBRATION_QUERIES / max(queries.count(), 1),
            2 * CALIBRATION_QUERIES,
        )
        routed = materialize(
            sample.withColumn(
                "cells", _nearest_cells(sample, routing_tree, total_cells)
            )
        )
        routes = routed.select(col("vec_id").alias("query_id"), "cells")
        neighbours = self._search_cells(
            routed, routing_tree, k, recall=stage_recall
        ).join(routes, "query_id")
        costs = array_position("cells", col("cell")), col("n_leaves")
        n_cells, n_leaves = (
            math.ceil(n or 1)
            for n in neighbours.agg(
                *(percentile(cost, stage_recall) for cost in costs)
            ).first()
        )
        cell_sizes = _aggregate_by_cell(self.table, F.sum("n_vectors"), routing_tree)[
            :total_cells
        ]
        return (
            min(
                max(n_cells, int((np.sort(cell_sizes).cumsum() <= k).sum()) + 1),
                total_cells,
            ),
            n_leaves,
        )

    def _search_cells(
        self,
        routed: DataFrame,
        routing_tree: forest.Forest,
        k: int,
        **search_params: float,
    ) -> DataFrame:
        """Return each query's top ``k`` in its ``cells``, with the ``cell`` and ``n_leaves`` searched to find each."""
        probes = routed.select("vec_id", "embedding", explode("cells").alias("cell"))
        n_blocks = _aggregate_by_cell(probes, _count_required_parts(), routing_tree)
        n_shards = _aggregate_by_cell(self.table, F.max("shard") + 1, routing_tree)
        shards = self.table.withColumn("block", _explode_parts(n_blocks))
        blocks = probes.withColumn("block", _assign_part(n_blocks)).withColumn(
            "shard", _explode_parts(n_shards)
        )
        shards, blocks = (
            _group_by_task(df, ["cell", "shard", "block"], n_blocks @ n_shards)
            for df in (shards, blocks)
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda key, shard, block: forest.search_forests(
                key[0], shard, block, k, **search_params
            ),
            forest.NEIGHBOURS_SCHEMA,
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists(embedding, lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), embedding)


def _sample_deterministically(
    df: DataFrame, fraction: float, max_rows: int
) -> DataFrame:
    """Sample about ``fraction`` of the distinct rows, up to ``max_rows``, independently of partitioning."""
    draw = pmod(xxhash64(lit("sample"), "vec_id"), lit(_HASH_RANGE)) / _HASH_RANGE
    return df.filter(draw < fraction).distinct().sort(draw, "embedding").limit(max_rows)


def _nearest_cells(df: DataFrame, routing_tree: forest.Forest, n_cells: int) -> Column:
    broadcast_tree = df.sparkSession.sparkContext.broadcast(routing_tree._asdict())

    def route(vectors: pa.Array) -> pa.Array:
        return forest.find_nearest_cells(
            vectors, forest.Forest(**broadcast_tree.value), n_cells
        )

    return arrow_udf(route, "array<int>")("embedding")


def _count_required_parts() -> Column:
    """Return an aggregate expression for the number of shards or blocks needed to hold the rows."""
    return ceil(
        greatest(
            F.count("*") / SHARD_ROWS, F.sum(array_size("embedding")) / SHARD_COMPONENTS
        )
    )


def _aggregate_by_cell(
    df: DataFrame, aggregate: Column, routing_tree: forest.Forest
) -> np.ndarray:
    """Collect ``aggregate`` per cell, 0 for empty cells. The routing tree's sample size bounds the cell count."""
    values = np.zeros(len(routing_tree.leaves) + 1, np.int64)
    for cell, value in (
        df.dropna(subset="cell").groupBy("cell").agg(aggregate).collect()
    ):
        values[cell] = value
    return values


def _assign_part(n_parts: np.ndarray) -> Column:
    return pmod(xxhash64("vec_id"), get(lit(np.maximum(n_parts, 1)), "cell")).cast(
        "int"
    )


def _explode_parts(n_parts: np.ndarray) -> Column:
    count = get(lit(n_parts), "cell").cast("int")
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def _group_by_task(df: DataFrame, task_keys: list[str], n_tasks: int) -> GroupedData:
    """Group by ``task_keys`` with an explicit partition count, since data size understates the compute cost."""
    n_partitions = _PARTITIONS_PER_TASK * int(
        np.clip(n_tasks, 1, get_shuffle_partitions(df.sparkSession))
    )
    return df.repartition(n_partitions, *task_keys).groupBy(*task_keys)
