"""Tests for ForestIndex nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from revlake.llm import ForestIndex, neighbours, queries
from revlake.llm.kernels import forest
from revlake.llm.tables import read_table
from tests.llm.support import table, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps


def embeddings(spark, rows):
    return table(spark, "vec_id long, embedding array<float>", rows)


def make_clustered_vectors(rng, count):
    return (
        rng.normal(size=(40, 24))[rng.integers(40, size=count)]
        + 0.2 * rng.normal(size=(count, 24))
    ).astype("f4")


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    rows_by_query = defaultdict(list)
    vectors = vectors.astype(float)
    for row in sorted(result.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    n_found = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        n_found += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return n_found / (k * len(rows_by_query))


def test_query_reaches_90_percent_recall(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    vectors = np.stack(
        read_table(spark, data_dir, "embeddings").sort("vec_id").toPandas().embedding
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, data_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


def test_recall_holds_across_shards_with_varying_norms_and_skew(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(rng, 3_000) * rng.lognormal(
        size=(3_000, 1)
    ).astype("f4")
    vectors[::3] = 5 * vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors))
    ForestIndex.build(vectors_df, leaf_size=16).table.write.parquet(
        str(tmp_path / "index")
    )
    result = ForestIndex(spark.read.parquet(str(tmp_path / "index"))).search(
        vectors_df.where("vec_id % 2 = 0"), 10
    )
    assert validate_and_compute_recall(result, vectors, range(0, 3_000, 2), 10) >= 0.9


def test_target_recall_of_one_returns_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(2_000, 48)) * rng.lognormal(size=(2_000, 1))).astype(
        "f4"
    )
    vectors[::7] = vectors[0]
    vectors_df = embeddings(spark, enumerate(vectors))
    result = ForestIndex.build(vectors_df, n_trees=3, leaf_size=16).search(
        vectors_df, 10, recall=1
    )
    assert validate_and_compute_recall(result, vectors, range(2_000), 10) == 1


def test_search_probes_few_shards_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    vectors = make_clustered_vectors(np.random.default_rng(3), 12_000)
    vectors_df = embeddings(spark, enumerate(vectors))
    index = ForestIndex.build(vectors_df, n_trees=4)
    with recorded_steps(spark) as steps:
        recall = validate_and_compute_recall(
            index.search(vectors_df.where("vec_id % 5 = 0"), 10),
            vectors,
            range(0, 12_000, 5),
            10,
        )
    n_probes = max(step.n_rows for step in steps if "block" in step.description)
    shards = index.table.dropna(subset="cell").collect()
    assert sum(shard.n_vectors for shard in shards) == 12_000
    assert recall >= 0.9 and 2_400 <= n_probes < 2_400 * len(shards) / 3


def test_returns_full_top_k_with_small_or_empty_cells_and_mixed_dimensions(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 40)
    vectors = make_clustered_vectors(np.random.default_rng(4), 150)
    vectors[:60] = vectors[0] * np.arange(1, 61, dtype="f4")[:, None]
    vectors_df = embeddings(
        spark,
        [
            *enumerate(vectors),
            (200, [1, 2]),
            (201, [3, 4]),
            (202, None),
            (203, [math.nan] * 24),
        ],
    )
    result = (
        ForestIndex.build(vectors_df, n_trees=2)
        .search(vectors_df, 70, recall=0.1)
        .cache()
    )
    assert (
        validate_and_compute_recall(
            result.where("query_id < 200"), vectors, range(150), 70
        )
        > 0.1
    )
    assert_same_rows(
        result.where("query_id >= 200"), [(200, 1, 201, 11), (201, 1, 200, 11)]
    )
    result.unpersist()


def test_clustered_vectors_need_few_leaves_and_priority_queue_yields_each_leaf_once():
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng, 8_000).astype(float)
    trees = forest.build_forest(
        np.arange(8_000), vectors, n_trees=8, leaf_size=32, rng=rng
    )
    assert forest.calibrate_leaf_count(
        trees, vectors[:100], 10, 0.95
    ) * 32 < 0.15 * len(vectors)
    assert sorted(
        leaf for leaf, in forest.iter_leaves_by_priority(trees, vectors[:1])
    ) == list(range(len(trees.leaves)))
    assert np.bincount(trees.leaves[trees.leaves >= 0]).tolist() == [8] * 8_000


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]]
    rows = [
        (1, [1, 0]),
        (3, [2, 5]),
        (3, [2, 5]),
        (2, [2, -1]),
        (4, [-1, 0]),
        (5, [1, 0, 0]),
        (None, [9, 9]),
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, start=10)]),
        "shard",
        "score",
    )
    result = ForestIndex.build(vectors_df).search(
        vectors_df.where("vec_id NOT IN (2, 4)"), 20
    )
    expected = [
        (1, 1, 2, 2),
        (1, 2, 3, 2),
        (1, 3, 4, -1),
        (3, 1, 1, 2),
        (3, 2, 2, -1),
        (3, 3, 4, -2),
    ]
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_same_rows(result, expected)


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert ForestIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert (
        ForestIndex.build(single_row_df)
        .search(empty_df.union(single_row_df), 3)
        .collect()
        == []
    )
    assert ForestIndex.build(single_row_df).search(empty_df, 3).collect() == []
