"""Tests for graph-based near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlake.llm import cluster_shards, near_duplicate_vectors, queries
from revlake.llm.kernels import proximity_graph
from revlake.llm.tables import read_table
from revlake.llm.vectors import deduplicate_labelled_vectors
from tests.llm.support import (
    make_labelled_embeddings,
    simulate_shuffle_loss,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps


def brute_force_duplicates(vectors, labels, threshold=0.98):
    """Return the expected result rows, assuming vector IDs are consecutive from 0."""
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    is_linked = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    roots = np.arange(len(vectors))
    while (
        roots != (min_roots := np.where(is_linked, roots, len(roots)).min(axis=1))
    ).any():
        roots = min_roots
    return [
        (n, is_linked[n].sum() - 1, root, n == root) for n, root in enumerate(roots)
    ]


def embeddings(spark, vectors, labels):
    return make_labelled_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )


def make_duplicate_clusters(rng, sizes, noise, n_dimensions=32):
    """Generate near-duplicate clusters of the given sizes, with varying norms and in random order."""
    centres = np.repeat(rng.normal(size=(len(sizes), n_dimensions)), sizes, axis=0)
    vectors = (centres + noise * rng.normal(size=centres.shape)) * rng.lognormal(
        size=(len(centres), 1)
    )
    return rng.permutation(vectors).astype("f4")


def validate_and_compute_recall(result, expected):
    """Check the result for false positives and return the link recall."""
    actual = sorted(result.collect())
    assert [row.vec_id for row in actual] == list(range(len(expected)))
    for row, (_, n_links, root, _) in zip(actual, expected):
        assert row.n_links <= n_links and expected[row.component_id][2] == root
        assert (
            row.kept == (row.component_id == row.vec_id)
            and row.component_id <= row.vec_id
        )
    assert sum(row.n_links for row in actual) % 2 == 0
    return sum(row.n_links for row in actual) / sum(row[1] for row in expected)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_table(spark, sample_dir, "embeddings").sort("vec_id").toPandas()
    expected = brute_force_duplicates(np.stack(rows.embedding), rows.label.to_numpy())
    assert_same_rows(queries.duplicate_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("noise", [0.04, 0.1], ids=["all core", "half core"])
def test_finds_all_links_in_groups_larger_than_beam_or_shard(
    spark, as_on_a_cluster, monkeypatch, noise
):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 150)
    vectors = make_duplicate_clusters(
        np.random.default_rng(1), [600, 60, 30, *[3] * 40, *[1] * 300], noise
    )
    vectors = np.vstack([vectors, np.repeat(vectors[:4], [400, 1, 2, 3], axis=0)])
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    groups = near_duplicate_vectors(embeddings(spark, vectors, labels))
    simulate_shuffle_loss(spark)
    assert groups.recall == 1
    assert_same_rows(groups.table, brute_force_duplicates(vectors, labels))


def test_large_dense_group_avoids_self_join(spark, monkeypatch):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 100)
    vectors = make_duplicate_clusters(
        np.random.default_rng(6), [2_500, *[1] * 500], noise=0.02
    )
    labels = np.zeros(3_000, int)
    with recorded_steps(spark) as steps:
        assert_same_rows(
            near_duplicate_vectors(embeddings(spark, vectors, labels)).table,
            brute_force_duplicates(vectors, labels),
        )
    assert max(step.n_rows for step in steps if "block" in step.description) < 4 * 3_000


@pytest.mark.parametrize(
    ("sizes", "n_dimensions"), [([2] * 900 + [40] * 30, 32), ([1] * 3_000, 4)]
)
def test_finds_near_threshold_links_across_clusters(
    spark, monkeypatch, sizes, n_dimensions
):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 200)
    monkeypatch.setattr(cluster_shards, "MOST_CENTRES", 10)
    vectors = make_duplicate_clusters(
        np.random.default_rng(2), sizes, 0.14, n_dimensions
    )
    labels = np.zeros(3_000, int)
    groups = near_duplicate_vectors(embeddings(spark, vectors, labels))
    recall = validate_and_compute_recall(
        groups.table, brute_force_duplicates(vectors, labels)
    )
    assert (
        recall >= 0.97
        and groups.recall == pytest.approx(recall, abs=0.02)
        and groups.n_audited > 500
    )


def test_audit_detects_low_recall_and_wider_retry_recovers_links(spark, monkeypatch):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 300)
    vectors = make_duplicate_clusters(np.random.default_rng(3), [2] * 600, noise=0.12)
    labels = np.zeros(1_200, int)
    vectors_df = embeddings(spark, vectors, labels)
    expected = brute_force_duplicates(vectors, labels)
    with pytest.warns(RuntimeWarning, match="of their links"):
        single_attempt = near_duplicate_vectors(
            vectors_df, overlap=1, least_recall=0.99, attempts=1
        )
    assert single_attempt.recall == pytest.approx(
        validate_and_compute_recall(single_attempt.table, expected)
    )
    assert (
        validate_and_compute_recall(
            near_duplicate_vectors(vectors_df, overlap=1, least_recall=0.99).table,
            expected,
        )
        >= 0.99
    )


def test_shards_are_bounded_and_overlap_with_one_home_shard_per_vector(
    spark, monkeypatch
):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 200)
    vectors = make_duplicate_clusters(
        np.random.default_rng(4), [1_000, *[1] * 2_000], noise=0.05
    )
    assignments = cluster_shards.assign_cluster_shards(
        deduplicate_labelled_vectors(embeddings(spark, vectors, np.zeros(3_000, int))),
        0.98,
        2,
    )
    assert 4_000 < assignments.count() < 8_000
    assert (
        assignments.groupBy("cluster", "shard").count().agg(F.max("count")).first()[0]
        < 260
    )
    assert_same_rows(
        assignments.where("is_home").select("vec_id"),
        [(vec_id,) for vec_id in range(3_000)],
    )


def test_clusters_anisotropic_vectors_and_finds_duplicates(spark, monkeypatch):
    monkeypatch.setattr(cluster_shards, "SHARD_ROWS", 300)
    rng = np.random.default_rng(7)
    vectors = (
        3
        + np.repeat(rng.normal(size=(1_500, 48)), 2, axis=0)
        + 0.1 * rng.normal(size=(3_000, 48))
    )
    vectors = vectors.astype("f4")
    labels = np.zeros(3_000, int)
    vectors_df = embeddings(spark, vectors, labels)
    assert (
        cluster_shards.assign_cluster_shards(
            deduplicate_labelled_vectors(vectors_df), 0.98, 2
        )
        .where("n_shards > 2")
        .isEmpty()
    )
    assert (
        validate_and_compute_recall(
            near_duplicate_vectors(vectors_df).table,
            brute_force_duplicates(vectors, labels),
        )
        >= 0.97
    )


def test_pruning_keeps_one_edge_in_each_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.15, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert proximity_graph.robust_prune(
        points, np.array([0]), np.arange(6)[None], degree=4
    )[1].tolist() == [1, 4]


def test_range_search_from_medoid_finds_near_duplicates_of_unindexed_queries():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1_000, 16))
    shard = pa.table({"vec_id": range(1_000), "embedding": vectors.tolist()})
    adjacency = proximity_graph.build_adjacency_lists(shard, degree=16, threshold=0.98)
    assert max(map(len, adjacency["neighbours"])) <= 16
    near_duplicates = (vectors + 0.05 * rng.normal(size=vectors.shape)).tolist()
    query_table = pa.table(
        {
            "embedding": near_duplicates,
            "close": pa.array([[]] * 1_000, pa.list_(pa.int64())),
        }
    )
    graph = proximity_graph.Graph(
        adjacency.append_column("embedding", shard["embedding"])
    )
    rows, nodes = graph.range_search(query_table, beam=8, threshold=0.98)
    assert (rows == nodes).sum() >= 980


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [1, -math.inf]] * 2
    rows = [
        (1, [1, 0], 1),
        *[(2, [3e38, 1e37], 1)] * 2,
        (3, [1e-40, 0], 1),
        (4, [1, 0], 2),
        (4, [1, 0], 1),
    ]
    rows += [
        (5, [1, 0, 0], 1),
        (6, [1, 0], None),
        (7, [1, 0], None),
        (None, [1, 0], 1),
        (8, [-1, 0], 1),
    ]
    rows += [(9, [1] * 50_000, 1), (10, [2] * 50_000, 1)]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, start=11)
    ]
    vectors_df = with_clashing_columns(
        make_labelled_embeddings(spark, rows),
        "cluster",
        "n_links",
        "fingerprint",
        "kept",
    )
    result = near_duplicate_vectors(vectors_df).table
    expected_linked = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (9, 1, 9, True),
        (10, 1, 9, False),
    ]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(
        result,
        expected_linked + [(n, 0, n, True) for n in (*range(4, 9), *range(11, 23))],
    )


def test_empty_input_returns_no_rows(spark):
    groups = near_duplicate_vectors(make_labelled_embeddings(spark, []))
    assert (groups.table.collect(), groups.recall, groups.n_audited) == ([], 1, 0)
