"""Tests for hard negative mining against a brute-force reference that scores every row for every anchor."""

from __future__ import annotations

import math
from fractions import Fraction
from operator import mul

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from revlake.llm import hard_negatives, mine_hard_negatives, queries
from revlake.llm.kernels import lemp
from tests.llm.support import (
    make_labelled_embeddings,
    simulate_shuffle_loss,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps


def reference_triplets(
    rows, step, n_positives=5, n_negatives=3, band=(0.5, 0.95), scale=256
):
    min_ratio, max_ratio = (Fraction(str(ratio)) for ratio in band)
    rows = [
        (n, [math.floor(scale * float(np.float32(x))) for x in vector], label)
        for n, vector, label in rows
    ]
    for anchor_id, anchor, anchor_label in (row for row in rows if row[0] % step == 0):
        candidates = (
            row for row in rows if row[0] != anchor_id and len(row[1]) == len(anchor)
        )
        ranked = sorted(
            (-sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, vector, label in candidates
        )
        for positive_sort_key, positive_id, _ in [
            row for row in ranked if row[2] == anchor_label
        ][:n_positives]:
            min_score, max_score = math.ceil(
                -positive_sort_key * min_ratio
            ), math.floor(-positive_sort_key * max_ratio)
            negatives = [
                row
                for row in ranked
                if row[2] != anchor_label and min_score <= -row[0] <= max_score
            ]
            for rank, (negative_sort_key, negative_id, _) in enumerate(
                negatives[:n_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, -positive_sort_key, -negative_sort_key


def run_mining(spark, rows, step, **options):
    vectors_df = with_clashing_columns(
        make_labelled_embeddings(spark, rows),
        "length",
        "shard",
        "floors",
        "score",
        "rank",
    )
    return mine_hard_negatives(vectors_df, col("vec_id") % step == 0, **options)


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.hard_negatives(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    expected = run_reference_sql("hard_negatives", sample_dir, "embeddings")
    assert len(expected) > 100
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "options", [{}, {"n_positives": 2, "n_negatives": 7, "band": (0.9, 1), "scale": 2}]
)
def test_handles_varying_norms_ties_and_skew_across_many_tiles(
    spark, as_on_a_cluster, monkeypatch, options
):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 90)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(900, 5)) * rng.lognormal(size=(900, 1))).astype("f4")
    vectors[::3] = vectors[0]
    labels = rng.integers(25, size=900) * rng.integers(2, size=900)
    rows = list(zip(range(-300, 600), vectors.tolist(), labels.tolist()))
    result = run_mining(spark, rows, 4, **options)
    simulate_shuffle_loss(spark)
    assert_same_rows(result, reference_triplets(rows, 4, **options))


def test_later_wave_finds_ties_with_kth_score(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 25)
    monkeypatch.setattr(hard_negatives, "WAVE_GROWTH", 3)
    rng = np.random.default_rng(2)
    rows = list(
        zip(
            range(600),
            rng.integers(-3, 4, size=(600, 3)).tolist(),
            rng.integers(2, size=600).tolist(),
        )
    )
    result = run_mining(spark, rows, 7, scale=1)
    simulate_shuffle_loss(spark)
    assert_same_rows(result, reference_triplets(rows, 7, scale=1))


def test_later_wave_returns_only_rows_that_enter_top_k(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "WAVE_GROWTH", 20)
    angles = np.random.default_rng(3).uniform(0, 2 * math.pi, size=2_000)
    rows = [
        (n, [3 * math.cos(angle), 3 * math.sin(angle)], n % 3)
        for n, angle in enumerate(angles)
    ]
    result = run_mining(spark, rows, 50)
    expected = list(reference_triplets(rows, 50))
    with recorded_steps(spark) as steps:
        assert_same_rows(result, expected)
    # Expect the top-k rows from the first half of the shards, plus about as many from the second half.
    assert max(step.n_rows for step in steps if "band" in step.description) < 3 * len(
        expected
    )


def test_band_bounds_are_inclusive(spark):
    rows = [
        (0, [1], 1),
        (1, [100], 1),
        (2, [96], 2),
        (3, [95], 2),
        (4, [50], 2),
        (5, [49], 2),
    ]
    assert_same_rows(
        run_mining(spark, rows, 10, scale=1),
        [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)],
    )


def test_anchors_skip_low_norm_shards(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 100)
    rng = np.random.default_rng(1)
    rows = [
        (n, (rng.uniform(1, 2, size=3) / (1 if n % 20 == 0 else 50)).tolist(), n % 3)
        for n in range(2_000)
    ]
    with recorded_steps(spark) as steps:
        assert_same_rows(run_mining(spark, rows, 20), reference_triplets(rows, 20))
    # The search for negatives runs across labels. Each wave shuffles its shards first, then its anchors.
    shuffle_counts = [
        step.n_rows
        for step in steps
        if "block" in step.description and "label" not in step.description
    ]
    n_shard_rows = sum(shuffle_counts[::2])
    n_anchor_rows = sum(shuffle_counts[1::2])
    assert n_shard_rows == 2_000 and n_anchor_rows <= 200


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 0], 1),
        (1, [1, 1], 1),
        (3, [0.75, 9], 2),
        (2, [0, 0], 2),
        (4, [-1, 0], 1),
        (5, [0, 3], 3),
    ]
    valid_rows += [
        (6, [], 1),
        (7, [], 1),
        (9, [], 2),
        (30, [2e6 + 0.1] * 3, 1),
        (31, [2e6] * 3, 1),
        (33, [1.5e6] * 3, 2),
    ]
    valid_rows += [
        (40, [1] * 20_000, 1),
        (41, [1] * 20_000, 1),
        (43, [0.75] * 20_000, 2),
    ]
    invalid_rows = [
        (10, None, 1),
        (12, [1, None], 1),
        (14, [math.nan, 1], 1),
        (16, [math.inf, 0], 1),
        (18, [0.8, 0], None),
    ]
    invalid_rows += [
        (None, [0.8, 0], 2),
        (20, [1e30, 0], 1),
        (3, [0.8, 0], 1),
        valid_rows[0],
        valid_rows[2],
    ]
    expected = list(reference_triplets(valid_rows, 2))
    assert {row[0] for row in expected} == {0, 2, 6, 30, 40}
    assert_same_rows(run_mining(spark, valid_rows + invalid_rows, 2), expected)


def test_empty_input_or_no_anchors_returns_no_rows(spark):
    assert (
        run_mining(spark, [], 1).collect()
        == run_mining(spark, [(1, [1], 1), (3, [1], 1)], 2).collect()
        == []
    )


@settings(deadline=None)
@given(
    arrays(np.int64, (40, 3), elements=st.integers(-4, 4)),
    arrays(np.int64, 8, elements=st.integers(-5, 40)),
)
def test_pruning_keeps_scores_equal_to_threshold(vectors, thresholds):
    anchors = vectors[:8].astype(float)
    actual = lemp.Bucket(vectors.astype(float)).scores_from(
        anchors, lemp.select_focus_coordinates(anchors), thresholds
    )
    scores = vectors[:8] @ vectors.T
    meets_threshold = scores >= thresholds[:, None]
    assert_same_rows(
        zip(*actual), zip(*np.nonzero(meets_threshold), scores[meets_threshold])
    )


def test_feasible_ranges_prune_most_candidates_at_high_threshold():
    vectors = np.random.default_rng(0).normal(size=(2_000, 8))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    bucket = lemp.Bucket(vectors)
    focus = lemp.select_focus_coordinates(vectors[:50])
    thresholds = np.full(50, 65_000)
    rows, members = bucket.candidates(
        focus, *bucket.feasible_ranges(vectors[:50], focus, thresholds)
    )
    assert set(zip(*np.nonzero(vectors[:50] @ vectors.T >= 65_000))) <= set(
        zip(rows, members)
    )
    assert 0 < len(rows) < 0.01 * 50 * 2_000
