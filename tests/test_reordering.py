"""Tests for inversion counts and the reports built on them, checked against brute force and a simulated LRU cache."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from revlake import queries
from revlake.operators.activity import reuse_distances
from revlake.plans.inversions import with_inversion_counts
from revlake.session import HOT_GROUP_ROWS_CONF
from revlake.sources.inputs import CHANGES
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps
from tests.support.tables import Change, Tables, day


@pytest.mark.parametrize("hot_rows", [50_000, 40], ids=["whole groups", "split groups"])
def test_inversion_counts_match_brute_force_at_radix_boundaries(
    spark, configure, hot_rows
):
    configure({HOT_GROUP_ROWS_CONF: str(hot_rows)})
    rng, expected = np.random.default_rng(1), []
    for key, size in [(None, 600), *enumerate([1, 2, 8, 9, 64, 65, 512, 513])]:
        ranks = rng.permutation(size)
        for pos, rank in enumerate(ranks.tolist()):
            expected.append(
                (
                    key,
                    rank,
                    pos,
                    int((ranks[:pos] > rank).sum()),
                    int((ranks[pos:] < rank).sum()),
                )
            )
    df = spark.createDataFrame(
        [row[:3] for row in expected + expected[::7]], "key long, due long, actual long"
    )
    assert_same_rows(with_inversion_counts(df, ["key"], ["due"], ["actual"]), expected)


def test_counts_inversions_in_reversed_group_without_materializing_pairs(
    spark, configure
):
    configure({HOT_GROUP_ROWS_CONF: "2000"})
    n_rows, n_digits = 30_000, 5
    df = spark.range(n_rows).select(
        lit(0).alias("key"), "id", (-col("id")).alias("actual")
    )
    with recorded_steps(spark) as steps:
        inversion_counts = (
            with_inversion_counts(df, ["key"], ["id"], ["actual"])
            .drop("key", "actual")
            .collect()
        )
    assert_same_rows(inversion_counts, [(n, n_rows - 1 - n, n) for n in range(n_rows)])
    assert max(step.n_rows for step in steps) <= n_digits * n_rows


def test_late_change_is_overtaken_only_by_newer_changes_to_same_file(run):
    late_change = Change(1, "f", "", day(1), day(9))
    same_push = [Change(3, "f", "", day(2), day(4)), Change(2, "f", "", day(3), day(4))]
    unrelated = [
        Change(4, "f", "", day(9), day(9)),
        Change(5, "g", "", day(5), day(5)),
        Change(6, "f", "", day(5), day(5), repo_id=2),
        Change(7, "f", "", day(5), day(5), "chmod"),
        Change(8, "f", "", None, day(5)),
    ]
    rows = run(
        queries.overtaken_changes,
        changes=[late_change, late_change, *same_push, *unrelated],
    )
    assert [(row[0], *row[-2:]) for row in rows] == [(1, 2, 0), (2, 0, 1), (3, 0, 1)]


def test_reuse_distances_match_simulated_lru_stack_depths(spark, tmp_path, configure):
    configure({HOT_GROUP_ROWS_CONF: "100"})
    rng = random.Random(2)
    paths = [
        "hot" if rng.random() < 1 / 3 else f"f{int(rng.paretovariate(0.4))}"
        for _ in range(2_000)
    ]
    changes = [
        Change(n, path, pushed_at=day(n // 50), repo_id=rng.randrange(2))
        for n, path in enumerate(paths)
    ]
    lru_stack, expected = [], []
    for change in changes:
        file_key = (change.repo_id, change.path)
        expected.append(
            (
                change.change_id,
                lru_stack.index(file_key) if file_key in lru_stack else None,
            )
        )
        lru_stack = [file_key, *(key for key in lru_stack if key != file_key)]
    input_dir = Tables(changes=[*changes, *changes[::9], Change(-1, None)]).write(
        tmp_path, files_per_table=3
    )
    assert_same_rows(reuse_distances(CHANGES.read(spark, input_dir)), expected)


def test_cyclic_access_misses_until_cache_fits_working_set(run):
    changes = [Change(n, f"f{n % 3}") for n in range(12)]
    assert run(queries.cache_hit_curve, changes=changes) == [
        (1, 0, 12, 0),
        (2, 0, 12, 0),
        (4, 9, 3, 0.75),
    ]
    assert run(queries.cache_hit_curve, changes=changes[:3]) == [(1, 0, 3, 0)]
