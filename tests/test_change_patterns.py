"""Test file centrality, activity change points and frequent edit sequences against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import accumulate, count, pairwise, permutations

import numpy as np
import pytest

from revlake import queries
from revlake.session import HOT_GROUP_ROWS_CONF
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps
from tests.support.tables import Change, Tables, day


def reference_centrality(tables: Tables) -> dict[tuple, tuple[int, float]]:
    """Return each file's shared commit count and PageRank, using a dense transition matrix per repository."""
    repos = defaultdict(lambda: defaultdict(set))
    for row in tables.changes:
        if None not in (row.path, row.committed_at):
            repos[row.repo_id][row.committed_at, row.pushed_at].add(row.path)
    result = {}
    for repo_id, commits in repos.items():
        path_index = {path: i for i, path in enumerate(set().union(*commits.values()))}
        size, weights = len(path_index), np.zeros((len(path_index), len(path_index)))
        for paths in commits.values():
            for a, b in permutations(paths, 2):
                weights[path_index[a], path_index[b]] += 1 / (len(paths) - 1)
        transitions = np.array(
            [
                row / row.sum() if row.any() else np.full(size, 1 / size)
                for row in weights
            ]
        )
        scores = np.linalg.solve(
            np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
        )
        result |= {
            (repo_id, path): (round(weights[n].sum()), scores[n])
            for path, n in path_index.items()
        }
    return result


def assert_centrality_matches_reference(rows, tables: Tables) -> None:
    expected = reference_centrality(tables)
    assert_same_rows(
        [row[:3] for row in rows],
        [(*file_key, n_shared) for file_key, (n_shared, _) in expected.items()],
    )
    assert [row.centrality for row in rows] == pytest.approx(
        [expected[row[:2]][1] for row in rows], rel=1e-3
    )


def make_commits(*path_lists: list[str], repo_id: int = 1) -> list[Change]:
    ids = count(repo_id * 100_000)
    return [
        Change(next(ids), path, "", day(n), repo_id=repo_id)
        for n, paths in enumerate(path_lists)
        for path in paths
    ]


def test_centrality_matches_reference_pagerank(spark, data_dir):
    assert_centrality_matches_reference(
        queries.file_centrality(spark, data_dir).collect(), Tables.read(data_dir)
    )


def test_centrality_of_large_repo_with_hub_chain_and_bulk_commit_avoids_pair_explosion(
    spark, tmp_path, configure
):
    configure({HOT_GROUP_ROWS_CONF: "10"})
    spokes = [["hub", f"spoke{n}"] for n in range(200)]
    chain = [[f"link{n}", f"link{n + 1}"] for n in range(40)]
    changes = make_commits(
        *spokes,
        *chain,
        ["link0", *(f"bulk{n}" for n in range(600))],
        ["alone"],
        ["alone"],
        ["hub"],
    )
    tables = Tables(changes=changes + make_commits(["a", "b"], ["c"], repo_id=2))
    with recorded_steps(spark) as steps:
        rows = queries.file_centrality(spark, tables.write(tmp_path)).collect()
    assert_centrality_matches_reference(rows, tables)
    assert max(step.n_rows for step in steps) <= len(tables.changes)


def test_activity_shifts_finds_optimal_segmentation_per_repo(spark, data_dir):
    pushes = {(row.repo_id, row.pushed_at) for row in Tables.read(data_dir).changes}
    rows_by_repo = defaultdict(list)
    for row in sorted(queries.activity_shifts(spark, data_dir, caution=0.7).collect()):
        rows_by_repo[row.repo_id].append(row)
    assert rows_by_repo.keys() == {repo_id for repo_id, _ in pushes}
    if not pushes:
        return
    assert max(map(len, rows_by_repo.values())) > 2

    daily_counts = Counter((repo_id, time.date()) for repo_id, time in pushes)
    first = min(date for _, date in daily_counts)
    last = max(date for _, date in daily_counts)
    dates = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    n_pushes = Counter(time.weekday() for _, time in pushes)
    n_dates = Counter(date.weekday() for date in dates)
    exposures = [
        0,
        *accumulate(
            1 + n_pushes[date.weekday()] / n_dates[date.weekday()] for date in dates
        ),
    ]
    for repo_id, rows in rows_by_repo.items():
        cumulative_counts = [
            0,
            *accumulate(daily_counts[repo_id, date] for date in dates),
        ]

        def score_segment(start: int, end: int) -> float:
            n = cumulative_counts[end] - cumulative_counts[start]
            return n * math.log(
                max(n, 1) / (exposures[end] - exposures[start])
            ) - 0.7 * math.log(len(dates))

        best_scores = [0]
        for end in range(1, len(dates) + 1):
            best_scores.append(
                max(
                    best_scores[start] + score_segment(start, end)
                    for start in range(end)
                )
            )
        segments = list(
            pairwise([*(dates.index(row.first_day) for row in rows), len(dates)])
        )
        assert sum(score_segment(*segment) for segment in segments) == pytest.approx(
            best_scores[-1]
        )
        sizes = [
            (end - start, cumulative_counts[end] - cumulative_counts[start])
            for start, end in segments
        ]
        rates = [None, *(n / n_days for n_days, n in sizes)]
        assert [row[2:] for row in rows] == [
            (*size, curr, prev) for size, (prev, curr) in zip(sizes, pairwise(rates))
        ]


def test_activity_shifts_detects_rate_changes_and_ignores_weekends_and_bulk_commits(
    run,
):
    def get_push_count(repo_id: int, day_offset: int) -> int:
        rate = {1: 40, 2: 8 if day_offset >= 70 else 2, 3: 4 * (day_offset < 42)}[
            repo_id
        ]
        return rate if day(day_offset).weekday() < 5 else rate // 2

    times = [
        (repo, day(n + k / 99))
        for repo in (1, 2, 3)
        for n in range(140)
        for k in range(get_push_count(repo, n))
    ]
    changes = [
        Change(n, pushed_at=time, repo_id=repo)
        for n, (repo, time) in enumerate(times + times[:1] * 500)
    ]
    expected = [
        (repo_id, day(start).date())
        for repo_id, start in [(1, 0), (2, 0), (2, 70), (3, 0), (3, 42)]
    ]
    assert [
        row[:2] for row in run(queries.activity_shifts, changes=changes)
    ] == expected


def test_edit_sequences_finds_frequent_pattern_despite_interleaved_changes(
    spark, tmp_path, either_plan
):
    rng, changes = random.Random(6), []
    for i in range(30):
        paths = ["schema", f"noise{rng.randrange(20)}", "code", *["test"] * (i % 3 > 0)]
        changes += [
            Change(10 * i + n, path, "", day(3 * i + n / 24))
            for n, path in enumerate(paths)
        ]
    changes += [
        Change(1_000 * hour + n, f"bulk{n}", "", day(100 + hour / 24))
        for hour in (1, 2, 3, 4)
        for n in range(500)
    ]
    tables = Tables(changes=changes)
    with recorded_steps(spark) as steps:
        sequences = queries.edit_sequences(spark, tables.write(tmp_path)).collect()
    assert (1, ["schema", "code", "test"], 20, 2 / 3) in sequences
    assert_same_rows(sequences, brute_force.edit_sequences(tables))
    assert max(step.n_rows for step in steps) <= 5 * len(changes)
