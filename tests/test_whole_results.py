"""Compare every query with an independent reference implementation on typical, edge-case and empty tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from revlake import plain_sql, queries
from revlake.plans import slices
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import Tables


@pytest.mark.parametrize("name", plain_sql.load_sql_statements())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "change_line_diff",
            "co_change_groups",
            "edit_sequences",
            "edited_moves",
            "folder_checksums",
        ),
        *("history_rewrite", "line_blame", "revert_preview"),
    ],
)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_same_rows(
        getattr(queries, name)(spark, data_dir),
        getattr(brute_force, name)(Tables.read(data_dir)),
    )


@pytest.mark.parametrize("name", ["co_change_groups", "folder_checksums", "line_blame"])
def test_split_plans_recover_from_losing_all_shuffle_output(
    spark, awkward, awkward_dir, as_on_a_cluster, name
):
    result = getattr(queries, name)(spark, awkward_dir)
    result.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, getattr(brute_force, name)(awkward))


@pytest.mark.parametrize(
    "name", ["change_line_diff", "folder_checksums", "history_rewrite"]
)
def test_paging_slice_boundaries_preserves_results(
    spark, awkward, awkward_dir, as_on_a_cluster, monkeypatch, name
):
    monkeypatch.setattr(slices, "PAGE_CUTS", 3)
    assert_same_rows(
        getattr(queries, name)(spark, awkward_dir), getattr(brute_force, name)(awkward)
    )


def test_size_percentile_rank_error_is_within_tolerance(spark, data_dir):
    sizes = defaultdict(list)
    for (_, path), content in brute_force.get_latest_contents(
        Tables.read(data_dir)
    ).items():
        if content is not None:
            _, dot, suffix = path.rpartition("/")[2].rpartition(".")
            extension = (
                re.sub("[A-Z]", lambda match: match[0].lower(), suffix) if dot else ""
            )
            sizes[extension].append(len(content.encode()))

    result = queries.file_size_percentiles(spark, data_dir).collect()

    assert sorted(row.extension for row in result) == sorted(sizes)
    for row in result:
        sorted_sizes = sorted(sizes[row.extension])
        assert (row.n_files, row.max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        for quantile, estimate in [
            (0.5, row.p50_bytes),
            (0.9, row.p90_bytes),
            (0.99, row.p99_bytes),
        ]:
            min_rank = max(math.floor((quantile - 0.001) * len(sorted_sizes)), 1)
            assert (
                estimate
                in sorted_sizes[
                    min_rank - 1 : math.ceil((quantile + 0.001) * len(sorted_sizes))
                ]
            )


def test_rolling_estimates_are_within_five_percent(spark, data_dir):
    pushes = {
        (row.pushed_at.date(), row.repo_id, row.path)
        for row in Tables.read(data_dir).changes
    }

    result = queries.rolling_active_estimate(spark, data_dir).collect()

    assert sorted(row.push_day for row in result) == sorted(
        {push_day for push_day, _, _ in pushes}
    )
    for row in result:
        window = [push for push in pushes if 0 <= (row.push_day - push[0]).days < 28]
        repos = {repo_id for _, repo_id, _ in window}
        files = {(repo_id, path) for _, repo_id, path in window if path is not None}
        assert row.n_push_days == len({push_day for push_day, _, _ in window})
        assert row.active_repos == pytest.approx(len(repos), rel=0.05, abs=2)
        assert row.active_files == pytest.approx(len(files), rel=0.05, abs=2)


def test_forecast_returns_observed_activity_and_valid_probability_per_listed_repo(
    spark, data_dir
):
    tables = Tables.read(data_dir)
    cutoff = datetime(2025, 6, 1)
    push_times = defaultdict(list)
    for change in set(tables.changes):
        push_times[change.repo_id].append(change.pushed_at)
    expected = [
        (
            repo.repo_id,
            sum(pushed_at < cutoff for pushed_at in push_times[repo.repo_id]),
            any(
                cutoff <= pushed_at < cutoff + timedelta(days=28)
                for pushed_at in push_times[repo.repo_id]
            ),
        )
        for repo in tables.repos
    ]

    result = queries.repo_activity_forecast(spark, data_dir).collect()

    assert_same_rows(
        [(row.repo_id, row.n_past_changes, row.was_active) for row in result], expected
    )
    assert all(0 <= row.p_active <= 1 for row in result)
