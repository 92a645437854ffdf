"""Example-based tests for the activity reports, plus forecast accuracy checks."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from revlake import queries
from revlake.functions.times import timestamp_literal
from revlake.operators import activity
from revlake.sources.inputs import CHANGES, REPOS
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import Change, Repo, Tables, day


def make_daily_commits(*path_lists):
    """Build change records for one commit per day, one commit for each list of paths."""
    path_times = [
        (path, day(offset)) for offset, paths in enumerate(path_lists) for path in paths
    ]
    return [
        Change(change_id, path, "", time, time)
        for change_id, (path, time) in enumerate(path_times)
    ]


def test_commit_log_deduplicates_changes_and_computes_gaps_across_dst(run, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    first = datetime(2025, 3, 9, 1, 30)
    second = datetime(2025, 3, 9, 2, 30, 0, 999_999)
    changes = [
        *[Change(1, "a", "", first, day(80), "add")] * 2,
        Change(2, "a", "", first, day(80), "edit"),
        Change(3, None, "", first, day(80), "chmod"),
        Change(4, "a", None, second, day(70), "delete"),
        Change(5, "a", "", None, day(70)),
    ]
    assert run(queries.commit_log, changes=changes) == [
        (1, 1, first, day(80), 3, 1, 1, 1, 0, None),
        (1, 2, second, day(70), 1, 1, 0, 0, 1, 3600),
    ]


def test_hotspot_share_denominator_includes_files_outside_top_n(run):
    assert run(
        queries.file_hotspots, changes=make_daily_commits("ccab", "c"), places=2
    ) == [
        (1, 1, "c", 3, 2, day(1), 0.6),
        (1, 2, "a", 1, 1, day(0), 0.2),
    ]


def test_owner_totals_count_distinct_repos_across_months(run):
    changes = [
        Change(1, "f"),
        Change(2, "f", pushed_at=day(40)),
        Change(3, None, repo_id=2),
    ]
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert run(
        queries.owner_activity_totals, repos=[Repo(1, "ann")], changes=changes
    ) == [
        ("all", None, None, 3, 2, 1),
        ("month", None, january, 2, 2, 1),
        ("month", None, february, 1, 1, 1),
        ("owner", None, None, 1, 1, 0),
        ("owner", "ann", None, 2, 1, 1),
        ("owner_month", None, january, 1, 1, 0),
        ("owner_month", "ann", january, 1, 1, 1),
        ("owner_month", "ann", february, 1, 1, 1),
    ]


def test_rolling_window_spans_exactly_28_days(run):
    changes = [
        Change(offset, None, pushed_at=day(offset), repo_id=offset)
        for offset in (1, 28, 29)
    ]
    assert run(queries.rolling_active_estimate, changes=changes) == [
        (day(1).date(), 1, 1, 0),
        (day(28).date(), 2, 2, 0),
        (day(29).date(), 2, 2, 0),
    ]


def test_rolling_sketch_estimates_are_accurate_at_high_cardinality(spark):
    changes = spark.range(1_000_000).selectExpr(
        "id % 200000 AS repo_id",
        "string(id % 600000) AS path",
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(id % 7)) AS pushed_at",
    )
    last_day = activity.rolling_active_estimate(changes).sort("push_day").tail(1)[0]
    assert (last_day.active_repos, last_day.active_files) == pytest.approx(
        (200_000, 600_000), rel=0.05
    )


def test_co_change_links_require_two_shared_commits_and_groups_are_transitive(run):
    changes = make_daily_commits("ab", "abz", "a", "bc", "bcc", "cd")
    assert run(queries.co_changed_files, changes=changes) == [
        (1, "a", "b", 2, 3, 4, 0.4),
        (1, "b", "c", 2, 4, 3, 0.4),
    ]
    assert run(queries.co_change_groups, changes=changes) == [
        (1, "a", "a", 3),
        (1, "b", "a", 3),
        (1, "c", "a", 3),
        (1, "d", "d", 1),
        (1, "z", "z", 1),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_co_change_on_random_commits_of_mixed_sizes(spark, tmp_path, either_plan, seed):
    rng = random.Random(seed)
    paths = [f"f{i}" for i in range(300)]
    sizes = [rng.choice([1, 2, 2, 3, 3, 4, 6]) for _ in range(150)] + [25, 25, 40]
    tables = Tables(
        changes=make_daily_commits(
            *(
                rng.sample(paths, size) + ["busy"] * (rng.random() < 0.1)
                for size in sizes
            )
        )
    )
    input_dir = tables.write(tmp_path)
    assert_matches_sql(
        queries.co_changed_files(spark, input_dir), "co_changed_files", input_dir
    )
    assert_same_rows(
        queries.co_change_groups(spark, input_dir), brute_force.co_change_groups(tables)
    )


def test_bulk_commit_is_counted_without_materializing_all_pairs(run):
    paths = [f"f{i:05d}" for i in range(45_000)]
    changes = make_daily_commits(paths, *zip(paths[::2], paths[1::2]))
    expected = [(1, a, b, 2, 2, 2, 1.0) for a, b in zip(paths[::2], paths[1::2])]
    assert run(queries.co_changed_files, changes=changes) == expected


def test_two_bulk_commits_form_one_group_without_materializing_all_edges(run):
    paths = [f"f{i:05d}" for i in range(60_000)]
    assert run(queries.co_change_groups, changes=make_daily_commits(paths, paths)) == [
        (1, path, "f00000", 60_000) for path in paths
    ]


def test_commits_exceeding_block_size_emit_each_pair_once(spark, tmp_path):
    paths = [f"f{i}" for i in range(1_100)]
    pairs = queries.co_changed_files(
        spark, Tables(changes=make_daily_commits(paths, paths)).write(tmp_path)
    )
    assert_same_rows(pairs.groupBy("n_together").count(), [(2, 1_100 * 1_099 // 2)])


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(
    "cutoff", [date(2025, 6, 1), date(2025, 3, 15), date(2025, 1, 25)], ids=str
)
def test_holdout_forecast_matches_baseline_auc_and_beats_constant_brier_score(
    spark, sample_root, cutoff
):
    forecast = queries.repo_activity_forecast(
        spark, str(sample_root / "sf0.1"), cutoff=cutoff
    ).toPandas()
    labels = forecast.was_active
    assert (
        area_under_roc(forecast.p_active, labels)
        >= area_under_roc(forecast.n_past_changes, labels) - 0.02
    )
    assert ((forecast.p_active - labels) ** 2).mean() < labels.var(ddof=0)


@pytest.mark.parametrize("year", [1970, 1])
def test_forecast_is_robust_to_outlier_push_date(spark, sample_root, year):
    repos, changes = (
        table.read(spark, str(sample_root / "sf0.1")) for table in (REPOS, CHANGES)
    )
    outlier = {
        "change_id": lit(-1),
        "repo_id": lit(repos.first().repo_id),
        "pushed_at": timestamp_literal(datetime(year, 1, 1)),
    }
    feed = changes.unionByName(changes.limit(1).withColumns(outlier))
    forecast = activity.repo_activity_forecast(repos, feed, date(2025, 6, 1)).toPandas()
    labels = forecast.was_active
    assert area_under_roc(forecast.p_active, labels) >= area_under_roc(
        forecast.n_past_changes, labels
    )
    assert ((forecast.p_active - labels) ** 2).mean() < labels.var(ddof=0)


def test_forecast_is_independent_of_post_cutoff_pushes_and_partitioning(
    spark, sample_dir
):
    repos = REPOS.read(spark, sample_dir)
    changes = CHANGES.read(spark, sample_dir)
    cutoff = datetime(2025, 6, 1)
    pre_cutoff = changes.where(
        changes.pushed_at < timestamp_literal(cutoff)
    ).repartition(5)
    full_forecast, pre_cutoff_forecast = (
        activity.repo_activity_forecast(repos, feed, cutoff.date()).select(
            "repo_id", "p_active"
        )
        for feed in (changes, pre_cutoff)
    )
    assert_same_rows(full_forecast, pre_cutoff_forecast)


@pytest.mark.parametrize("days_before_cutoff", [[], [1], [1, 40]])
def test_forecast_handles_single_class_training_data(run, days_before_cutoff):
    changes = [
        Change(days, pushed_at=datetime(2025, 6, 1) - timedelta(days))
        for days in days_before_cutoff
    ]
    [(_, _, _, p_active)] = run(
        queries.repo_activity_forecast, repos=[Repo(1)], changes=changes
    )
    assert 0.5 < p_active < 1 if changes else 0 < p_active < 0.5
