"""Tests for release lead times and for feed completeness given commit-to-push delays."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from revlake import queries
from tests.support.tables import Capture, Change, Tables, day


def test_change_is_released_by_next_version_exceeding_running_max(run, either_plan):
    texts = [
        "v1.9\na",
        "v1.2",
        "v1.9\nb",
        "v1.10",
        "v1.10\nc",
        None,
        "v1.10",
        "no label",
        "v2.0",
        "v2.0\nd",
    ]
    changes = [
        Change(n, "f", text, day(n), day(n), "edit" if text else "delete")
        for n, text in enumerate(texts, 1)
    ]
    changes += [Change(20, "g", "draft", day(1)), changes[3]]
    captures = [Capture(1, "f", "v1.9"), Capture(2, "g", "v0.0", day(3))]

    def make_released_row(change_id, version, released_by):
        return (
            change_id,
            1,
            "f",
            "released",
            version,
            released_by,
            day(released_by),
            (released_by - change_id) * 86_400,
        )

    assert run(queries.release_lead_times, captures=captures, changes=changes) == [
        *(
            make_released_row(change_id, "1.10", released_by=4)
            for change_id in (1, 2, 3, 4)
        ),
        (5, 1, "f", "abandoned", None, None, None, None),
        *(
            make_released_row(change_id, "2.0", released_by=9)
            for change_id in (7, 8, 9)
        ),
        (10, 1, "f", "pending", None, None, None, None),
        (20, 1, "g", "released", "0.0", None, day(3), 2 * 86_400),
    ]


def reference_completeness(changes, max_delay_days=120):
    """Yield the expected completeness rows using chain-ladder (age-to-age) factors from older commit days."""
    push_days = [row.pushed_at.date() for row in changes]
    if not push_days:
        return
    last_push_day = max(push_days)
    max_age = (max(push_days) - min(push_days)).days
    commits = Counter()
    for _, committed_at, pushed_at in {
        (row.repo_id, row.committed_at, row.pushed_at)
        for row in changes
        if row.committed_at
    }:
        commit_day = min(committed_at, pushed_at).date()
        age, delay = (last_push_day - commit_day).days, (
            pushed_at.date() - commit_day
        ).days
        commits[age, delay] += age <= max_age and delay <= max_delay_days

    share, rel_variance = 1.0, 0.0
    for days in range(max_age, -1, -1):
        n = sum(count for (age, _), count in commits.items() if age == days)
        estimate = (
            (n / share, math.sqrt(n * (1 - share) + n * n * rel_variance) / share)
            if share
            else (None, None)
        )
        yield last_push_day - timedelta(days), days, n, share, *estimate
        n_before = sum(
            count for (age, delay), count in commits.items() if delay < days <= age
        )
        n_after = sum(
            count for (age, delay), count in commits.items() if delay <= days <= age
        )
        share *= n_before / n_after if n_after else 1
        rel_variance += 1 / n_before - 1 / n_after if n_before else 0


def test_completeness_matches_chain_ladder_reference(spark, data_dir):
    result = sorted(queries.feed_completeness(spark, data_dir).collect())
    for row, (commit_day, *metrics) in zip(
        result, reference_completeness(Tables.read(data_dir).changes), strict=True
    ):
        assert row.commit_day == commit_day and list(row[1:]) == pytest.approx(metrics)


def test_late_arriving_commits_are_estimated_within_reported_error(run):
    rng = random.Random(3)
    daily_counts = {offset: 200 + 10 * offset for offset in range(1, 61)}
    commit_days = [
        offset for offset, count in daily_counts.items() for _ in range(count)
    ]
    push_days = [offset + rng.choice([0, rng.randrange(25)]) for offset in commit_days]
    changes = [
        Change(n, "f", "", day(commit_days[n]), day(push), repo_id=n)
        for n, push in enumerate(push_days)
        if push <= 60
    ]

    rows = [
        (daily_counts[60 - age], *metrics)
        for _, age, *metrics in run(queries.feed_completeness, changes=changes)
    ]

    n_missing = sum(n_actual - n_arrived for n_actual, n_arrived, *_ in rows)
    assert n_missing > 4_000
    assert sum(
        n_expected - n_arrived for _, n_arrived, _, n_expected, _ in rows
    ) == pytest.approx(n_missing, rel=0.06)
    z_scores = [
        (n_expected - n_actual) / std_error
        for n_actual, _, _, n_expected, std_error in rows
        if std_error
    ]
    assert (
        len(z_scores) == 24
        and 0.6 < math.hypot(*z_scores) / math.sqrt(len(z_scores)) < 1.5
    )


def test_invalid_timestamps_are_excluded_and_zero_completeness_gives_null_estimate(run):
    late = [
        Change(1, "f", "", day(1), day(2)),
        Change(2, "g", "", day(1), day(2)),
        Change(3, "f", "", day(2), day(3)),
    ]
    invalid = [
        Change(n, "f", "", time, day(1))
        for n, time in enumerate([None, datetime(1970, 1, 1), day(-3)], 4)
    ]
    assert [
        row[1:] for row in run(queries.feed_completeness, changes=late * 2 + invalid)
    ] == [
        (2, 1, 1.0, 1.0, 0.0),
        (1, 1, 1.0, 1.0, 0.0),
        (0, 0, 0.0, None, None),
    ]
