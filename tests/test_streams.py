"""Tests for streaming jobs across micro-batches, covering restarts, duplicates and late-arriving changes."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from revlake import queries
from revlake.session import ADAPTIVE_ENABLED_CONF
from revlake.sources.inputs import CHANGES
from revlake.streaming import DailyTotals, QuietAlerts, WorkSessions
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.stops import stopped_at_commit
from tests.support.tables import Change, add_file, day


@pytest.fixture
def catch_up(spark, tmp_path):
    """Return a function that writes each list of changes to a file, then runs the stream with one file per batch."""

    def write_and_process(stream, *batches):
        for changes in batches:
            add_file(tmp_path, CHANGES, changes)
        return stream(
            spark, str(tmp_path), store=str(tmp_path / "store"), files_per_batch=1
        )

    return write_and_process


def at_minute(minutes: float):
    return day(1) + timedelta(minutes=minutes)


@pytest.mark.parametrize(
    "name", ["daily_change_stream", "quiet_repo_alerts", "work_session_stream"]
)
def test_stream_is_exactly_once_despite_crashes_around_commits(
    catch_up, awkward, tmp_path, name
):
    stream = getattr(queries, name)
    for i in range(10):
        add_file(tmp_path, CHANGES, awkward.changes[i::10])
    for commit, published in [(1, False), (1, True), (1, True), (2, False), (3, True)]:
        with stopped_at_commit(commit, published=published):
            catch_up(stream)
    assert_matches_sql(catch_up(stream), name, tmp_path)


def test_daily_totals_ignore_late_duplicates_and_include_late_changes(catch_up):
    first = Change(1, content="a\nb")
    much_later = Change(2, committed_at=day(900), pushed_at=day(900))
    catch_up(queries.daily_change_stream, [first], [much_later])
    late = Change(3, content=None, change_type="delete")
    undated = Change(4, committed_at=None)
    assert_same_rows(
        catch_up(queries.daily_change_stream, [first, late, undated]),
        [
            (1, day(1).date(), 2, 1, 2, 3),
            (1, day(900).date(), 1, 0, 1, 0),
            (1, None, 1, 0, 1, 0),
        ],
    )


def test_late_change_merges_adjacent_sessions(catch_up):
    initial = [
        Change(1, "a", "", at_minute(0)),
        Change(2, "a", "", at_minute(30)),
        Change(3, None, "", at_minute(90)),
    ]
    assert_same_rows(
        catch_up(queries.work_session_stream, initial),
        [
            (1, at_minute(0), at_minute(0), 1, 1),
            (1, at_minute(30), at_minute(30), 1, 1),
            (1, at_minute(90), at_minute(90), 1, 0),
        ],
    )
    late = [
        Change(4, "b", "", at_minute(15)),
        Change(5, "a", "", at_minute(-29.999)),
        initial[0],
    ]
    assert_same_rows(
        catch_up(queries.work_session_stream, late),
        [
            (1, at_minute(-29.999), at_minute(30), 4, 2),
            (1, at_minute(90), at_minute(90), 1, 0),
        ],
    )


def test_file_with_old_modification_time_is_not_skipped(catch_up, tmp_path):
    catch_up(queries.daily_change_stream, [Change(1)])
    os.utime(add_file(tmp_path, CHANGES, [Change(2)]), (day(-3000).timestamp(),) * 2)
    assert catch_up(queries.daily_change_stream).first().n_changes == 2


def test_running_stream_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    add_file(tmp_path, CHANGES, [Change(1)])
    job = DailyTotals(spark, str(tmp_path / "store"))
    original_conf = spark.conf.getAll
    query = job.follow(
        CHANGES.read_stream(spark, str(tmp_path), files_per_batch=10),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        add_file(tmp_path / "elsewhere", CHANGES, [Change(1), Change(2)]).rename(
            tmp_path / CHANGES.file_name / "new"
        )
        query.processAllAvailable()
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()
    assert job.read().first().n_changes == 2
    assert spark.conf.getAll == original_conf


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, catch_up, tmp_path):
    job = DailyTotals(spark, str(tmp_path / "store"))
    job.table.append(job.read(), {"batch_id": 5})
    with pytest.raises(Exception, match="checkpoint and table disagree"):
        catch_up(queries.daily_change_stream, [Change(1)])


def make_push(repo_id: int, day_number: float) -> Change:
    return Change(
        round(day_number * 1_000) * 100 + repo_id,
        None,
        None,
        None,
        day(day_number),
        None,
        repo_id,
    )


def test_alert_fires_as_event_time_advances_then_is_closed_corrected_and_retracted(
    catch_up,
):
    steps = [
        ([make_push(1, 1), make_push(2, 5), make_push(2, 14.999)], []),
        ([make_push(2, 15)], [(1, day(1), day(15), None)]),
        ([make_push(1, 28), make_push(1, 1)], [(1, day(1), day(15), day(28))]),
        ([make_push(1, 14)], [(1, day(14), day(28), day(28))]),
        ([make_push(1, 14.001)], []),
    ]
    for pushes, expected_alerts in steps:
        assert_same_rows(catch_up(queries.quiet_repo_alerts, pushes), expected_alerts)


def test_batch_writes_only_changed_alerts(spark, catch_up, tmp_path):
    catch_up(
        queries.quiet_repo_alerts,
        [make_push(repo_id, repo_id) for repo_id in range(1, 60)],
    )
    assert catch_up(queries.quiet_repo_alerts, [make_push(3, 61)]).count() == 47
    job = QuietAlerts(spark, str(tmp_path / "store"))
    assert job.clock() == day(61)
    assert_same_rows(
        job.table.read_last_commit().select("repo_id"), [(3,), (46,), (47,)]
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_push_batch_writes_one_file_per_partition(
    spark, catch_up, tmp_path, configure, adaptive
):
    configure({ADAPTIVE_ENABLED_CONF: adaptive})
    pushes = [
        make_push(repo_id, day_number)
        for repo_id in range(1, 90)
        for day_number in (1, 20, 40)
    ]
    assert catch_up(queries.quiet_repo_alerts, pushes).count() == 2 * 89
    files = QuietAlerts(spark, str(tmp_path / "store")).pushes.read().inputFiles()
    assert len(files) == len({Path(file).parent for file in files}) >= 3


def test_only_large_activity_partitions_are_split_into_multiple_files(
    spark, catch_up, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    changes = [Change(n, f"f{n}", "", day(100 if n < 40 else 1)) for n in range(4_000)]
    assert_same_rows(
        catch_up(queries.work_session_stream, changes),
        [(1, day(1), day(1), 3_960, 3_960), (1, day(100), day(100), 40, 40)],
    )
    files = WorkSessions(spark, str(tmp_path / "store")).activity.read().inputFiles()
    min_file_count, max_file_count = sorted(
        Counter(Path(file).parent for file in files).values()
    )
    assert min_file_count == 1 < max_file_count
