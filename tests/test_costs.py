"""Scan and shuffle cost tests for reports and jobs, covering skewed keys and multi-batch runs."""

from __future__ import annotations

import pytest

from revlake import queries
from revlake.jobs import CurrentFiles, FeedLoad, FileHistory
from revlake.session import HOT_GROUP_ROWS_CONF, TABLE_BUCKETS_CONF
from revlake.sources.inputs import CAPTURES, CHANGES
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps, rows_scanned
from tests.support.tables import Capture, Change, Tables, add_file, day


@pytest.mark.parametrize(
    "name",
    [
        *(
            "change_line_diff",
            "line_blame",
            "restored_revisions",
            "version_bumps",
            "word_history",
            "line_survival",
        ),
        *("release_lead_times", "change_dependencies"),
    ],
)
def test_content_is_scanned_once_with_hot_groups(
    spark, awkward, awkward_dir, as_on_a_cluster, name
):
    with recorded_steps(spark) as steps:
        getattr(queries, name)(spark, awkward_dir).collect()
    assert rows_scanned(steps, "repo_files", "content") == len(awkward.captures)
    assert rows_scanned(steps, "file_changes", "content") == len(awkward.changes)


def test_checksums_and_co_changes_scan_inputs_once_with_hot_groups(
    spark, awkward, awkward_dir, as_on_a_cluster
):
    with recorded_steps(spark) as steps:
        queries.folder_checksums(spark, awkward_dir).collect()
        queries.co_changed_files(spark, awkward_dir).collect()
    assert rows_scanned(steps, "repo_files") == len(awkward.captures)
    assert rows_scanned(steps, "file_changes") == len(awkward.changes)


def test_load_reconciliation_does_not_scan_content(
    spark, awkward_dir, as_on_a_cluster, tmp_path
):
    job = FeedLoad(spark, str(tmp_path))
    feed = CHANGES.read(spark, awkward_dir)
    job.load(feed)
    with recorded_steps(spark) as steps:
        job.accounts(feed).collect()
    assert rows_scanned(steps) > rows_scanned(steps, "content") == 0


@pytest.mark.parametrize(
    ("job_type", "n_batches"), [(CurrentFiles, 1), (CurrentFiles, 10), (FileHistory, 4)]
)
def test_merge_content_scan_cost_is_independent_of_batch_count(
    spark, tmp_path, job_type, n_batches
):
    add_file(
        tmp_path,
        CHANGES,
        [Change(n, f"f{n % 7}", "text", day(n), day(n // 10)) for n in range(200)],
    )
    with recorded_steps(spark) as steps:
        job_type(spark, str(tmp_path / "store")).merge_changes(
            CHANGES.read(spark, str(tmp_path)), n_batches
        )
    assert (
        rows_scanned(steps, "file_changes", "content")
        == rows_scanned(steps, "_scratch", "content")
        == 200
    )
    assert not list((tmp_path / "store").glob("_scratch*"))


@pytest.mark.parametrize("job_type", [CurrentFiles, FileHistory])
def test_small_merge_prunes_store_scan_and_read_shuffles_little_content(
    spark, tmp_path, configure, job_type
):
    configure({TABLE_BUCKETS_CONF: "30"})
    input_dir = Tables(
        captures=[Capture(n, f"f{n}") for n in range(6_000)], changes=[Change(1, "f7")]
    ).write(tmp_path)
    job = job_type(spark, str(tmp_path / "store"))
    job.merge_captures(CAPTURES.read(spark, input_dir))
    with recorded_steps(spark) as steps:
        job.merge_changes(CHANGES.read(spark, input_dir))
    assert 0 < rows_scanned(steps, "commit_no=") < 600

    with recorded_steps(spark) as steps:
        job.read().collect()
    # The only large shuffle is the key shuffle that finds rows with multiple versions.
    *other_shuffle_rows, key_shuffle_rows = sorted(
        step.n_rows for step in steps if step.kind == "Exchange"
    )
    assert key_shuffle_rows >= 6_000 and max(other_shuffle_rows) < 10
    assert rows_scanned(steps, "content") == job.table.versions().count()


@pytest.mark.parametrize("job_type", [CurrentFiles, FileHistory])
def test_read_returns_same_rows_when_updates_exceed_broadcast_threshold(
    spark, awkward_dir, tmp_path, configure, job_type
):
    job = job_type(spark, str(tmp_path))
    job.merge_captures(CAPTURES.read(spark, awkward_dir))
    job.merge_changes(CHANGES.read(spark, awkward_dir), n_batches=2)
    broadcast_result = job.read().collect()
    configure({HOT_GROUP_ROWS_CONF: "1"})
    with recorded_steps(spark) as steps:
        assert_same_rows(job.read(), broadcast_result)
    assert rows_scanned(steps, "content") > job.table.versions().count()


def test_merge_for_hot_file_scans_stored_history_once(spark, tmp_path, as_on_a_cluster):
    input_dir = Tables(
        captures=[Capture(n) for n in range(40)], changes=[Change(n) for n in range(9)]
    ).write(tmp_path)
    job = FileHistory(spark, str(tmp_path / "store"))
    job.merge_captures(CAPTURES.read(spark, input_dir))
    with recorded_steps(spark) as steps:
        job.merge_changes(CHANGES.read(spark, input_dir))
    assert rows_scanned(steps, "commit_no=") == 40


def test_late_arriving_change_shuffles_only_affected_repo_activity(
    spark, tmp_path, configure
):
    configure({TABLE_BUCKETS_CONF: "8"})

    def ingest_batch(changes):
        add_file(tmp_path, CHANGES, changes)
        queries.work_session_stream(spark, str(tmp_path), store=str(tmp_path / "store"))

    for start_id in (0, 2_000):
        ingest_batch(
            [
                Change(n, f"f{n}", "", day(1), repo_id=n % 400)
                for n in range(start_id, start_id + 2_000)
            ]
        )
    with recorded_steps(spark) as steps:
        ingest_batch([Change(9_999, "late", "", day(1), day(50), repo_id=7)])
    assert 0 < max(step.n_rows for step in steps if step.kind == "Exchange") <= 11
    assert rows_scanned(steps, "activity") < 4_000 / 2
