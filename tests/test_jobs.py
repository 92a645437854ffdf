"""Tests for load and merge jobs: stored output, crash recovery, idempotency and late-arriving data."""

from __future__ import annotations

from pathlib import Path

import pytest

from revlake import queries
from revlake.jobs import CurrentFiles, FeedLoad, FileHistory, FileLoad
from revlake.jobs.batches import PendingChanges
from revlake.sources.inputs import CHANGES
from tests.support.compare import assert_matches_sql, assert_same_rows, to_multiset
from tests.support.stops import stopped_at_commit
from tests.support.tables import Capture, Change, Tables, add_file, day

MERGE_JOBS = [
    ("current_files_merge", CurrentFiles),
    ("file_history_merge", FileHistory),
]

INVALID_CHANGES = [
    *[Change(11, "a//b", change_type="chmod")] * 2,
    Change(12, change_type=None, committed_at=None),
    Change(13, committed_at=None),
]
EXPECTED_ERRORS = [(11, "bad_path"), (12, "bad_type"), (13, "no_time")]


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def list_stored_files(store: str) -> set[Path]:
    return set(Path(store).rglob("*"))


def test_file_load_splits_valid_and_quarantined_captures_after_restart(
    spark, run, store
):
    captures = [
        Capture(1, "f", None),
        *[Capture(2, "f", "new")] * 2,
        Capture(3, "/f", "x"),
        Capture(4, "logo", None),
    ]
    with stopped_at_commit(1):
        run(queries.file_manifest_load, captures=captures, store=store)
    job = FileLoad(spark, store)
    assert job.manifest().isEmpty()

    manifest = run(queries.file_manifest_load, captures=captures, store=store)

    assert [row[3] for row in manifest] == [
        "superseded",
        "loaded",
        "bad_path",
        "no_text",
    ]
    assert_same_rows(job.files(), [(2, 1, "f", "new", day(0))])
    quarantined_df = job.quarantine().select("file_id", "content", "status")
    assert_same_rows(quarantined_df, [(3, "x", "bad_path"), (4, None, "no_text")])


def test_file_load_supersedes_existing_captures_with_newer_ones(spark, run, store):
    run(queries.file_manifest_load, captures=[Capture(1, "f", "old")], store=store)
    run(
        queries.file_manifest_load,
        captures=[Capture(1, "f", "old"), Capture(2, "f", "new")],
        store=store,
    )
    assert_same_rows(FileLoad(spark, store).files().select("content"), [("new",)])


@pytest.mark.parametrize("commit", [1, 2])
def test_feed_load_deduplicates_and_partitions_by_push_day_after_restart(
    spark, run, store, commit
):
    changes = [
        *[Change(1, content="one")] * 3,
        Change(2, content=None, pushed_at=day(2)),
        *INVALID_CHANGES,
    ]
    with stopped_at_commit(commit):
        run(queries.change_feed_load, changes=changes, store=store)
    run(queries.change_feed_load, changes=changes, store=store)
    run(
        queries.change_feed_load,
        changes=[*changes, Change(3, content="late for a loaded day")],
        store=store,
    )

    job = FeedLoad(spark, store)
    assert_same_rows(
        job.read().select("change_id", "content"),
        [(1, "one"), (2, None), (3, "late for a loaded day")],
    )
    assert_same_rows(job.rejected.read().select("change_id", "status"), EXPECTED_ERRORS)
    partition_dirs = {Path(file).parent.name for file in job.read().inputFiles()}
    assert partition_dirs == {"push_day=2025-01-01", "push_day=2025-01-02"}


def test_out_of_order_flag_considers_only_loaded_changes_pushed_strictly_earlier(
    run, either_plan
):
    changes = [
        Change(1, committed_at=day(9), pushed_at=day(1), change_type="chmod"),
        Change(2, committed_at=day(5), pushed_at=day(2)),
        Change(3, committed_at=day(4), pushed_at=day(2)),
        Change(4, committed_at=day(5), pushed_at=day(3)),
        Change(5, committed_at=day(4), pushed_at=day(3)),
        Change(6, committed_at=day(1), pushed_at=day(4), change_type="chmod"),
    ]
    assert [
        row[0] for row in run(queries.change_feed_load, changes=changes) if row[-1]
    ] == [5]


@pytest.mark.parametrize(
    "name", ["file_manifest_load", "change_feed_load", *dict(MERGE_JOBS)]
)
def test_rerun_with_only_duplicates_writes_nothing(run, store, name):
    job = getattr(queries, name)
    run(job, captures=[Capture(1)], changes=[Change(1)], store=store)
    files_before = list_stored_files(store)
    run(job, captures=[Capture(1)] * 2, changes=[Change(1)] * 2, store=store)
    assert list_stored_files(store) == files_before


def test_batches_follow_push_order_and_skip_processed_days(spark, tmp_path):
    add_file(tmp_path, CHANGES, [Change(i, pushed_at=day(i)) for i in (5, 4, 3, 2, 1)])
    feed_df = CHANGES.read(spark, str(tmp_path))
    second_day_batch = PendingChanges(feed_df, {}).batches(at_most=9)[1]
    batches = PendingChanges(feed_df, second_day_batch.progress).batches(at_most=2)
    assert [
        sorted(row.change_id for row in batch.rows.collect()) for batch in batches
    ] == [[1, 3], [4, 5]]


@pytest.mark.parametrize("name", dict(MERGE_JOBS))
def test_merge_recovers_from_repeated_crashes(spark, awkward_dir, store, name):
    merge = getattr(queries, name)
    for commit, published in [(2, False), (4, True), (3, False)]:
        with stopped_at_commit(commit, published=published):
            merge(spark, awkward_dir, store=store)
    assert_matches_sql(merge(spark, awkward_dir, store=store), name, awkward_dir)


@pytest.mark.parametrize("name", dict(MERGE_JOBS))
def test_merge_is_independent_of_input_batching_and_order(
    spark, awkward, awkward_dir, tmp_path, store, name
):
    batches = [
        Tables(changes=awkward.changes[::2]),
        Tables(captures=awkward.captures[:150], changes=awkward.changes[::3]),
        Tables(captures=awkward.captures[100:], changes=awkward.changes[1::2]),
    ]
    for i, batch in enumerate(batches):
        merged_df = getattr(queries, name)(
            spark, batch.write(tmp_path / str(i)), store=store, n_batches=1
        )
    assert_matches_sql(merged_df, name, awkward_dir)


@pytest.mark.parametrize(("name", "job_type"), MERGE_JOBS)
def test_replaying_merged_changes_writes_no_rows(
    spark, awkward_dir, store, name, job_type
):
    getattr(queries, name)(spark, awkward_dir, store=store, n_batches=1)
    job = job_type(spark, store)
    versions = to_multiset(job.table.versions())
    rejected = to_multiset(job.rejected_changes.read())

    job.merge_changes(CHANGES.read(spark, awkward_dir).filter("repo_id = 1"))

    assert job.table.read_last_commit().isEmpty()
    assert (
        to_multiset(job.table.versions()),
        to_multiset(job.rejected_changes.read()),
    ) == (versions, rejected)


@pytest.mark.parametrize(("name", "job_type"), MERGE_JOBS)
def test_merge_quarantines_invalid_rows_with_first_validation_error(
    spark, run, store, name, job_type
):
    assert (
        run(
            getattr(queries, name),
            captures=[Capture(1, None)],
            changes=INVALID_CHANGES,
            store=store,
        )
        == []
    )
    job = job_type(spark, store)
    assert_same_rows(
        job.rejected_captures.read().select("file_id", "status"), [(1, "bad_path")]
    )
    assert_same_rows(
        job.rejected_changes.read().select("change_id", "status"), EXPECTED_ERRORS
    )


def test_only_newer_change_restores_deleted_file(run, store):
    def merge(change):
        return run(
            queries.current_files_merge,
            captures=[Capture(1)],
            changes=[change],
            store=store,
        )

    assert merge(Change(1, "f", None, day(5), day(5), "delete")) == []
    assert merge(Change(2, "f", "late", day(4), day(6))) == []
    assert merge(Change(3, "f", "back", day(5), day(7))) == [
        (1, "f", "back", day(5), 3)
    ]


def test_late_change_splits_validity_interval_and_renumbers_without_rewriting_content(
    spark, run, store
):
    changes = [
        Change(1, "f", "third", day(5), day(5)),
        Change(2, "f", None, day(3), day(9), "delete"),
    ]
    assert run(
        queries.file_history_merge,
        captures=[Capture(1, "f", "first")],
        changes=changes,
        store=store,
    ) == [
        (1, "f", 1, None, "first", day(0), day(3)),
        (1, "f", 3, 1, "third", day(5), None),
    ]
    assert_same_rows(
        FileHistory(spark, store).table.versions().select("content").dropna(),
        [("first",), ("third",)],
    )
