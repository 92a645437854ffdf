"""Example-based tests for the revision history reports."""

from __future__ import annotations

from datetime import date

from hypothesis import given
from hypothesis import strategies as st

from revlake import queries
from revlake.kernels.line_matching import longest_common_subsequence
from tests.support import brute_force
from tests.support.tables import Capture, Change, day

DELETE = object()


def make_edits(*texts, path="f", first_id=1):
    """Build one change per day, using the day number as its ID. Deletes carry content that must be ignored."""
    return [
        (
            Change(change_id, path, "a", day(change_id), day(change_id), "delete")
            if text is DELETE
            else Change(change_id, path, text, day(change_id), day(change_id))
        )
        for change_id, text in enumerate(texts, start=first_id)
    ]


def test_line_diff_counts_minimal_edits(run, either_plan):
    changes = make_edits("a\nb\nc", "c\na\nb\n", None, "a", DELETE, "")
    assert run(
        queries.change_line_diff, captures=[Capture(1, "f", "a\nb\nc")], changes=changes
    ) == [
        (1, 1, "f", 0, 0),
        (2, 1, "f", 2, 1),
        (3, 1, "f", None, None),
        (4, 1, "f", None, None),
        (5, 1, "f", 0, 1),
        (6, 1, "f", 1, 0),
    ]


def test_line_diff_handles_long_texts_without_common_prefix_or_suffix(run):
    lines = [str(i) for i in range(30_000)]
    changes = make_edits("\n".join(lines), "\n".join(lines[10_000:] + lines[:10_000]))
    assert run(queries.change_line_diff, changes=changes) == [
        (1, 1, "f", 30_000, 0),
        (2, 1, "f", 10_000, 10_000),
    ]


@given(st.text("abcd", max_size=40), st.text("abce", max_size=40), st.integers(1, 50))
def test_lcs_matches_brute_force_for_any_stripe_width(old, new, stripe_lines):
    expected = brute_force.longest_common_subsequence(list(old), list(new))
    assert longest_common_subsequence(list(old), list(new), stripe_lines) == expected


def test_blame_tracks_moved_lines_and_attributes_restored_lines_to_restoring_change(
    run, either_plan
):
    changes = make_edits(
        "kept\nnew", "new\nkept", "back\nnew\nkept", "back\nnew\nkept\nnew"
    )
    changes += make_edits("x", DELETE, path="gone", first_id=10)
    assert run(
        queries.line_blame, captures=[Capture(1, "f", "kept\nback")], changes=changes
    ) == [
        (1, "f", 1, 3, day(3)),
        (1, "f", 2, 1, day(1)),
        (1, "f", 3, None, day(0)),
        (1, "f", 4, 1, day(1)),
    ]


def test_restored_revisions_reference_latest_revision_with_same_content(
    run, either_plan
):
    changes = make_edits("b", "a", "a", DELETE, "a", None, "c", None, "b")
    assert run(
        queries.restored_revisions, captures=[Capture(1, "f", "a")], changes=changes
    ) == [
        (2, 1, "f", "revert", None, 1),
        (5, 1, "f", "undelete", 3, 1),
        (9, 1, "f", "revert", 1, 7),
    ]


def test_version_bumps_classify_each_transition(run, either_plan):
    changes = make_edits("v4.9", "v4.9\nv04.010", "V4.10", "v5.0", "v4.11", DELETE)
    assert run(queries.version_bumps, changes=changes) == [
        (1, 1, "f", None, "4.9", "introduced"),
        (2, 1, "f", "4.9", "4.10", "minor"),
        (4, 1, "f", "4.10", "5.0", "major"),
        (5, 1, "f", "5.0", "4.11", "lowered"),
        (6, 1, "f", "4.11", None, "removed"),
    ]


def test_snapshot_diff_cutoffs_are_exclusive(run):
    captures = [
        Capture(1, "undone", "a"),
        Capture(2, "deleted", "ab"),
        Capture(3, "binary", ""),
    ]
    changes = [
        *make_edits("b", "a", path="undone", first_id=2),
        *make_edits(DELETE, path="deleted", first_id=4),
        *make_edits(None, path="binary", first_id=5),
        *make_edits("at the old moment", path="added", first_id=1),
        *make_edits("at the new moment", path="too late", first_id=9),
    ]
    assert run(
        queries.snapshot_diff,
        captures=captures,
        changes=changes,
        old_at=day(1),
        new_at=day(9),
    ) == [
        (1, "added", "added", None, 17),
        (1, "binary", "modified", 0, None),
        (1, "deleted", "deleted", 2, None),
    ]


def test_monthly_growth_reports_exactly_the_months_with_pushes(run):
    changes = [
        Change(1, "f", "12345", committed_at=day(40), pushed_at=day(70)),
        Change(2, "f", "12", committed_at=day(70), pushed_at=day(70), repo_id=2),
        Change(
            3,
            "f",
            "from the future",
            committed_at=day(500),
            pushed_at=day(70),
            repo_id=3,
        ),
        Change(4, None, pushed_at=day(5), repo_id=4),
    ]
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    assert run(
        queries.monthly_repo_growth, captures=[Capture(1, "f", "1")], changes=changes
    ) == [
        (1, january, 1, 1, None),
        (1, march, 1, 5, 4),
        (2, january, 0, 0, None),
        (2, march, 1, 2, 2),
        (3, january, 0, 0, None),
        (3, march, 0, 0, 0),
    ]


def test_files_as_of_excludes_deleted_files_and_changes_at_cutoff(run):
    captures = [Capture(1, "untouched", None), Capture(2, "gone", "a")]
    changes = make_edits("one", "two", first_id=2) + make_edits(DELETE, path="gone")
    assert run(queries.files_as_of, captures=captures, changes=changes, at=day(3)) == [
        (1, "f", "one", day(2), 2),
        (1, "untouched", None, day(0), None),
    ]


def test_word_history_ignores_changes_that_only_move_the_word(run):
    changes = make_edits("x\nTODO", "todo todo_ Todo", DELETE, "todos")
    assert run(
        queries.word_history,
        captures=[Capture(1, "f", "todo\nx")],
        changes=changes,
        word="todo",
    ) == [
        (2, 1, "f", day(2), 1, 2),
        (3, 1, "f", day(3), 2, 0),
    ]


def test_history_gaps_reports_changes_inconsistent_with_file_state(run):
    change_types = ["edit", "add", "delete", "delete", "add", "edit"]
    changes = [
        Change(i, committed_at=day(i), change_type=change_type)
        for i, change_type in enumerate(change_types)
    ]
    assert run(queries.history_gaps, changes=changes) == [
        (0, 1, "f", "edit", "unknown", None, day(0)),
        (1, 1, "f", "add", "present", day(0), day(1)),
        (3, 1, "f", "delete", "deleted", day(2), day(3)),
    ]
