"""Tests for line-level dependencies between changes."""

from __future__ import annotations

from revlake import queries
from tests.support.tables import Capture, Change, day

DAY_SECONDS = 86_400


def make_edits(*texts):
    return [
        Change(n, "f", text, day(n), day(n)) for n, text in enumerate(texts, start=1)
    ]


def test_removed_lines_create_dependencies_but_moved_lines_do_not(run):
    changes = make_edits("old\na\nb\n", "b\na\nc\nc", "a\nd")
    rows = run(
        queries.change_dependencies,
        captures=[Capture(1, "f", "old")],
        changes=changes + changes[:1],
    )
    assert rows == [
        (3, 1, "f", 1, 1, 0.5, 2 * DAY_SECONDS),
        (3, 1, "f", 2, 1, 1, DAY_SECONDS),
    ]


def test_restored_line_is_attributed_to_restoring_change_and_captures_create_no_dependencies(
    run,
):
    changes = [
        *make_edits("a\nb", "a\nc"),
        Change(3, "f", "a", day(3), day(3), "delete"),
    ]
    rows = run(
        queries.change_dependencies,
        captures=[Capture(2, "f", "c", day(1.5))],
        changes=changes,
    )
    assert rows == [(3, 1, "f", 2, 1, 1, DAY_SECONDS)]
