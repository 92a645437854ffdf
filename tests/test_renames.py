"""Example-based tests for rename detection, file lineage and line survival."""

from __future__ import annotations

import pytest

from revlake import queries
from tests.support.tables import Capture, Change, day


def make_change(change_id, change_type, path, content, day_number):
    return Change(
        change_id, path, content, day(day_number), day(day_number), change_type
    )


def test_renames_match_identical_content_in_path_order_and_skip_null_content(
    run, either_plan
):
    changes = [
        *(
            make_change(n, "add", path, text, 1)
            for n, (path, text) in enumerate([("b", ""), ("a", ""), ("logo", None)])
        ),
        *(
            make_change(10 + n, "delete", path, None, 2)
            for n, path in enumerate(["b", "a", "logo"])
        ),
        *(make_change(20 + n, "add", path, "", 2) for n, path in enumerate("zyx")),
        make_change(23, "add", "icon", None, 2),
        make_change(19, "add", "x", "outdone within its commit", 2),
    ]
    assert run(queries.file_renames, branch_changes=changes * 2) == [
        (1, day(2), 10, 21, "b", "y"),
        (1, day(2), 11, 22, "a", "x"),
    ]


def test_lineage_is_stable_across_renames_and_reused_path_starts_new_lineage(
    run, either_plan
):
    changes = [make_change(500, "add", "p0", "text", 0)]
    expected = [(500, 1, "p0", 500, "p120", 0)]
    for n in range(1, 121):
        changes += [
            make_change(2 * n, "delete", f"p{n - 1}", None, n),
            make_change(2 * n + 1, "add", f"p{n}", "text", n),
        ]
        expected += [
            (2 * n, 1, f"p{n - 1}", 500, "p120", n - 1),
            (2 * n + 1, 1, f"p{n}", 500, "p120", n),
        ]
    changes += [
        make_change(600, "edit", "p0", "new", 50),
        make_change(601, "delete", "p120", None, 130),
    ]
    expected += [(600, 1, "p0", 600, "p0", 0), (601, 1, "p120", 500, "p120", 120)]
    assert run(queries.file_lineage, branch_changes=changes) == sorted(expected)


def test_line_lifetime_starts_when_added_and_restarts_when_restored(run):
    edits = [("old\na\na\nb\n", 1), ("b", 3.5), ("a\nb", 6)]
    changes = [
        make_change(i, "edit", "f", text, day_number)
        for i, (text, day_number) in enumerate(edits)
    ]
    assert run(
        queries.line_survival,
        captures=[Capture(1, "f", "old")],
        changes=changes,
        end=day(10),
    ) == [
        (2, 3, 1, 0, pytest.approx(2 / 3)),
        (4, 2, 0, 1, pytest.approx(2 / 3)),
        (9, 1, 0, 1, pytest.approx(2 / 3)),
    ]
