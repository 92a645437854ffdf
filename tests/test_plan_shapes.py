"""Tests for scans and shuffles in report plans. These catch performance regressions that small datasets hide."""

from __future__ import annotations

import re

import pytest

from revlake import queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys, configure, monkeypatch):
    """Return a function that lists a query's physical plan nodes of a given type, as formatted by ``explain``."""
    # Disable checkpointing, which would truncate the lineage and hide upstream plan nodes.
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda df: df)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def get_plan_nodes(query_name: str, node_type: str) -> list[str]:
        getattr(queries, query_name)(spark, sample_dir).explain("formatted")
        return [
            node
            for node in re.split(r"(?m)^\(\d+\) ", capsys.readouterr().out)
            if node.startswith(node_type)
        ]

    return get_plan_nodes


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("text_inventory", 1),
        ("repo_inventory", 3),
        ("folder_inventory", 2),
        ("folder_checksums", 2),
        ("file_size_percentiles", 2),
        ("version_labels", 1),
        ("file_version_summary", 1),
        ("readme_catalog", 2),
        ("line_ending_audit", 3),
        ("code_search", 1),
        ("snapshot_diff", 1),
        ("restored_revisions", 2),
        ("version_bumps", 1),
        ("word_history", 1),
        ("history_gaps", 1),
        ("commit_log", 1),
    ],
)
def test_content_is_not_shuffled(plan_of, name, n_shuffles):
    shuffles = plan_of(name, "Exchange")
    assert len(shuffles) == n_shuffles
    assert not any(re.search(r"\b(content|text)#", shuffle) for shuffle in shuffles)


@pytest.mark.parametrize("name", ["change_line_diff", "line_blame"])
def test_content_comparisons_shuffle_once(plan_of, name):
    assert len(plan_of(name, "Exchange")) == 1


@pytest.mark.parametrize(
    "name",
    [
        "cache_hit_curve",
        "commit_log",
        "file_hotspots",
        "history_gaps",
        "overtaken_changes",
        "owner_activity_totals",
        "path_collisions",
        "rolling_active_estimate",
    ],
)
def test_unused_content_column_is_pruned_from_scans(plan_of, name):
    scans = plan_of(name, "Scan parquet")
    assert scans and not any("content" in scan for scan in scans)


def test_hotspots_apply_partial_top_k_before_shuffle_by_repository(plan_of):
    assert any(
        "Partial" in node for node in plan_of("file_hotspots", "WindowGroupLimit")
    )


def test_snapshot_diff_pushes_down_cutoff_predicate_to_both_scans(plan_of):
    assert [
        bool(re.search(r"LessThan\(\w+_at,", scan))
        for scan in plan_of("snapshot_diff", "Scan")
    ] == [True, True]
