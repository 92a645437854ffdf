"""Reconstruct each repository's commit log from file-level changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if

from revlake.functions.times import whole_seconds_between
from revlake.model import COMMIT_KEY
from revlake.plans.timeline import along_timelines, previous_row, row_number


def commit_log(changes: DataFrame) -> DataFrame:
    """Return one row per commit, numbered per repository, with change counts and seconds since the previous commit.

    Changes with a null commit timestamp are excluded. Changes with an invalid path or type still count towards
    ``n_changes``.
    """
    committed_changes = changes.filter(col("committed_at").isNotNull()).select(
        *COMMIT_KEY, "change_id", "path", "change_type"
    )
    commits = along_timelines(
        committed_changes,
        ["repo_id"],
        ["committed_at", "pushed_at"],
        merge=_aggregate_commits,
        commit_no=row_number(),
        previous=previous_row("committed_at"),
    )
    return commits.select(
        *("repo_id", "commit_no", "committed_at", "pushed_at"),
        *("n_changes", "n_files", "n_adds", "n_edits", "n_deletes"),
        whole_seconds_between(col("previous.committed_at"), col("committed_at")).alias(
            "gap_seconds"
        ),
    )


def _aggregate_commits(dated: DataFrame, commit: list[str]) -> DataFrame:
    change_type = col("change_type")
    by_commit = dated.distinct().groupBy(*commit)
    return by_commit.agg(
        count("*").alias("n_changes"),
        count_distinct("path").alias("n_files"),
        count_if(change_type == "add").alias("n_adds"),
        count_if(change_type == "edit").alias("n_edits"),
        count_if(change_type == "delete").alias("n_deletes"),
    )
