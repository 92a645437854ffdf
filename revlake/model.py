"""The data model shared by all jobs: files, captures, changes, commits and revisions.

* A *file* is a path in a repository. Paths are compared exactly.
* A *capture* is a snapshot of a file's content, and a *change* adds, edits or deletes a file. Either may be
  delivered more than once; rows with the same id are duplicates.
* A *commit* is the set of a repository's changes with the same commit and push timestamps.
* A file's *revisions* are its captures and its well-formed changes, ordered by timestamp. Ties are broken
  by putting captures first, then by ascending id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from revlake.functions.times import truncate_to_day
from revlake.plans.latest import get_latest_by_key

FILE_KEY = ("repo_id", "path")
COMMIT_KEY = ("repo_id", "committed_at", "pushed_at")
CAPTURE_ORDER = ("captured_at", "file_id")
REVISION_ORDER = ("revised_at", "is_change", "revision_id")
CHANGE_TYPES = ("add", "edit", "delete")
REVISION_SCHEMA = """
    repo_id long, path string, revised_at timestamp_ntz, is_change boolean, revision_id long,
    is_delete boolean, content string
"""


def get_latest_captures(captures: DataFrame, **metrics: Column) -> DataFrame:
    """Return one row per file, with ``metrics`` computed from its latest capture.

    The metrics are computed before the shuffle to avoid shuffling file content.
    """
    with_metrics = (
        captures.filter(col("path").isNotNull())
        .withColumns(metrics)
        .select(*FILE_KEY, *CAPTURE_ORDER, *metrics)
    )
    return get_latest_by_key(with_metrics, FILE_KEY, CAPTURE_ORDER).drop(*CAPTURE_ORDER)


def revisions(
    captures: DataFrame, changes: DataFrame, *change_columns: str
) -> DataFrame:
    """Return all revisions, including duplicates, which callers should drop after pruning wide columns.

    ``change_columns`` are extra change feed columns to keep; they are null for captures.
    """
    change_revisions = changes_to_revisions(
        changes.filter(is_well_formed()), *change_columns
    )
    all_revisions = captures_to_revisions(captures).unionByName(
        change_revisions, allowMissingColumns=True
    )
    return all_revisions.filter(col("path").isNotNull())


def get_existing_files(history: DataFrame) -> DataFrame:
    """Return each file's latest revision in ``history``, excluding files whose latest revision is a delete."""
    return get_latest_by_key(history, FILE_KEY, REVISION_ORDER).filter(
        ~col("is_delete")
    )


def is_well_formed() -> Column:
    """Check that a change has a path, a commit timestamp and a known change type."""
    return (
        col("path").isNotNull()
        & col("committed_at").isNotNull()
        & col("change_type").isin(*CHANGE_TYPES)
    )


def captures_to_revisions(captures: DataFrame) -> DataFrame:
    return captures.select(
        *FILE_KEY,
        col("captured_at").alias("revised_at"),
        lit(False).alias("is_change"),
        col("file_id").alias("revision_id"),
        lit(False).alias("is_delete"),
        "content",
    )


def changes_to_revisions(changes: DataFrame, *change_columns: str) -> DataFrame:
    """Convert changes to the revision schema. Deletes get null content, even if the feed provides a value."""
    is_delete = col("change_type") == "delete"
    return changes.select(
        *FILE_KEY,
        col("committed_at").alias("revised_at"),
        lit(True).alias("is_change"),
        col("change_id").alias("revision_id"),
        is_delete.alias("is_delete"),
        when(~is_delete, col("content")).alias("content"),
        *change_columns,
    )


def push_day() -> Column:
    """Return the day a change was pushed. Unlike the commit timestamp, this is never null."""
    return truncate_to_day(col("pushed_at"))


def revision_change_id() -> Column:
    """Return a revision's change id, or null for a capture."""
    return when(col("is_change"), col("revision_id"))
