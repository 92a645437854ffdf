"""Atomically merge each repository's side branch into main."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, when

from revlake.functions.paths import ancestor_folders, is_valid_path
from revlake.functions.text import digest
from revlake.jobs.batches import compute_feed_fingerprint, compute_input_fingerprints
from revlake.model import (
    FILE_KEY,
    changes_to_revisions,
    get_existing_files,
    is_well_formed,
    revisions,
)
from revlake.plans.joins import KeyFilter
from revlake.plans.salting import look_up, with_group_totals
from revlake.session import materialize
from revlake.sources.stored import StoredTable

CONFLICT_STATUSES = ("folder_conflict", "content_conflict")

_FILES_SCHEMA = "repo_id long, path string, content string, branch_change_id long"
_BRANCH_SCHEMA = (
    "repo_id long, path string, change_id long, content string, status string"
)


class BranchMerge:
    """Maintains main's ``files`` and the ``branch_files`` with their merge ``status`` under ``store``.

    A branch has no common ancestor with main, so their current states are compared. A branch file is a
    ``folder_conflict`` if its path is a folder in main or is nested under a file in main. Otherwise it is ``added`` if
    missing from main, ``same`` if the contents match, or a ``content_conflict``. Rows with invalid paths are dropped.

    Added files from all conflict-free branches are appended to main in one commit, so readers never see a partial
    merge. Contents are compared by digest, and main's paths and folders are shuffled only if a branch also has them.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.files = StoredTable(spark, f"{store}/main_files", _FILES_SCHEMA)
        self.branch_files = StoredTable(
            spark, f"{store}/branch_files", _BRANCH_SCHEMA, partition_by=["status"]
        )

    def merge(
        self, captures: DataFrame, changes: DataFrame, branch_changes: DataFrame
    ) -> None:
        """Write main, compare the branches with it and merge them. Skips steps already completed for this input."""
        progress = compute_input_fingerprints(captures, changes) | {
            "branch": compute_feed_fingerprint(branch_changes)
        }
        is_valid = is_valid_path(col("path"))
        if not self.files.has_noted(progress):
            main = get_existing_files(revisions(captures, changes).filter(is_valid))
            self.files.replace(main, progress | {"is_merged": False})
        branches = get_existing_files(
            changes_to_revisions(branch_changes.filter(is_well_formed() & is_valid))
        )
        self.branch_files.replace_once(
            progress,
            lambda: _with_merge_status(materialize(branches), self.files.read()),
        )
        if not self.files.has_noted({"is_merged": True}):
            added_files = self._outcomes().filter(
                col("merged") & (col("status") == "added")
            )
            self.files.append(
                added_files.withColumnRenamed("change_id", "branch_change_id"),
                {"is_merged": True},
            )

    def conflicts(self) -> DataFrame:
        """Return the branch files that block a merge, including their content."""
        return self.branch_files.read().filter(col("status").isin(*CONFLICT_STATUSES))

    def report(self) -> DataFrame:
        """Return each branch file with its status, its branch's ``merged`` flag, and main's ``n_files_after``."""
        file_counts = (
            self.files.read().groupBy("repo_id").agg(count("*").alias("n_files_after"))
        )
        return look_up(
            self._outcomes().drop("content"),
            file_counts,
            ["repo_id"],
            spread_by=["path"],
        )

    def _outcomes(self) -> DataFrame:
        is_conflict_free = ~col("status").isin(*CONFLICT_STATUSES)
        return with_group_totals(
            self.branch_files.read(),
            ["repo_id"],
            ["path"],
            merged=(F.min, is_conflict_free),
        )


def _with_merge_status(branches: DataFrame, main: DataFrame) -> DataFrame:
    branch_keys = KeyFilter(branches, FILE_KEY)
    main_folders = branch_keys.passed(
        main.select("repo_id", explode(ancestor_folders(col("path"))).alias("path"))
    )
    # Here `path` is an ancestor folder of the branch's `file`.
    ancestors = branches.select(
        "repo_id",
        col("path").alias("file"),
        explode(ancestor_folders(col("path"))).alias("path"),
    )
    nested_paths = look_up(
        ancestors,
        KeyFilter(ancestors, FILE_KEY).passed(main.select(*FILE_KEY)),
        FILE_KEY,
        spread_by=["file"],
    )
    blocked = (
        main_folders.union(nested_paths.select("repo_id", "file"))
        .distinct()
        .withColumn("is_blocked", lit(True))
    )
    main_digests = branch_keys.passed(main).select(
        *FILE_KEY, struct(digest(col("content")).alias("digest")).alias("main")
    )
    status = (
        when(col("is_blocked"), "folder_conflict")
        .when(col("main").isNull(), "added")
        .when(col("main.digest") == digest(col("content")), "same")
        .otherwise("content_conflict")
    )
    joined = branches.join(blocked, list(FILE_KEY), "left").join(
        main_digests, list(FILE_KEY), "left"
    )
    return joined.select(
        *FILE_KEY,
        col("revision_id").alias("change_id"),
        "content",
        status.alias("status"),
    )
