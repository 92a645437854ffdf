"""Entry points for every report and job. Each takes a Spark session and the input data directory.

Jobs persist their tables under ``store``. Rerunning a job with the same store resumes it or processes new input.
Without a store, the job starts from scratch in a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from revlake.jobs import (
    BranchMerge,
    CurrentFiles,
    FeedLoad,
    FileHistory,
    FileLoad,
    HistoryRewrite,
    RevisionPack,
    SearchIndex,
    TextStore,
)
from revlake.operators import activity, files, history
from revlake.session import new_scratch_path
from revlake.sources.inputs import BRANCH_CHANGES, CAPTURES, CHANGES, DOCUMENTS, REPOS
from revlake.streaming import DailyTotals, QuietAlerts, WorkSessions

# About 1 TB of change feed per micro-batch at typical file sizes.
FILES_PER_BATCH = 10_000


def text_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, lines and bytes per source."""
    return files.text_inventory(DOCUMENTS.read(spark, data_dir))


def repo_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and bytes per repository, including empty and unlisted repositories."""
    return files.repo_inventory(
        REPOS.read(spark, data_dir), CAPTURES.read(spark, data_dir)
    )


def folder_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, lines and bytes recursively for each folder."""
    return files.folder_inventory(CAPTURES.read(spark, data_dir))


def folder_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a recursive checksum of each folder's contents."""
    return files.folder_checksums(CAPTURES.read(spark, data_dir))


def file_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of content size per file extension."""
    return files.file_size_percentiles(CAPTURES.read(spark, data_dir))


def version_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each version label and the preceding line of text."""
    return files.version_labels(CAPTURES.read(spark, data_dir))


def file_version_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each labelled file's highest version, duplicate versions and downgrades."""
    return files.file_version_summary(CAPTURES.read(spark, data_dir))


def readme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each repository's title and description from its README."""
    return files.readme_catalog(
        REPOS.read(spark, data_dir), CAPTURES.read(spark, data_dir)
    )


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose paths differ only in case or Unicode normalization form."""
    return files.path_collisions(CAPTURES.read(spark, data_dir))


def line_ending_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line endings and byte order marks per repository."""
    return files.line_ending_audit(CAPTURES.read(spark, data_dir))


def code_search(
    spark: SparkSession, data_dir: str, *, word: str = "static"
) -> DataFrame:
    """Return every line containing ``word``, with its context lines."""
    return files.code_search(CAPTURES.read(spark, data_dir), word)


def file_kind_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file as code, prose, settings or data, using a model trained on other repositories."""
    return files.file_kind_guess(CAPTURES.read(spark, data_dir))


def cloned_blocks(
    spark: SparkSession, data_dir: str, *, run_lines: int = 5
) -> DataFrame:
    """Find line ranges duplicated across a side branch's current files, each with another file containing it."""
    return files.cloned_blocks(BRANCH_CHANGES.read(spark, data_dir), run_lines)


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract message templates from all log files, with a line count and an example for each."""
    return files.log_templates(CAPTURES.read(spark, data_dir))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    old_at: datetime = datetime(2025, 2, 1),
    new_at: datetime = datetime(2025, 5, 1),
) -> DataFrame:
    """Return the files added, deleted or modified between two timestamps."""
    return history.snapshot_diff(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir), old_at, new_at
    )


def monthly_repo_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's month-end size and monthly growth."""
    return history.monthly_repo_growth(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def change_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lines added and removed by each change."""
    return history.change_line_diff(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def line_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revision that introduced each line of each current file."""
    return history.line_blame(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def restored_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that revert edits or restore a deleted file."""
    return history.restored_revisions(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def version_bumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that alter a file's highest version label."""
    return history.version_bumps(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def release_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each add or edit with the version that first released it and its lead time."""
    return history.release_lead_times(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def files_as_of(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of every file and its content."""
    return history.files_as_of(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir), at
    )


def word_history(
    spark: SparkSession, data_dir: str, *, word: str = "static"
) -> DataFrame:
    """Find changes that alter the number of occurrences of ``word`` in a file."""
    return history.word_history(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir), word
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with their file's state, indicating missing revisions."""
    return history.history_gaps(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def line_survival(
    spark: SparkSession, data_dir: str, *, end: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Compute the survival rate of newly written lines by age."""
    return history.line_survival(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir), end
    )


def change_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each change to the earlier changes whose lines it rewrites or removes."""
    return history.change_dependencies(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def file_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames on side branches by pairing deletes and adds with identical content."""
    return history.file_renames(BRANCH_CHANGES.read(spark, data_dir))


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the stable identity and latest path of each changed file on a side branch, following renames."""
    return history.file_lineage(BRANCH_CHANGES.read(spark, data_dir))


def edited_moves(
    spark: SparkSession, data_dir: str, *, least_similarity: float = 0.5
) -> DataFrame:
    """Detect renames with edits on side branches by pairing deletes and adds with similar content."""
    return history.edited_moves(BRANCH_CHANGES.read(spark, data_dir), least_similarity)


def revert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each content change can still be reverted, and the resulting content."""
    return history.revert_preview(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def chunk_savings(
    spark: SparkSession, data_dir: str, *, chunk_bytes: int = 64
) -> DataFrame:
    """Compute the bytes that chunk-level deduplication would save in each repository's history."""
    return history.chunk_savings(
        CAPTURES.read(spark, data_dir), CHANGES.read(spark, data_dir), chunk_bytes
    )


def commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each repository's commits in order."""
    return activity.commit_log(CHANGES.read(spark, data_dir))


def file_hotspots(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Rank each repository's most frequently changed files."""
    return activity.file_hotspots(CHANGES.read(spark, data_dir), places)


def co_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file pairs that share at least two commits, and measure their change coupling."""
    return activity.co_changed_files(CHANGES.read(spark, data_dir))


def co_change_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of files linked by shared commits."""
    return activity.co_change_groups(CHANGES.read(spark, data_dir))


def file_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each file's centrality in its repository's changes."""
    return activity.file_centrality(CHANGES.read(spark, data_dir))


def edit_sequences(
    spark: SparkSession, data_dir: str, *, least_support: int = 3
) -> DataFrame:
    """Find frequent sequences of file changes in each repository."""
    return activity.edit_sequences(CHANGES.read(spark, data_dir), least_support)


def activity_shifts(
    spark: SparkSession, data_dir: str, *, caution: float = 2.0
) -> DataFrame:
    """Detect change points in each repository's push rate and return the steady-rate segments."""
    return activity.activity_shifts(CHANGES.read(spark, data_dir), caution)


def feed_completeness(
    spark: SparkSession, data_dir: str, *, longest_delay_days: int = 120
) -> DataFrame:
    """Estimate the fraction of each day's commits pushed so far, and the expected final count."""
    return activity.feed_completeness(CHANGES.read(spark, data_dir), longest_delay_days)


def overtaken_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes pushed out of commit order, and count their inversions with other changes to the same file."""
    return activity.overtaken_changes(CHANGES.read(spark, data_dir))


def cache_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that would hit an LRU cache of changed files, at doubling cache sizes."""
    return activity.cache_hit_curve(CHANGES.read(spark, data_dir))


def rolling_active_estimate(
    spark: SparkSession, data_dir: str, *, window_days: int = 28
) -> DataFrame:
    """Estimate distinct counts of the repositories and files changed in a rolling window of days."""
    return activity.rolling_active_estimate(CHANGES.read(spark, data_dir), window_days)


def owner_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes, repositories and files per owner and month, with subtotals."""
    return activity.owner_activity_totals(
        REPOS.read(spark, data_dir), CHANGES.read(spark, data_dir)
    )


def repo_activity_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2025, 6, 1),
    horizon_days: int = 28,
) -> DataFrame:
    """Predict the probability that each repository changes within ``horizon_days`` after ``cutoff``."""
    repos = REPOS.read(spark, data_dir)
    changes = CHANGES.read(spark, data_dir)
    return activity.repo_activity_forecast(repos, changes, cutoff, horizon_days)


def file_manifest_load(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Load valid captures, quarantine invalid ones, and return the stored manifest covering both."""
    job = FileLoad(spark, store or new_scratch_path(spark, "file-load"))
    job.load(CAPTURES.read_verified(spark, data_dir))
    return job.manifest()


def change_feed_load(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Load valid changes by push date, quarantine invalid ones, and reconcile every delivered record."""
    job = FeedLoad(spark, store or new_scratch_path(spark, "feed-load"))
    feed = CHANGES.read_verified(spark, data_dir)
    job.load(feed)
    return job.accounts(feed)


def current_files_merge(
    spark: SparkSession, data_dir: str, *, store: str = "", n_batches: int = 3
) -> DataFrame:
    """Merge the change feed into the captures and return the stored table of current files."""
    job = CurrentFiles(spark, store or new_scratch_path(spark, "current-files"))
    captures = CAPTURES.read_verified(spark, data_dir)
    changes = CHANGES.read_verified(spark, data_dir)
    job.merge_captures(captures)
    job.merge_changes(changes, n_batches)
    return job.read()


def file_history_merge(
    spark: SparkSession, data_dir: str, *, store: str = "", n_batches: int = 3
) -> DataFrame:
    """Merge the change feed into the captures and return the stored revisions with their validity periods."""
    job = FileHistory(spark, store or new_scratch_path(spark, "file-history"))
    captures = CAPTURES.read_verified(spark, data_dir)
    changes = CHANGES.read_verified(spark, data_dir)
    job.merge_captures(captures)
    job.merge_changes(changes, n_batches)
    return job.read()


def search_index_merge(
    spark: SparkSession, data_dir: str, *, store: str = "", n_batches: int = 3
) -> DataFrame:
    """Build a word index from the captures, merge the change feed into it, and return the stored index."""
    job = SearchIndex(spark, store or new_scratch_path(spark, "search-index"))
    captures = CAPTURES.read_verified(spark, data_dir)
    changes = CHANGES.read_verified(spark, data_dir)
    job.merge_captures(captures)
    job.merge_changes(changes, n_batches)
    return job.read()


def history_prune(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    keep_from: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Store deduplicated content per repository, expire old history, and report what is retained and reclaimed."""
    job = TextStore(spark, store or new_scratch_path(spark, "text-store"))
    job.load(
        CAPTURES.read_verified(spark, data_dir), CHANGES.read_verified(spark, data_dir)
    )
    job.prune(keep_from)
    return job.report()


def revision_pack(spark: SparkSession, data_dir: str, *, store: str = "") -> DataFrame:
    """Archive each revision as full content or a delta, and return metadata for the reconstructed revisions."""
    job = RevisionPack(spark, store or new_scratch_path(spark, "revision-pack"))
    job.pack(
        CAPTURES.read_verified(spark, data_dir), CHANGES.read_verified(spark, data_dir)
    )
    return job.read().drop("content")


def branch_merge(spark: SparkSession, data_dir: str, *, store: str = "") -> DataFrame:
    """Merge each conflict-free side branch into the stored main files, and report on every branch file."""
    job = BranchMerge(spark, store or new_scratch_path(spark, "branch-merge"))
    job.merge(
        *(
            table.read_verified(spark, data_dir)
            for table in (CAPTURES, CHANGES, BRANCH_CHANGES)
        )
    )
    return job.report()


def history_rewrite(
    spark: SparkSession, data_dir: str, *, store: str = ""
) -> DataFrame:
    """Rewrite history without log, backup and zip files, and return the stored old-to-new commit ID mapping."""
    job = HistoryRewrite(spark, store or new_scratch_path(spark, "history-rewrite"))
    job.rewrite(CHANGES.read_verified(spark, data_dir))
    return job.commit_ids.read()


def daily_change_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all available changes and return the stored totals per repository and day."""
    job = DailyTotals(spark, store or new_scratch_path(spark, "daily-totals"))
    job.catch_up(CHANGES.read_stream(spark, data_dir, files_per_batch))
    return job.read()


def work_session_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all available changes and return the stored sessions of continuous activity."""
    job = WorkSessions(spark, store or new_scratch_path(spark, "work-sessions"))
    job.catch_up(CHANGES.read_stream(spark, data_dir, files_per_batch))
    return job.read()


def quiet_repo_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str = "",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream all available changes and return the stored alerts for repositories that were inactive for 14 days."""
    job = QuietAlerts(spark, store or new_scratch_path(spark, "quiet-alerts"))
    job.catch_up(CHANGES.read_stream(spark, data_dir, files_per_batch))
    return job.read()
