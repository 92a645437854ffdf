"""Rewrite each repository's history to remove files that should never have been committed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when

from revlake.functions.paths import extension
from revlake.functions.text import sha256_hex
from revlake.jobs.batches import compute_feed_fingerprint
from revlake.kernels.hash_streams import hash_chain_sorted
from revlake.model import COMMIT_KEY, is_well_formed
from revlake.plans.latest import deduplicate_repeated_keys
from revlake.plans.listings import compute_listing_digests
from revlake.plans.salting import look_up
from revlake.session import materialize
from revlake.sources.stored import StoredTable

EXCLUDED_EXTENSIONS = ("bak", "log", "zip")

_COMMIT_SCHEMA = "repo_id long, committed_at timestamp_ntz, pushed_at timestamp_ntz"
_IDS_SCHEMA = (
    f"{_COMMIT_SCHEMA}, n_kept long, n_removed long, old_id string, new_id string"
)
_CHANGES_SCHEMA = f"change_id long, {_COMMIT_SCHEMA}, new_id string, path string, change_type string, content string"


class HistoryRewrite:
    """Maintains the retained ``changes`` with their commit's ``new_id``, and the ``commit_ids`` map, under ``store``.

    A commit's digest is the SHA-256 of one ``<type> <content hash, or -> <path>`` line per well-formed change, ordered
    by change id. Its id is the hash of the previous commit's id and that digest, so it depends on all prior history.
    ``old_id`` covers all changes and ``new_id`` only the retained ones; ``new_id`` is null if none are retained.

    Content is hashed before any shuffle. A hash chain must be computed sequentially, so each repository's digests
    (one row per commit) are streamed through a single task.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.commit_ids = StoredTable(spark, f"{store}/commit_ids", _IDS_SCHEMA)
        self.changes = StoredTable(spark, f"{store}/changes", _CHANGES_SCHEMA)

    def rewrite(
        self, changes: DataFrame, extensions: Sequence[str] = EXCLUDED_EXTENSIONS
    ) -> None:
        """Write the history excluding files with any of ``extensions``, unless the same rewrite is already stored.

        Extensions must be lowercase and are matched ignoring ASCII case.
        """
        progress = {
            "changes": compute_feed_fingerprint(changes),
            "without": sorted(extensions),
        }
        valid_changes = changes.filter(is_well_formed())
        is_kept = ~extension(col("path")).isin(*extensions)

        def build_rewritten_changes() -> DataFrame:
            retained = deduplicate_repeated_keys(
                valid_changes.filter(is_kept), ["change_id"], ["change_id"]
            )
            return look_up(
                retained, self.commit_ids.read(), COMMIT_KEY, spread_by=["change_id"]
            )

        self.commit_ids.replace_once(
            progress, lambda: _compute_commit_ids(valid_changes, is_kept)
        )
        self.changes.replace_once(progress, build_rewritten_changes)


def _compute_commit_ids(changes: DataFrame, is_kept: Column) -> DataFrame:
    text_hash = coalesce(sha256_hex(col("content")), lit("-"))
    line = concat("change_type", lit(" "), text_hash, lit(" "), "path", lit("\n"))
    lines = materialize(
        changes.select(
            *COMMIT_KEY, "change_id", line.alias("line"), is_kept.alias("is_kept")
        ).distinct()
    )
    line, is_kept = col("line"), col("is_kept")
    counts = lines.groupBy(*COMMIT_KEY).agg(
        count_if(is_kept).alias("n_kept"), count_if(~is_kept).alias("n_removed")
    )
    digests = compute_listing_digests(
        lines, COMMIT_KEY, ["change_id"], old_id=line, new_id=when(is_kept, line)
    )
    commits = counts.join(digests, list(COMMIT_KEY)).withColumn(
        "new_id", when(col("n_kept") > 0, col("new_id"))
    )
    return hash_chain_sorted(
        commits.repartition("repo_id").sortWithinPartitions(*COMMIT_KEY),
        "repo_id",
        ["old_id", "new_id"],
    )
