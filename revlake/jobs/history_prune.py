"""A content-addressed text store with per-repository deduplication and history pruning."""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from revlake.functions.text import byte_count, digest
from revlake.functions.times import timestamp_literal
from revlake.jobs.batches import compute_input_fingerprints
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.timeline import along_timelines, next_row
from revlake.session import materialize
from revlake.sources.stored import StoredTable

_TEXT_KEY = ["repo_id", "digest"]
_REVISIONS_SCHEMA = """
    repo_id long, path string, revised_at timestamp_ntz, is_change boolean, revision_id long,
    is_delete boolean, replaced_at timestamp_ntz, digest binary
"""
_TEXTS_SCHEMA = "repo_id long, digest binary, n_bytes long, content string"
_TOTALS_SCHEMA = "repo_id long, n_revisions long, n_texts long, n_bytes long"


class MissingTextError(RuntimeError):
    """A retained revision references a text that is missing from the store."""


class LeftoverFoldersWarning(UserWarning):
    """Superseded folders remain on disk because a run only deletes folders that it wrote itself."""


class TextStore:
    """Maintains file ``revisions`` and the ``texts`` they reference by digest under ``store``.

    Each step records its progress in its own commit, so reruns skip it and an interruption loses at most one step.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.revisions = StoredTable(spark, f"{store}/revisions", _REVISIONS_SCHEMA)
        self.texts = StoredTable(spark, f"{store}/texts", _TEXTS_SCHEMA)
        self._loaded = StoredTable(spark, f"{store}/loaded_totals", _TOTALS_SCHEMA)

    def load(self, captures: DataFrame, changes: DataFrame) -> None:
        """Overwrite the store with the full history, unless this exact input is already loaded."""
        content = col("content")
        history = revisions(captures, changes).withColumns(
            {"digest": digest(content), "n_bytes": byte_count(content)}
        )

        def build_revisions() -> DataFrame:
            metadata = history.drop("content", "n_bytes")
            with_next = along_timelines(
                metadata, FILE_KEY, REVISION_ORDER, later=next_row("revised_at")
            )
            return with_next.withColumn("replaced_at", col("later.revised_at"))

        progress = compute_input_fingerprints(captures, changes)
        with self._tidying():
            self.texts.replace_once(
                progress,
                lambda: history.dropna(subset="content").dropDuplicates(_TEXT_KEY),
            )
            self.revisions.replace_once(progress, build_revisions)
            self._loaded.replace_once(progress, self._totals)

    def prune(self, cutoff: datetime) -> None:
        """Expire revisions not needed for checkouts at or after ``cutoff``, and garbage-collect unreferenced texts.

        Before the cutoff, only each file's latest revision is retained, unless it is a delete. Nothing is modified if
        a retained revision's text is missing, and the pruned texts table is revalidated before commit. Revisions are
        pruned before texts to avoid dangling references. Superseded data files are then deleted, so concurrent reads
        are unsafe. Files written by other runs are not deleted; a warning lists these :meth:`leftovers`.
        """
        is_recent = col("revised_at") >= timestamp_literal(cutoff)
        is_outdated = col("replaced_at") < timestamp_literal(cutoff)
        retained = self.revisions.read().filter(
            is_recent | ~(col("is_delete") | is_outdated.eqNullSafe(True))
        )
        live_keys = materialize(retained.select(*_TEXT_KEY).dropna().distinct())

        def check_references(texts: DataFrame) -> None:
            if missing := live_keys.join(texts, _TEXT_KEY, "left_anti").first():
                raise MissingTextError(
                    f"repository {missing.repo_id} lacks the text {missing.digest.hex()}"
                )

        check_references(self.texts.read())
        progress = {"pruned": f"{self._loaded.progress()} before {cutoff}"}
        with self._tidying():
            self.revisions.replace_once(progress, lambda: retained)
            self.texts.replace_once(
                progress,
                lambda: self.texts.read().join(live_keys, _TEXT_KEY, "left_semi"),
                check=check_references,
            )
        if unused_folders := self.leftovers():
            warnings.warn(
                f"remove what earlier runs left: {' '.join(unused_folders)}",
                LeftoverFoldersWarning,
                stacklevel=2,
            )

    def leftovers(self) -> list[str]:
        """List the folders the store no longer references. They may still contain pruned texts and revisions."""
        return [*self.revisions.unused_folders(), *self.texts.unused_folders()]

    def report(self) -> DataFrame:
        """Return per-repository counts of revisions, texts and bytes retained and pruned since the load."""
        joined = (
            self._loaded.read()
            .alias("loaded")
            .join(self._totals().alias("held"), "repo_id", "left")
        )
        columns = []
        for total_col, retained_col, pruned_col in [
            ("n_revisions", "n_kept", "n_expired"),
            ("n_texts", "n_texts_kept", "n_texts_freed"),
            ("n_bytes", "kept_bytes", "freed_bytes"),
        ]:
            n_retained = coalesce(f"held.{total_col}", lit(0))
            columns += [
                n_retained.alias(retained_col),
                (col(f"loaded.{total_col}") - n_retained).alias(pruned_col),
            ]
        return joined.select("repo_id", *columns)

    def _totals(self) -> DataFrame:
        combined = self.revisions.read().unionByName(
            self.texts.read(), allowMissingColumns=True
        )
        return combined.groupBy("repo_id").agg(
            count("revision_id").alias("n_revisions"),
            count("n_bytes").alias("n_texts"),
            coalesce(F.sum("n_bytes"), lit(0)).alias("n_bytes"),
        )

    @contextmanager
    def _tidying(self) -> Iterator[None]:
        """On exit, even after a failure, delete any superseded or uncommitted folders written by this run."""
        try:
            yield
        finally:
            for table in (self.revisions, self.texts, self._loaded):
                table.remove_own_unused_folders()
