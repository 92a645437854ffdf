"""Detect changes that restore a file's earlier content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from revlake.functions.text import digest
from revlake.model import FILE_KEY, REVISION_ORDER, revision_change_id, revisions
from revlake.plans.timeline import along_timelines, previous_row, row_number
from revlake.session import materialize


def restored_revisions(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change whose content matches an earlier revision of its file, but not the previous one.

    The restored revision is the latest such match, and ``n_undone`` counts the revisions in between. ``kind``
    is ``undelete`` after a delete and ``revert`` otherwise. Each revision is compared only with the previous
    one that has the same digest, which avoids shuffling content or revision pairs.
    """
    digests = (
        revisions(captures, changes)
        .withColumn("digest", digest(col("content")))
        .drop("content")
    )
    numbered = along_timelines(
        digests,
        FILE_KEY,
        REVISION_ORDER,
        revision_no=row_number(),
        replaced=previous_row("is_delete"),
    )
    text_revisions = materialize(
        numbered.dropna(subset="digest").withColumn("change_id", revision_change_id())
    )
    previous_match = previous_row("revision_no", "change_id")
    with_match = along_timelines(
        text_revisions, [*FILE_KEY, "digest"], ["revision_no"], restored=previous_match
    )

    n_undone = col("revision_no") - col("restored.revision_no") - 1
    return with_match.filter(col("is_change") & (n_undone > 0)).select(
        "change_id",
        *FILE_KEY,
        when(col("replaced.is_delete"), "undelete").otherwise("revert").alias("kind"),
        col("restored.change_id").alias("restored_change_id"),
        n_undone.alias("n_undone"),
    )
