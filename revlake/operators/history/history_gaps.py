"""Detect gaps in the recorded revision history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.timeline import along_timelines, previous_row


def history_gaps(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per inconsistent change: an add of an existing file, or an edit or delete of a missing one.

    ``found`` is the file's prior state: ``present``, ``deleted`` or ``unknown``. An inconsistent change indicates
    either a missing revision between ``last_seen_at`` and ``committed_at`` or clock skew, so nearby diffs
    and blame results are less reliable. File content is not read.
    """
    history = revisions(captures, changes, "change_type").drop("content")
    prior_state = when(col("replaced").isNull(), "unknown").when(
        col("replaced.is_delete"), "deleted"
    )
    return (
        along_timelines(
            history,
            FILE_KEY,
            REVISION_ORDER,
            replaced=previous_row("is_delete", "revised_at"),
        )
        .withColumns(
            {
                "found": prior_state.otherwise("present"),
                "last_seen_at": col("replaced.revised_at"),
            }
        )
        .filter(
            col("is_change")
            & ((col("change_type") == "add") == (col("found") == "present"))
        )
        .withColumnsRenamed({"revision_id": "change_id", "revised_at": "committed_at"})
        .select(
            "change_id",
            *FILE_KEY,
            "change_type",
            "found",
            "last_seen_at",
            "committed_at",
        )
    )
