"""Added and removed line counts per change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from revlake.functions.text import line_count
from revlake.kernels.line_matching import common_line_count
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, previous_row


def change_line_diff(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the lines each change added and removed, using a minimal diff against the previous revision.

    A deleted or not yet created file has zero lines. Both counts are null if either side is a file
    without readable text.
    """
    history = revisions(captures, changes)
    previous_revision = previous_row("content", "is_delete")
    pairs = along_timelines(
        history,
        FILE_KEY,
        REVISION_ORDER,
        row_weight=TEXT_WEIGHT,
        replaced=previous_revision,
    )
    old = col("replaced.content")
    new = col("content")
    is_unreadable = (new.isNull() & ~col("is_delete")) | (
        old.isNull() & ~col("replaced.is_delete")
    )
    n_unchanged = when(is_unreadable, None).otherwise(
        coalesce(common_line_count(old, new), lit(0))
    )
    diffs = pairs.filter("is_change").withColumn("n_kept", n_unchanged)
    return diffs.select(
        col("revision_id").alias("change_id"),
        *FILE_KEY,
        (line_count(new) - col("n_kept")).alias("n_added"),
        (line_count(old) - col("n_kept")).alias("n_removed"),
    )
