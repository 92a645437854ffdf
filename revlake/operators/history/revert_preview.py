"""Preview which changes can be reverted without losing later edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from revlake.kernels.patches import compute_patch, undone
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.salting import look_up
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, next_row, previous_row
from revlake.session import materialize


def revert_preview(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change that modified existing text, with the file's latest content after reverting it.

    A change's *hunk* is its new lines between the common prefix and suffix, plus one context line or file boundary on
    each side. ``n_places`` counts the hunk's matches in the file's latest revision, including overlapping ones.
    ``reverted_content`` restores the old lines at the match nearest the original position, preferring the earlier on a
    tie. It is null if there is no match, for example when the file is now deleted or has no text.

    The history is read and shuffled once, then reduced to hunks and each file's latest content. To avoid skew, the
    hunks of a frequently changed file stay spread across tasks, and its latest content is replicated to each.
    """
    history = along_timelines(
        revisions(captures, changes),
        FILE_KEY,
        REVISION_ORDER,
        row_weight=TEXT_WEIGHT,
        before=previous_row("content"),
        after=next_row("revision_id"),
    )
    old = col("before.content")
    new = col("content")
    is_last = col("after").isNull()
    is_edit = col("is_change") & (old != new)
    patch = compute_patch(when(is_edit, old), when(is_edit, new)).alias("patch")
    change_id = col("revision_id").alias("change_id")
    last_text = when(is_last, new).alias("last_text")
    revert_inputs = materialize(
        history.filter(is_edit | is_last).select(change_id, *FILE_KEY, patch, last_text)
    )
    last_texts = revert_inputs.dropna(subset="last_text").select(*FILE_KEY, "last_text")
    edits = look_up(
        revert_inputs.drop("last_text").dropna(subset="patch"),
        last_texts,
        FILE_KEY,
        ["change_id"],
        "left",
    )
    previews = edits.withColumn("outcome", undone(col("patch"), col("last_text")))
    return previews.select("change_id", *FILE_KEY, "outcome.*")
