"""Track when each line was added to and removed from its file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, concat_ws, create_map, explode, lit

from revlake.functions.text import digest, split_lines
from revlake.model import FILE_KEY, REVISION_ORDER
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, next_row, previous_row
from revlake.session import materialize


def compute_line_lifetimes(history: DataFrame) -> DataFrame:
    """Return one row each time a change in ``history`` adds a non-empty line absent from the previous revision.

    Each row holds the revision that added the line and, in ``death``, the one that next removed it, if any. Lines are
    identified by content, so moving or duplicating a line within its file does not end its lifetime.
    """
    events = materialize(_get_line_additions_and_removals(history))
    lifetimes = along_timelines(
        events, ["line"], REVISION_ORDER, death=next_row(*REVISION_ORDER)
    )
    return lifetimes.filter("is_birth").select(*REVISION_ORDER, "death")


def _get_line_additions_and_removals(history: DataFrame) -> DataFrame:
    """Return one row per line that a revision adds or removes. ``line`` is a digest of the file key and line text."""
    pairs = along_timelines(
        history,
        FILE_KEY,
        REVISION_ORDER,
        row_weight=TEXT_WEIGHT,
        replaced=previous_row("content"),
    )
    old, new = col("old"), col("new")
    line_diff = create_map(
        lit(True), array_except(new, old), lit(False), array_except(old, new)
    )
    return (
        pairs.withColumns(
            {
                "old": split_lines(col("replaced.content")),
                "new": split_lines(col("content")),
            }
        )
        .select(
            *FILE_KEY, *REVISION_ORDER, explode(line_diff).alias("arrives", "texts")
        )
        .withColumn("text", explode("texts"))
        .filter(col("text") != "")
        .select(
            digest(concat_ws("\n", "repo_id", "text", "path")).alias("line"),
            *REVISION_ORDER,
            (col("arrives") & col("is_change")).alias("is_birth"),
        )
    )
