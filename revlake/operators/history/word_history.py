"""Search revision history for changes that add or remove occurrences of a word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count

from revlake.functions.text import whole_word_pattern
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.timeline import along_timelines, previous_row


def word_history(captures: DataFrame, changes: DataFrame, word: str) -> DataFrame:
    """Return one row per change that alters the number of occurrences of ``word`` in a file.

    Matching follows ``code_search``, and null content counts as zero matches. Unlike a search of the current
    files, this also finds names that have since been removed. Content is reduced to a count before the shuffle.
    """
    n_matches = coalesce(
        regexp_count("content", lit(whole_word_pattern(word))), lit(0)
    ).cast("long")
    counts = revisions(captures, changes).select(
        *FILE_KEY, *REVISION_ORDER, n_matches.alias("new_matches")
    )
    return (
        along_timelines(
            counts, FILE_KEY, REVISION_ORDER, replaced=previous_row("new_matches")
        )
        .withColumn("old_matches", coalesce("replaced.new_matches", lit(0)))
        .filter(col("is_change") & (col("old_matches") != col("new_matches")))
        .withColumnsRenamed({"revision_id": "change_id", "revised_at": "committed_at"})
        .select("change_id", *FILE_KEY, "committed_at", "old_matches", "new_matches")
    )
