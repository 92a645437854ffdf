"""Attribute each line to the revision that introduced it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    posexplode,
    struct,
    when,
)

from revlake.functions.text import split_lines
from revlake.model import FILE_KEY, REVISION_ORDER, revision_change_id, revisions
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, first_row, next_row, previous_row


def line_blame(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the origin revision of every line in each file's latest revision.

    Lines are identified by content, so a moved line keeps its origin and a re-added line is attributed to the
    revision that re-added it. The origin is therefore the latest revision that contains the line when its
    predecessor does not. This is computed by aggregating over adjacent revisions, without replaying the history.
    """
    history = along_timelines(
        revisions(captures, changes),
        FILE_KEY,
        REVISION_ORDER,
        row_weight=TEXT_WEIGHT,
        first=first_row(*REVISION_ORDER),
        replaced=previous_row("content"),
        later=next_row("revision_id"),
    )
    # The collected line numbers all come from one revision, which bounds the list size.
    line_nos = collect_list(when(col("line_no") > 0, col("line_no")))
    origins = (
        _get_line_origin_candidates(history)
        .groupBy(*FILE_KEY, "line")
        .agg(F.max("since").alias("origin"), line_nos.alias("nos"))
    )
    current_lines = origins.select(
        *FILE_KEY, explode("nos").alias("line_no"), "origin.*"
    )
    return current_lines.select(
        *FILE_KEY,
        "line_no",
        revision_change_id().alias("origin_change_id"),
        col("revised_at").alias("origin_at"),
    )


def _get_line_origin_candidates(history: DataFrame) -> DataFrame:
    """Return candidate origins, where the revision ``since`` is a lower bound on the origin of ``line``.

    Every revision after a file's first emits the lines it added. The latest revision also emits all of its
    lines with the first revision as the lower bound. Only those rows have a positive ``line_no``.
    """
    lines = col("lines")
    added_lines = col("arrived")
    line_no = col("line_no")
    line_diff = array_except(lines, split_lines(col("replaced.content")))
    candidate_lines = when(col("later").isNull(), concat(added_lines, lines)).otherwise(
        added_lines
    )
    return (
        history.withColumn("lines", split_lines(col("content")))
        .withColumn(
            "arrived", when(col("replaced").isNull(), array()).otherwise(line_diff)
        )
        .withColumn("n_arrived", array_size(added_lines))
        .select("*", posexplode(candidate_lines).alias("index", "line"))
        .withColumn("line_no", (col("index") - col("n_arrived") + 1).cast("long"))
        .withColumn(
            "since", when(line_no > 0, col("first")).otherwise(struct(*REVISION_ORDER))
        )
        .select(*FILE_KEY, "line", "line_no", "since")
    )
