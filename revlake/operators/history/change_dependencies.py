"""Line-level dependencies between changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from revlake.functions.times import whole_seconds_between
from revlake.model import FILE_KEY, revisions
from revlake.operators.history.line_lives import compute_line_lifetimes
from revlake.plans.salting import with_group_totals
from revlake.session import materialize


def change_dependencies(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per pair of a change and an earlier change whose lines it rewrites or removes.

    The change cannot be applied to a branch without ``needed_change_id``, which in turn cannot be reverted on its own.
    ``n_lines`` counts the distinct non-empty lines affected, ``share_undone`` is their fraction of all lines added by
    the earlier change, and ``age_seconds`` is the time between the two commits in whole seconds. A re-added line is
    attributed to the change that re-added it. A delete, or a change to null content, removes every line. Lines added
    or removed by a capture create no dependencies, and duplicate deliveries count once.

    Content is compared once, between adjacent revisions only, and later stages use line digests. Each line lifetime
    yields at most one dependency, so output size is linear in removed lines rather than quadratic in a file's changes.
    """
    line_counts = (
        compute_line_lifetimes(revisions(captures, changes))
        .groupBy("revision_id", "revised_at", "death")
        .count()
    )
    with_totals = with_group_totals(
        materialize(line_counts), ["revision_id"], ["death"], n_written=(F.sum, "count")
    )
    dependencies = with_totals.filter("death.is_change").select(
        col("death.revision_id").alias("change_id"),
        col("revision_id").alias("needed_change_id"),
        col("count").alias("n_lines"),
        (col("count") / col("n_written")).alias("share_undone"),
        whole_seconds_between(col("revised_at"), col("death.revised_at")).alias(
            "age_seconds"
        ),
    )
    return (
        changes.select("change_id", *FILE_KEY)
        .distinct()
        .join(dependencies, "change_id")
    )
