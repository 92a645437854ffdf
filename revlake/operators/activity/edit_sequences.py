"""Sequential pattern mining over each repository's file changes."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_size,
    col,
    count_distinct,
    explode,
    lit,
    sequence,
)

from revlake.model import is_well_formed
from revlake.plans.salting import look_up
from revlake.plans.timeline import along_timelines, row_number
from revlake.session import materialize

_PATTERN_KEY = ["repo_id", "paths"]


def edit_sequences(
    changes: DataFrame,
    least_support: int = 3,
    most_files: int = 4,
    reach: int = 5,
    max_time_gap: timedelta = timedelta(days=1),
) -> DataFrame:
    """Find each repository's sequences of 2 to ``most_files`` distinct ``paths`` with support >= ``least_support``.

    A repository's well-formed changes are ordered by commit timestamp, then id. A change *follows* another if it is
    among the next ``reach`` changes and was committed strictly later, by at most ``max_time_gap``. A sequence occurs
    where changes to its paths follow each other, and its ``support`` is the number of distinct changes that start an
    occurrence. ``confidence`` is its support divided by the support of its prefix without the last path.

    Support is anti-monotone, so only frequent sequences are extended, as in SPADE (Zaki, 2001). Occurrences are joined
    to subsequent changes on row number, so there are no hot keys and no pairs are generated within a bulk commit.
    """
    if min(least_support, reach) < 1 or most_files < 2:
        raise ValueError(
            "least_support and reach must be positive, and most_files at least 2"
        )
    valid_changes = changes.filter(is_well_formed()).select(
        "repo_id", "committed_at", "change_id", "path"
    )
    numbered_changes = materialize(
        along_timelines(
            valid_changes, ["repo_id"], ["committed_at", "change_id"], step=row_number()
        )
    )
    occurrences = numbered_changes.select(
        "repo_id",
        array("path").alias("paths"),
        col("step").alias("first_step"),
        col("step").alias("last_step"),
        col("committed_at").alias("last_at"),
        lit(None).cast("long").alias("shorter_support"),
    )
    levels = [_find_frequent_patterns(occurrences, least_support)]
    while len(levels) < most_files and not levels[-1].isEmpty():
        frequent_occurrences = look_up(
            occurrences,
            levels[-1].drop("confidence"),
            _PATTERN_KEY,
            spread_by=["first_step"],
        )
        occurrences = materialize(
            _extend_occurrences(
                frequent_occurrences, numbered_changes, reach, max_time_gap
            )
        )
        levels.append(_find_frequent_patterns(occurrences, least_support))
    return reduce(DataFrame.union, levels).filter(array_size("paths") > 1)


def _find_frequent_patterns(occurrences: DataFrame, min_support: int) -> DataFrame:
    support = count_distinct("first_step")
    patterns = occurrences.groupBy(*_PATTERN_KEY).agg(
        support.alias("support"),
        (support / F.max("shorter_support")).alias("confidence"),
    )
    return materialize(patterns.filter(col("support") >= min_support))


def _extend_occurrences(
    occurrences: DataFrame,
    numbered_changes: DataFrame,
    max_step_gap: int,
    max_time_gap: timedelta,
) -> DataFrame:
    """Extend each occurrence with every following change whose path is not already in the sequence."""
    last_step = col("last_step")
    last_at = col("last_at")
    committed_at = col("committed_at")
    is_in_time_window = (committed_at > last_at) & (
        committed_at <= last_at + max_time_gap
    )
    return (
        occurrences.withColumn(
            "step", explode(sequence(last_step + 1, last_step + max_step_gap))
        )
        .join(numbered_changes, ["repo_id", "step"])
        .filter(is_in_time_window & ~array_contains("paths", col("path")))
        .select(
            "repo_id",
            array_append("paths", col("path")).alias("paths"),
            "first_step",
            col("step").alias("last_step"),
            committed_at.alias("last_at"),
            col("support").alias("shorter_support"),
        )
        .distinct()
    )
