"""Estimate the completeness of each commit day, accounting for late-arriving commits.

Commits are pushed with a delay, so recent days are always undercounted. The observed delays are right-truncated: long
delays for recent days cannot have been observed yet. The probability of each delay is therefore estimated only from
days old enough to observe it, relative to the shorter delays of those same days (Lawless, "Adjustments for
Reporting Delays and the Prediction of Occurred but Not Reported Events", 1994).

The feed is scanned once, without paths or content, and aggregated to counts by day and delay. The counts are sorted in
a single partition, whose size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    lit,
    product,
    sequence,
    sqrt,
    try_divide,
    when,
)

from revlake.functions.times import truncate_to_day
from revlake.model import COMMIT_KEY, push_day
from revlake.session import materialize


def feed_completeness(changes: DataFrame, longest_delay_days: int = 120) -> DataFrame:
    """Return one row per ``commit_day`` from the first push day to the last, which is assumed to have ended.

    ``n_arrived`` counts the day's commits pushed within ``age_days``. ``n_expected`` is the estimated final count, with
    its ``standard_error``, and ``completeness`` is the estimated fraction received. ``n_expected`` and
    ``standard_error`` are null if no older commit arrived that quickly. The delay distribution is assumed to be the
    same for all days, and delays longer than the feed's date range cannot be estimated.

    A commit dated after its push is assigned to its push day. Commits with no timestamp, dated before the first push
    day, or pushed more than ``longest_delay_days`` late are excluded. Paths, change types and duplicates are ignored.
    """
    if longest_delay_days < 0:
        raise ValueError(
            f"longest_delay_days must not be negative, not {longest_delay_days}"
        )
    n_arrived = col("n_arrived")
    n_delayed = col("n_delayed")
    n_comparable = col("n_comparable")
    older_days = Window.orderBy(desc("age_days")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Risk set: commits with age >= age_days and delay <= age_days.
    risk_set_size = (
        F.sum(n_delayed - n_arrived).over(Window.orderBy("age_days")) + n_arrived
    )
    reverse_hazard = try_divide(n_delayed, n_comparable)
    estimates = {
        "completeness": coalesce(
            product(1 - reverse_hazard).over(older_days), lit(1.0)
        ),
        "doubt": coalesce(
            F.sum(try_divide(reverse_hazard, n_comparable - n_delayed)).over(
                older_days
            ),
            lit(0.0),
        ),
    }
    days = (
        _count_commits_by_age(changes, longest_delay_days)
        .withColumn("n_comparable", risk_set_size)
        .withColumns(estimates)
    )
    # Combine the sampling variance of pending commits with the relative variance of the completeness estimate (`doubt`).
    stddev = sqrt(
        n_arrived * (1 - col("completeness")) + F.pow(n_arrived, 2) * col("doubt")
    )
    return days.select(
        *("commit_day", "age_days", "n_arrived", "completeness"),
        try_divide(n_arrived, "completeness").alias("n_expected"),
        try_divide(stddev, "completeness").alias("standard_error"),
    )


def _count_commits_by_age(changes: DataFrame, longest_delay_days: int) -> DataFrame:
    """Count each day's commits (``n_arrived``) and the commits of any day whose delay equals its age (``n_delayed``)."""
    days_late = datediff(push_day(), truncate_to_day(col("committed_at")))
    delay = when(days_late <= longest_delay_days, greatest(days_late, lit(0)))
    commits = changes.select(*COMMIT_KEY).distinct()
    all_days = Window.partitionBy()
    counts = materialize(
        commits.groupBy(push_day().alias("push_day"), delay.alias("delay")).count()
    )
    counts = counts.withColumns(
        {
            "first": F.min("push_day").over(all_days),
            "last": F.max("push_day").over(all_days),
        }
    )

    max_age = datediff("last", "first")
    age = datediff("last", "push_day") + col("delay")
    calendar = (
        counts.select("first", "last")
        .distinct()
        .withColumn("age_days", explode(sequence(lit(0), max_age)))
    )
    entries = explode(
        create_map(lit("n_arrived"), age, lit("n_delayed"), "delay")
    ).alias("tally", "age_days")
    count_cols = ["n_arrived", "n_delayed"]
    pivoted = (
        counts.filter(age <= max_age)
        .select(entries, "count")
        .groupBy("age_days")
        .pivot("tally", count_cols)
    )
    days = calendar.join(pivoted.sum("count"), "age_days", "left").fillna(0, count_cols)
    return days.select(
        date_sub("last", "age_days").alias("commit_day"), "age_days", *count_cols
    )
