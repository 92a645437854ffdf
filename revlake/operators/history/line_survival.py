"""Survival analysis of newly added lines."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, floor, product

from revlake.functions.times import timestamp_literal, whole_seconds_between
from revlake.model import revisions
from revlake.operators.history.line_lives import compute_line_lifetimes

_DAY_SECONDS = timedelta(days=1).total_seconds()


def line_survival(captures: DataFrame, changes: DataFrame, end: datetime) -> DataFrame:
    """Compute the Kaplan-Meier curve for lines added by changes before ``end``, by age in whole days.

    A lifetime starts when a change adds a non-empty line absent from the previous revision. It ends at the next
    revision without that line, or is censored if the line is still present at ``end``. Lines introduced by captures
    are excluded because their age is unknown. ``survival`` is the estimated fraction of lines surviving past each age.
    """
    lifetimes = compute_line_lifetimes(
        revisions(captures, changes).filter(col("revised_at") < timestamp_literal(end))
    )
    age_seconds = whole_seconds_between(
        col("revised_at"), coalesce("death.revised_at", timestamp_literal(end))
    )
    counts_by_age = lifetimes.groupBy(
        floor(age_seconds / _DAY_SECONDS).alias("age_days")
    ).agg(
        count("death").alias("n_died"),
        count_if(col("death").isNull()).alias("n_censored"),
    )
    # These unpartitioned windows run in a single task, which is safe with at most one row per day of age.
    n_at_risk = F.sum(col("n_died") + col("n_censored")).over(
        Window.orderBy(desc("age_days"))
    )
    survival = product(1 - col("n_died") / col("n_at_risk")).over(
        Window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        "age_days", n_at_risk.alias("n_at_risk"), "n_died", "n_censored"
    )
    return risk_table.withColumn("survival", survival)
