"""Change point detection on each repository's push rate."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_diff,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    weekday,
)

from revlake.kernels import change_points
from revlake.model import push_day
from revlake.session import materialize, get_shuffle_partitions


def activity_shifts(changes: DataFrame, caution: float = 2.0) -> DataFrame:
    """Return each repository's constant-rate segments: ``first_day``, ``n_days``, ``n_pushes`` and ``daily_pushes``.

    Every segment after the first starts at a change point, with the previous rate in ``daily_pushes_before``. A
    repository with a constant rate has a single segment.

    A push is a distinct ``pushed_at``, so a bulk commit counts once. The feed's date range is split into segments with
    one Poisson rate each. Each day is weighted by its weekday's mean push count across the feed, plus one, so weekends
    are not detected as change points. The segmentation is exactly optimal for a penalty of ``caution * log(n_days)``
    per change point. A value of 1 gives the Bayesian information criterion; higher values tolerate bursts.

    Pushes are pre-aggregated by day before grouping by repository, so even the busiest has at most one row per day.
    """
    if caution <= 0:
        raise ValueError(f"caution must be positive, not {caution}")
    daily_counts = changes.groupBy("repo_id", push_day().alias("day")).agg(
        count_distinct("pushed_at").alias("n_pushes")
    )
    daily_counts = materialize(daily_counts)
    first_day, n_days, weights = _get_feed_calendar(daily_counts)
    penalty = caution * math.log(n_days)
    segment_udf = arrow_udf(
        lambda series: change_points.find_optimal_segments(
            series, n_days, weights, penalty
        ),
        change_points.SEGMENTS_TYPE,
    )
    series = sort_array(
        collect_list(struct(date_diff("day", lit(first_day)).alias("day"), "n_pushes"))
    )
    # Set the partition count explicitly because segmentation is compute-heavy relative to the size of a series.
    by_repo = daily_counts.repartition(
        get_shuffle_partitions(changes.sparkSession), "repo_id"
    ).groupBy("repo_id")
    segmented = by_repo.agg(series.alias("series")).withColumn(
        "stretches", segment_udf.asNondeterministic()("series")
    )
    segment = col("stretch")
    previous_segment = get("stretches", col("number") - 1)
    return segmented.select(
        "*", posexplode("stretches").alias("number", "stretch")
    ).select(
        "repo_id",
        date_add(lit(first_day), segment["first_day"]).alias("first_day"),
        "stretch.n_days",
        "stretch.n_pushes",
        (segment["n_pushes"] / segment["n_days"]).alias("daily_pushes"),
        (previous_segment["n_pushes"] / previous_segment["n_days"]).alias(
            "daily_pushes_before"
        ),
    )


def _get_feed_calendar(daily_counts: DataFrame) -> tuple[date, int, list[float]]:
    """Return the feed's start date, its length in days, and the seven weekday weights starting from that date."""
    weekday_stats = (
        daily_counts.groupBy(weekday("day"))
        .agg(F.min("day"), F.max("day"), F.sum("n_pushes"))
        .collect()
    )
    days = [
        day
        for _, first_day, last_day, _ in weekday_stats
        for day in (first_day, last_day)
    ] or [date(1970, 1, 1)]
    n_days = (max(days) - min(days)).days + 1
    weights = [1.0] * 7
    for _, first_day, _, n_pushes in weekday_stats:
        offset = (first_day - min(days)).days % 7
        weights[offset] += n_pushes / len(range(offset, n_days, 7))
    return min(days), n_days, weights
