"""Approximate daily counts of active repositories and files over a rolling window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
    xxhash64,
)

from revlake.model import FILE_KEY, push_day

# Sketches with 2**15 registers have a standard error of 0.6%, so a 5% error is practically impossible.
_SKETCH_BITS = 15


def rolling_active_estimate(changes: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate the distinct repositories and files changed in the trailing window ending on each day with a push.

    A single scan of the feed builds two HyperLogLog sketches per day. Only the sketches are replicated to the
    windows containing their day, so the cost is nearly independent of ``window_days``.
    """
    if window_days < 1:
        raise ValueError(f"window_days must be positive, not {window_days}")
    file_hash = when(col("path").isNotNull(), xxhash64(*FILE_KEY))
    daily_sketches = (
        changes.select(push_day().alias("day"), "repo_id", file_hash.alias("file_hash"))
        .groupBy("day")
        .agg(
            hll_sketch_agg("repo_id", _SKETCH_BITS).alias("repos"),
            hll_sketch_agg("file_hash", _SKETCH_BITS).alias("files"),
        )
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "days_ago", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("day", "days_ago").alias("push_day"))
        .agg(
            F.min("days_ago").alias("days_since_push"),
            count("*").cast("int").alias("n_push_days"),
            hll_sketch_estimate(hll_union_agg("repos")).alias("active_repos"),
            hll_sketch_estimate(hll_union_agg("files")).alias("active_files"),
        )
    )
    return rolling_counts.filter(col("days_since_push") == 0).drop("days_since_push")
