"""LRU file cache hit rate by cache size, computed from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    sequence,
    struct,
    when,
)

from revlake.model import FILE_KEY
from revlake.plans.inversions import with_inversion_counts
from revlake.plans.timeline import along_timelines, previous_row, row_number
from revlake.session import materialize

_PUSH_ORDER = ("pushed_at", "change_id")


def cache_hit_curve(changes: DataFrame) -> DataFrame:
    """Return LRU cache hits, misses and hit rate for each cache size ``cached_files``.

    Use this to size the hot tier holding the file content that new changes are compared with. Each change with a path
    is one access to its file, ordered by push timestamp and id. The cache starts empty and evicts the least recently
    used file. Sizes double from 1 until only cold misses remain. A feed with no such changes gives an empty result.

    The cache is not simulated. A change is a hit at every size above its *reuse distance*, the number of distinct files
    changed since its file's previous change (Mattson et al., "Evaluation Techniques for Storage Hierarchies", 1970).
    """
    distance = col("distance")
    power = col("power")
    min_power = when(distance == 0, 0).otherwise(length(F.bin(distance)))
    buckets = (
        reuse_distances(changes)
        .groupBy(min_power.alias("least_power"))
        .agg(F.count("*").alias("n_changes"))
    )
    # There is one bucket per bit length of the reuse distance, plus one for cold misses.
    histogram = buckets.agg(
        collect_list(struct("least_power", "n_changes")).alias("classes"),
        sequence(lit(0), coalesce(F.max("least_power"), lit(0))).alias("powers"),
        F.sum("n_changes").alias("n_changes"),
    )
    hit_buckets = F.filter("classes", lambda bucket: bucket["least_power"] <= power)
    n_hits = aggregate(
        hit_buckets["n_changes"],
        lit(0).cast("long"),
        lambda total, count: total + count,
    )
    cache_sizes = histogram.filter("n_changes > 0").withColumn(
        "power", explode("powers")
    )
    return cache_sizes.select(
        call_function("shiftleft", lit(1).cast("long"), power).alias("cached_files"),
        n_hits.alias("n_hits"),
        (col("n_changes") - n_hits).alias("n_misses"),
        (n_hits / col("n_changes")).alias("hit_share"),
    )


def reuse_distances(changes: DataFrame) -> DataFrame:
    """Return the reuse ``distance`` for each ``change_id`` with a path, or null for a file's first change.

    The distance is the number of distinct other files changed since the file's previous change. It equals the number
    of intervening changes, minus those whose own previous change also falls in the interval. These nested intervals
    start later and end earlier, so they are inversions, which are counted over the whole feed in slices.
    """
    accesses = changes.dropna(subset="path").select(
        lit(0).alias("feed"), *FILE_KEY, *_PUSH_ORDER
    )
    numbered = materialize(
        along_timelines(accesses, ["feed"], _PUSH_ORDER, number=row_number())
    )
    with_previous = along_timelines(
        numbered, FILE_KEY, ["number"], last=previous_row("number")
    )
    intervals = materialize(
        with_previous.select(
            "feed", "change_id", "number", col("last.number").alias("last_number")
        )
    )
    reuses = with_inversion_counts(
        intervals.dropna(), ["feed"], due=["last_number"], actual=["number"]
    )
    distances = reuses.selectExpr(
        "change_id", "number - last_number - 1 - n_overtaking AS distance"
    )
    return distances.unionByName(
        intervals.filter("last_number IS NULL").select("change_id"),
        allowMissingColumns=True,
    )
