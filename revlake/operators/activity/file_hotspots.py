"""The most frequently changed files in each repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, row_number

from revlake.model import FILE_KEY, push_day


def file_hotspots(changes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each repository's ``top_n`` files by change count, with their share of its total changes.

    Ties are broken by ascending path. The ranking is computed separately from the repository totals, because
    only then does Spark limit each task to ``top_n`` files per repository before the shuffle.
    """
    deduplicated = (
        changes.filter(col("path").isNotNull())
        .select(*FILE_KEY, "change_id", "pushed_at")
        .distinct()
    )
    files = deduplicated.groupBy(*FILE_KEY).agg(
        count("*").alias("n_changes"),
        count_distinct(push_day()).alias("n_days"),
        F.max("pushed_at").alias("last_pushed_at"),
    )
    rank_window = Window.partitionBy("repo_id").orderBy(desc("n_changes"), "path")
    top_files = files.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = deduplicated.groupBy("repo_id").agg(count("*").alias("repo_changes"))
    return top_files.join(totals, "repo_id").select(
        "repo_id",
        "place",
        "path",
        "n_changes",
        "n_days",
        "last_pushed_at",
        (col("n_changes") / col("repo_changes")).alias("change_share"),
    )
