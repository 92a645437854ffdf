"""Activity by owner and month, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from revlake.functions.times import truncate_to_month
from revlake.model import FILE_KEY


def owner_activity_totals(repos: DataFrame, changes: DataFrame) -> DataFrame:
    """Count changes and distinct changed repositories and files by owner and push month, with totals.

    ``grain`` is ``owner_month``, ``owner``, ``month`` or ``all``. It distinguishes total rows from the null
    owner, which represents repositories that have no owner or are missing from ``repos``.

    Each file belongs to one repository and each repository to one owner, so distinct counts are additive
    above the repository level. Only the per-repository aggregates are joined to ``repos``.
    """
    month = col("month_start")
    pushes = changes.select(
        *FILE_KEY, "change_id", truncate_to_month(col("pushed_at")).alias("month_start")
    ).distinct()

    # Every change has a month, so from here on a null month marks the total across all months.
    files = pushes.groupingSets(
        [[*FILE_KEY, "month_start"], FILE_KEY], *FILE_KEY, "month_start"
    ).count()
    repo_totals = files.groupBy("repo_id", "month_start").agg(
        F.sum("count").alias("n_changes"), count("path").alias("n_files")
    )
    totals = (
        repo_totals.join(repos.select("repo_id", "owner_name"), "repo_id", "left")
        .groupingSets(
            [["owner_name", "month_start"], ["month_start"]],
            "owner_name",
            "month_start",
        )
        .agg(
            (grouping("owner_name") == 0).alias("is_by_owner"),
            F.sum("n_changes").alias("n_changes"),
            count("*").alias("n_repos"),
            F.sum("n_files").alias("n_files"),
        )
    )
    grain = (
        when(col("is_by_owner") & month.isNotNull(), "owner_month")
        .when(col("is_by_owner"), "owner")
        .when(month.isNotNull(), "month")
        .otherwise("all")
    )
    return totals.select(
        grain.alias("grain"),
        "owner_name",
        "month_start",
        "n_changes",
        "n_repos",
        "n_files",
    )
