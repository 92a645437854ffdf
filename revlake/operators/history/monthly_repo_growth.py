"""Month-over-month growth per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lag, lead, row_number, when

from revlake.functions.text import byte_count
from revlake.functions.times import truncate_to_month
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.latest import get_latest_by_key


def monthly_repo_growth(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each repository's month-end file and byte counts for every month with a push in the change feed.

    ``growth_bytes`` is the difference from the repository's previous row. Instead of building monthly snapshots,
    this computes each file's delta from its previous month with a revision and takes a running sum per repository.
    Every window partition holds at most one row per calendar month.
    """
    reported_months = changes.agg(
        collect_set(truncate_to_month(col("pushed_at")))
    ).scalar()
    deltas = _compute_monthly_deltas(revisions(captures, changes))

    repo_window = Window.partitionBy("repo_id").orderBy("month_start")
    running_totals = deltas.select(
        "repo_id",
        col("month_start").alias("since"),
        lead("month_start").over(repo_window).alias("until"),
        (row_number().over(repo_window) == 1).alias("is_first"),
        F.sum("files_step").over(repo_window).alias("n_files"),
        F.sum("bytes_step").over(repo_window).alias("n_bytes"),
    )

    # Forward-fill each total until the next one. The first row also covers earlier months, which are zero-filled.
    since, until = col("since"), col("until")
    covered_months = F.filter(
        col("months"),
        lambda month: ((month >= since) | col("is_first"))
        & ((month < until) | until.isNull()),
    )
    monthly = running_totals.withColumn("months", reported_months).withColumn(
        "month_start", explode(covered_months)
    )
    has_history = col("month_start") >= since
    return monthly.select(
        "repo_id",
        "month_start",
        when(has_history, col("n_files")).otherwise(0).alias("n_files"),
        when(has_history, col("n_bytes")).otherwise(0).alias("n_bytes"),
    ).withColumn("growth_bytes", col("n_bytes") - lag("n_bytes").over(repo_window))


def _compute_monthly_deltas(history: DataFrame) -> DataFrame:
    """Return the net change in file and byte counts for each repository and month with a revision."""
    file_states = history.select(
        *FILE_KEY,
        *REVISION_ORDER,
        truncate_to_month(col("revised_at")).alias("month_start"),
        (~col("is_delete")).cast("long").alias("n_files"),
        byte_count(col("content")).alias("n_bytes"),
    )
    file_window = Window.partitionBy(*FILE_KEY).orderBy("month_start")
    file_deltas = get_latest_by_key(
        file_states, [*FILE_KEY, "month_start"], REVISION_ORDER
    ).select(
        "repo_id",
        "month_start",
        (col("n_files") - lag("n_files", default=0).over(file_window)).alias(
            "files_step"
        ),
        (col("n_bytes") - lag("n_bytes", default=0).over(file_window)).alias(
            "bytes_step"
        ),
    )
    return file_deltas.groupBy("repo_id", "month_start").agg(
        F.sum("files_step").alias("files_step"), F.sum("bytes_step").alias("bytes_step")
    )
