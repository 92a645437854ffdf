"""File, line and byte counts per repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from revlake.functions.text import byte_count, line_count
from revlake.model import get_latest_captures


def repo_inventory(repos: DataFrame, captures: DataFrame) -> DataFrame:
    """Count the files, text files, lines and bytes in each repository.

    Repositories without captures have zero counts, and captured repositories missing from ``repos``
    have null names, so the report also exposes mismatches between the two inputs.
    """
    content = col("content")
    totals = (
        get_latest_captures(
            captures, n_lines=line_count(content), n_bytes=byte_count(content)
        )
        .groupBy("repo_id")
        .agg(
            count("*").alias("n_files"),
            count_if(col("n_lines") > 0).alias("n_text_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    repo_names = repos.select("repo_id", "owner_name", "repo_name")
    return repo_names.join(totals, "repo_id", "full").fillna(
        0, ["n_files", "n_text_files", "n_lines", "n_bytes"]
    )
