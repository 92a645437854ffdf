"""File, line and byte counts for each folder in a repository."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from revlake.functions.paths import depth, folder_at_depth
from revlake.functions.text import byte_count, line_count
from revlake.model import get_latest_captures


def folder_inventory(captures: DataFrame) -> DataFrame:
    """Compute each folder's recursive file, line and byte counts, and its direct file count.

    Paths are not normalized, so ``a//b`` counts toward ``''``, ``a/`` and ``a//``. Each file is rolled up to all
    its ancestor folders in one aggregation, which takes a single shuffle regardless of tree depth.
    """
    content, path = col("content"), col("path")
    files = get_latest_captures(
        captures, n_lines=line_count(content), n_bytes=byte_count(content)
    )
    return (
        files.withColumn("file_depth", depth(path))
        .withColumn("depth", explode(sequence(lit(0), "file_depth")))
        .groupBy(
            "repo_id", folder_at_depth(path, col("depth")).alias("folder"), "depth"
        )
        .agg(
            count("*").alias("n_files"),
            count_if(col("depth") == col("file_depth")).alias("n_direct_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
