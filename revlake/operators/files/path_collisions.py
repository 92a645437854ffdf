"""Detect paths that collide on filesystems that ignore case or Unicode normalization form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from revlake.kernels.unicode_form import spellings
from revlake.model import FILE_KEY
from revlake.plans.salting import row_count, with_group_totals


def path_collisions(captures: DataFrame) -> DataFrame:
    """Return one row per file whose NFC-normalized, lowercased path matches another in the same repository.

    ``kind`` indicates how the colliding paths differ: ``unicode_form``, ``case`` or ``both``.
    """
    paths = captures.filter(col("path").isNotNull()).select(*FILE_KEY).distinct()
    grouped = with_group_totals(
        _add_folded_path(paths),
        ["repo_id", "folded_path"],
        spread_by=["path"],
        n_paths=row_count(),
        least_nfc=(F.min, "nfc"),
        greatest_nfc=(F.max, "nfc"),
        least_lowered=(F.min, "lowered"),
        greatest_lowered=(F.max, "lowered"),
    )
    kind = (
        when(col("least_nfc") == col("greatest_nfc"), "unicode_form")
        .when(col("least_lowered") == col("greatest_lowered"), "case")
        .otherwise("both")
    )
    return grouped.filter(col("n_paths") > 1).select(
        *FILE_KEY, "folded_path", "n_paths", kind.alias("kind")
    )


def _add_folded_path(paths: DataFrame) -> DataFrame:
    normalized = paths.withColumn("spellings", spellings(col("path"))).select(
        *FILE_KEY, "spellings.*"
    )
    return normalized.withColumnRenamed("folded", "folded_path")
