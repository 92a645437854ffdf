"""Summarize each file's version labels: highest version, duplicates and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, array_size, col, get

from revlake.functions.labels import extract_label_versions, major, minor
from revlake.model import FILE_KEY, get_latest_captures


def file_version_summary(captures: DataFrame) -> DataFrame:
    """Return one summary row per file with at least one version label.

    ``n_versions`` is less than ``n_labels`` when a version is duplicated, and ``n_steps_back`` counts the
    labels with a lower version than the preceding label.
    """
    versions = col("versions")
    max_version = array_max(versions)
    version_decreases = F.filter(
        versions, lambda version, index: version < get(versions, index - 1)
    )
    return (
        get_latest_captures(captures, versions=extract_label_versions(col("content")))
        .filter(array_size(versions) > 0)
        .select(
            *FILE_KEY,
            array_size(versions).cast("long").alias("n_labels"),
            array_size(array_distinct(versions)).cast("long").alias("n_versions"),
            major(max_version).alias("top_major"),
            minor(max_version).alias("top_minor"),
            array_size(version_decreases).cast("long").alias("n_steps_back"),
        )
    )
