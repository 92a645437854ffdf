"""Detect and classify changes to a file's version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, when

from revlake.functions.labels import format_version, extract_label_versions, major
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.timeline import along_timelines, previous_row


def version_bumps(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per change that alters a file's highest version label.

    ``kind`` is ``introduced``, ``removed``, ``lowered``, ``major`` or ``minor``. Each revision's content is
    reduced to a single integer before the shuffle.
    """
    max_version = array_max(extract_label_versions(col("content")))
    versions = revisions(captures, changes).select(
        *FILE_KEY, *REVISION_ORDER, max_version.alias("version")
    )
    with_previous = along_timelines(
        versions, FILE_KEY, REVISION_ORDER, replaced=previous_row("version")
    )
    old = col("replaced.version")
    new = col("version")
    kind = (
        when(old.isNull(), "introduced")
        .when(new.isNull(), "removed")
        .when(new < old, "lowered")
        .when(major(new) > major(old), "major")
        .otherwise("minor")
    )
    return with_previous.filter(col("is_change") & ~new.eqNullSafe(old)).select(
        col("revision_id").alias("change_id"),
        *FILE_KEY,
        format_version(old).alias("old_version"),
        format_version(new).alias("new_version"),
        kind.alias("kind"),
    )
