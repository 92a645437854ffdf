"""First release version and commit-to-release lead time for each change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, greatest, struct, when

from revlake.functions.labels import format_version, extract_label_versions
from revlake.functions.times import whole_seconds_between
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.salting import with_group_totals
from revlake.plans.timeline import along_timelines, preceding_max, running_count
from revlake.session import materialize

_RELEASE_CYCLE_KEY = [*FILE_KEY, "n_earlier_deletes", "earlier_version"]


def release_lead_times(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per add or edit, with the first release that included it.

    A *release* is a revision whose highest version label exceeds all earlier labels in its file, so restoring a
    lowered label is not a release. A change is ``released`` by the first release at or after it, possibly itself, which
    sets ``version``, ``released_at`` and ``lead_seconds`` (whole seconds since the commit). ``release_change_id`` is
    null if the label first appeared in a capture. A change is ``abandoned`` if its file is deleted before a release,
    and ``pending`` if neither has happened.

    Content is reduced to one integer per revision before the shuffle. A *release cycle* ends with a release or a
    delete, and its revisions share the same prior delete count and prior highest label. One pass therefore assigns
    the cycle keys, and a salted aggregation attaches each cycle's end. This avoids skew from frequently changed files
    that are never released.
    """
    max_version = array_max(extract_label_versions(col("content")))
    versions = materialize(
        revisions(captures, changes).withColumn("version", max_version).drop("content")
    )
    is_delete = col("is_delete")
    earlier_version = col("earlier_version")
    history = along_timelines(
        versions,
        FILE_KEY,
        REVISION_ORDER,
        n_deletes=running_count(is_delete),
        earlier_version=preceding_max("version"),
    )
    history = materialize(
        history.withColumn(
            "n_earlier_deletes", col("n_deletes") - is_delete.cast("int")
        )
    )
    is_release = ~greatest("version", earlier_version).eqNullSafe(earlier_version)
    cycle_end = when(
        is_release | is_delete, struct(*REVISION_ORDER, "is_delete", "version")
    )
    cycles = with_group_totals(
        history, _RELEASE_CYCLE_KEY, ["revision_id"], end=(F.max, cycle_end)
    )

    release = when(~col("end.is_delete"), col("end"))
    status = (
        when(col("end").isNull(), "pending")
        .when(release.isNull(), "abandoned")
        .otherwise("released")
    )
    return cycles.filter(col("is_change") & ~is_delete).select(
        col("revision_id").alias("change_id"),
        *FILE_KEY,
        status.alias("status"),
        format_version(release["version"]).alias("version"),
        when(release["is_change"], release["revision_id"]).alias("release_change_id"),
        release["revised_at"].alias("released_at"),
        whole_seconds_between(col("revised_at"), release["revised_at"]).alias(
            "lead_seconds"
        ),
    )
