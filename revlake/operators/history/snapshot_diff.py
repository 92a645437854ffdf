"""Diff file snapshots between two points in time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, octet_length, struct, when

from revlake.functions.text import digest
from revlake.functions.times import timestamp_literal
from revlake.model import FILE_KEY, REVISION_ORDER, revisions


def snapshot_diff(
    captures: DataFrame, changes: DataFrame, old_at: datetime, new_at: datetime
) -> DataFrame:
    """Return files ``added``, ``deleted`` or ``modified`` from ``old_at`` to ``new_at``, with old and new sizes.

    Each snapshot uses a file's latest revision strictly before the timestamp, so changes reverted in between
    are not reported. Both snapshots come from a single aggregation over digests; file content is never shuffled.
    """
    states = revisions(captures, changes).filter(
        col("revised_at") < timestamp_literal(max(old_at, new_at))
    )
    state = struct(
        digest(col("content")).alias("digest"),
        octet_length("content").cast("long").alias("n_bytes"),
    )
    states = states.select(
        *FILE_KEY, *REVISION_ORDER, when(~col("is_delete"), state).alias("state")
    )

    old, new = col("old"), col("new")
    snapshots = states.groupBy(*FILE_KEY).agg(
        _state_before(old_at).alias("old"), _state_before(new_at).alias("new")
    )
    return snapshots.filter(~old.eqNullSafe(new)).select(
        *FILE_KEY,
        when(old.isNull(), "added")
        .when(new.isNull(), "deleted")
        .otherwise("modified")
        .alias("status"),
        old["n_bytes"].alias("old_bytes"),
        new["n_bytes"].alias("new_bytes"),
    )


def _state_before(cutoff: datetime) -> Column:
    return max_by(
        "state",
        when(col("revised_at") < timestamp_literal(cutoff), struct(*REVISION_ORDER)),
    )
