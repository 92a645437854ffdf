"""Point-in-time snapshot of all repositories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from revlake.functions.times import timestamp_literal
from revlake.model import FILE_KEY, REVISION_ORDER, revision_change_id, revisions
from revlake.plans.latest import get_latest_by_key


def files_as_of(captures: DataFrame, changes: DataFrame, at: datetime) -> DataFrame:
    """Return the files that existed just before ``at``, with their content and its change ID (null for a capture)."""
    prior_revisions = revisions(captures, changes).filter(
        col("revised_at") < timestamp_literal(at)
    )
    snapshot = get_latest_by_key(prior_revisions, FILE_KEY, REVISION_ORDER).filter(
        ~col("is_delete")
    )
    return snapshot.select(
        *FILE_KEY, "content", "revised_at", revision_change_id().alias("change_id")
    )
