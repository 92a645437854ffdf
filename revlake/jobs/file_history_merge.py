"""Maintain an SCD Type 2 table of every file revision and its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from revlake.jobs.merge import RevisionMerge
from revlake.model import FILE_KEY, REVISION_ORDER, REVISION_SCHEMA, revision_change_id
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, next_row, row_number
from revlake.session import materialize
from revlake.sources.stored import KeyedTable

_MERGE_KEY = (*FILE_KEY, *REVISION_ORDER)
_VALIDITY_COLUMNS = ("revision_no", "valid_to")
_SCHEMA = f"{REVISION_SCHEMA}, revision_no long, valid_to timestamp_ntz"


class FileHistory(RevisionMerge):
    """Maintains the numbered revisions of each file under ``store``.

    A late-arriving change shortens the previous revision's validity period and renumbers later revisions.
    These updates omit the content, which is written once and never read back during a merge.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        location = f"{store}/file_history"
        table = KeyedTable(
            spark,
            location,
            _SCHEMA,
            _MERGE_KEY,
            bucket_by=FILE_KEY,
            write_once=["content"],
            large_rows=True,
        )
        super().__init__(spark, store, table)

    def read(self) -> DataFrame:
        """Return all revisions except deletes, which still use a revision number and close the previous period.

        ``valid_to`` is null for current revisions.
        """
        non_deletes = self.table.read().filter(~col("is_delete"))
        return non_deletes.select(
            *FILE_KEY,
            "revision_no",
            revision_change_id().alias("change_id"),
            "content",
            col("revised_at").alias("valid_from"),
            "valid_to",
        )

    def _updates(self, incoming: DataFrame) -> DataFrame:
        """Recompute ``revision_no`` and ``valid_to`` over stored and incoming rows, returning new or changed ones."""
        # along_timelines scans its input up to three times, so materialize the stored rows for this batch's files.
        stored = materialize(
            self.table.versions(near=incoming.select(*FILE_KEY)).drop("content")
        )
        history = along_timelines(
            stored.unionByName(incoming, allowMissingColumns=True),
            FILE_KEY,
            REVISION_ORDER,
            merge=_with_stored_validity,
            row_weight=TEXT_WEIGHT,
            revision_no=row_number(),
            later=next_row("revised_at"),
        )
        periods = history.withColumn("valid_to", col("later.revised_at"))
        return periods.filter(
            ~struct(*_VALIDITY_COLUMNS).eqNullSafe(col("stored_period"))
        )


def _with_stored_validity(versions: DataFrame, revision: list[str]) -> DataFrame:
    return versions.groupBy(*revision, "is_delete").agg(
        F.max("content").alias("content"),
        max_by(struct(*_VALIDITY_COLUMNS), "commit_no").alias("stored_period"),
    )
