"""Upsert revisions into a table of every repository's current files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from revlake.jobs.merge import RevisionMerge
from revlake.model import FILE_KEY, REVISION_ORDER, REVISION_SCHEMA, revision_change_id
from revlake.plans.latest import get_latest_by_key
from revlake.sources.stored import KeyedTable


class CurrentFiles(RevisionMerge):
    """Maintains the latest revision of each file under ``store``.

    Deletes are retained as tombstones, hidden from readers, so that a late-arriving older change cannot
    restore a deleted file.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        table = KeyedTable(
            spark,
            f"{store}/current_files",
            REVISION_SCHEMA,
            FILE_KEY,
            bucket_by=FILE_KEY,
            large_rows=True,
        )
        super().__init__(spark, store, table)

    def read(self) -> DataFrame:
        """Return each existing file with its content, update time and last change id (null for a capture)."""
        existing = self.table.read().filter(~col("is_delete"))
        return existing.select(
            *FILE_KEY,
            "content",
            col("revised_at").alias("updated_at"),
            revision_change_id().alias("last_change_id"),
        )

    def _updates(self, incoming: DataFrame) -> DataFrame:
        return select_newer_revisions(incoming, self.table)


def select_newer_revisions(incoming: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each file's latest incoming revision if newer than any in ``table``. Stored content is not read."""
    stored = table.versions(near=incoming.select(*FILE_KEY)).alias("stored")
    latest = get_latest_by_key(incoming, FILE_KEY, REVISION_ORDER).alias("latest")

    def sort_key(alias: str) -> Column:
        return struct(*(f"{alias}.{name}" for name in REVISION_ORDER))

    key_conditions = [
        col(f"stored.{name}") == col(f"latest.{name}") for name in FILE_KEY
    ]
    return latest.join(
        stored, [*key_conditions, sort_key("stored") >= sort_key("latest")], "left_anti"
    )
