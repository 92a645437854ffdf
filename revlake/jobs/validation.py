"""Validation rules for captures and changes, and quarantine tables for rejected rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from revlake.functions.paths import is_valid_path
from revlake.jobs.batches import Batch
from revlake.model import CHANGE_TYPES
from revlake.sources.inputs import CAPTURES, CHANGES
from revlake.sources.stored import StoredTable

PathRule = Callable[[Column], Column]


def capture_rejection_reason(accepts_path: PathRule = is_valid_path) -> Column:
    """Return ``bad_path``, or null for a valid capture."""
    return when(~accepts_path(col("path")), "bad_path")


def change_rejection_reason(accepts_path: PathRule = is_valid_path) -> Column:
    """Return the first of ``bad_path``, ``bad_type`` and ``no_time`` that applies, or null for a valid change."""
    change_type = col("change_type")
    return (
        capture_rejection_reason(accepts_path)
        .when(change_type.isNull() | ~change_type.isin(*CHANGE_TYPES), "bad_type")
        .when(col("committed_at").isNull(), "no_time")
    )


class Quarantine:
    """A deduplicated table of raw rejected rows, with the rejection reason in ``status``."""

    def __init__(
        self, table: StoredTable, id_column: str, rejection_reason: Column
    ) -> None:
        self.table = table
        self.is_faulty = rejection_reason.isNotNull()
        self._id_column = id_column
        self._fault = rejection_reason

    @classmethod
    def of_captures(
        cls, spark: SparkSession, store: str, accepts_path: PathRule = is_valid_path
    ) -> Quarantine:
        schema = CAPTURES.schema.toNullable().add("status", StringType())
        return cls(
            StoredTable(spark, f"{store}/quarantined_captures", schema),
            "file_id",
            capture_rejection_reason(accepts_path),
        )

    @classmethod
    def of_changes(
        cls, spark: SparkSession, store: str, accepts_path: PathRule = is_valid_path
    ) -> Quarantine:
        schema = CHANGES.schema.toNullable().add("status", StringType())
        return cls(
            StoredTable(spark, f"{store}/quarantined_changes", schema),
            "change_id",
            change_rejection_reason(accepts_path),
        )

    def take_faulty(self, batch: Batch) -> None:
        """Append invalid rows that are not yet quarantined, skipping a batch already processed before a restart."""
        if not self.table.has_noted(batch.progress):
            invalid_df = (
                batch.rows.filter(self.is_faulty)
                .distinct()
                .withColumn("status", self._fault)
            )
            self.table.append(
                invalid_df.join(self.read(), self._id_column, "left_anti"),
                batch.progress,
            )

    def sound(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, which :meth:`take_faulty` does not quarantine."""
        return df.filter(~self.is_faulty)

    def read(self) -> DataFrame:
        return self.table.read()
