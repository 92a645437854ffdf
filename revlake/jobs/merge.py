"""Base class for jobs that merge captures and changes into a stored table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from revlake.functions.paths import is_valid_path
from revlake.jobs.batches import PendingChanges, get_pending_capture_batches
from revlake.jobs.validation import PathRule, Quarantine
from revlake.model import captures_to_revisions, changes_to_revisions
from revlake.sources.filesystem import SharedPath
from revlake.sources.stored import KeyedTable


class RevisionMerge(ABC):
    """Idempotent merge of revisions into a table. The result is independent of ordering, batching and duplicates.

    Rejected rows are quarantined first. Each batch's updates are then committed atomically with its progress
    metadata, so an interruption leaves the batch either fully committed or still pending.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        table: KeyedTable,
        accepts_path: PathRule = is_valid_path,
    ) -> None:
        self.table = table
        self.rejected_captures = Quarantine.of_captures(spark, store, accepts_path)
        self.rejected_changes = Quarantine.of_changes(spark, store, accepts_path)
        self._store = SharedPath(spark, store)

    def merge_captures(self, captures: DataFrame) -> None:
        """Merge ``captures``, unless this exact set is already merged. On a new store this is the initial load."""
        for batch in get_pending_capture_batches(captures, self.table.progress()):
            self.rejected_captures.take_faulty(batch)
            self._merge(
                captures_to_revisions(self.rejected_captures.sound(batch.rows)),
                batch.progress,
            )

    def merge_changes(self, changes: DataFrame, n_batches: int = 1) -> None:
        """Merge pending push days in chronological order. ``changes`` may be the full feed or any subset."""
        pending = PendingChanges(changes, self.table.progress())
        if not pending.days:
            return
        with self._store.scratch_folder() as staging_dir:
            invalid_batch, valid_batches = pending.stage(
                staging_dir, n_batches, self.rejected_changes.is_faulty
            )
            self.rejected_changes.take_faulty(invalid_batch)
            for batch in valid_batches:
                self._merge(changes_to_revisions(batch.rows), batch.progress)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the merged rows from the stored table."""

    def _merge(self, incoming: DataFrame, progress: Mapping[str, str]) -> None:
        self.table.append(self._updates(incoming), progress)

    @abstractmethod
    def _updates(self, incoming: DataFrame) -> DataFrame:
        """Return the rows to upsert for the ``incoming`` revisions; empty if all were already merged."""
