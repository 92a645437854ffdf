"""Detection and batching of unprocessed input for incremental jobs.

A job records a fingerprint of the captures, and of each push day in the feed, in the commit that ingests
them. Input is pending when its fingerprint differs from the recorded one. Unlike a high-water mark, this also
detects late-arriving changes for an already processed day. Duplicate deliveries do not affect a fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    when,
    xxhash64,
)

from revlake.model import push_day


@dataclass(frozen=True)
class Batch:
    rows: DataFrame
    progress: dict[str, str]
    """Progress metadata to record in the commit that ingests the rows."""


def get_pending_capture_batches(
    captures: DataFrame, done: Mapping[str, str]
) -> list[Batch]:
    """Return all captures as a single batch, or no batches if this exact set has already been processed."""
    fingerprint = _compute_fingerprint(captures, "file_id")
    return (
        []
        if done.get("captures") == fingerprint
        else [Batch(captures, {"captures": fingerprint})]
    )


def compute_input_fingerprints(
    captures: DataFrame, changes: DataFrame
) -> dict[str, str]:
    """Return the fingerprints that a full-load job records as its progress."""
    return {
        "captures": _compute_fingerprint(captures, "file_id"),
        "changes": compute_feed_fingerprint(changes),
    }


def compute_feed_fingerprint(changes: DataFrame) -> str:
    return _compute_fingerprint(changes, "change_id")


def _compute_fingerprint(df: DataFrame, id_column: str) -> str:
    return df.select(id_column).distinct().agg(_fingerprint_agg(id_column)).first()[0]


class PendingChanges:
    """Finds and batches the push days in a change feed that have unprocessed changes."""

    def __init__(self, changes: DataFrame, done: Mapping[str, str]) -> None:
        self._changes = changes
        id_counts = changes.groupBy(push_day().alias("day"), "change_id").count()
        # Collects only one row per calendar day, regardless of feed size.
        day_stats = (
            id_counts.groupBy("day")
            .agg(_fingerprint_agg("change_id"), count("*"), F.max("count"))
            .collect()
        )
        self._fingerprints: dict[date, str] = {
            day: fingerprint for day, fingerprint, _, _ in day_stats
        }
        self.days = sorted(
            day
            for day, current in self._fingerprints.items()
            if done.get(str(day)) != current
        )
        self.n_changes: dict[date, int] = {
            day: n_changes for day, _, n_changes, _ in day_stats
        }
        self.most_deliveries: int = max(
            (n_deliveries for *_, n_deliveries in day_stats), default=0
        )

    def batches(self, at_most: int) -> list[Batch]:
        """Split the pending days evenly into chronological batches. Each batch does a full scan of the feed."""
        return [
            Batch(self._changes.filter(self._is_in(days)), self._progress(days))
            for days in self._runs(at_most)
        ]

    def stage(
        self, folder: str, at_most: int, is_invalid: Column
    ) -> tuple[Batch, list[Batch]]:
        """Stage pending changes partitioned by batch. Return all invalid rows and the :meth:`batches` of valid rows.

        Parquet filter pushdown ignores ``timestamp_ntz``, so the feed is copied once to let each batch skip the others.
        """
        groups = self._runs(at_most)
        batch_no = array_size(
            F.filter(
                lit([days[0] for days in groups]), lambda start: start <= push_day()
            )
        )
        tagged = self._changes.filter(self._is_in(self.days)).withColumn(
            "no", when(is_invalid, 0).otherwise(batch_no)
        )
        tagged.write.parquet(f"{folder}/changes", partitionBy="no")
        staged = tagged.sparkSession.read.schema(tagged.schema).parquet(
            f"{folder}/changes"
        )
        invalid_batch, *valid_batches = (
            Batch(
                staged.filter(col("no") == partition_no).drop("no"),
                self._progress(days),
            )
            for partition_no, days in enumerate([self.days, *groups])
        )
        return invalid_batch, valid_batches

    def _runs(self, at_most: int) -> list[list[date]]:
        if at_most < 1:
            raise ValueError(f"the number of batches must be positive, not {at_most}")
        bounds = [index * len(self.days) // at_most for index in range(at_most + 1)]
        return [self.days[start:end] for start, end in pairwise(bounds) if start < end]

    def _is_in(self, days: list[date]) -> Column:
        first, last = days[0], days[-1]
        processed_days = sorted(
            day for day in self._fingerprints.keys() - days if first < day < last
        )
        return push_day().between(first, last) & ~push_day().isin(processed_days)

    def _progress(self, days: list[date]) -> dict[str, str]:
        return {str(day): self._fingerprints[day] for day in days}


def _fingerprint_agg(id_column: str) -> Column:
    return concat_ws("-", count("*"), F.hex(bit_xor(xxhash64(id_column))))
