"""Streaming alerts for inactive repositories.

Spark's event-time timers need a watermark, which would drop the late pushes needed to correct an alert, so timers are
stored in a table instead. Time is bucketed into *slots* the length of the inactivity threshold. A gap that long cannot
fit inside a slot, so only each slot's first and last push are needed, and a repository has at most 27 slots a year.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lead, when

from revlake.functions.times import timestamp_literal, whole_seconds_between
from revlake.session import materialize
from revlake.sources.stored import KeyedTable
from revlake.streaming.follower import FeedConsumer, append_idempotently, has_batch

INACTIVITY_THRESHOLD = timedelta(days=14)

_SLOT_KEY = ["repo_id", "slot"]
_ALERT_COLUMNS = ["quiet_since", "alert_at", "resumed_at"]
_PUSHES_SCHEMA = (
    "repo_id long, first_push timestamp_ntz, last_push timestamp_ntz, slot long"
)
_ALERTS_SCHEMA = "repo_id long, slot long, quiet_since timestamp_ntz, alert_at timestamp_ntz, resumed_at timestamp_ntz"


class QuietAlerts(FeedConsumer):
    """Maintain alerts under ``store`` for each push followed by :data:`INACTIVITY_THRESHOLD` of repository inactivity.

    The event-time *clock* is the latest push time across all repositories. An alert is raised by the batch that
    advances the clock to its ``alert_at``, and stays open until the repository's next push, ``resumed_at``. A late
    push corrects or retracts it.

    Each batch processes only the repositories it has pushes for and those whose deadline the clock has just passed.
    The pushes table is partitioned by slot, so finding the latter scans only one or two partitions.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        self.pushes = KeyedTable(
            spark,
            f"{store}/pushes",
            _PUSHES_SCHEMA,
            _SLOT_KEY,
            ["repo_id"],
            partition_by=["slot"],
        )
        self.table = KeyedTable(
            spark, f"{store}/alerts", _ALERTS_SCHEMA, _SLOT_KEY, ["repo_id"]
        )

    def read(self) -> DataFrame:
        """Return the alerts, excluding retracted ones, which are stored as tombstones with null timestamps."""
        return self.table.read().dropna(subset="quiet_since").drop("slot")

    def clock(self) -> datetime:
        """Return the event time up to which alerts have been raised."""
        return datetime.fromisoformat(
            self.table.progress().get("clock", datetime.min.isoformat())
        )

    def _updates(self, feed: DataFrame) -> DataFrame:
        pushed_at = col("pushed_at")
        slot_groups = feed.groupBy("repo_id", _time_slot(pushed_at).alias("slot"))
        return slot_groups.agg(
            F.min(pushed_at).alias("first_push"), F.max(pushed_at).alias("last_push")
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(self.pushes, batch_df, batch_id)
        if has_batch(self.table, batch_id):
            return
        new_pushes = self.pushes.read_last_commit()
        prev_clock = self.clock()
        clock = max(
            prev_clock, new_pushes.agg(F.max("last_push")).first()[0] or prev_clock
        )
        repos = materialize(
            new_pushes.select("repo_id")
            .union(self._falling_due(prev_clock, clock))
            .distinct()
        )
        stored_alerts = self.table.read(near=repos).select(
            *_SLOT_KEY, array(*_ALERT_COLUMNS).alias("stored")
        )
        alerts = _compute_alerts(self.pushes.read(near=repos), clock).join(
            stored_alerts, _SLOT_KEY, "left"
        )
        is_changed = coalesce(
            array(*_ALERT_COLUMNS) != col("stored"), col("quiet_since").isNotNull()
        )
        self.table.append(
            alerts.filter(is_changed),
            {"batch_id": batch_id, "clock": clock.isoformat()},
        )

    def _falling_due(self, start: datetime, end: datetime) -> DataFrame:
        """Return repositories with a current or superseded deadline between ``start`` and ``end``."""
        earliest, latest = (
            timestamp_literal(ts) - INACTIVITY_THRESHOLD for ts in (start, end)
        )
        slots = self.pushes.versions().filter(
            col("slot").between(_time_slot(earliest), _time_slot(latest))
        )
        return slots.filter(col("last_push").between(earliest, latest)).select(
            "repo_id"
        )


def _compute_alerts(slots: DataFrame, clock: datetime) -> DataFrame:
    """Return the alert for each slot's last push, with null alert columns if none is raised."""
    deadline = col("last_push") + INACTIVITY_THRESHOLD
    resumed_at = col("next_push")
    next_push = lead("first_push").over(Window.partitionBy("repo_id").orderBy("slot"))
    is_raised = deadline <= coalesce(resumed_at, timestamp_literal(clock))
    alert_cols = (
        when(is_raised, ts) for ts in (col("last_push"), deadline, resumed_at)
    )
    return (
        slots.withColumn("next_push", next_push)
        .select(*_SLOT_KEY, *alert_cols)
        .toDF(*_SLOT_KEY, *_ALERT_COLUMNS)
    )


def _time_slot(ts: Column) -> Column:
    return floor(
        whole_seconds_between(timestamp_literal(datetime.min), ts)
        / INACTIVITY_THRESHOLD.total_seconds()
    )
