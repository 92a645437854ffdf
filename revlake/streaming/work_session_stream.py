"""Streaming sessionization of each repository's changes.

Spark's built-in session windows need a watermark, which would drop late changes, and they send all of a
repository's changes to one task. Instead, time is bucketed into *slots* the length of the session gap.
All changes in a slot belong to the same session, so sessions are built by merging slots, and even the
busiest repository has at most 48 slots a day.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from revlake.functions.times import timestamp_literal, whole_seconds_between
from revlake.plans.salting import look_up
from revlake.session import materialize
from revlake.sources.stored import KeyedTable, StoredTable
from revlake.streaming.follower import (
    FeedConsumer,
    append_idempotently,
    deduplicate_changes,
    has_batch,
)

SESSION_GAP = timedelta(minutes=30)

_SESSION_GAP_SECONDS = int(SESSION_GAP.total_seconds())
_SLOTS_PER_PERIOD = timedelta(days=32) // SESSION_GAP
_ACTIVITY_SCHEMA = "change_id long, repo_id long, slot long, committed_at timestamp_ntz, path string, period long"
_SESSIONS_SCHEMA = "repo_id long, started_at timestamp_ntz, ended_at timestamp_ntz, n_changes long, n_files long"


class WorkSessions(FeedConsumer):
    """Maintain sessions under ``store``: a repository's changes with less than :data:`SESSION_GAP` between commits.

    Each batch appends its changes to an activity table, partitioned by period and bucketed by repository. It then
    recomputes only the affected sessions, reading just their partitions and shuffling just the activity in their slots.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        keys = ["repo_id"]
        self.activity = StoredTable(
            spark, f"{store}/activity", _ACTIVITY_SCHEMA, ["period"], bucket_by=keys
        )
        self.table = KeyedTable(
            spark,
            f"{store}/sessions",
            _SESSIONS_SCHEMA,
            [*keys, "started_at"],
            bucket_by=keys,
        )

    def read(self) -> DataFrame:
        return _drop_session_tombstones(self.table.read())

    def _updates(self, feed: DataFrame) -> DataFrame:
        changes = feed.filter(col("committed_at").isNotNull()).select(
            "change_id", "repo_id", "committed_at", "path"
        )
        slot = _time_slot(col("committed_at"))
        return deduplicate_changes(changes).withColumns(
            {"slot": slot, "period": _slot_to_period(slot)}
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(self.activity, batch_df, batch_id)
        if has_batch(self.table, batch_id):
            return
        new_activity = self.activity.read_last_commit()
        sessions = _drop_session_tombstones(
            self.table.read(near=new_activity.select("repo_id"))
        )
        spans = materialize(_get_affected_spans(sessions, new_activity))
        superseded = spans.filter(
            col("is_stored") & (col("started_at") != col("session_start"))
        )
        updates = self._recount(spans).unionByName(
            superseded.select("repo_id", "started_at"), allowMissingColumns=True
        )
        self.table.append(updates, {"batch_id": batch_id})

    def _recount(self, spans: DataFrame) -> DataFrame:
        """Recompute the sessions covering ``spans``. Every slot in a span has a change, so exploding adds no work."""
        span_slots = sequence(
            _time_slot(col("started_at")), _time_slot(col("ended_at"))
        )
        slots = spans.select(
            "repo_id", explode(span_slots).alias("slot"), "session_start"
        ).distinct()
        activity = self.activity.read(
            near=slots.select(
                "repo_id", "slot", _slot_to_period(col("slot")).alias("period")
            )
        )
        return (
            look_up(activity, slots, ["repo_id", "slot"], spread_by=["change_id"])
            .groupBy("repo_id", col("session_start").alias("started_at"))
            .agg(
                F.max("committed_at").alias("ended_at"),
                count("*").alias("n_changes"),
                count_distinct("path").alias("n_files"),
            )
        )


def _drop_session_tombstones(sessions: DataFrame) -> DataFrame:
    """Drop tombstones (null ``n_changes``), which mark sessions that were merged into an earlier one."""
    return sessions.filter(col("n_changes").isNotNull())


def _get_affected_spans(sessions: DataFrame, new_activity: DataFrame) -> DataFrame:
    """Return the slots in ``new_activity`` and the stored ``sessions`` they merge with, labelled by updated session."""
    stored_spans = sessions.select(
        "repo_id", "started_at", "ended_at", lit(True).alias("is_stored")
    )
    new_spans = (
        new_activity.groupBy("repo_id", "slot")
        .agg(
            F.min("committed_at").alias("started_at"),
            F.max("committed_at").alias("ended_at"),
        )
        .select("repo_id", "started_at", "ended_at", lit(False).alias("is_stored"))
    )
    # A repository has at most one stored and one new span per slot, however many changes it has.
    repo_window = Window.partitionBy("repo_id").orderBy("started_at", "is_stored")
    prev_end = F.max("ended_at").over(
        repo_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        whole_seconds_between(prev_end, col("started_at")) < _SESSION_GAP_SECONDS
    )
    return (
        stored_spans.unionByName(new_spans)
        .withColumn(
            "opens_at", when(is_same_session, None).otherwise(col("started_at"))
        )
        .withColumn("session_start", F.max("opens_at").over(repo_window))
        .withColumn(
            "is_unaltered",
            bool_and("is_stored").over(Window.partitionBy("repo_id", "session_start")),
        )
        .filter(~col("is_unaltered"))
        .drop("opens_at", "is_unaltered")
    )


def _time_slot(ts: Column) -> Column:
    return floor(
        whole_seconds_between(timestamp_literal(datetime.min), ts)
        / _SESSION_GAP_SECONDS
    )


def _slot_to_period(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_PERIOD)
