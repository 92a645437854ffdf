"""Load the raw change feed into a table partitioned by push day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import DateType

from revlake.jobs.batches import PendingChanges
from revlake.jobs.validation import Quarantine
from revlake.model import FILE_KEY, push_day
from revlake.plans.latest import get_latest_by_key
from revlake.plans.timeline import along_timelines, running_max
from revlake.session import hot_group_rows
from revlake.sources.inputs import CHANGES
from revlake.sources.stored import StoredTable

# Break push-time ties by commit time so that changes pushed together are not flagged as out of order.
_ARRIVAL_ORDER = ("pushed_at", "committed_at", "change_id")


class FeedLoad:
    """Stores deduplicated valid changes under ``store``, partitioned by ``push_day``, and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        schema = CHANGES.schema.toNullable().add("push_day", DateType())
        self.table = StoredTable(
            spark, f"{store}/changes", schema, partition_by=["push_day"]
        )
        self.rejected = Quarantine.of_changes(spark, store)

    def load(self, feed: DataFrame) -> None:
        """Append changes that are not stored yet. Content is shuffled only for push days with new changes."""
        CHANGES.check_required(feed)
        pending = PendingChanges(feed, self.table.progress())
        for batch in pending.batches(at_most=1):
            self.rejected.take_faulty(batch)
            stored = self.read().filter(
                col("push_day").between(pending.days[0], pending.days[-1])
            )
            self.table.append(
                _select_new_changes(self.rejected.sound(batch.rows), stored, pending),
                batch.progress,
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def accounts(self, feed: DataFrame) -> DataFrame:
        """Reconcile a loaded ``feed``, returning each change's stored ``status`` and delivery count.

        ``out_of_order`` flags a loaded change that arrived after a newer commit to the same file.
        """
        changes = self.read().drop("content")
        windowed = along_timelines(
            changes, FILE_KEY, _ARRIVAL_ORDER, latest=running_max("committed_at")
        )
        loaded = windowed.withColumn(
            "out_of_order", col("committed_at") < col("latest")
        ).drop("latest")
        rejected = self.rejected.read().withColumns(
            {"push_day": push_day(), "out_of_order": lit(False)}
        )
        stored = loaded.withColumn("status", lit("loaded")).unionByName(
            rejected.drop("content")
        )
        delivery_counts = feed.groupBy("change_id").agg(
            F.count("*").alias("n_deliveries")
        )
        return delivery_counts.join(stored, "change_id", "left").select(
            "change_id", "repo_id", "push_day", "status", "n_deliveries", "out_of_order"
        )


def _select_new_changes(
    incoming: DataFrame, stored: DataFrame, pending: PendingChanges
) -> DataFrame:
    """Return deduplicated incoming changes that are not stored yet, repartitioned for writing by push day.

    Each day is salted by change id into a number of buckets proportional to its size. A single shuffle then co-locates
    duplicates and stored ids, spreads a skewed day across tasks and keeps a small day in one file. Duplicates are
    dropped before that shuffle only if some change's delivery count exceeds the hot-key threshold.
    """
    bucket_rows = hot_group_rows(incoming.sparkSession)
    if pending.most_deliveries > bucket_rows:
        incoming = incoming.distinct()
    combined = incoming.withColumns(
        {"push_day": push_day(), "is_stored": lit(False)}
    ).unionByName(
        stored.select("push_day", "change_id", lit(True).alias("is_stored")),
        allowMissingColumns=True,
    )
    hot_days = {
        day: math.ceil(count / bucket_rows)
        for day, count in pending.n_changes.items()
        if count > bucket_rows
    }
    buckets_by_day = map_from_arrays(
        lit(list(hot_days)).cast("array<date>"), lit(list(hot_days.values()))
    )
    salt = pmod(
        xxhash64("change_id"),
        coalesce(try_element_at(buckets_by_day, "push_day"), lit(1)),
    )
    salted = combined.withColumn("part", salt).repartition("push_day", "part")
    return get_latest_by_key(
        salted, ["push_day", "part", "change_id"], order=["is_stored"]
    ).filter(~col("is_stored"))
