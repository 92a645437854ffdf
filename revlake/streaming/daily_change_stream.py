"""Streaming daily aggregates of the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from revlake.functions.text import byte_count, line_count
from revlake.functions.times import truncate_to_day
from revlake.sources.stored import KeyedTable
from revlake.streaming.follower import (
    FeedConsumer,
    append_idempotently,
    deduplicate_changes,
)

_KEY = ("repo_id", "commit_day")
_SCHEMA = "repo_id long, commit_day date, n_changes long, n_deletes long, n_lines long, n_bytes long"


class DailyTotals(FeedConsumer):
    """Maintain change, delete, line and byte counts per repository and commit day under ``store``.

    Line and byte counts cover the full content of each change. Changes without a commit time are grouped under a
    null day. Each micro-batch writes only the totals it changed.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(store)
        self.table = KeyedTable(spark, f"{store}/daily_totals", _SCHEMA, key=_KEY)

    def read(self) -> DataFrame:
        return self.table.read()

    def _updates(self, feed: DataFrame) -> DataFrame:
        change_metrics = feed.select(
            "change_id",
            "repo_id",
            truncate_to_day(col("committed_at")).alias("commit_day"),
            (col("change_type") == "delete").alias("is_delete"),
            line_count(col("content")).alias("n_lines"),
            byte_count(col("content")).alias("n_bytes"),
        )
        daily_groups = deduplicate_changes(change_metrics).groupBy(*_KEY)
        return daily_groups.agg(
            count("*").alias("n_changes"),
            count_if("is_delete").alias("n_deletes"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        append_idempotently(self.table, batch_df, batch_id)
