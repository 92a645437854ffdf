"""Base class and shared helpers for streaming jobs that consume the change feed."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from revlake.kernels.copies import deduplicate_within_batches
from revlake.session import ADAPTIVE_ENABLED_CONF, default_settings
from revlake.sources.stored import StoredTable

# Duplicate or late changes can arrive after any delay, so there is no watermark and state is never evicted.
# RocksDB keeps state on disk and, with changelog checkpointing, uploads only each batch's changes. Row count
# tracking is disabled because it requires a read before every write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedConsumer(ABC):
    """Maintain tables from the change feed. The tables and checkpoint under ``store`` must be kept together."""

    def __init__(self, store: str) -> None:
        self._checkpoint = f"{store}/checkpoint"

    def catch_up(self, feed: DataFrame) -> None:
        """Process all available unprocessed data in the ``feed`` stream, then stop."""
        self._start(feed, availableNow=True).awaitTermination()

    def follow(self, feed: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Process the ``feed`` stream in the background until the returned query is stopped."""
        return self._start(feed, processingTime=interval)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result from the stored table."""

    @abstractmethod
    def _updates(self, feed: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`_store_batch`."""

    @abstractmethod
    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as Spark replays the last batch on restart."""

    def _start(self, feed: DataFrame, **trigger_options: str | bool) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution (AQE) to plan a stateful stream. The batch is already planned
            # here, and the write needs AQE to split a hot repository's partition across several tasks.
            batch_conf = batch_df.sparkSession.conf
            original_aqe_setting = batch_conf.get(ADAPTIVE_ENABLED_CONF)
            batch_conf.set(
                ADAPTIVE_ENABLED_CONF, feed.sparkSession.conf.get(ADAPTIVE_ENABLED_CONF)
            )
            try:
                self._store_batch(batch_df, batch_id)
            finally:
                batch_conf.set(ADAPTIVE_ENABLED_CONF, original_aqe_setting)

        writer = (
            self._updates(feed)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        with default_settings(feed.sparkSession, _STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", self._checkpoint)
                .trigger(**trigger_options)
                .start()
            )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``change_id``, however late duplicates arrive. Only IDs are kept in state."""
    return deduplicate_within_batches(changes, "change_id").dropDuplicates(
        ["change_id"]
    )


def has_batch(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch was already committed to ``table`` before a restart."""
    last_id = table.progress().get("batch_id", -1)
    if batch_id not in (last_id, last_id + 1):
        raise RuntimeError(
            f"batch {batch_id} cannot follow the stored batch {last_id}: checkpoint and table disagree"
        )
    return batch_id == last_id


def append_idempotently(table: StoredTable, batch_df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch taken directly from the stream, unless it is already committed."""
    if has_batch(table, batch_id):
        # Spark updates streaming state only when the batch is evaluated, so run it through the no-op sink.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.append(batch_df, {"batch_id": batch_id})
