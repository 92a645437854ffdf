"""Count n-grams across a corpus and join the totals back to the documents.

The naive approach, joining one row per occurrence to a table of counts, shuffles ten times the corpus size and sends
every occurrence of a common n-gram to one task. Instead, documents are hash-partitioned into *chunks* of a few
megabytes. Each chunk emits its distinct keys once, batched by key range; one reducer sums each range and returns the
totals. Even the hottest n-gram costs only one entry per chunk, and the counts are never collected or broadcast.

On a huge corpus, an all-to-all exchange would leave most messages with a single key. Fan-out is therefore bounded, and
intermediate chunks aggregate and forward the counts. One hop handles up to 256 GB of text, and two handle petabytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from revlake.functions.text import byte_count
from revlake.llm.kernels import tallies
from revlake.session import get_shuffle_partitions

# Target text size per chunk. Processing a chunk takes about twenty times as much memory.
CHUNK_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 32

MAX_FAN_OUT = 1 << 15


class DocumentChunks:
    """Documents with a ``doc_id`` and ``text``, hash-partitioned by id. All steps reuse the same shuffle.

    Chunk assignment depends only on the ids, so a retried task sees the same keys. Each step must count duplicate
    rows only once: deduplication costs a shuffle, so it is skipped unless the duplicates would overflow a chunk.
    """

    def __init__(self, docs: DataFrame, *, whole_keys: bool = False) -> None:
        row_bytes = byte_count(col("text")) + _ROW_OVERHEAD_BYTES
        doc_sizes = docs.groupBy("doc_id").agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("largest")
        )
        n_bytes, max_duplicate_bytes = doc_sizes.agg(
            F.sum("all"), F.max(col("all") - col("largest"))
        ).first()
        if (max_duplicate_bytes or 0) > CHUNK_BYTES:
            docs = docs.distinct()
        self._n_tasks = get_shuffle_partitions(docs.sparkSession)
        n_chunks = self._n_tasks * math.ceil(
            (n_bytes or 1) / CHUNK_BYTES / self._n_tasks
        )
        n_hops = max(1, math.ceil(math.log(n_chunks, MAX_FAN_OUT)))
        fan_out = math.ceil(n_chunks ** (1 / n_hops))
        key_bytes = tallies.WHOLE_KEY_BYTES if whole_keys else tallies.SHORT_KEY_BYTES
        self._first_hop = tallies.RoutingHop(fan_out, n_hops, key_bytes)
        self._rows = docs.withColumn(
            "chunk", pmod(xxhash64("doc_id"), lit(fan_out**n_hops)).cast("int")
        )

    def count(
        self,
        count_func: Callable[..., tuple[np.ndarray, np.ndarray]],
        *prior_counts: DataFrame,
    ) -> DataFrame:
        """Sum the results of ``count_func`` across the corpus, for use as ``prior_counts`` in later steps.

        ``count_func`` takes the same arguments as ``func`` in :meth:`apply`. It returns a chunk's distinct 64-bit
        hashes in ascending order, and one count or one row of counts per hash.
        """
        hop = self._first_hop

        def emit_counts(chunk: pa.Table, *totals: np.ndarray) -> pa.Table:
            return hop.send(chunk["chunk"][0], *count_func(chunk, *totals))

        return self._replies(
            self.apply(emit_counts, tallies.MESSAGES_SCHEMA, *prior_counts), hop
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *prior_counts: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each chunk's rows and, for each of ``prior_counts``, a flat array of its keys' totals."""
        chunks = self._by_chunk(self._rows)
        if not prior_counts:
            return chunks.applyInArrow(lambda chunk: func(chunk), schema)
        indexed_counts = (
            totals.withColumn("count_no", lit(index))
            for index, totals in enumerate(prior_counts)
        )
        replies = self._by_chunk(reduce(DataFrame.unionByName, indexed_counts))
        return chunks.cogroup(replies).applyInArrow(
            tallies.with_known_totals(func, len(prior_counts)), schema
        )

    def _replies(self, messages: DataFrame, hop: tallies.RoutingHop) -> DataFrame:
        grouped = self._by_chunk(messages)
        if hop.number == hop.n_hops - 1:
            return grouped.applyInArrow(
                lambda incoming: hop.answer(incoming), tallies.REPLIES_SCHEMA
            )
        forwarded = grouped.applyInArrow(
            lambda incoming: hop.pass_on(incoming), tallies.MESSAGES_SCHEMA
        )
        cogrouped = grouped.cogroup(
            self._by_chunk(self._replies(forwarded, hop.following()))
        )
        return cogrouped.applyInArrow(
            lambda incoming, replies: hop.answer(incoming, replies),
            tallies.REPLIES_SCHEMA,
        )

    def _by_chunk(self, df: DataFrame) -> GroupedData:
        return df.repartitionById(self._n_tasks, "chunk").groupBy("chunk")
