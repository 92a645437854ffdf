"""Detect benchmark contamination by finding short test items inside long documents.

An item is *contained* in a document that has a given fraction of its word shingles. The Jaccard similarity of such a
pair is near 0, so two MinHash signatures would almost never agree. Instead, only the item is sketched, using its
smallest hashes, and the sketch is matched against the document's shingles (Koslicki and Zabeti, "Improving MinHash via
the Containment Index", 2019). As in LSH Ensemble (Zhu et al., 2016), the index is partitioned by set size and each
partition is tuned to its upper bound: its sketches are longer than the number of shingles that a match may lack, so
there are no false negatives. Candidates are then verified against all shingles of the item.

The search scans the documents once, regardless of the number of items. If the benchmark's measured size is small, its
index is broadcast and no shuffle is needed. Otherwise the index stays distributed: a size-bounded Bloom filter
prefilters each document's shingles, and only those that pass are joined to the sketches.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from revlake.functions.text import byte_count, digest
from revlake.llm.bloom import BlockedBloomFilter
from revlake.llm.columns import alias_passthrough_columns
from revlake.llm.kernels import containment
from revlake.llm.thresholds import exact_share
from revlake.plans.joins import without
from revlake.plans.salting import look_up, row_count, with_group_totals
from revlake.session import materialize

# Maximum total item text size for broadcasting the index. The index is three to five times as large as the text.
BROADCAST_BYTES = 16 << 20
# Maximum Bloom filter size for a distributed index. An overfull filter lets more false positives into the join.
FILTER_BYTES = 128 << 20
# Shingles found in more items than this (e.g. from a prompt) are sketched only if the item has too few others.
COMMON_ITEMS = 32

_BYTES_PER_ITEM = 16
_FILTER_BITS_PER_HASH = 32
# Approximate maximum number of shingles per batch when verifying a document's candidates.
_BATCH_SHINGLES = 1 << 19


def find_contamination(
    docs: DataFrame, items: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` pair whose ``containment`` is at least ``threshold``.

    Containment is ``n_shared / n_item_shingles``: the fraction of distinct ``width``-word shingles in the item's
    ``text`` found anywhere in the document's ``text``, regardless of either's length. Text is case-folded and split on
    ASCII whitespace and punctuation. An item shorter than ``width`` words must occur as a whole phrase.

    Null texts and texts without words never match. Items are deduplicated, but duplicate documents produce duplicate
    rows. Null ids are passed through, and extra columns are ignored. The result is empty if either input is empty.
    """
    matches = (
        _build_item_index(items, width, threshold)
        .matches(docs.select("doc_id", "text"))
        .drop("text")
    )
    return matches.withColumn("containment", col("n_shared") / col("n_item_shingles"))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`. All other rows, including duplicates, are unchanged."""
    return _build_item_index(items, width, threshold).clean(docs)


def _build_item_index(
    items: DataFrame, width: int, threshold: float
) -> _BroadcastIndex | _DistributedIndex:
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    min_containment = exact_share(threshold)
    items = items.select(col("item_id").cast("long"), "text").distinct()
    n_bytes = (
        items.agg(F.sum(byte_count(col("text")) + _BYTES_PER_ITEM)).first()[0] or 0
    )
    return (_BroadcastIndex if n_bytes <= BROADCAST_BYTES else _DistributedIndex)(
        items, width, min_containment
    )


class _BroadcastIndex:
    """An item index broadcast to every task, so documents are searched and verified map-side."""

    def __init__(self, items: DataFrame, width: int, min_containment: Fraction) -> None:
        index = items.sparkSession.sparkContext.broadcast(
            containment.build_index(items.toArrow(), width, min_containment)
        )
        search_udf = arrow_udf(
            lambda texts: containment.find_contained_items(texts, index.value),
            containment.MATCHES_TYPE,
        )
        # Mark the UDF nondeterministic, or Spark runs it twice: once to filter empty arrays, once to explode the rest.
        self._found = search_udf.asNondeterministic()("text")

    def matches(self, docs: DataFrame) -> DataFrame:
        return docs.select("*", inline(self._found))

    def clean(self, docs: DataFrame) -> DataFrame:
        return docs.filter(array_size(self._found) == 0)


class _DistributedIndex:
    """An item index stored as DataFrames. Only a Bloom filter of the sketches and a few aggregates reach the driver."""

    def __init__(self, items: DataFrame, width: int, min_containment: Fraction) -> None:
        index_udf = arrow_udf(
            lambda texts: containment.build_index_entries(
                texts, width, min_containment
            ),
            containment.ITEM_TYPE,
        )
        entries = items.select("item_id", index_udf("text").alias("item")).select(
            "item_id", "item.*"
        )
        self._items = _with_stable_ids(entries, "item_no").filter(col("width") > 0)
        aggregates = (
            collect_set("width"),
            F.min("least_hits"),
            F.sum(array_size("shingles")),
        )
        self._widths, self._least_hits, n_shingles = self._items.agg(
            *aggregates
        ).first()
        self._n_batches = math.ceil((n_shingles or 1) / _BATCH_SHINGLES)
        self._sketches = materialize(_sketches(self._items))
        hashes = self._sketches.select(col("hash").alias("key"))
        self._filter = BlockedBloomFilter(
            hashes, _FILTER_BITS_PER_HASH, FILTER_BYTES, are_hashes=True
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        blocks, widths = self._filter.blocks, self._widths
        prefilter_udf = arrow_udf(
            lambda texts: containment.prefilter_shingles(texts, blocks.value, widths),
            "array<long>",
        )
        with_hits = docs.withColumn("hits", prefilter_udf.asNondeterministic()("text"))
        candidate_docs = _with_stable_ids(
            with_hits.filter(array_size("hits") >= self._least_hits), "row_no"
        )

        verify_udf = arrow_udf(
            lambda texts, items: containment.verify_candidates(texts, items, widths),
            containment.MATCHES_TYPE,
        )
        matches = verify_udf.asNondeterministic()("text", "items")
        return (
            candidate_docs.drop("hits")
            .join(self._candidates(candidate_docs), "row_no")
            .select(*docs.columns, inline(matches))
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Drop contaminated documents, rescanning the input to avoid materializing or shuffling the clean ones."""
        fingerprint = digest(col("text")).alias("digest")
        contaminated = self.matches(docs.select("doc_id", "text")).select(
            "doc_id", fingerprint
        )
        with_digest = alias_passthrough_columns(docs, "doc_id", "text").select(
            "*", fingerprint
        )
        return without(with_digest, contaminated).drop("digest").toDF(*docs.columns)

    def _candidates(self, candidate_docs: DataFrame) -> DataFrame:
        """Return batches of ``items`` with enough sketch hits for each ``row_no``. Both joins are salted."""
        hits = look_up(
            candidate_docs.select("row_no", explode("hits").alias("hash")),
            self._sketches,
            ["hash"],
            ["row_no"],
        )
        hit_counts = hits.groupBy("row_no", "item_no", "least_hits").count()
        pairs = materialize(
            hit_counts.filter(col("count") >= col("least_hits")).select(
                "row_no", "item_no"
            )
        )
        items = self._items.select(
            "item_no", struct("item_id", "shingles", "least_shared").alias("item")
        )
        batch_id = pmod(xxhash64("item_no"), lit(self._n_batches))
        candidates = look_up(pairs, items, ["item_no"], spread_by=["row_no"])
        return candidates.groupBy("row_no", batch_id.alias("batch")).agg(
            collect_list("item").alias("items")
        )


def _sketches(items: DataFrame) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch. Any ``sketch_size`` shingles guarantee no false negatives."""
    item_columns = ["item_no", "sketch_size", "least_hits"]
    shingles = items.select(*item_columns, explode("shingles").alias("hash"))
    with_counts = with_group_totals(
        shingles, ["hash"], ["item_no"], n_items=row_count()
    )
    ranked = sort_array(
        collect_list(struct(col("n_items") > COMMON_ITEMS, xxhash64("hash"), "hash"))
    )
    sketches = with_counts.groupBy(*item_columns).agg(
        F.slice(ranked["hash"], 1, col("sketch_size").cast("int")).alias("sketch")
    )
    return sketches.select("item_no", "least_hits", explode("sketch").alias("hash"))


def _with_stable_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add a unique id column and checkpoint the result so that recomputation cannot change the ids."""
    return materialize(df.withColumn(id_column, monotonically_increasing_id()))
