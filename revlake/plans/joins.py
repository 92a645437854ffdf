"""Strategies for joins that Spark plans poorly: high fan-out, or a large table joined to a probably small one."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from revlake.plans.salting import join_null_safe, look_up
from revlake.session import hot_group_rows, materialize, get_shuffle_partitions

# Maximum number of narrow rows to broadcast, as a multiple of the hot group threshold.
_BROADCAST_PER_HOT_ROW = 4

# Size of the `KeyFilter` bitmap in 64-bit words. Only non-zero words are broadcast.
_BITMAP_WORDS = 1 << 22
_BITS_PER_KEY = 3


def join_in_blocks(
    split_df: DataFrame, replicated_df: DataFrame, keys: Sequence[str], n_blocks: Column
) -> DataFrame:
    """Inner join by splitting each key's ``split_df`` rows into blocks and copying its ``replicated_df`` rows to each.

    ``n_blocks`` must depend only on ``keys``. Blocks are assigned by hashing row values, so task retries are
    deterministic. The partition count is explicit because adaptive query execution sees only the join's input
    size and would otherwise coalesce the partitions.
    """
    join_keys = [*keys, "_block"]
    n_partitions = get_shuffle_partitions(split_df.sparkSession)
    left = split_df.withColumn("_block", pmod(xxhash64(*split_df.columns), n_blocks))
    right = replicated_df.withColumn("_block", explode(sequence(lit(0), n_blocks - 1)))
    left, right = (side.repartition(n_partitions, *join_keys) for side in (left, right))
    return left.join(right.hint("merge"), join_keys).drop("_block")


def look_up_with_auto_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    row_weight: int = 1,
) -> DataFrame:
    """Inner join to ``lookup_df``, broadcasting it if it is small and falling back to :func:`look_up` otherwise.

    ``lookup_df`` is counted eagerly. ``row_weight`` is its maximum row size as a multiple of a narrow row.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, row_weight):
        return join_null_safe(df, broadcast(lookup_df), keys)
    return look_up(df, lookup_df, keys, spread_by)


def without(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the null-safe anti join of ``df`` against all columns of ``excluded``, which must be narrow.

    If ``excluded`` is small, ``df`` is not shuffled. Otherwise, only rows that pass a Bloom filter are shuffled.
    """
    excluded = materialize(excluded.distinct())
    if fits_broadcast(excluded):
        return join_null_safe(df, broadcast(excluded), excluded.columns, "left_anti")
    key_filter = KeyFilter(excluded, excluded.columns)
    return key_filter.refused(df).union(
        join_null_safe(key_filter.passed(df), excluded, excluded.columns, "left_anti")
    )


def fits_broadcast(df: DataFrame, row_weight: int = 1) -> bool:
    """Count ``df`` and return whether it can be broadcast, weighting each row as ``row_weight`` narrow rows."""
    return df.count() * row_weight <= _BROADCAST_PER_HOT_ROW * hot_group_rows(
        df.sparkSession
    )


class KeyFilter:
    """Bloom filter that tests whether each row's key may be in ``keys_df``, without shuffling the rows.

    Keys are hashed into a bounded-size bitmap, which is broadcast. With 50 million keys, the false positive
    rate is about 10%. Rows with equal keys always get the same result.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]) -> None:
        key_hash = xxhash64(*keys)
        bit_offsets = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        masks = (
            call_function("shiftleft", lit(1).cast("long"), offset)
            for offset in bit_offsets
        )
        bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
        word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_BITMAP_WORDS))
        self._bitmap = broadcast(
            keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bits).alias("_bits"))
        )
        self._is_set = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(bits) == bits
        )

    def passed(self, df: DataFrame) -> DataFrame:
        return df.join(self._bitmap, self._is_set, "left_semi")

    def refused(self, df: DataFrame) -> DataFrame:
        return df.join(self._bitmap, self._is_set, "left_anti")

    def flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` indicating whether each row passes the filter, in a single scan."""
        joined = df.join(self._bitmap, self._is_set, "left")
        return joined.withColumn(flag_col, col("_word").isNotNull()).drop(
            "_word", "_bits"
        )
