"""A size-bounded blocked Bloom filter, built with a Spark aggregation and probed on the executors.

A key sets one bit in each of the eight words of one 256-bit block, so a probe touches a single cache line (Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from revlake.llm.kernels.arrays import from_list_array, to_list_array
from revlake.llm.kernels.bloom_blocks import (
    BLOCK_SHIFT,
    CHOICE_BITS,
    WORD_BITS,
    WORDS,
    probe,
)


class BlockedBloomFilter:
    """A Bloom filter over the ``key`` column. At 16 bits per key, the false positive rate is about 1 in 700.

    The size is capped at ``max_bytes``; exceeding its capacity only raises the false positive rate. Set ``are_hashes``
    if the keys are already 64-bit hashes: they are not rehashed, so tasks can probe the broadcast ``blocks`` directly.
    """

    def __init__(
        self,
        keys: DataFrame,
        bits_per_key: int = 16,
        max_bytes: int = 64 << 20,
        *,
        are_hashes: bool = False,
    ) -> None:
        n_bits = min(keys.count() * bits_per_key, 8 * max_bytes)
        n_blocks = max(1, math.ceil(n_bits / (WORDS * WORD_BITS)))
        self._hash = lambda key: key if are_hashes else xxhash64(key)
        key_hash = self._hash(col("key"))
        bit_positions = (
            shiftright(key_hash, word * CHOICE_BITS).bitwiseAND(WORD_BITS - 1)
            for word in range(WORDS)
        )
        words = (
            bit_or(call_function("shiftleft", lit(1), position.cast("int")))
            for position in bit_positions
        )
        block_id = shiftrightunsigned(key_hash, BLOCK_SHIFT) % n_blocks
        populated = (
            keys.groupBy(block_id.alias("block"))
            .agg(array(*words).alias("words"))
            .toArrow()
        )

        blocks = np.zeros((n_blocks, WORDS), np.int32)
        blocks[populated["block"].to_numpy()] = from_list_array(populated["words"])[
            0
        ].reshape(-1, WORDS)
        self.blocks = keys.sparkSession.sparkContext.broadcast(blocks)

    def may_contain(self, keys: Column) -> Column:
        """Return a membership flag for each key in an array. False positives are possible; false negatives are not."""
        blocks = self.blocks

        def probe_batch(batch: pa.Array) -> pa.Array:
            return to_list_array(
                probe(blocks.value, batch.flatten().to_numpy()),
                batch.value_lengths().to_numpy(),
            )

        return arrow_udf(probe_batch, "array<boolean>")(transform(keys, self._hash))
