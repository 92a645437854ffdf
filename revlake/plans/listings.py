"""SHA-256 digests of each group's ordered values, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count,
    sort_array,
    struct,
    when,
)

from revlake.functions.text import sha256_hex
from revlake.kernels.hash_streams import hash_sorted_pieces
from revlake.plans.slices import SLICE, Slices

_LINE_WEIGHT = 8


def compute_listing_digests(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    separator: str = "",
    **lines: Column,
) -> DataFrame:
    """Compute a hex digest per group for each of ``lines``, over its non-null values concatenated in ``order``.

    Large groups are sorted and concatenated in chunks across many tasks. SHA-256 is sequential, so the chunks are then
    streamed through a single task, which never holds them all in memory. ``df`` is scanned several times.
    """
    slices = Slices(df, keys, order, _LINE_WEIGHT)
    sorted_lines = sort_array(
        collect_list(
            struct(*order, *(line.alias(name) for name, line in lines.items()))
        )
    )
    listings = {name: array_join(sorted_lines[name], separator) for name in lines}
    unsliced = slices.in_whole_groups(df).groupBy(*keys)
    digests = unsliced.agg(
        *(sha256_hex(listing).alias(name) for name, listing in listings.items())
    )
    if not slices.n_cuts:
        return digests
    sliced = slices.mark(slices.in_cut_groups(df)).groupBy(*keys, SLICE)
    chunks = sliced.agg(
        *(
            when(count(line) > 0, listings[name]).alias(name)
            for name, line in lines.items()
        )
    )
    sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, SLICE)
    return digests.union(
        hash_sorted_pieces(sorted_chunks, list(keys), list(lines), separator)
    )
