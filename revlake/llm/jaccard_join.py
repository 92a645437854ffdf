"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

If ``A`` is the binary document-by-n-gram incidence matrix, ``A @ A.T`` holds the overlap of every document pair. The
rows of ``A`` are partitioned into *blocks* of bounded size, and each task computes one *tile* of the product from two
blocks. Bounds derived from the set sizes prune nearly all of the product:

1. Columns with a single entry add no overlap, and rows with too few other columns cannot match. Both are dropped.
2. Rows of the same set size that are now identical have the same overlaps and are deduplicated. This covers exact
   copies and texts that differ only in unique n-grams, such as one page with a million different serial numbers.
3. Prefix and size filtering: a row is sent to a tile only if the other block has one of its rarest columns in a row
   of compatible size.

Pairs are never shuffled: each tile emits one row per linked document, and these are merged into connected components.

Counting the links in a group of distinct texts takes time quadratic in the group's size. Finding only the components
does not: a few tiles connect most of a large group, after which its blocks need not be compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from revlake.llm.chunks import DocumentChunks
from revlake.llm.columns import alias_passthrough_columns
from revlake.llm.kernels import incidence
from revlake.llm.thresholds import exact_share
from revlake.plans.components import connected_components
from revlake.plans.joins import join_in_blocks, without
from revlake.plans.latest import deduplicate_repeated_keys
from revlake.plans.salting import look_up, with_group_totals
from revlake.session import materialize, get_shuffle_partitions

# Target block size, in rows or matrix entries, whichever is reached first.
BLOCK_ROWS = 512
BLOCK_ENTRIES = 1 << 19

# Rounds of random block assignment used to find the large groups among a hot anchor's rows.
_TRIAL_ROUNDS = 2
# Each task pairs about this many of a column's cells with all of its other cells.
_CELLS_PER_TASK = 32


def jaccard_components(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the component's minimum id) and ``n_links`` for each ``doc_id``.

    A document's shingles are the distinct ``width``-word sequences in its ``text``, split on ASCII whitespace with
    A to Z lowercased. Shingles are compared by 64-bit hash. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``; ``n_links`` counts direct links. If ``count_links`` is false, that
    column is omitted. The components are the same, and large ones are much cheaper to compute.

    A text shorter than ``width`` words is one shingle. A null or blank text has no shingles and no links. Rows with
    the same id form one document with the union of their shingles. Rows with a null id, and other columns, are
    ignored. Long texts are never truncated, and empty input produces an empty result.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")
    min_similarity = exact_share(threshold)
    rows = materialize(_build_incidence_rows(docs, width, min_similarity))
    has_entries = col("n_rarest") > 0
    matrix = materialize(_deduplicate_into_blocks(rows.filter(has_entries)))
    links = materialize(
        _find_all_links(matrix, min_similarity)
        if count_links
        else _find_spanning_links(matrix, min_similarity)
    )

    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    duplicates_match = _duplicates_meet_threshold(min_similarity)
    components_by_fingerprint = matrix.join(
        _resolve_component_roots(links).join(link_counts, "doc_id"), "doc_id", "left"
    ).select(
        "fingerprint",
        coalesce("root", when(duplicates_match, col("doc_id"))).alias("root"),
        (
            coalesce("n_links", lit(0))
            + when(duplicates_match, col("n_copies") - 1).otherwise(0)
        ).alias("n_links"),
    )
    members = look_up(
        rows.filter(has_entries),
        components_by_fingerprint,
        ["fingerprint"],
        spread_by=["doc_id"],
    )
    singletons = rows.filter(~has_entries).withColumns(
        {"root": lit(None), "n_links": lit(0)}
    )
    component_id = coalesce("root", "doc_id").alias("component_id")
    components = members.unionByName(singletons).select(
        "doc_id", "n_shingles", component_id, "n_links"
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, *, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the minimum id in each component of :func:`jaccard_components`.

    If several rows have that id, one with the greatest text is kept. All rows with a null id are kept. Retained rows
    are not shuffled unless their id is duplicated.
    """
    components = jaccard_components(
        docs, width=width, threshold=threshold, count_links=False
    )
    duplicates = components.filter(col("doc_id") != col("component_id"))
    rows = alias_passthrough_columns(docs, "doc_id", "text")
    has_id = col("doc_id").isNotNull()
    representatives = without(
        rows.filter(has_id),
        duplicates.select(col("doc_id").cast(rows.select("doc_id").dtypes[0][1])),
    )
    deduplicated = deduplicate_repeated_keys(representatives, ["doc_id"], ["text"])
    return deduplicated.union(rows.filter(~has_id)).toDF(*docs.columns)


def _build_incidence_rows(
    docs: DataFrame, width: int, min_similarity: Fraction
) -> DataFrame:
    """Build each document's row of shared columns, with a 128-bit ``fingerprint`` of those and its shingle count."""
    chunks = DocumentChunks(
        docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
    )
    frequencies = chunks.count(partial(incidence.column_sums, width=width))
    rows = chunks.apply(
        partial(incidence.shared_rows, width=width, threshold=min_similarity),
        incidence.ROWS_SCHEMA,
        frequencies,
    )
    hashes = (xxhash64(lit(seed), "shared", "n_shingles") for seed in range(2))
    return rows.withColumn("fingerprint", struct(*hashes))


def _duplicates_meet_threshold(min_similarity: Fraction) -> Column:
    """Check whether rows with the same fingerprint meet the threshold. They overlap only in their shared columns."""
    overlap = array_size("shared").cast("long")
    return (
        overlap * min_similarity.denominator
        >= (2 * col("n_shingles") - overlap) * min_similarity.numerator
    )


def _deduplicate_into_blocks(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, keeping the minimum id, and add ``n_copies``, the anchor's ``n_parts`` and ``block``."""
    distinct_rows = rows.groupBy(
        "fingerprint", "anchor", _row_entry_count().alias("load")
    ).agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"))
    block_assignments = _assign_blocks_by_anchor(distinct_rows, _count_blocks(rows))
    return rows.join(
        block_assignments.select("doc_id", "n_copies", "n_parts", "block"), "doc_id"
    )


def _row_entry_count() -> Column:
    """Return the block capacity a row uses, in entries."""
    return greatest(array_size("shared"), lit(BLOCK_ENTRIES // BLOCK_ROWS))


def _count_blocks(rows: DataFrame) -> int:
    return math.ceil(
        (rows.agg(F.sum(_row_entry_count())).first()[0] or 1) / BLOCK_ENTRIES
    )


def _assign_blocks_by_anchor(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Assign rows with the same anchor to the same ``block``, which keeps most links on the diagonal of the product.

    An anchor that would fill more than half a block is salted into ``n_parts``, spreading huge groups across blocks.
    """
    with_anchor_load = with_group_totals(
        rows, ["anchor"], ["doc_id"], anchor_load=(F.sum, "load")
    )
    n_parts = ceil(2 * col("anchor_load") / BLOCK_ENTRIES)
    block = pmod(
        pmod("anchor", lit(n_blocks)) + pmod(xxhash64("doc_id"), n_parts), lit(n_blocks)
    )
    return with_anchor_load.withColumns({"n_parts": n_parts, "block": block})


def _find_all_links(matrix: DataFrame, min_similarity: Fraction) -> DataFrame:
    return _multiply_tiles(
        matrix.join(
            _find_candidate_blocks(matrix, min_similarity, _pair_all_blocks), "doc_id"
        ),
        min_similarity,
    )


def _find_spanning_links(matrix: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Find a subset of links that yields the same components, skipping only pairs already known to be connected.

    The rows of each hot anchor are hashed into trial blocks, and each trial block is multiplied by itself. Each large
    group found this way gets dedicated blocks, and the remaining rows are packed into as few blocks as they need.
    """
    hot_anchor_rows = matrix.filter(col("n_parts") > 2).withColumn(
        "deal", explode(lit(list(range(_TRIAL_ROUNDS))))
    )
    trial_block = xxhash64(
        "anchor", "deal", pmod(xxhash64("deal", "doc_id"), "n_parts")
    )
    trial_roots = _resolve_component_roots(
        _multiply_tiles(
            hot_anchor_rows.withColumns(
                {"block": trial_block, "other_block": trial_block}
            ),
            min_similarity,
        )
    )

    row_loads = matrix.select("doc_id", "anchor", _row_entry_count().alias("load"))
    with_group_load = with_group_totals(
        row_loads.join(trial_roots, "doc_id"),
        ["root"],
        ["doc_id"],
        group_load=(F.sum, "load"),
    )
    n_blocks = ceil(col("group_load") / BLOCK_ENTRIES)
    dedicated_block = xxhash64("root", pmod(xxhash64("doc_id"), n_blocks)).alias(
        "block"
    )
    large_group_rows = materialize(
        with_group_load.filter(n_blocks > 1).select("doc_id", dedicated_block, "root")
    )
    remaining_rows = _assign_blocks_by_anchor(
        row_loads.join(large_group_rows, "doc_id", "left_anti"), _count_blocks(matrix)
    )
    block_assignments = large_group_rows.drop("root").union(
        remaining_rows.select("doc_id", "block")
    )
    matrix = materialize(matrix.drop("block").join(block_assignments, "doc_id"))

    candidate_blocks = _find_candidate_blocks(
        matrix,
        min_similarity,
        partial(
            _pair_blocks_across_groups,
            groups=large_group_rows.select("block", "root").distinct(),
        ),
    )
    return _multiply_tiles(
        matrix.join(candidate_blocks, "doc_id"), min_similarity
    ).unionByName(trial_roots, allowMissingColumns=True)


def _resolve_component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "root").toDF("a", "b")).toDF(
        "doc_id", "root"
    )


def _multiply_tiles(assigned_rows: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Group rows into tiles by their unordered ``block`` and ``other_block`` pair, and compute each tile's links."""
    tile_keys = {
        "left_block": least("block", "other_block"),
        "right_block": greatest("block", "other_block"),
    }
    assigned_rows = assigned_rows.withColumns(tile_keys).select(
        "doc_id", "n_shingles", "n_copies", "shared", "block", *tile_keys
    )
    # Set the partition count explicitly, because a tile takes far more compute than its size in bytes suggests.
    tiles = assigned_rows.repartition(
        get_shuffle_partitions(assigned_rows.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        lambda rows: incidence.compute_tile_links(rows, min_similarity),
        incidence.LINKS_SCHEMA,
    )


def _find_candidate_blocks(
    matrix: DataFrame,
    min_similarity: Fraction,
    pair_blocks: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each ``doc_id`` with every ``other_block``, including its own, that may contain a match.

    ``pair_blocks`` joins blocks on their *cells* (per-column summaries), so the rows per join key never exceed the
    block size or the block count. The cells of a column that occurs in many blocks are paired across many tasks.
    """
    prefix_entries = matrix.select(
        "*", posexplode(F.slice("shared", 1, col("n_rarest"))).alias("place", "gram")
    ).select(
        "gram",
        "block",
        "doc_id",
        "n_shingles",
        _max_candidate_size(min_similarity).alias("largest_partner"),
    )
    cells = prefix_entries.groupBy("gram", "block").agg(
        count("*").alias("n_entries"),
        F.min("n_shingles").alias("least_size"),
        F.max("largest_partner").alias("greatest_size"),
    )
    cells = cells.withColumn(
        "n_cells", count("*").over(Window.partitionBy("gram"))
    ).filter("n_cells + n_entries > 2")
    block_pairs = pair_blocks(cells).filter(
        (col("block") != col("other_block")) | (col("n_entries") > 1)
    )
    size_filter = (col("least_size") <= col("largest_partner")) & (
        col("n_shingles") <= col("greatest_size")
    )
    return (
        prefix_entries.join(block_pairs, ["gram", "block"])
        .filter(size_filter)
        .select("doc_id", "other_block")
        .distinct()
    )


def _pair_all_blocks(cells: DataFrame) -> DataFrame:
    """Pair each ``gram`` of each ``block`` with the cell of every ``other_block`` that contains it."""
    return _join_cells(
        cells.select("gram", "n_cells", "block"),
        cells.withColumnRenamed("block", "other_block"),
    )


def _pair_blocks_across_groups(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair blocks like :func:`_pair_all_blocks`, but skip pairs that have the same ``root`` in ``groups``.

    Each cell is joined to the other groups first and then to their cells, so pairs within a group are never generated.
    """
    # Wrap the root in a struct so that the null root of ungrouped blocks works as a join key.
    cells = materialize(
        cells.join(groups, "block", "left").withColumn("group", struct("root"))
    )
    other_cells = cells.drop("root").withColumnRenamed("block", "other_block")
    other_groups = other_cells.select("gram", "n_cells", "group").distinct()
    cell_group_pairs = _join_cells(
        cells.select("gram", "n_cells", "block", "root"), other_groups
    )
    is_cross_group = coalesce(col("root") != col("group.root"), lit(True))
    return _join_cells(cell_group_pairs.filter(is_cross_group), other_cells, "group")


def _join_cells(cells: DataFrame, other: DataFrame, *extra_keys: str) -> DataFrame:
    return join_in_blocks(
        cells,
        other,
        ["gram", "n_cells", *extra_keys],
        ceil(col("n_cells") / _CELLS_PER_TASK),
    )


def _max_candidate_size(min_similarity: Fraction) -> Column:
    """Return the largest set size a row can match if their first common entry is at position ``place``."""
    max_overlap = (array_size("shared") - col("place")).cast("long")
    scaled_sizes = max_overlap * (min_similarity.numerator + min_similarity.denominator)
    return call_function("div", scaled_sizes, lit(min_similarity.numerator)) - col(
        "n_shingles"
    )
