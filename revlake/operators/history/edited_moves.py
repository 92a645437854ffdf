"""Detect files that were moved and edited in the same commit.

A bulk commit may move a million files that share a licence header or have identical content. To avoid a cross join of
its deletes and adds:

1. Drop lines that appear on only one side of the commit. Files on the same side with equal remaining lines and equal
   line counts form an equivalence class (a *kind*), which is compared once.
2. Apply prefix filtering: join kinds on just enough of their rarest lines that any valid match must share one.
3. Join on rare lines first. Two kinds that are more similar to each other than any match on common lines alone could
   be are *resolved* and excluded from further comparisons.
4. Run greedy matching separately on each connected component of kinds, using ranges of files rather than paths.

All-pairs comparison is needed only for unresolved kinds that share nothing but common (high-frequency) lines.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from revlake.functions.text import split_lines, strip_padding
from revlake.kernels import greedy_matching
from revlake.model import COMMIT_KEY
from revlake.operators.history.renames import get_unpaired_changes
from revlake.plans.components import connected_components
from revlake.plans.joins import KeyFilter, join_in_blocks
from revlake.plans.salting import look_up, row_count, with_group_totals
from revlake.plans.timeline import along_timelines, row_number
from revlake.session import hot_group_rows, materialize, get_shuffle_partitions

# A line is rare if it appears in at most this many files of a commit.
RARE_LINE_MAX_FILES = 16

_CHANGE_TYPE_BY_SIDE = {"old": "delete", "new": "add"}
_KINDS_PER_BLOCK = 64


def edited_moves(changes: DataFrame, least_similarity: float = 0.5) -> DataFrame:
    """Match deletes to adds with similar content in the same commit, excluding exact renames.

    ``similarity`` is the Jaccard similarity of the two files' distinct non-empty lines, stripped of padding and
    compared by 64-bit hash. Pairs are selected greedily in descending order of similarity down to ``least_similarity``,
    with ties broken by byte order of ``old_path`` and then ``new_path``. Each change is matched at most once.
    """
    if not 0 < least_similarity <= 1:
        raise ValueError(
            f"least_similarity must be above 0 and at most 1, not {least_similarity}"
        )
    unpaired = get_unpaired_changes(changes, lines=_line_hashes(col("content")))
    candidates = materialize(
        _get_move_candidates(materialize(unpaired), least_similarity)
    )
    edges = _build_similarity_edges(
        candidates.filter(col("change_id") == col("kind")), least_similarity
    )
    components = connected_components(
        edges.select("old_kind", "new_kind").toDF("a", "b")
    ).toDF("kind", "group")
    with_component = materialize(
        look_up(
            candidates.drop("shared"), components, ["kind"], spread_by=["change_id"]
        )
    )
    ranked = materialize(
        along_timelines(with_component, ["kind"], ["path"], rank=row_number())
    )

    pairs = _match_files_by_rank(
        look_up(
            edges, components.toDF("old_kind", "group"), ["old_kind"], ["new_kind"]
        ),
        ranked,
    )
    for side in _CHANGE_TYPE_BY_SIDE:
        change = struct("repo_id", "committed_at", "change_id", "path")
        join_keys = [f"{side}_kind", f"{side}_rank"]
        pairs = pairs.join(
            ranked.select("kind", "rank", change).toDF(*join_keys, side), join_keys
        )
    return pairs.select(
        "old.repo_id",
        "old.committed_at",
        col("old.change_id").alias("delete_change_id"),
        col("new.change_id").alias("add_change_id"),
        col("old.path").alias("old_path"),
        col("new.path").alias("new_path"),
        "similarity",
    )


def _line_hashes(text: Column) -> Column:
    lines = array_remove(transform(split_lines(text), strip_padding), "")
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def _get_move_candidates(unpaired: DataFrame, least_similarity: float) -> DataFrame:
    """Return the changes that could have a match, with their ``shared`` lines (rarest first) and their ``kind``."""
    commit_filter = KeyFilter(
        unpaired.filter(col("change_type") == "delete"), COMMIT_KEY
    )
    file_cols = ["change_id", *COMMIT_KEY, "change_type", "path", "n_lines"]
    with_line_count = commit_filter.passed(unpaired).withColumn(
        "n_lines", array_size("lines")
    )
    file_lines = with_line_count.select(*file_cols, explode("lines").alias("line"))
    n_adds = F.sum, (col("change_type") == "add").cast("int")
    with_frequency = with_group_totals(
        file_lines,
        [*COMMIT_KEY, "line"],
        ["change_id"],
        n_holders=row_count(),
        n_adds=n_adds,
    )
    candidates = materialize(
        with_frequency.filter(col("n_adds").between(1, col("n_holders") - 1))
        .groupBy(*file_cols)
        .agg(sort_array(collect_list(struct("n_holders", "line"))).alias("shared"))
        .filter(array_size("shared") / col("n_lines") >= least_similarity)
        .withColumn(
            "fingerprint",
            struct(*(xxhash64(lit(seed), "n_lines", "shared") for seed in range(2))),
        )
    )
    kind_key = [*COMMIT_KEY, "change_type", "fingerprint"]
    return with_group_totals(
        candidates,
        kind_key,
        ["change_id"],
        kind=(F.min, "change_id"),
        n_files=row_count(),
    ).drop("fingerprint")


def _build_similarity_edges(kinds: DataFrame, least_similarity: float) -> DataFrame:
    """Return ``(old_kind, new_kind, similarity)`` edges, pruning pairs that could never be selected."""
    is_rare = col("n_holders") <= RARE_LINE_MAX_FILES
    rare_line_edges = materialize(_find_similar_pairs(kinds, is_rare, least_similarity))
    # Only kinds with enough common lines can reach the similarity threshold on those lines alone.
    kinds = kinds.withColumn(
        "n_common",
        array_size(
            F.filter("shared.n_holders", lambda count: count > RARE_LINE_MAX_FILES)
        ),
    )
    kinds = kinds.withColumn(
        "is_crowded", col("n_common") / col("n_lines") >= least_similarity
    )
    common_line_kinds = kinds.filter("is_crowded")
    if common_line_kinds.isEmpty():
        return rare_line_edges
    unresolved = materialize(
        common_line_kinds.join(
            _find_resolved_kinds(rare_line_edges, kinds), "kind", "left_anti"
        )
    )
    return materialize(
        rare_line_edges.union(
            _find_similar_pairs(unresolved, ~is_rare, least_similarity)
        ).distinct()
    )


def _find_similar_pairs(
    kinds: DataFrame, line_filter: Column, least_similarity: float
) -> DataFrame:
    """Return edges whose rarest shared line passes ``line_filter``. A block join spreads common lines across tasks."""
    join_keys = [*COMMIT_KEY, "line", "n_holders"]
    kind_lines = kinds.select("*", posexplode("shared").alias("place", "entry")).select(
        "*", "entry.*"
    )
    n_remaining = array_size("shared") - col("place")
    prefix_lines = kind_lines.filter(
        line_filter & (n_remaining / col("n_lines") >= least_similarity)
    )
    deletes, adds = (
        prefix_lines.filter(col("change_type") == change_type).select(
            *join_keys, col("kind").alias(f"{side}_kind")
        )
        for side, change_type in _CHANGE_TYPE_BY_SIDE.items()
    )
    n_blocks = least(
        ceil(col("n_holders") / _KINDS_PER_BLOCK),
        lit(get_shuffle_partitions(kinds.sparkSession)),
    )
    pairs = materialize(
        join_in_blocks(deletes, adds, join_keys, n_blocks)
        .select("old_kind", "new_kind")
        .distinct()
    )
    for side in _CHANGE_TYPE_BY_SIDE:
        line_sets = kinds.select("kind", "n_lines", "shared.line").toDF(
            f"{side}_kind", f"n_{side}", side
        )
        pairs = look_up(
            pairs, line_sets, [f"{side}_kind"], spread_by=["old_kind", "new_kind"]
        )
    n_overlap = array_size(array_intersect("old", "new"))
    similarity = (n_overlap / (col("n_old") + col("n_new") - n_overlap)).alias(
        "similarity"
    )
    return pairs.select("old_kind", "new_kind", similarity).filter(
        col("similarity") >= least_similarity
    )


def _find_resolved_kinds(edges: DataFrame, kinds: DataFrame) -> DataFrame:
    """Return kinds whose files all match those of one other kind, regardless of any edges from common lines.

    The similarity of such an edge has an upper bound: the intersection is at most the kind's common lines, and the
    union is at least all of its lines plus the other kind's non-common lines.
    """
    is_add = col("change_type") == "add"
    n_lines = col("n_lines")
    n_common = col("n_common")
    n_remaining = when(col("is_crowded"), n_lines - n_common)
    min_aggs = {
        "in_adds": (F.min, when(is_add, n_remaining)),
        "in_deletes": (F.min, when(~is_add, n_remaining)),
    }
    upper_bound = n_common / (
        n_lines + when(is_add, col("in_deletes")).otherwise(col("in_adds"))
    )
    bounds = with_group_totals(kinds, COMMIT_KEY, ["kind"], **min_aggs).withColumn(
        "bound", coalesce(upper_bound, lit(0))
    )
    endpoints = edges.withColumn("kind", explode(array("old_kind", "new_kind")))
    edge = struct("old_kind", "new_kind")
    edge_counts = endpoints.groupBy("kind", "similarity").agg(
        F.count("*").alias("n_links"), F.min(edge).alias("link")
    )
    best_edges = edge_counts.groupBy("kind").agg(
        F.max(struct("similarity", "n_links", "link")).alias("best")
    )
    is_unambiguous = (col("best.n_links") == 1) & (
        col("best.similarity") > col("bound")
    )
    best_edge_counts = (
        best_edges.join(bounds, "kind")
        .filter(is_unambiguous)
        .groupBy("best.link", "n_files")
        .count()
    )
    return best_edge_counts.filter(col("count") == 2).select(
        explode(array("link.old_kind", "link.new_kind")).alias("kind")
    )


def _match_files_by_rank(edges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return greedily matched pairs, identifying each file by its kind and its rank within that kind."""
    numbered = along_timelines(
        ranked, ["group", "change_type"], ["path"], place=row_number()
    )
    runs = numbered.groupBy(
        "group", "kind", (col("place") - col("rank")).alias("n_others_before")
    ).agg(F.min("place").alias("place"), F.count("*").alias("n_files"))
    n_batches = math.ceil((edges.count() or 1) / hot_group_rows(edges.sparkSession))
    edges, runs = (
        df.withColumn("batch", pmod(xxhash64("group"), lit(n_batches)))
        for df in (edges, runs)
    )
    batches = edges.groupBy("batch").cogroup(runs.groupBy("batch"))
    spans = batches.applyInArrow(
        greedy_matching.match_greedily, greedy_matching.SPANS_SCHEMA
    )
    repartitioned = spans.repartition(
        get_shuffle_partitions(spans.sparkSession), "old_kind", "old_rank"
    )
    pairs = repartitioned.withColumn(
        "step", explode(sequence(lit(0), col("n_pairs") - 1))
    )
    return pairs.withColumns(
        {
            f"{side}_rank": col(f"{side}_rank") + col("step")
            for side in _CHANGE_TYPE_BY_SIDE
        }
    )
