"""Merkle tree checksums of folders, for comparing copies of a repository top-down."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lag,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from revlake.functions.paths import depth, folder_at_depth, is_valid_path
from revlake.functions.text import sha256_hex
from revlake.kernels.tree_hash import LISTING_LINE_FORMAT, hash_sorted_subtrees
from revlake.model import FILE_KEY, get_latest_captures
from revlake.plans.slices import Slices
from revlake.session import hot_group_rows, materialize

_NULL_TEXT_MARKER = "-"
_LINES_PER_CHUNK = 1_000
# Expected sample size for a folder at the skew threshold, enough to estimate its size to within about 20%.
_SAMPLED_ENTRIES_PER_FOLDER = 32


def folder_checksums(captures: DataFrame) -> DataFrame:
    """Compute each folder's direct entry count and a recursive SHA-256 checksum of its contents.

    A folder's hash covers one ``<checksum> <name>`` line per entry, sorted bytewise by name, with a trailing slash on
    subfolder names. A file's checksum is its content hash, or ``-`` for null content. Invalid paths are excluded.

    Content is read once. A non-skewed repository is then hashed in a single pass over its sorted paths, regardless of
    tree depth. Spark concatenates the lines of adjacent files, so Python receives about one row per folder.
    """
    valid = captures.filter(is_valid_path(col("path")))
    files = get_latest_captures(
        valid, checksum=coalesce(sha256_hex(col("content")), lit(_NULL_TEXT_MARKER))
    )
    entries = materialize(files.withColumn("level", depth(col("path"))))
    repo_slices = Slices(entries, ["repo_id"], ["path"])
    non_skewed_lines = _build_listing_lines(
        repo_slices.in_whole_groups(entries), subtree_depth=0
    ).repartition("repo_id")
    folders = hash_sorted_subtrees(
        _concat_adjacent_lines(non_skewed_lines, ["repo_id"]).sortWithinPartitions(
            *FILE_KEY
        )
    )
    return (
        folders.unionByName(_hash_bottom_up(repo_slices.in_cut_groups(entries)))
        if repo_slices.n_cuts
        else folders
    )


def _hash_bottom_up(entries: DataFrame) -> DataFrame:
    """Hash the subtrees below folders too large for one task, collapsing each to a single entry for the next pass."""
    level = col("level")
    split_depth = _depth_below_hot_folders(entries)
    results = []
    while split_depth > 0:
        folders = materialize(
            _hash_subtrees(
                _build_listing_lines(entries.filter(level >= split_depth), split_depth)
            )
        )
        results.append(folders)
        subtrees = folders.filter(depth(col("folder")) == split_depth).select(
            "repo_id",
            col("folder").alias("path"),
            "checksum",
            lit(split_depth - 1).alias("level"),
        )
        entries = entries.filter(level < split_depth).unionByName(subtrees)
        split_depth = min(split_depth - 1, _depth_below_hot_folders(entries))
    return reduce(
        DataFrame.unionByName,
        results,
        _hash_subtrees(_build_listing_lines(entries, split_depth)),
    )


def _depth_below_hot_folders(entries: DataFrame) -> int:
    """Estimate the minimum depth at which no subtree's number of ``entries`` exceeds the skew threshold."""
    skew_threshold = hot_group_rows(entries.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_ENTRIES_PER_FOLDER / skew_threshold)
    hot_folders = (
        entries.sample(fraction=sample_fraction, seed=0)
        .withColumn("depth", explode(sequence(lit(0), "level")))
        .groupBy("repo_id", "depth", folder_at_depth(col("path"), col("depth")))
        .count()
        .filter(col("count") > skew_threshold * sample_fraction)
    )
    return hot_folders.agg(coalesce(F.max("depth") + 1, lit(0))).first()[0]


def _build_listing_lines(entries: DataFrame, subtree_depth: int) -> DataFrame:
    """Format each entry as a line in its parent folder's listing. The entry's ``level`` is the parent's depth."""
    path = col("path")
    name = substr(path, length("folder") + 1)
    return entries.withColumn(
        "folder", folder_at_depth(path, col("level"))
    ).withColumns(
        {
            "subtree": folder_at_depth(path, lit(subtree_depth)),
            "line": format_string(LISTING_LINE_FORMAT, "checksum", name),
        }
    )


def _hash_subtrees(lines: DataFrame) -> DataFrame:
    """Hash each subtree, sorting and concatenating the lines of very wide folders across multiple tasks.

    SHA-256 cannot be parallelized, so each listing must ultimately stream through a single task. Preparing the
    chunks in parallel minimizes that task's other work.
    """
    slices = Slices(lines, ["repo_id", "subtree"], ["path"])
    chunks = _concat_adjacent_lines(slices.deal(lines), slices.columns)
    return hash_sorted_subtrees(
        chunks.repartition("repo_id", "subtree").sortWithinPartitions(*FILE_KEY)
    )


def _concat_adjacent_lines(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Concatenate consecutive lines of the same folder, in path order, into chunks of at most ``_LINES_PER_CHUNK``."""
    path_window = Window.partitionBy(*partition_cols).orderBy("path")
    continues_chunk = (lag("folder").over(path_window) == col("folder")) & (
        row_number().over(path_window) % _LINES_PER_CHUNK != 0
    )
    listing = array_join(sort_array(collect_list(struct("path", "line")))["line"], "")
    return (
        lines.withColumn("opens_at", when(continues_chunk, None).otherwise(col("path")))
        .withColumn("piece", F.max("opens_at").over(path_window))
        .groupBy(*dict.fromkeys([*partition_cols, "subtree", "folder", "piece"]))
        .agg(count("*").alias("n_entries"), listing.alias("listing"))
        .withColumnRenamed("piece", "path")
    )
