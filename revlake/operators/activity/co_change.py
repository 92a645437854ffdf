"""Co-change analysis: find files that are changed together.

Two files share an *edge* in the co-change graph if at least two commits touch both. A self-join on commit would find
the edges, but a single import of a million files would generate half a trillion pairs and no edges. Both reports avoid
that join and are exact for commits of any size. Pairs use numeric keys, and paths are joined back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
)

from revlake.model import COMMIT_KEY, FILE_KEY
from revlake.plans.components import connected_components
from revlake.plans.joins import join_in_blocks
from revlake.plans.salting import look_up, row_count, with_group_totals
from revlake.session import materialize

# Number of a commit's files, or a file's commits, that one task pairs with the rest in the block join.
_BLOCK_SIZE = 1_000


def co_changed_files(changes: DataFrame) -> DataFrame:
    """Return one row per edge, with shared and per-file commit counts and the Jaccard similarity ``coupling``."""
    touches = _get_candidate_touches(changes)
    files = touches.select(
        "file_key", struct("path", "n_commits", "repo_id").alias("file")
    ).distinct()
    endpoints = materialize(_count_co_change_edges(touches)).withColumn(
        "file_key", explode(array("a", "b"))
    )
    pairs = (
        look_up(endpoints, files, ["file_key"], spread_by=["a", "b"])
        .groupBy("a", "b", "n_together")
        .agg(F.min("file").alias("lesser"), F.max("file").alias("greater"))
    )
    file_a = col("lesser")
    file_b = col("greater")
    n_shared_commits = col("n_together")
    return pairs.select(
        file_a["repo_id"].alias("repo_id"),
        file_a["path"].alias("path_a"),
        file_b["path"].alias("path_b"),
        n_shared_commits,
        file_a["n_commits"].alias("n_commits_a"),
        file_b["n_commits"].alias("n_commits_b"),
        (
            n_shared_commits
            / (file_a["n_commits"] + file_b["n_commits"] - n_shared_commits)
        ).alias("coupling"),
    )


def co_change_groups(changes: DataFrame) -> DataFrame:
    """Return the minimum path and the size of each committed file's connected component in the co-change graph."""
    touches = _get_candidate_touches(changes)
    roots = connected_components(_find_spanning_edges(touches)).toDF("file_key", "root")
    members = materialize(
        touches.select("file_key", *FILE_KEY).distinct().join(roots, "file_key")
    )
    groups = with_group_totals(
        members, ["root"], ["file_key"], least_path=(F.min, "path"), size=row_count()
    )
    files = _filter_committed_changes(changes).select(*FILE_KEY).distinct()
    return files.join(groups, list(FILE_KEY), "left").select(
        *FILE_KEY,
        coalesce("least_path", "path").alias("group_path"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _filter_committed_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(col("committed_at").isNotNull() & col("path").isNotNull())


def _get_candidate_touches(changes: DataFrame) -> DataFrame:
    """Return one row per (commit, file) pair, excluding single-file commits and files with only one commit.

    A change belongs to one commit and one file, so the minimum change id of each serves as its surrogate key.
    The feed is scanned once.
    """
    min_change_id = (F.min, "change_id")
    n_touches = row_count()
    touches = materialize(
        _filter_committed_changes(changes)
        .groupBy(*COMMIT_KEY, "path")
        .agg(F.min("change_id").alias("change_id"))
    )
    with_commit_stats = with_group_totals(
        touches, COMMIT_KEY, ["change_id"], commit_key=min_change_id, n_files=n_touches
    )
    with_file_stats = with_group_totals(
        with_commit_stats.drop("committed_at", "pushed_at"),
        FILE_KEY,
        ["change_id"],
        file_key=min_change_id,
        n_commits=n_touches,
        largest_commit=(F.max, struct("n_files", "commit_key")),
    )
    return materialize(
        with_file_stats.filter((col("n_files") > 1) & (col("n_commits") > 1)).drop(
            "change_id"
        )
    )


def _count_co_change_edges(touches: DataFrame) -> DataFrame:
    """Return the file keys ``a`` and ``b`` of every edge, with the number of commits the two files share.

    The smaller of two shared commits cannot be either file's largest. So each file's largest commit is excluded
    and pairs are generated only from the rest: a bulk commit pairs only those files that also appear in an even
    larger one. This misses at most one shared commit, the smaller of the two excluded, which a join adds back.
    No join key has more pairs than its commit has files, and adaptive query execution splits any skewed keys.
    """
    # Ordering by largest_commit first ensures that `a` is always the file with the smaller excluded commit.
    file = struct("largest_commit", "file_key")
    remaining = touches.filter(col("commit_key") != col("largest_commit.commit_key"))
    candidates = (
        _generate_pairs(remaining, remaining, file, via="commit_key", size="n_files")
        .select("a.file_key", "b.file_key", "a.largest_commit.commit_key")
        .toDF("a", "b", "commit_key")
        .groupBy("a", "b", "commit_key")
        .agg(count("*").alias("n_seen"))
    )
    commit_files = touches.select(
        "commit_key", col("file_key").alias("b"), lit(1).alias("n_missed")
    )
    return (
        candidates.join(commit_files, ["commit_key", "b"], "left")
        .select(
            "a", "b", (col("n_seen") + coalesce("n_missed", lit(0))).alias("n_together")
        )
        .filter(col("n_together") > 1)
    )


def _find_spanning_edges(touches: DataFrame) -> DataFrame:
    """Return enough edges to span every connected component, which can be far fewer than the full edge set.

    A co-change edge corresponds to a 4-cycle in the bipartite file-commit graph. Each cycle is found from its
    highest-degree vertex through its two lower-degree neighbours (Chiba and Nishizeki, "Arboricity and Subgraph
    Listing Algorithms", 1985). This avoids pairing up all files of a bulk commit or all commits of a hot file.
    """
    file_has_max_degree = col("n_commits") >= col("n_files")

    # Starting from a file: find other files that share at least two commits with it.
    file = struct("n_commits", "file_key")
    edges_from_files = (
        _generate_pairs(
            touches,
            touches.filter(file_has_max_degree),
            file,
            via="commit_key",
            size="n_files",
        )
        .groupBy(col("a.file_key").alias("a"), col("b.file_key").alias("b"))
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )

    # Starting from a commit: files shared with another commit form a clique, so connect each to the minimum file key.
    commit = struct("n_files", "commit_key")
    shared_files = (
        _generate_pairs(
            touches,
            touches.filter(~file_has_max_degree),
            commit,
            via="file_key",
            size="n_commits",
        )
        .select("file_key", "a.commit_key", "b.commit_key")
        .toDF("a", "smaller_commit", "larger_commit")
    )
    edges_from_commits = with_group_totals(
        shared_files, ["smaller_commit", "larger_commit"], ["a"], b=(F.min, "a")
    )
    return edges_from_files.unionByName(
        edges_from_commits.select("a", "b").filter(col("a") != col("b"))
    )


def _generate_pairs(
    left: DataFrame, right: DataFrame, vertex: Column, via: str, size: str
) -> DataFrame:
    """Join on ``via`` and return pairs ``a < b`` of ``vertex`` values. ``size`` names the per-key row count column."""
    return join_in_blocks(
        left.select(via, size, vertex.alias("a")),
        right.select(via, size, vertex.alias("b")),
        [via, size],
        n_blocks=ceil(col(size) / _BLOCK_SIZE),
    ).filter(col("a") < col("b"))
