"""PageRank centrality of files in each repository's co-change graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from revlake.kernels import random_walk
from revlake.kernels.random_walk import DAMPING
from revlake.model import COMMIT_KEY, FILE_KEY
from revlake.plans.salting import row_count, with_group_totals
from revlake.session import hot_group_rows, materialize, get_shuffle_partitions

# Convergence tolerance for large repositories: iterate until every score is guaranteed to be within this error.
ERROR = 5e-4

# Commit-file edges are narrow rows, so this many count as one table row when sizing a task.
_TOUCHES_PER_ROW = 16


def file_centrality(changes: DataFrame) -> DataFrame:
    """Compute each changed file's ``centrality`` (PageRank within its repository) and ``n_shared_commits``.

    A commit with ``k`` paths adds ``1 / (k - 1)`` to the weight of each pair, regardless of change type. The random walk
    follows those weights, but teleports to a random file in the repository with probability 15%, and always from an
    isolated file. Centrality is the file's stationary probability, with a relative error of at most 0.1%.

    File pairs are never generated: each step goes from a file to one of its commits, then to another file in that
    commit, so a bulk commit costs one row per file. Repositories that fit in a single task are solved in batches.
    Larger ones run the same iterations as salted aggregations, with a checkpoint after each.
    """
    edges = materialize(changes.select(*COMMIT_KEY, "path").dropna().distinct())
    with_counts = with_group_totals(
        edges, ["repo_id"], edges.columns, n_touches=row_count()
    )
    edges_per_task = _TOUCHES_PER_ROW * hot_group_rows(changes.sparkSession)
    n_edges, max_repo_edges = (
        edges.groupBy("repo_id").count().agg(F.sum("count"), F.max("count")).first()
    )

    fits_in_task = col("n_touches") <= edges_per_task
    n_batches = max(
        math.ceil((n_edges or 0) / edges_per_task),
        get_shuffle_partitions(changes.sparkSession),
    )
    if (max_repo_edges or 0) <= edges_per_task:
        scores = _solve_in_batches(edges, n_batches)
    else:
        scores = _solve_in_batches(with_counts.filter(fits_in_task), n_batches).union(
            _solve_by_power_iteration(with_counts.filter(~fits_in_task))
        )
    with_totals = with_group_totals(
        materialize(scores), ["repo_id"], ["path"], total=(F.sum, "score")
    )
    return with_totals.select(
        *FILE_KEY, "n_shared_commits", (col("score") / col("total")).alias("centrality")
    )


def _solve_in_batches(edges: DataFrame, n_batches: int) -> DataFrame:
    batches = edges.withColumn(
        "batch", pmod(xxhash64("repo_id"), lit(n_batches))
    ).groupBy("batch")
    return batches.applyInArrow(
        lambda batch: random_walk.compute_walk_scores(batch), random_walk.SCORES_SCHEMA
    )


def _solve_by_power_iteration(edges: DataFrame) -> DataFrame:
    """Iterate with each file's score stored on its edges, so a step is one sum by commit and one by file."""
    n_others = col("n_paths") - 1
    score = col("score")
    edges = materialize(
        with_group_totals(
            edges.drop("n_touches"), COMMIT_KEY, ["path"], n_paths=row_count()
        )
    )
    edges = materialize(
        with_group_totals(
            edges,
            FILE_KEY,
            COMMIT_KEY,
            n_shared_commits=(F.sum, (n_others > 0).cast("int")),
        )
    )
    isolated = edges.filter(col("n_shared_commits") == 0).withColumn(
        "score", lit(1 - DAMPING)
    )

    outflow = score / col("n_shared_commits")
    next_score = 1 - DAMPING + DAMPING * col("inflow")
    state = edges.filter(n_others > 0).withColumns(
        dict.fromkeys(["earlier", "score"], lit(1.0))
    )
    for weight in random_walk.chebyshev_weights():
        with_commit_totals = materialize(
            with_group_totals(state, COMMIT_KEY, ["path"], pool=(F.sum, outflow))
        )
        with_inflow = materialize(
            with_group_totals(
                with_commit_totals,
                FILE_KEY,
                COMMIT_KEY,
                inflow=(F.sum, (col("pool") - outflow) / n_others),
            )
        )
        if (
            with_inflow.agg(F.max(F.abs(next_score - score))).first()[0] or 0
        ) <= ERROR * (1 - DAMPING):
            break
        updates = {
            "earlier": score,
            "score": col("earlier") + weight * (next_score - col("earlier")),
        }
        state = with_inflow.withColumns(updates).drop("pool", "inflow")
    scores = with_inflow.withColumn("score", next_score).unionByName(
        isolated, allowMissingColumns=True
    )
    return scores.groupBy(*FILE_KEY, "n_shared_commits").agg(
        F.max(score).alias("score")
    )
