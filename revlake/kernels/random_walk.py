"""PageRank over files linked by shared commits, for repositories that fit in one task.

A file's *score* solves ``score = 1 - DAMPING + DAMPING * inflow``. Normalizing the scores per repository gives the
stationary distribution. If another iteration would change no score by more than ``error * (1 - DAMPING)``, every score
has a relative error of at most ``error``, however small the score is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

DAMPING = 0.85
SCORES_SCHEMA = "repo_id long, path string, n_shared_commits long, score double"

_TOLERANCE = 1e-7


def chebyshev_weights() -> Iterator[float]:
    """Yield the weights for extrapolating from the second-to-last scores toward the next power iteration result.

    The walk is reversible, so Chebyshev acceleration applies (Golub and Varga, 1961) and cuts iterations by two thirds.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight


def compute_walk_scores(file_commits: pa.Table) -> pa.Table:
    """Compute each file's PageRank score from a table with one row per file and commit that touches it."""
    first_indices, file_ids = _factorize(file_commits, "repo_id", "path")
    _, commit_ids = _factorize(file_commits, "repo_id", "committed_at", "pushed_at")
    n_other_files = np.bincount(commit_ids)[commit_ids] - 1
    file_ids, commit_ids, n_other_files = (
        values[n_other_files > 0] for values in (file_ids, commit_ids, n_other_files)
    )
    n_shared_commits = np.bincount(file_ids, minlength=len(first_indices))

    prev_scores = scores = np.where(n_shared_commits > 0, 1, 1 - DAMPING)
    for weight in chebyshev_weights():
        outflow = scores[file_ids] / n_shared_commits[file_ids]
        inflow = (
            np.bincount(commit_ids, outflow)[commit_ids] - outflow
        ) / n_other_files
        next_scores = (
            1 - DAMPING + DAMPING * np.bincount(file_ids, inflow, len(first_indices))
        )
        if np.abs(next_scores - scores).max() <= _TOLERANCE * (1 - DAMPING):
            break
        prev_scores, scores = scores, prev_scores + weight * (next_scores - prev_scores)
    file_keys = file_commits.select(["repo_id", "path"]).take(first_indices)
    return file_keys.append_column(
        "n_shared_commits", [n_shared_commits]
    ).append_column("score", [next_scores])


def _factorize(table: pa.Table, *columns: str) -> tuple[np.ndarray, np.ndarray]:
    """Group rows by ``columns`` and return each group's first row index and each row's group id."""
    group_ids = np.zeros(len(table), np.int64)
    for name in columns:
        codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_indices, group_ids = np.unique(
            group_ids * len(table) + codes, return_index=True, return_inverse=True
        )
    return first_indices, group_ids
