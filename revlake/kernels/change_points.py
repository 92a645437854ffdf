"""Change point detection: optimal partitioning of daily counts into constant-rate segments."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

SEGMENTS_TYPE = "array<struct<first_day: int, n_days: int, n_pushes: long>>"

_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct({"first_day": pa.int32(), "n_days": pa.int32(), "n_pushes": pa.int64()})
)


def find_optimal_segments(
    series: pa.Array, n_days: int, weekday_weights: Sequence[float], penalty: float
) -> pa.Array:
    """Split each series of zero-based ``day`` and ``n_pushes`` pairs into segments that cover all ``n_days``.

    A segment's expected push count is proportional to the sum of its weekday weights, which repeat from day 0.
    """
    cumulative_weights = np.cumsum([0, *weekday_weights])
    segments = []
    for active_days in series:
        days, counts = (
            active_days.values.field(name).to_numpy() for name in ("day", "n_pushes")
        )
        # The likelihood is convex within a run of zero-count days, so only its ends are candidate boundaries.
        boundaries = np.unique(np.concatenate([[0, n_days], days, days + 1]))
        pushes = np.cumsum([0, *counts])[np.searchsorted(days, boundaries)]
        selected = _find_optimal_boundaries(
            pushes,
            boundaries // 7 * cumulative_weights[-1]
            + cumulative_weights[boundaries % 7],
            penalty,
        )
        segments.append(
            list(
                zip(
                    boundaries[selected],
                    np.diff(boundaries[selected]),
                    np.diff(pushes[selected]),
                )
            )
        )
    return pa.array(segments, _SEGMENTS_ARROW_TYPE)


def _find_optimal_boundaries(
    pushes: np.ndarray, exposures: np.ndarray, penalty: float
) -> list[int]:
    """Run optimal partitioning (Jackson et al., 2005) on cumulative sums, with a ``penalty`` per segment."""
    last = len(pushes) - 1
    if (
        _poisson_log_likelihood(np.diff(pushes), np.diff(exposures)).sum()
        - _poisson_log_likelihood(pushes[last], exposures[last])
        <= penalty
    ):
        return [0, last]
    best_scores = np.zeros(len(pushes))
    backpointers = np.zeros(len(pushes), int)
    for end in range(1, len(pushes)):
        scores = (
            best_scores[:end]
            + _poisson_log_likelihood(
                pushes[end] - pushes[:end], exposures[end] - exposures[:end]
            )
            - penalty
        )
        backpointers[end], best_scores[end] = scores.argmax(), scores.max()
    selected = [last]
    while selected[-1]:
        selected.append(backpointers[selected[-1]])
    return selected[::-1]


def _poisson_log_likelihood(pushes: np.ndarray, exposures: np.ndarray) -> np.ndarray:
    """Return each segment's Poisson log-likelihood at its fitted rate, omitting terms common to all segmentations."""
    return pushes * np.log(np.maximum(pushes, 1) / exposures)
