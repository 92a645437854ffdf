"""Greedy matching of deleted files to added files, in spans. A *kind* is a group of interchangeable files."""

from __future__ import annotations

import heapq
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa

from revlake.kernels.values import python_values

SPANS_SCHEMA = "old_kind long, old_rank long, new_kind long, new_rank long, n_pairs long, similarity double"

_SPANS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(
        ["old_kind", "old_rank", "new_kind", "new_rank", "n_pairs"], pa.int64()
    )
    | {"similarity": pa.float64()}
)
_PAIRS_PER_SPAN = 10_000


class _UnmatchedFiles:
    """The unmatched files of one kind. Files are matched in path order, so the remaining ones always form a suffix."""

    def __init__(self) -> None:
        self.rank = 1
        self.runs: deque[list[int]] = deque()
        """The position and file count of each run of consecutive files of this kind."""

    def take(self, count: int) -> None:
        self.rank += count
        self.runs[0][1] -= count
        if not self.runs[0][1]:
            self.runs.popleft()


def match_greedily(links: pa.Table, runs: pa.Table) -> pa.Table:
    """Match files by descending similarity, breaking ties by the deleted file's position, then the added file's.

    ``links`` gives the ``similarity`` between an ``old_kind`` and a ``new_kind``. Each output span pairs ``n_pairs``
    consecutive files of the two kinds, starting at ``old_rank`` and ``new_rank``.
    """
    unmatched = defaultdict(_UnmatchedFiles)
    for kind, position, n_files in _rows(
        runs.sort_by("place"), "kind", "place", "n_files"
    ):
        unmatched[kind].runs.append([position, n_files])
    spans = []
    sorted_links = _rows(
        links.sort_by([("similarity", "descending")]),
        "similarity",
        "old_kind",
        "new_kind",
    )
    for similarity, tied_links in groupby(sorted_links, key=itemgetter(0)):
        candidates = defaultdict(list)
        for _, old_kind, new_kind in tied_links:
            candidates[old_kind].append(new_kind)
        spans += (
            dict(zip(_SPANS_ARROW_SCHEMA.names, (*span, similarity)))
            for span in _match_in_order(candidates, unmatched)
        )
    return pa.Table.from_pylist(spans, _SPANS_ARROW_SCHEMA)


def _match_in_order(
    candidates: dict[int, list[int]], unmatched: dict[int, _UnmatchedFiles]
) -> Iterator[tuple[int, ...]]:
    """Match each remaining deleted file, in order, to the first unmatched added file among its candidates."""
    heap = sorted(
        (unmatched[old_kind].runs[0][0], old_kind)
        for old_kind in candidates
        if unmatched[old_kind].runs
    )
    while heap:
        _, old_kind = heapq.heappop(heap)
        if available := [
            new_kind for new_kind in candidates[old_kind] if unmatched[new_kind].runs
        ]:
            new_kind = min(available, key=lambda kind: unmatched[kind].runs[0][0])
            deletes = unmatched[old_kind]
            adds = unmatched[new_kind]
            count = min(deletes.runs[0][1], adds.runs[0][1], _PAIRS_PER_SPAN)
            yield old_kind, deletes.rank, new_kind, adds.rank, count
            deletes.take(count)
            adds.take(count)
            if deletes.runs:
                heapq.heappush(heap, (deletes.runs[0][0], old_kind))


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    for batch in table.to_batches(_PAIRS_PER_SPAN):
        yield from zip(*(python_values(batch[name]) for name in columns))
