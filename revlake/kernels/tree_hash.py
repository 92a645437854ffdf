"""Merkle tree hashing of folders from a sorted stream of their entries.

A folder's *listing* has one ``<checksum> <name>`` line per entry. Each input row is a *piece* of a listing, with
the columns in :data:`_PIECE_COLUMNS`: ``n_entries`` consecutive lines of ``folder``, starting at the entry for ``path``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from revlake.kernels.values import python_values

LISTING_LINE_FORMAT = "%s %s\n"

_PIECE_COLUMNS = ["repo_id", "subtree", "folder", "path", "n_entries", "listing"]
_FOLDER_COLUMNS = ["repo_id", "folder", "n_entries", "checksum"]
_FOLDERS_PER_BATCH = 10_000


def hash_sorted_subtrees(pieces: DataFrame) -> DataFrame:
    """Return the ``repo_id``, ``folder``, ``n_entries`` and ``checksum`` of every folder in each subtree.

    A subtree's pieces must be contiguous within one partition and sorted by path. Memory use scales with the
    depth of the tree, not its size.
    """
    schema = "repo_id long, folder string, n_entries long, checksum string"
    return pieces.select(*_PIECE_COLUMNS).mapInArrow(_hash_partition, schema)


class _FolderAccumulator:
    """The running hash and entry count of a partially processed folder."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.n_entries = 0
        self.hash = hashlib.sha256()

    def add(self, n_entries: int, listing: str) -> None:
        self.n_entries += n_entries
        self.hash.update(listing.encode())


def _hash_subtree(root: str, pieces: Iterable[tuple]) -> Iterator[tuple[str, int, str]]:
    """Hash each folder in a subtree. Path order matches entry name order only if subfolders keep their trailing slash."""
    stack = [_FolderAccumulator(root)]

    def finalize_folder() -> tuple[str, int, str]:
        completed = stack.pop()
        checksum = completed.hash.hexdigest()
        if stack:
            stack[-1].add(
                1,
                LISTING_LINE_FORMAT
                % (checksum, completed.path.removeprefix(stack[-1].path)),
            )
        return completed.path, completed.n_entries, checksum

    for _, _, folder, _, n_entries, listing in pieces:
        while not folder.startswith(stack[-1].path):
            yield finalize_folder()
        while folder != stack[-1].path:
            stack.append(
                _FolderAccumulator(folder[: folder.index("/", len(stack[-1].path)) + 1])
            )
        stack[-1].add(n_entries, listing)
    while stack:
        yield finalize_folder()


def _hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    subtrees = groupby(chain.from_iterable(map(_rows, batches)), key=itemgetter(0, 1))
    folders = (
        (repo_id, *folder)
        for (repo_id, root), pieces in subtrees
        for folder in _hash_subtree(root, pieces)
    )
    while batch_rows := list(islice(folders, _FOLDERS_PER_BATCH)):
        yield _to_record_batch(batch_rows, _FOLDER_COLUMNS)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(python_values, batch.columns))


def _to_record_batch(rows: list[tuple], column_names: list[str]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column) for column in zip(*rows)], names=column_names
    )
