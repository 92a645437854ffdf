"""Brute-force reference implementations of the queries in pure Python."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime, timedelta
from itertools import combinations, pairwise, product
from typing import NamedTuple

from tests.support.tables import Change, Tables


class Revision(NamedTuple):
    time: datetime
    is_change: bool
    id: int
    is_delete: bool
    content: str | None

    @property
    def lines(self) -> list[str]:
        return (
            [] if self.is_delete or self.content is None else self.content.split("\n")
        )


def get_latest_contents(tables: Tables) -> dict[tuple[int, str], str | None]:
    sorted_captures = sorted(
        tables.captures, key=lambda row: (row.captured_at, row.file_id)
    )
    return {
        (row.repo_id, row.path): row.content
        for row in sorted_captures
        if row.path is not None
    }


def build_file_histories(tables: Tables) -> dict[tuple[int, str], list[Revision]]:
    histories = defaultdict(set)
    for row in tables.captures:
        histories[row.repo_id, row.path].add(
            Revision(row.captured_at, False, row.file_id, False, row.content)
        )
    for row in tables.changes:
        if row.committed_at is not None and row.change_type in (
            "add",
            "edit",
            "delete",
        ):
            is_delete = row.change_type == "delete"
            histories[row.repo_id, row.path].add(
                Revision(row.committed_at, True, row.change_id, is_delete, row.content)
            )
    return {
        file_key: sorted(revisions)
        for file_key, revisions in histories.items()
        if file_key[1] is not None
    }


def longest_common_subsequence(old: list[str], new: list[str]) -> int:
    lengths = [[0] * (len(new) + 1) for _ in range(len(old) + 1)]
    for i, old_line in enumerate(old):
        for j, new_line in enumerate(new):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (old_line == new_line),
                lengths[i][j + 1],
                lengths[i + 1][j],
            )
    return lengths[-1][-1]


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def change_line_diff(tables: Tables) -> Iterable[tuple]:
    for file_key, history in build_file_histories(tables).items():
        for old, new in zip([None, *history], history):
            if not new.is_change:
                continue
            if any(
                revision and revision.content is None and not revision.is_delete
                for revision in (old, new)
            ):
                yield new.id, *file_key, None, None
            else:
                old_lines = old.lines if old else []
                n_unchanged = longest_common_subsequence(old_lines, new.lines)
                yield new.id, *file_key, len(new.lines) - n_unchanged, len(
                    old_lines
                ) - n_unchanged


def line_blame(tables: Tables) -> Iterable[tuple]:
    for file_key, history in build_file_histories(tables).items():
        line_sets = [set(revision.lines) for revision in history]
        for line_no, line in enumerate(history[-1].lines, start=1):
            origin = next(
                history[i]
                for i in range(len(history))
                if all(line in lines for lines in line_sets[i:])
            )
            yield *file_key, line_no, (
                origin.id if origin.is_change else None
            ), origin.time


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folder_checksums(tables: Tables) -> Iterable[tuple]:
    trees = defaultdict(dict)
    for (repo_id, path), content in get_latest_contents(tables).items():
        *folders, name = segments = path.split("/")
        if not {"", ".", ".."} & set(segments):
            tree = trees[repo_id]
            for folder in folders:
                tree = tree.setdefault(folder + "/", {})
            tree[name] = "-" if content is None else sha256(content)

    rows = []

    def compute_checksum(repo_id: int, path: str, entry: dict | str) -> str:
        if isinstance(entry, str):
            return entry
        lines = [
            f"{compute_checksum(repo_id, path + name, entry[name])} {name}\n"
            for name in sorted(entry, key=str.encode)
        ]
        rows.append((repo_id, path, len(entry), sha256("".join(lines))))
        return rows[-1][-1]

    for repo_id, tree in trees.items():
        compute_checksum(repo_id, "", tree)
    return rows


def co_change_groups(tables: Tables) -> Iterable[tuple]:
    commits = defaultdict(set)
    for row in tables.changes:
        if row.committed_at is not None and row.path is not None:
            commits[row.repo_id, row.committed_at, row.pushed_at].add(
                (row.repo_id, row.path)
            )
    co_change_counts = Counter(
        pair for files in commits.values() for pair in combinations(sorted(files), 2)
    )
    edges = [pair for pair, count in co_change_counts.items() if count > 1]
    for file_key, component in find_components(
        set().union(*commits.values()), edges
    ).items():
        yield *file_key, min((path for _, path in component), key=str.encode), len(
            component
        )


def group_by_commit(changes: Iterable[Change]) -> list[tuple[tuple, list[Change]]]:
    """Return commits in sorted order, each with its valid, deduplicated changes sorted by ID."""
    commits = defaultdict(list)
    for row in sorted(set(changes)):
        if None not in (row.path, row.committed_at) and row.change_type in (
            "add",
            "edit",
            "delete",
        ):
            commits[row.repo_id, row.committed_at, row.pushed_at].append(row)
    return sorted(commits.items())


def edited_moves(tables: Tables, least_similarity: float = 0.5) -> Iterable[tuple]:
    def to_line_set(text: str) -> set[str]:
        return {line.strip(" \t\r") for line in text.split("\n")} - {""}

    content_by_file = {}
    for (repo_id, committed_at, _), rows in group_by_commit(tables.branch_changes):
        deleted, added = {}, {}
        for row in sorted(
            {row.path: row for row in rows}.values(), key=lambda row: row.path
        ):
            text = (
                content_by_file.get((repo_id, row.path))
                if row.change_type == "delete"
                else row.content
            )
            content_by_file[repo_id, row.path] = (
                None if row.change_type == "delete" else row.content
            )
            if text is not None and row.change_type != "edit":
                (added if row.change_type == "add" else deleted)[row] = text
        for old, new in list(product(deleted, added)):
            if old in deleted and deleted[old] == added.get(new):
                del deleted[old], added[new]

        deleted, added = (
            {row: to_line_set(text) for row, text in side.items() if to_line_set(text)}
            for side in (deleted, added)
        )
        pairs = [
            (len(a & b) / len(a | b), old, new)
            for (old, a), (new, b) in product(deleted.items(), added.items())
        ]
        for similarity, old, new in sorted(
            pairs, key=lambda pair: (-pair[0], pair[1].path, pair[2].path)
        ):
            if similarity >= least_similarity and old in deleted and new in added:
                del deleted[old], added[new]
                yield repo_id, committed_at, old.change_id, new.change_id, old.path, new.path, similarity


def revert_preview(tables: Tables) -> Iterable[tuple]:
    for file_key, history in build_file_histories(tables).items():
        latest_lines = [0, *history[-1].lines, 1] if history[-1].lines else []
        for previous, change in pairwise(history):
            if not (
                change.is_change
                and previous.lines
                and change.lines
                and previous.lines != change.lines
            ):
                continue
            old, new, leading, trailing = previous.lines, change.lines, [0], [1]
            while old and new and old[0] == new[0]:
                leading, old, new = [*leading, old[0]], old[1:], new[1:]
            while old and new and old[-1] == new[-1]:
                trailing, old, new = [old[-1]], old[:-1], new[:-1]
            old, new = leading[-1:] + old + trailing, leading[-1:] + new + trailing
            matches = [
                offset
                for offset in range(len(latest_lines))
                if latest_lines[offset : offset + len(new)] == new
            ]
            start = min(
                matches,
                key=lambda offset: (abs(offset - len(leading) + 1), offset),
                default=None,
            )
            reverted = (
                "\n".join(
                    (latest_lines[:start] + old + latest_lines[start + len(new) :])[
                        1:-1
                    ]
                )
                if matches
                else None
            )
            yield change.id, *file_key, len(matches), reverted


def history_rewrite(tables: Tables) -> Iterable[tuple]:
    head_ids = defaultdict(str)

    def append_commit(chain_key: tuple, rows: list[Change]) -> str:
        hashes = ("-" if row.content is None else sha256(row.content) for row in rows)
        lines = (
            f"{row.change_type} {text_hash} {row.path}\n"
            for row, text_hash in zip(rows, hashes)
        )
        head_ids[chain_key] = sha256(head_ids[chain_key] + sha256("".join(lines)))
        return head_ids[chain_key]

    for commit, rows in group_by_commit(tables.changes):
        retained = [
            row
            for row in rows
            if not row.path.encode().lower().endswith((b".log", b".bak", b".zip"))
        ]
        new_id = append_commit((commit[0], "new"), retained) if retained else None
        yield *commit, len(retained), len(rows) - len(retained), append_commit(
            (commit[0], "old"), rows
        ), new_id


def edit_sequences(tables: Tables, least_support: int = 3) -> Iterable[tuple]:
    edits_by_repo = defaultdict(list)
    starts_by_pattern = defaultdict(set)
    for (repo_id, *_), rows in group_by_commit(tables.changes):
        edits_by_repo[repo_id] += [
            (row.committed_at, row.change_id, row.path) for row in rows
        ]
    for repo_id, edits in (
        (repo_id, sorted(rows)) for repo_id, rows in edits_by_repo.items()
    ):
        sequences = [[index] for index in range(len(edits))]
        for sequence in sequences:
            paths = tuple(edits[index][2] for index in sequence)
            starts_by_pattern[repo_id, paths].add(sequence[0])
            for index, (time, _, path) in enumerate(
                edits[sequence[-1] + 1 : sequence[-1] + 6], start=sequence[-1] + 1
            ):
                if (
                    len(sequence) < 4
                    and path not in paths
                    and timedelta() < time - edits[sequence[-1]][0] <= timedelta(1)
                ):
                    sequences.append([*sequence, index])
    for (repo_id, paths), starts in starts_by_pattern.items():
        if len(paths) > 1 and len(starts) >= least_support:
            yield repo_id, paths, len(starts), len(starts) / len(
                starts_by_pattern[repo_id, paths[:-1]]
            )
