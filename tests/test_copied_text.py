"""Tests for clone detection, move detection, revert previews, chunk deduplication and log templates."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import count, pairwise

import pytest

from revlake import queries
from revlake.session import HOT_GROUP_ROWS_CONF
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.costs import recorded_steps, rows_scanned
from tests.support.tables import Capture, Change, Tables, day


def make_branch_with_moves(*moves: tuple[dict[str, str], dict[str, str]]) -> Tables:
    """Build two commits per (old, new) tree pair: one adds the old tree, the next deletes it and adds the new one."""
    ids, changes = count(), []
    for i, (old, new) in enumerate(moves):
        for tree, change_type, offset in [
            (old, "add", 0),
            (old, "delete", 0.5),
            (new, "add", 0.5),
        ]:
            changes += [
                Change(next(ids), *file, day(i + offset), day(99), change_type)
                for file in tree.items()
            ]
    return Tables(branch_changes=changes)


def max_shuffle_rows(steps) -> int:
    return max(step.n_rows for step in steps if step.kind == "Exchange")


def test_cloned_blocks_merges_overlapping_but_not_adjacent_ranges(run):
    texts = {
        "a": "\ufeff1\n 2\r\n\n3\n4\n5\n6\nv\nw\nx\ny\nz",
        "b": "0\n1\n2\n3\n4\n5\n6",
        "c": "v\nw\nx\ny\nz",
    }
    changes = [Change(change_id, *file) for change_id, file in enumerate(texts.items())]
    ignored = [
        Change(8, "0", texts["a"], repo_id=2),
        Change(9, "0", texts["a"], change_type="delete"),
    ]
    assert run(queries.cloned_blocks, branch_changes=changes + ignored) == [
        (1, "a", 1, 7, 6, "b", 2),
        (1, "a", 8, 12, 5, "c", 1),
        (1, "b", 2, 7, 6, "a", 1),
        (1, "c", 1, 5, 5, "a", 8),
    ]


def test_cloned_blocks_matches_sql_on_repetitive_files(spark, tmp_path, either_plan):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices(["a", "a ", "b", "c", ""], k=rng.randrange(50)))
        for _ in range(60)
    ]
    changes = [
        Change(n, f"{'é～z'[n % 3]}{n % 50}", text, repo_id=n % 2)
        for n, text in enumerate(texts)
    ]
    input_dir = Tables(branch_changes=changes).write(tmp_path, files_per_table=3)
    assert_matches_sql(
        queries.cloned_blocks(spark, input_dir), "cloned_blocks", input_dir
    )


def test_cloned_blocks_avoids_pair_explosion_on_shared_header_and_long_files(
    spark, tmp_path
):
    changes = [Change(n, f"f{n:04d}", f"1\n2\n3\n4\n5\nown {n}") for n in range(3_000)]
    changes += [Change(-n, f"long{n}", "same\n" * 30_000) for n in (1, 2)]
    with recorded_steps(spark) as steps:
        blocks = queries.cloned_blocks(
            spark, Tables(branch_changes=changes).write(tmp_path)
        ).collect()
    expected_counts = {
        ("f0000", 5): 2_999,
        ("f0001", 5): 1,
        ("long1", 30_000): 1,
        ("long2", 30_000): 1,
    }
    assert Counter((row.other_path, row.n_lines) for row in blocks) == expected_counts
    assert max_shuffle_rows(steps) <= 66_000 and rows_scanned(steps) == len(changes)


@pytest.mark.parametrize(
    ("least_similarity", "hot_group_rows"), [(0.5, 30), (0.3, 50_000)]
)
def test_edited_moves_matches_brute_force_on_competing_and_tied_candidates(
    spark, tmp_path, configure, least_similarity, hot_group_rows
):
    configure({HOT_GROUP_ROWS_CONF: str(hot_group_rows)})
    rng = random.Random(2)

    def make_tree(prefix: str, size: int, n_common: int) -> dict[str, str]:
        lines = [
            *[f"common {i}" for i in range(n_common)] * 12,
            *map(str, range(size // 2)),
            "",
            " 1\r",
        ]
        paths = (
            f"{rng.choice('aé～')}{prefix}{i}"
            for i in range(rng.randint(size // 2, size))
        )
        return {
            path: "\n".join(rng.choices(lines, k=rng.randrange(7))) for path in paths
        }

    shapes = [(6, 0), (40, 0), (30, 2), (120, 3), (120, 6), (80, 1), (150, 4)]
    tables = make_branch_with_moves(
        *((make_tree("old", *shape), make_tree("new", *shape)) for shape in shapes)
    )
    expected = list(brute_force.edited_moves(tables, least_similarity))
    assert len(expected) > 80
    assert_same_rows(
        queries.edited_moves(
            spark, tables.write(tmp_path), least_similarity=least_similarity
        ),
        expected,
    )


def test_bulk_move_of_duplicates_and_files_sharing_a_licence_avoids_pair_explosion(
    spark, tmp_path
):
    licence = "".join(f"clause {i}\n" for i in range(8))
    texts = {
        f"{n:04d}": "a\nb\nc\n" if n % 3 == 0 else f"{licence}own {n}\n"
        for n in range(3_000)
    }
    old, new = (
        {f"{root}/{name}": f"{text}in {root}" for name, text in texts.items()}
        for root in ("old", "new")
    )
    with recorded_steps(spark) as steps:
        moves = queries.edited_moves(
            spark, make_branch_with_moves((old, new)).write(tmp_path)
        ).collect()
    assert_same_rows([(row.old_path, row.new_path) for row in moves], zip(old, new))
    assert max_shuffle_rows(steps) <= 2 * sum(
        text.count("\n") + 1 for text in texts.values()
    )


def test_revert_applies_at_nearest_match_unless_later_changes_conflict(run):
    texts = ["x\na\nx", "x\nb\nx", "0\nx\nb\nx\nb\nx", "1\nx\nb\nx\nb\nx"]
    changes = [Change(i, "f", text, day(i)) for i, text in enumerate(texts)]
    changes += [
        Change(10, "g", "a"),
        Change(11, "g", "b"),
        Change(12, "g", "b", change_type="delete"),
    ]
    assert run(queries.revert_preview, changes=changes) == [
        (1, 1, "f", 2, "1\nx\na\nx\nb\nx"),
        (2, 1, "f", 0, None),
        (3, 1, "f", 1, texts[2]),
        (11, 1, "g", 0, None),
    ]


def test_revert_preview_matches_brute_force_on_small_edits_to_repetitive_text(
    spark, tmp_path, either_plan
):
    rng = random.Random(3)
    files = defaultdict(lambda: ["a"] * 6)
    changes = []
    for change_id in range(400):
        lines = files[path := rng.choice(["busy", "busy", *"abcdefgh"])]
        pos = rng.randrange(len(lines) + 1)
        lines[pos : pos + rng.randrange(2)] = rng.choices(
            ["a", "a", "a", "b", ""], k=rng.randrange(2)
        )
        changes.append(Change(change_id, path, "\n".join(lines), day(change_id // 3)))
    tables = Tables(changes=changes)
    with recorded_steps(spark) as steps:
        previews = queries.revert_preview(spark, tables.write(tmp_path)).collect()
    assert_same_rows(previews, brute_force.revert_preview(tables))
    assert max(row.n_places for row in previews) > 2 and rows_scanned(
        steps, "content"
    ) == len(changes)


def reference_chunks(data: bytes, size: int) -> list[bytes]:
    rolling_hash, candidates = 0, [-size]
    for end, byte in enumerate(data, start=1):
        rolling_hash = (2 * rolling_hash + zlib.crc32(bytes([byte]))) % 65_536
        candidates += [end] * (end >= 16 and rolling_hash < 65_536 // size)
    boundaries = [
        0,
        *(curr for prev, curr in pairwise(candidates) if curr - prev >= size // 4),
        len(data),
    ]
    return [
        data[i : min(i + 4 * size, end)]
        for start, end in pairwise(boundaries)
        for i in range(start, end, 4 * size)
    ]


def reference_savings(tables: Tables, chunk_size: int = 64):
    texts_by_repo = defaultdict(list)
    for (repo_id, _), history in brute_force.build_file_histories(tables).items():
        texts_by_repo[repo_id] += [
            revision.content.encode() for revision in history if revision.lines
        ]
    for repo_id, texts in texts_by_repo.items():
        chunks = [
            chunk for text in set(texts) for chunk in reference_chunks(text, chunk_size)
        ]
        totals = [
            total
            for blobs in (texts, set(texts), set(chunks))
            for total in (len(blobs), sum(map(len, blobs)))
        ]
        if texts:
            yield repo_id, *totals, len(chunks), totals[3] - totals[5] - 8 * len(chunks)


def test_chunk_savings_matches_bytewise_rolling_hash_reference(spark, data_dir):
    assert_same_rows(
        queries.chunk_savings(spark, data_dir), reference_savings(Tables.read(data_dir))
    )


def test_insertion_into_long_text_adds_few_chunks(spark, tmp_path):
    text = random.Random(4).randbytes(400_000).hex() + "é" * 5_000
    tables = Tables(
        changes=[
            Change(1, "f", text),
            Change(2, "g", f"{text[:99]}inserted{text[99:]}"),
        ]
    )
    [row] = queries.chunk_savings(
        spark, tables.write(tmp_path), chunk_bytes=256
    ).collect()
    assert_same_rows([row], reference_savings(tables, 256))
    assert row.chunk_bytes < len(text) + 2_048


def reference_templates(tables: Tables):
    nodes = defaultdict(list)
    for file_key, content in brute_force.get_latest_contents(tables).items():
        is_log = file_key[1].encode().lower().endswith(b".log") and content
        for line_no, line in enumerate(
            content.removeprefix("\ufeff").split("\n") if is_log else [], start=1
        ):
            tokens = tuple(
                "<*>" if re.search("[0-9]", token) else token
                for token in re.findall("[^ \t\r]+", line)
            )
            nodes[len(tokens)].append((tokens, (*file_key, line_no)))
    nodes.pop(0, None)
    for level in range(3):
        parents, nodes = nodes, defaultdict(list)
        for node, lines in parents.items():
            counts = Counter(tokens[level : level + 1] for tokens, _ in lines)
            for line in lines:
                token = line[0][level : level + 1]
                nodes[
                    node,
                    token if counts[token] >= max(2, len(lines) / 100) else ("<*>",),
                ].append(line)
    for variants, locations in (zip(*lines) for lines in nodes.values()):
        template = " ".join(
            column[0] if len(set(column)) == 1 else "<*>" for column in zip(*variants)
        )
        yield template, len(variants), len(set(variants)), *min(locations)


def test_log_templates_matches_reference_prefix_tree(spark, sample_dir, empty_dir):
    for input_dir in (sample_dir, empty_dir):
        assert_same_rows(
            queries.log_templates(spark, input_dir),
            reference_templates(Tables.read(input_dir)),
        )


def test_log_templates_recovers_source_patterns(spark, tmp_path, either_plan):
    """The log messages and user names are synthetic test data."""
    rng = random.Random(5)
    patterns = [
        "<*> user <*> logged in",
        "<*> user <*> logged out from <*>",
        "disk <*> is full",
        "disk <*> was lost",
    ]

    def generate_value(_) -> str:
        return rng.choice([str(rng.random()), "".join(rng.choices("abcdefghé", k=12))])

    lines = [re.sub(r"<\*>", generate_value, pattern) for pattern in patterns * 60] + [
        "",
        " \t",
        "done",
        "done",
    ]
    logs = [
        Capture(n, f"{n}.LoG", "\ufeff" + "\r\n".join(lines[n::7]), repo_id=n % 2)
        for n in range(7)
    ]
    ignored = [
        Capture(7, "log", "a b"),
        Capture(8, "0.LoG", "replaced", day(-1), 0),
        Capture(9, "x.log", None),
    ]
    tables = Tables(captures=[*logs, logs[0], *ignored, Capture(10, None, "a")])
    templates = queries.log_templates(spark, tables.write(tmp_path)).collect()
    assert {row.template: row.n_lines for row in templates} == dict.fromkeys(
        patterns, 60
    ) | {"done": 2}
    assert_same_rows(templates, reference_templates(tables))
