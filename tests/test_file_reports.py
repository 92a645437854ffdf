"""Example-based tests for the reports on captured files."""

from __future__ import annotations

from hashlib import sha256

import pytest

from revlake import queries
from revlake.operators import files
from tests.support import brute_force
from tests.support.tables import Capture, Document, Repo, Tables, day


def test_text_inventory_counts_line_feeds_and_utf8_bytes(run):
    texts = {
        "a": "x\ny",
        "b": "x\n",
        "c": "x\r\ny",
        "d": "数据",
        "e": "",
        "f": None,
        None: "x",
    }
    documents = [Document(doc_id, *item) for doc_id, item in enumerate(texts.items())]
    assert run(queries.text_inventory, documents=documents) == [
        (None, 1, 1, 1),
        ("a", 1, 2, 3),
        ("b", 1, 2, 2),
        ("c", 1, 2, 4),
        ("d", 1, 1, 6),
        ("e", 1, 1, 0),
        ("f", 1, 0, 0),
    ]


@pytest.mark.parametrize(
    ("scale", "totals"),
    [("sf0.001", (200, 1_829, 495_892)), ("sf0.1", (10_000, 95_513, 25_413_332))],
)
def test_text_inventory_of_the_sample_corpus(spark, sample_root, scale, totals):
    inventory = queries.text_inventory(spark, str(sample_root / scale))
    assert tuple(inventory.groupBy().sum().first()) == totals


def test_repo_inventory_uses_latest_capture_and_includes_empty_and_unlisted_repos(run):
    captures = [
        Capture(9, "a", "captured first, under a greater id", day(-1)),
        Capture(1, "a", "same second, lesser id"),
        *[Capture(2, "a", "x\ny")] * 2,
        Capture(3, "logo", None),
        Capture(4, None, "not a file"),
        Capture(5, "a", "", repo_id=3),
    ]
    assert run(queries.repo_inventory, repos=[Repo(1), Repo(2)], captures=captures) == [
        (1, "owner", "name", 2, 1, 2, 3),
        (2, "owner", "name", 0, 0, 0, 0),
        (3, None, None, 1, 1, 1, 0),
    ]


def test_folder_inventory_does_not_normalize_paths(run):
    captures = [
        Capture(1, "a//b", "x"),
        Capture(2, "a/", None),
        Capture(3, "/c", "yy\n"),
    ]
    assert run(queries.folder_inventory, captures=captures) == [
        (1, "", 0, 3, 0, 3, 4),
        (1, "/", 1, 1, 1, 2, 3),
        (1, "a/", 1, 2, 1, 1, 1),
        (1, "a//", 2, 1, 1, 1, 1),
    ]


def test_folder_checksum_sorts_entries_in_byte_order_with_trailing_slash_on_folders(
    run,
):
    def checksum(text):
        return sha256(text.encode()).hexdigest()

    subfolder_checksum = checksum("- x\n")
    root_checksum = checksum(
        f"{checksum('1')} a\n{checksum('2')} a.txt\n{subfolder_checksum} a/\n{checksum('')} a0\n"
    )
    captures = [
        Capture(1, "a", "1"),
        Capture(2, "a.txt", "2"),
        Capture(3, "a/x", None),
        Capture(4, "a0", ""),
    ]
    captures += [Capture(5, "a/../y"), Capture(6, "x", None, repo_id=2)]
    assert run(queries.folder_checksums, captures=captures) == [
        (1, "", 4, root_checksum),
        (1, "a/", 1, subfolder_checksum),
        (2, "", 1, subfolder_checksum),
    ]


def test_folder_checksums_handles_wide_and_deeply_nested_folders(run, as_on_a_cluster):
    paths = [
        f"{'d/' * depth}{name}{'/x' * (name % 3)}"
        for depth in (0, 3, 60)
        for name in range(40)
    ]
    captures = [
        Capture(file_id, path, str(file_id)) for file_id, path in enumerate(paths)
    ]
    expected = sorted(brute_force.folder_checksums(Tables(captures=captures)))
    assert run(queries.folder_checksums, captures=captures) == expected


def test_size_percentiles_stay_accurate_when_sketches_are_compressed_and_merged(
    spark, as_on_a_cluster
):
    captures = spark.range(0, 600_000, numPartitions=8).selectExpr(
        "id AS file_id",
        "1 AS repo_id",
        "id || '.TXT' AS path",
        "space(int(id % 3000)) AS content",
        "timestamp_ntz'2025-01-01' AS captured_at",
    )
    extension, n_files, *estimates, max_bytes = files.file_size_percentiles(
        captures
    ).first()
    assert (extension, n_files, max_bytes) == ("txt", 600_000, 2_999)
    assert estimates == pytest.approx([1_499, 2_699, 2_969], abs=3)


def test_version_labels_uses_nearest_preceding_text_and_ignores_partial_matches(run):
    text = "\ufeffv1.0\r\n  first \r\n\r\nV02.010\r\n\tv2.9\r\nv3\r\nv3.1-rc\r\nv3.1"
    assert run(queries.version_labels, captures=[Capture(1, "f", text)]) == [
        (1, "f", 1, 1, 0, None),
        (1, "f", 4, 2, 10, "first"),
        (1, "f", 5, 2, 9, "first"),
        (1, "f", 8, 3, 1, "v3.1-rc"),
    ]


def test_version_summary_compares_versions_numerically(run):
    captures = [
        Capture(1, "f", "v4.9\nv4.10\nV04.010\nv3.99"),
        Capture(2, "unlabelled", "v4"),
    ]
    assert run(queries.file_version_summary, captures=captures) == [
        (1, "f", 4, 3, 4, 10, 1)
    ]


def test_readme_catalog_uses_latest_root_readme_ignoring_case(run):
    captures = [
        Capture(1, "README.md", "# Old\nold"),
        Capture(
            2,
            "Readme.MD",
            "\ufeff# \r\n## Sub\r\n about it \r\n  #   Title\t\r\n# Second",
        ),
        Capture(3, "README.md", "# Old", repo_id=2),
        Capture(4, "readme.md", None, repo_id=2),
        Capture(5, "docs/README.md", "# Nested", repo_id=3),
    ]
    assert run(
        queries.readme_catalog, repos=[Repo(1), Repo(2), Repo(3)], captures=captures
    ) == [
        (1, "name", "Readme.MD", "Title", "about it"),
        (2, "name", "readme.md", None, None),
        (3, "name", None, None, None),
    ]


def test_path_collisions_uses_default_unicode_casing_and_normalization(
    run, either_plan
):
    groups = {
        ("case", "abc"): ["ABC", "AbC", "Abc", "aBC", "aBc", "abc"],
        ("case", "οδος"): ["ΟΔΟΣ", "οδος"],
        ("case", "i\u0307"): ["İ", "i\u0307"],
        ("unicode_form", "é"): ["é", "e\u0301"],
        ("both", "ü"): ["Ü", "u\u0308"],
    }
    paths = [path for members in groups.values() for path in members] + [
        "straße",
        "STRASSE",
        "once",
        "once",
    ]
    captures = [Capture(file_id, path) for file_id, path in enumerate(paths)] + [
        Capture(99, "ONCE", repo_id=2)
    ]
    assert run(queries.path_collisions, captures=captures) == sorted(
        (1, path, normalized, len(members), kind)
        for (kind, normalized), members in groups.items()
        for path in members
    )


def test_line_ending_audit_prefers_crlf_over_cr_on_ties_and_never_picks_mixed(run):
    texts = ["\ufeffa\r\nb", "a\r", "a\r\r\n", "\n\r", "", None]
    captures = [
        Capture(file_id, str(file_id), text) for file_id, text in enumerate(texts)
    ]
    assert run(
        queries.line_ending_audit, captures=[*captures, Capture(9, "f", "x", repo_id=2)]
    ) == [
        (1, "cr", 1, 0, 0, False),
        (1, "crlf", 1, 1, 1, True),
        (1, "mixed", 2, 0, 0, False),
        (1, "none", 1, 0, 0, False),
        (2, "none", 1, 0, 1, False),
    ]


def test_code_search_matches_whole_words_in_the_latest_capture_only(run):
    captures = [
        Capture(1, "f", "\ufeffStatic static\r\nstatic_ nonstatic\r\r\néSTATIC\n"),
        Capture(2, "rewritten", "static"),
        Capture(3, "rewritten", "dynamic"),
    ]
    assert run(queries.code_search, captures=captures) == [
        (1, "f", 1, "Static static", 2, None, "static_ nonstatic\r"),
        (1, "f", 3, "éSTATIC", 1, "static_ nonstatic\r", ""),
    ]


@pytest.mark.parametrize("word", ["a.b(\\E)", "\U0001f600.\U0001f600"])
def test_code_search_treats_search_term_as_literal(run, word):
    text = "\n".join([word, word.replace(".", "x"), f"x{word}"])
    assert [
        row[2]
        for row in run(
            queries.code_search, captures=[Capture(1, "f", text)], word=word.upper()
        )
    ] == [1]


def test_very_long_content_is_not_truncated(run):
    captures = [
        Capture(1, "f", "static x\nv1.0\n" * 30_000 + " " * 200_000 + "static\nv2.0")
    ]
    assert run(queries.code_search, captures=captures)[-1][2] == 60_001
    assert run(queries.version_labels, captures=captures)[-1] == (
        1,
        "f",
        60_002,
        2,
        0,
        "static",
    )
    assert run(queries.file_version_summary, captures=captures) == [
        (1, "f", 30_001, 2, 2, 0, 0)
    ]
