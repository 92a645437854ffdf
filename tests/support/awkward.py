"""Generate small tables covering many edge cases. All names and text, including malformed values, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.support.tables import Capture, Change, Document, Repo, Tables, day

VALID_PATHS = [
    *(
        "a",
        "a.txt",
        "a/b",
        "a/b.c/d",
        "a0",
        "a-b/c",
        "A.TXT",
        " a",
        "x.",
        ".hidden",
        "x.tar.GZ",
        "x.É",
        "a/.../b",
    ),
    *(
        "README.md",
        "readme.MD",
        "docs/README.md",
        "readme.md\n",
        "back\\slash",
        "～",
        "\U0001f600",
        "数/据.txt",
    ),
    *("café", "cafe\u0301", "CAFÉ", "straße", "STRASSE", "d/" * 45 + "deep"),
]
INVALID_PATHS = [None, "", "/", "/a", "a/", "a//b", "./a", "a/..", ".."]

LINES = [
    *(
        "",
        "",
        " ",
        "\r",
        "\t text \t",
        "text",
        "other",
        "数据 \U0001f600",
        "\ufeff",
        "a\u2028v9.9",
        "a\x85",
        "\x0b",
    ),
    *(
        "v1.9",
        "v1.10",
        " V01.010\r",
        "\tv2.0 ",
        "v0.0",
        "v999999999.999999999",
        "\ufeffv3.1",
        "v3.1\rv3.2",
    ),
    *(
        "v1",
        "v1.",
        "v1.2.3",
        "v1.2-rc",
        "v1234567890.1",
        "v١.٢",
        "\u00a0v4.0",
        "v4.0\x85",
    ),
    *(
        "# Title",
        " #  Spaced title \r",
        "#",
        "# \t",
        "#tag",
        "## Sub",
        "#\tTab",
        "# # Twice",
    ),
    *(
        "static",
        "STATIC static_ x.Static(static)",
        "nonstatic static1",
        "éstaticé\r\r",
        "ſtatic",
    ),
]

# Covers month boundaries, default report timestamps and the hours around a daylight saving time transition.
TIMESTAMPS = [
    *(
        datetime(1970, 1, 1),
        day(-2),
        day(0),
        day(20),
        datetime(2025, 2, 1),
        datetime(2025, 3, 9, 2),
    ),
    *(
        datetime(2025, 5, 1),
        datetime(2025, 5, 20),
        datetime(2025, 6, 1),
        datetime(2025, 6, 29),
        datetime(2025, 9, 1),
    ),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (-1800, -1, -0.5, 0, 0, 0, 1, 1799, 1800, 3599, 5400)
]


def make_edge_case_tables(seed: int) -> Tables:
    """Generate edge-case tables skewed toward repository 1 and its file ``a.txt``.

    Repository 5 has no files, and repository IDs 6 and -7 are missing from ``repos``.
    """
    rng = random.Random(seed)

    def sample_text() -> str:
        lines = rng.choices(LINES, k=rng.randrange(9))
        return rng.choice(["", "", "\ufeff"]) + rng.choice(
            ["\n", "\n", "\n", "\r\n", "\r"]
        ).join(lines)

    shared_contents = [None, "", *(sample_text() for _ in range(4))]

    def sample_content() -> str | None:
        return rng.choice(shared_contents) if rng.random() < 0.4 else sample_text()

    def sample_repo_id() -> int:
        return rng.choice([1, 1, 1, 1, 2, 3, 4, 6, -7])

    def sample_path() -> str | None:
        return rng.choice(
            rng.choices([["a.txt"], VALID_PATHS, INVALID_PATHS], weights=[2, 7, 1])[0]
        )

    def add_duplicates_and_shuffle(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 15
        return rng.sample(rows, len(rows))

    captures = [
        Capture(
            file_id,
            sample_path(),
            sample_content(),
            day(rng.choice([-2, -1, 0])),
            sample_repo_id(),
        )
        for file_id in rng.sample(range(400), 220)
    ]

    changes = []
    change_ids = iter(rng.sample(range(2000), 2000))
    for _ in range(150):
        committed_at = (
            None
            if rng.random() < 0.05
            else rng.choice(TIMESTAMPS) + rng.choice(TIME_OFFSETS)
        )
        pushed_at = rng.choice(TIMESTAMPS[3:-1]) + rng.choice(TIME_OFFSETS)
        repo_id = sample_repo_id()
        for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 8])):
            change_type = rng.choice(
                ["add", "delete"] * 4 + ["edit"] * 20 + [None, "", "DELETE", "edit "]
            )
            changes.append(
                Change(
                    next(change_ids),
                    sample_path(),
                    sample_content(),
                    committed_at,
                    pushed_at,
                    change_type,
                    repo_id,
                )
            )

    def make_move_candidate(change: Change) -> Change:
        """Resample from a few commits, paths and contents so that many deletes and adds match as file moves."""
        commit_time = day(rng.randrange(12))
        return change._replace(
            path=change.path and rng.choice(VALID_PATHS[16:24]),
            content=rng.choice([None, "", "", "text", "text", "text"]),
            committed_at=change.committed_at and commit_time,
            pushed_at=rng.choice([commit_time] * 9 + [day(30)]),
            change_type=rng.choice(
                ["add", "delete", "add", "delete", change.change_type]
            ),
            repo_id=min(change.repo_id, 1),
        )

    return Tables(
        repos=[
            Repo(1, "ann"),
            Repo(2, "ann"),
            Repo(3, "Ann"),
            Repo(4, None),
            Repo(5, "bo"),
        ],
        captures=add_duplicates_and_shuffle(captures),
        changes=add_duplicates_and_shuffle(changes),
        documents=[
            Document(doc_id, rng.choice([None, "", "web", "Web"]), sample_content())
            for doc_id in range(40)
        ],
        branch_changes=add_duplicates_and_shuffle(
            [make_move_candidate(change) for change in changes]
        ),
    )
