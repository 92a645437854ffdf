"""Reference DuckDB SQL for the queries, used to validate results on data that fits on one machine.

Each statement is stored next to its query's code, reads the input tables through views of the same names, and
assumes the query's default arguments.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGES = ("jobs", "operators", "streaming")


def load_sql_statements() -> dict[str, str]:
    """Load SQL statements keyed by query name. Approximate, model-based and iterative queries have none."""
    files = sorted(
        file
        for package in _PACKAGES
        for file in Path(__file__).with_name(package).rglob("*.sql")
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
