"""Assertions for comparing query results regardless of row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from revlake import plain_sql
from revlake.sources.inputs import BRANCH_CHANGES, CAPTURES, CHANGES, DOCUMENTS, REPOS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing: {missing[:5]}, unexpected: {unexpected[:5]}"


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the reference SQL for ``query_name``."""
    with duckdb.connect() as connection:
        for table in (REPOS, CAPTURES, CHANGES, DOCUMENTS, BRANCH_CHANGES):
            table_path = Path(data_dir, table.file_name)
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM '{files}'"
                )
        expected = connection.sql(plain_sql.load_sql_statements()[query_name])
        types = [str(column_type).lower() for column_type in expected.types]
        assert result_df.dtypes == list(
            zip(
                expected.columns,
                (_SPARK_TYPE_NAMES.get(dtype, dtype) for dtype in types),
            )
        )
        assert_same_rows(result_df, expected.fetchall())
