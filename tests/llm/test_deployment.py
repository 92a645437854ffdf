"""Test the operators under job conditions: with column pruning, and on executors without the package installed."""

from __future__ import annotations

import inspect
import shutil

import pytest

import corpus_pipeline
from revlake.llm import queries
from revlake.llm.tables import read_table
from tests.support.deployment import run_without_the_package_on_workers

QUERIES = [
    name
    for name, member in vars(queries).items()
    if inspect.getmodule(member) is queries
]


@pytest.fixture(scope="module")
def folder(sample_root, tmp_path_factory) -> str:
    """Copy the smallest sample tables to a temporary directory, reusing the pages table as the blocklist."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for file in (sample_root / "sf0.001").glob("*.parquet"):
        shutil.copyfile(file, tables_dir / file.name)
    shutil.copyfile(tables_dir / "pages.parquet", tables_dir / "blocklist.parquet")
    return str(tables_dir)


def assert_any_columns_can_be_read(df):
    full_rows, columns = df.collect(), df.columns
    assert full_rows
    for subset in (columns[:1], columns[:2], columns[::2], columns[1::2], columns[-1:]):
        projected_rows = sorted(repr(tuple(row)) for row in df.select(subset).collect())
        assert projected_rows == sorted(
            repr(tuple(row[name] for name in subset)) for row in full_rows
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_supports_column_pruning(spark, folder, name):
    assert_any_columns_can_be_read(getattr(queries, name)(spark, folder))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_supports_column_pruning(spark, folder, name, stage):
    assert_any_columns_can_be_read(
        stage(spark, read_table(spark, folder, "documents"), folder)
    )


def test_queries_run_without_package_on_workers(folder, tmp_path):
    disable_broadcast_code = (
        "from revlake.llm import decontamination; decontamination.BROADCAST_BYTES = 0"
    )
    run_without_the_package_on_workers(
        queries, QUERIES, folder, tmp_path, disable_broadcast_code
    )
