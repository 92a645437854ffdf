"""Tests for scratch directory handling and the CLI."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import SparkFiles
from pyspark.errors import AnalysisException

from revlake import queries
from revlake.cli import main
from revlake.session import CHECKPOINT_DIR_CONF, new_scratch_path, materialize
from tests.support.compare import assert_same_rows
from tests.support.deployment import run_without_the_package_on_workers
from tests.support.tables import Change, Tables, day


def make_session_without_scratch_dir(master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    checkpoints_before = set(checkpoint_dir.rglob("rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.rglob("rdd-*")) - checkpoints_before
    assert df.count() == 3
    assert Path(new_scratch_path(spark, "job")).parent == checkpoint_dir


def test_planning_stays_fast_after_many_checkpointed_joins(spark):
    df = spark.range(0, 5, numPartitions=1)
    for _ in range(35):
        df = materialize(df.join(df.toDF("id"), "id"))
    assert df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(make_session_without_scratch_dir(master), "job")


@pytest.mark.parametrize(
    ("name", "needs_folder"), [("line_blame", False), ("folder_checksums", True)]
)
def test_checkpoint_dir_requirement_is_independent_of_data_size(
    spark, awkward_dir, either_plan, monkeypatch, name, needs_folder
):
    checkpointed = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "checkpoint",
        lambda df: checkpointed.append(df) or df.limit(0),
    )
    getattr(queries, name)(spark, awkward_dir)
    assert bool(checkpointed) == needs_folder


def test_local_mode_scratch_dir_defaults_to_spark_files_root(spark):
    scratch_path = new_scratch_path(make_session_without_scratch_dir("local[2]"), "job")
    assert Path(scratch_path).parent == Path(SparkFiles.getRootDirectory())


def test_python_udf_queries_run_without_package_installed_on_workers(
    sample_root, tmp_path
):
    query_names = [
        "activity_shifts",
        "change_line_diff",
        "chunk_savings",
        "edited_moves",
        "file_centrality",
    ]
    query_names += [
        "folder_checksums",
        "history_rewrite",
        "path_collisions",
        "revert_preview",
        "revision_pack",
    ]
    run_without_the_package_on_workers(
        queries, query_names, str(sample_root / "sf0.001"), tmp_path
    )


def test_cli_passes_typed_options_and_never_overwrites_output(spark, tmp_path):
    input_dir = Tables(
        changes=[Change(1, "f", "abc", day(3)), Change(2, "g", "", day(4))]
    ).write(tmp_path / "tables")
    output = str(tmp_path / "result")
    argv = [
        "snapshot_diff",
        input_dir,
        "--old-at",
        "2025-01-02",
        "--new-at",
        "2025-01-03T12:00",
        "--output",
        output,
    ]
    main(argv)
    assert_same_rows(spark.read.parquet(output), [(1, "f", "added", None, 3)])
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
