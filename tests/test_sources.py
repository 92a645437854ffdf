"""Tests for input schema enforcement and the consistency guarantees of stored tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col, lit

from revlake import queries
from revlake.sources import stored
from revlake.sources.filesystem import SharedPath
from revlake.sources.inputs import CAPTURES, CHANGES, SchemaError
from revlake.sources.stored import KeyedTable, StoredTable
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import Capture, Change, Tables, add_file, day


def rewrite(file: Path, transform) -> None:
    pq.write_table(transform(pq.read_table(file)), file)


def cast_column(table: pa.Table, column: str, data_type: pa.DataType) -> pa.Table:
    return table.set_column(
        table.column_names.index(column), column, table[column].cast(data_type)
    )


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (queries.file_manifest_load, CAPTURES, Capture(1)),
        (queries.change_feed_load, CHANGES, Change(1)),
        (queries.daily_change_stream, CHANGES, Change(1)),
    ],
)
def test_missing_and_mistyped_columns_fail_before_any_write(
    spark, tmp_path, job, table, row
):
    rewrite(
        add_file(tmp_path, table, [row]),
        lambda data: cast_column(data.drop("content"), "repo_id", pa.string()),
    )
    with pytest.raises(
        SchemaError, match="repo_id is string, not bigint; content is missing"
    ):
        job(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    ("job", "table", "row"),
    [
        (queries.file_manifest_load, CAPTURES, Capture(1)),
        (queries.change_feed_load, CHANGES, Change(1)),
    ],
)
def test_load_fails_on_null_in_required_column(spark, tmp_path, job, table, row):
    add_file(tmp_path, table, [row, row._replace(repo_id=None)])
    with pytest.raises(SchemaError, match="some rows lack"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "table", "row_type"),
    [
        (queries.file_manifest_load, CAPTURES, Capture),
        (queries.change_feed_load, CHANGES, Change),
        (queries.current_files_merge, CHANGES, Change),
    ],
)
def test_schema_mismatch_in_later_file_fails_job_until_fixed(
    spark, tmp_path, job, table, row_type
):
    input_dir = Tables(captures=[Capture(1)], changes=[Change(1)]).write(
        tmp_path / "with space"
    )
    file = add_file(input_dir, table, [row_type(2, "g", "text")])
    store = tmp_path / "store"
    valid = pq.read_table(file)
    for name in table.schema.names:
        for invalid, error in [
            (valid.drop(name), "missing"),
            (valid.drop(name).append_column(name, [[1.5]]), "double"),
        ]:
            pq.write_table(invalid, file)
            with pytest.raises(SchemaError, match=f"{file.name}: {name} is {error}"):
                job(spark, input_dir, store=str(store))
    assert not store.exists()
    pq.write_table(valid.append_column("extra", [[1]]), file)
    assert_matches_sql(job(spark, input_dir, store=str(store)), job.__name__, input_dir)


@pytest.mark.parametrize("name", ["content", "committed_at", "repo_id"])
def test_stream_fails_on_missing_column_and_resumes_once_fixed(spark, tmp_path, name):
    add_file(tmp_path, CHANGES, [Change(1)])
    file = add_file(tmp_path, CHANGES, [Change(2, content="text")])
    store = str(tmp_path / "store")
    valid = pq.read_table(file)
    pq.write_table(valid.drop(name), file)
    with pytest.raises(Exception, match=f"{name} is missing"):
        queries.daily_change_stream(spark, str(tmp_path), store=store)
    pq.write_table(valid, file)
    assert_matches_sql(
        queries.daily_change_stream(spark, str(tmp_path), store=store),
        "daily_change_stream",
        tmp_path,
    )


def test_direct_parquet_read_of_stored_table_fails_instead_of_returning_stale_rows(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id long")
    for _ in range(2):
        table.replace(spark.range(3))
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_read_drops_extra_columns_and_preserves_utc_wall_clock_time(
    spark, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    file = add_file(tmp_path, CAPTURES, [Capture(7)])
    rewrite(
        file,
        lambda data: cast_column(
            data, "captured_at", pa.timestamp("us", "UTC")
        ).append_column("extra", [[1]]),
    )
    assert_same_rows(CAPTURES.read(spark, str(tmp_path)), [(7, 1, "f", "", day(0))])


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long, day date", partition_by=["day"])
    for _ in range(2):
        assert table.read().dtypes == [("id", "bigint"), ("day", "date")]
        assert table.read().isEmpty()
        table.append(table.read())


def test_failed_write_leaves_rows_and_progress_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2), {"step": 1})
    with pytest.raises(Exception, match="broken row"):
        table.append(
            spark.range(100).filter(assert_true(col("id") < 99, "broken row").isNull()),
            {"step": 2},
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.progress() == {"step": 1}


def test_replace_preserves_reader_snapshot_and_reports_unreferenced_directory(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "id long")
    table.append(spark.range(1), {"first": "done"})
    snapshot_df = table.read()
    table.replace(spark.range(5, 6), {"second": "done"})
    assert_same_rows(snapshot_df, [(0,)])
    assert_same_rows(table.read(), [(5,)])
    assert table.progress() == {"first": "done", "second": "done"}
    assert [Path(folder).parent.name for folder in table.unused_folders()] == [
        "commit_no=1"
    ]


def test_published_file_cannot_be_overwritten(spark, tmp_path):
    file = SharedPath(spark, str(tmp_path)) / "commit.json"
    file.publish_text("first")
    with pytest.raises(FileExistsError):
        file.publish_text("second")
    assert file.read_text() == "first"


@pytest.mark.parametrize(
    "layout",
    [{}, {"bucket_by": ["key"], "large_rows": True}],
    ids=["plain", "in buckets"],
)
def test_keyed_table_keeps_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(stored, "FOLDERS_PER_GENERATION", 2)
    schema = "key long, value long, text string"
    table = KeyedTable(
        spark, str(tmp_path), schema, key=["key"], write_once=["text"], **layout
    )
    expected = {}
    for step in range(9):
        key = [1, 2, None][step % 3]
        value = None if step == 7 else step
        text = None if key in expected else f"text of {key}"
        expected[key] = (key, value, f"text of {key}")
        table.append(
            spark.range(1).withColumns(
                {"key": lit(key), "value": lit(value), "text": lit(text)}
            )
        )
        assert_same_rows(table.read(), expected.values())

    assert table.versions().select("commit_no").distinct().count() == 2
    table.compact()
    assert_same_rows(table.versions().drop("commit_no"), expected.values())
