"""Tests for the search index, text store pruning and delta-encoded revision packs."""

from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from revlake import queries
from revlake.jobs import RevisionPack, SearchIndex, TextStore
from revlake.jobs.history_prune import LeftoverFoldersWarning, MissingTextError
from revlake.kernels.deltas import apply_delta, encode_delta
from revlake.plans import joins
from revlake.session import TABLE_BUCKETS_CONF
from revlake.sources import stored
from revlake.sources.inputs import CAPTURES, CHANGES
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.costs import recorded_steps, rows_scanned
from tests.support.stops import stopped_at_commit
from tests.support.tables import Capture, Change, Tables, add_file, day

# With a day 5 cutoff, three of these revisions expire, leaving two texts unreferenced.
HISTORY = Tables(
    captures=[Capture(1, "f", "freed"), Capture(2, "g", "é"), Capture(3, "h", "gone")],
    changes=[
        Change(11, "f", "é", day(2)),
        Change(12, "g", "", day(5)),
        Change(13, "h", change_type="delete"),
    ],
)


@pytest.fixture
def store(tmp_path) -> str:
    return str(tmp_path / "store")


def test_index_recovers_from_interruptions_and_lookup_scans_one_bucket(
    spark, awkward_dir, store, configure
):
    configure({TABLE_BUCKETS_CONF: "8"})
    for commit, published in [(3, False), (3, True), (3, False)]:
        with stopped_at_commit(commit, published=published):
            queries.search_index_merge(spark, awkward_dir, store=store)
    index_df = queries.search_index_merge(spark, awkward_dir, store=store, n_batches=1)
    assert_matches_sql(index_df, "search_index_merge", awkward_dir)

    index = SearchIndex(spark, store)
    index.sweep()
    assert index.postings.read().count() == index_df.count()
    with recorded_steps(spark) as steps:
        matches = index.look_up("STATIC").collect()
    assert 0 < len(matches) <= rows_scanned(steps, "postings") < index_df.count() / 2
    assert_same_rows(matches, index_df.filter("word = 'static'"))


def test_lookup_scans_small_fraction_of_postings_once_by_default(
    spark, sample_dir, store, configure
):
    configure({"spark.sql.shuffle.partitions": "4"})
    index_df = queries.search_index_merge(spark, sample_dir, store=store)
    index = SearchIndex(spark, store)
    n_postings = index.postings.read().count()
    for word in (
        index_df.groupBy("word").count().sort("count", "word").first().word,
        "static",
        "no such word",
    ):
        with recorded_steps(spark) as steps:
            matches = index.look_up(word).collect()
        [scan] = (step for step in steps if "/postings/" in step.description)
        assert len(matches) <= scan.n_rows < n_postings / 10
        assert_same_rows(matches, index_df.filter(col("word") == word))


def test_stale_posting_ratio_stays_bounded_over_twenty_batches(spark, tmp_path, store):
    rng, index, live = random.Random(0), SearchIndex(spark, store), {}
    for batch in range(20):
        file_ids = range(30) if batch in (0, 15) else rng.sample(range(30), 3)
        words = {
            file_id: rng.choices("aAbcdefgh", k=rng.randrange(9) * (batch != 15))
            for file_id in file_ids
        }
        live |= {
            file_id: {word.lower() for word in file_words}
            for file_id, file_words in words.items()
        }
        changes = [
            Change(100 * batch + n, f"f{n}", " ".join(words[n]), day(batch), day(batch))
            for n in file_ids
        ]
        index.merge_changes(
            spark.read.schema(CHANGES.schema).parquet(
                str(add_file(tmp_path, CHANGES, changes))
            )
        )
        assert index.postings.read().count() <= 1.5 * sum(map(len, live.values()))
    assert_same_rows(
        index.read().select("path", "word"),
        [(f"f{n}", word) for n in live for word in live[n]],
    )


def test_merge_and_sweep_shuffle_files_but_not_postings(spark, tmp_path, store):
    text = " ".join(f"w{n}" for n in range(100))
    captures = [Capture(n, f"f{n}", f"gone {text}") for n in range(20)]
    changes = [Change(n, f"f{19 - n}", f"W7\n\n{text} w7", day(2)) for n in range(20)]
    input_dir = Tables(captures=captures, changes=changes).write(tmp_path / "tables")
    with recorded_steps(spark) as steps:
        index_df = queries.search_index_merge(spark, input_dir, store=store)
    assert max(step.n_rows for step in steps if step.kind == "Exchange") <= len(
        captures
    ) + len(changes)
    assert SearchIndex(spark, store).postings.read().count() == 2_000
    expected = [
        (f"w{w}", 1, f"f{n}", *((3, 1) if w == 7 else (1, 3)))
        for w in range(100)
        for n in range(20)
    ]
    assert_same_rows(index_df, expected)


def test_sweep_is_exact_when_bitmap_filter_is_saturated(
    spark, tmp_path, store, monkeypatch, either_plan
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    captures = [Capture(n, f"f{n}", "old") for n in range(200)]
    changes = [Change(n, f"f{n}", "new", day(2)) for n in range(150)]
    queries.search_index_merge(
        spark, Tables(captures=captures, changes=changes).write(tmp_path), store=store
    )
    postings = SearchIndex(spark, store).postings.read().select("word", "revision_id")
    assert_same_rows(postings, [("new" if n < 150 else "old", n) for n in range(200)])


def test_lookup_scans_one_bucket_of_indexed_files_after_compaction(
    spark, tmp_path, store, configure
):
    configure({TABLE_BUCKETS_CONF: "8"})
    tables = Tables(
        captures=[Capture(n, f"f{n}", f"w{n}") for n in range(400)],
        changes=[Change(1, "f1", "", day(2))],
    )
    queries.search_index_merge(spark, tables.write(tmp_path), store=store)
    configure({TABLE_BUCKETS_CONF: "11"})
    index = SearchIndex(spark, store)
    index.table.compact()
    with recorded_steps(spark) as steps:
        assert_same_rows(index.look_up("w7"), [("w7", 1, "f7", 1, 1)])
    assert 0 < rows_scanned(steps, "indexed_files") < 100
    assert_same_rows(index.look_up("w1"), [])


def test_table_skips_pages_by_sort_key_and_rebuckets_by_size_on_rewrite(
    spark, store, monkeypatch
):
    table = stored.StoredTable(
        spark, store, "id long", bucket_by=["id"], sort_by=["id"]
    )
    table.append(spark.range(100_000).sort(F.hash("id")))
    with recorded_steps(spark) as steps:
        assert_same_rows(table.read_equal(id=lit(7)), [(7,)])
    assert rows_scanned(steps) < 5_000
    monkeypatch.setattr(stored, "BUCKET_BYTES", 50_000)
    table.replace(table.read())
    assert len({Path(file).parent for file in table.read().inputFiles()}) > 5
    assert_same_rows(table.read_equal(id=lit(7)), [(7,)])


def read_values_on_disk(store, column, leaving_out=()):
    """Read a column's sorted values directly from the Parquet files, including files no table references."""
    files = (
        file
        for file in Path(store).rglob("*.parquet")
        if str(file.parent) not in leaving_out
    )
    return sorted(
        row[column]
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
        if column in row
    )


def test_prune_deletes_unreferenced_texts_and_expired_revisions_from_disk(
    spark, tmp_path, store
):
    queries.history_prune(
        spark, HISTORY.write(tmp_path / "tables"), store=store, keep_from=day(5)
    )
    assert read_values_on_disk(store, "content") == ["", "é"]
    assert read_values_on_disk(store, "revision_id") == [2, 11, 12]


@pytest.mark.parametrize(
    ("commit", "published"),
    [(1, False), (2, True), (3, True), (4, False), (5, False), (5, True)],
)
def test_resumed_prune_deletes_expired_data_or_reports_leftover_directories(
    spark, tmp_path, store, recwarn, commit, published
):
    input_dir = HISTORY.write(tmp_path / "tables")
    with stopped_at_commit(commit, published=published):
        queries.history_prune(spark, input_dir, store=store, keep_from=day(5))
    assert_same_rows(
        queries.history_prune(spark, input_dir, store=store, keep_from=day(5)),
        [(1, 3, 3, 2, 2, 2, 9)],
    )
    reported = " ".join(
        str(w.message) for w in recwarn if w.category is LeftoverFoldersWarning
    ).split()
    assert bool(reported) == ((commit, published) not in [(1, False), (5, True)])
    assert read_values_on_disk(store, "content", leaving_out=reported) == ["", "é"]
    assert read_values_on_disk(store, "revision_id", leaving_out=reported) == [
        2,
        11,
        12,
    ]


def test_prune_deletes_nothing_when_retained_revision_is_missing_text(
    spark, tmp_path, store
):
    input_dir = HISTORY.write(tmp_path / "tables")
    job = TextStore(spark, store)
    job.load(CAPTURES.read(spark, input_dir), CHANGES.read(spark, input_dir))
    job.texts.replace(job.texts.read().filter("content != 'é'"))
    with pytest.raises(MissingTextError):
        job.prune(day(5))
    assert (job.revisions.read().count(), job.texts.read().count()) == (6, 3)


@pytest.mark.filterwarnings("ignore:remove what earlier runs left")
def test_prune_retains_snapshot_at_cutoff_after_repeated_interruptions(
    spark, run, store
):
    rows = {
        "captures": [
            Capture(1, "f", "freed"),
            Capture(2, "g", "é"),
            Capture(3, "h", "gone"),
        ],
        "changes": [
            Change(1, "f", "é", day(2)),
            Change(2, "g", "", day(5)),
            Change(3, "h", change_type="delete"),
        ],
    }
    for _ in range(4):
        with stopped_at_commit(2):
            run(queries.history_prune, **rows, store=store, keep_from=day(5))
    assert run(queries.history_prune, **rows, store=store, keep_from=day(5)) == [
        (1, 3, 3, 2, 2, 2, 9)
    ]
    job = TextStore(spark, store)
    assert_same_rows(job.texts.read().select("content"), [("é",), ("",)])

    job.texts.replace(job.texts.read().filter("content != ''"))
    with pytest.raises(MissingTextError):
        job.prune(day(5))


@given(
    *[
        st.lists(
            st.sampled_from([b"", b"\0", b"a", b"ab" * 90, bytes(range(200))]),
            max_size=8,
        ).map(b"".join)
    ]
    * 2
)
def test_delta_encoding_round_trips(base, target):
    assert apply_delta(base, encode_delta(base, target)) == target


def assert_valid_pack(rows, tables):
    texts = {
        (*file_key, revision_no): text
        for file_key, history in brute_force.build_file_histories(tables).items()
        for revision_no, text in enumerate(
            (r.content.encode() for r in history if r.lines), start=1
        )
    }
    expected = [
        (*key, len(text), hashlib.sha256(text).hexdigest())
        for key, text in texts.items()
    ]
    assert_same_rows([(*row[:3], row.n_bytes, row.sha256) for row in rows], expected)
    depths = {row[:3]: row.depth for row in rows}
    for row in rows:
        assert row.depth == depths.get((*row[:2], row.base_revision_no), -1) + 1 <= 50
        assert row.stored_bytes <= row.n_bytes
    prefix_lens = [
        len(os.path.commonprefix([text, texts.get((*k[:2], k[2] - 1), b"")]))
        for k, text in texts.items()
    ]
    assert (
        sum(row.n_bytes - row.stored_bytes for row in rows)
        >= sum(n for n in prefix_lens if n >= 32) / 2
    )


def test_pack_reconstructs_every_revision(spark, data_dir):
    assert_valid_pack(
        queries.revision_pack(spark, data_dir).collect(), Tables.read(data_dir)
    )


def test_packs_long_history_once_in_short_delta_chains_and_detects_corruption(
    spark, tmp_path, store, either_plan
):
    tables = Tables(
        changes=[
            Change(n, "f", "a growing text\n" * (n + 5), day(n)) for n in range(180)
        ]
    )
    input_dir = tables.write(tmp_path)
    with stopped_at_commit(1):
        queries.revision_pack(spark, input_dir, store=store)
    rows = queries.revision_pack(spark, input_dir, store=store).collect()
    assert_valid_pack(rows, tables)
    assert sum(row.depth == 0 for row in rows) < 10

    job = RevisionPack(spark, store)
    corrupted = when(col("revision_no") == 7, concat("payload", lit(b"!"))).otherwise(
        col("payload")
    )
    job.table.replace(job.table.read().withColumn("payload", corrupted))
    with pytest.raises(Exception, match="revision 7 of f in repository 1 is damaged"):
        job.read().count()
