"""An inverted index from each word to the current files that contain it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from revlake.functions.text import ascii_lower, split_lines
from revlake.jobs.merge import RevisionMerge
from revlake.model import FILE_KEY, REVISION_ORDER, REVISION_SCHEMA
from revlake.plans.joins import KeyFilter, without
from revlake.plans.latest import get_latest_by_key
from revlake.session import default_settings, materialize
from revlake.sources.stored import KeyedTable, StoredTable

# Maximum fraction of stored postings that may be outdated.
MAX_OUTDATED_RATIO = 1 / 3

_WORD_BUCKETS = 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"
_REVISION_KEY = ["is_change", "revision_id"]
_FILES_SCHEMA = f"{REVISION_SCHEMA}, n_postings long, n_outdated long"
_POSTINGS_SCHEMA = "word string, is_change boolean, revision_id long, n_hits long, first_line_no long, file_bucket long"

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Each task sorts its postings, which are many times larger than its input text.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Lets a compaction task merge many small files into one.
    "spark.sql.files.openCostInBytes": "256k",
}


class SearchIndex(RevisionMerge):
    """An inverted index of each file's latest revision, stored under ``store``.

    A word is a sequence of letters, marks, decimal digits and underscores, with ASCII letters lowercased. *Postings*
    are bucketed and sorted by word and reference a revision. A separate files table tracks each file's latest revision,
    so updates are append-only and outdated postings are ignored on read. A batch that would push the outdated fraction
    above :data:`MAX_OUTDATED_RATIO` triggers a compaction that drops them. The amortized cost is at most two rewritten
    postings per outdated posting.

    Postings far outnumber files, so they are counted, sorted and written by the task that reads their text. Repository
    and path are joined from the files table only at read time. Each posting records its file's bucket in that table.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        files = KeyedTable(
            spark,
            f"{store}/indexed_files",
            _FILES_SCHEMA,
            FILE_KEY,
            bucket_by=FILE_KEY,
            keeps_buckets=True,
        )
        super().__init__(spark, store, files, accepts_path=isnotnull)
        layout = {
            "bucket_by": ["word"],
            "sort_by": ["word"],
            "least_buckets": _WORD_BUCKETS,
            "in_segments": True,
        }
        self.postings = StoredTable(
            spark, f"{store}/postings", _POSTINGS_SCHEMA, **layout
        )
        self._spark = spark

    def merge_captures(self, captures: DataFrame) -> None:
        with default_settings(self._spark, _WRITE_SETTINGS):
            self._post_last_batch()
            super().merge_captures(captures)

    def merge_changes(self, changes: DataFrame, n_batches: int = 1) -> None:
        with default_settings(self._spark, _WRITE_SETTINGS):
            self._post_last_batch()
            super().merge_changes(changes, n_batches)

    def read(self) -> DataFrame:
        """Return one row per word and file, with the occurrence count and the first matching line number."""
        return _join_postings_to_files(self.postings.read(), self.table.read())

    def look_up(self, word: str) -> DataFrame:
        """Return the :meth:`read` rows for one word. Eagerly scans the few postings pages that may contain it, once."""
        postings = materialize(self.postings.read_equal(word=ascii_lower(lit(word))))
        buckets = [
            row.file_bucket
            for row in postings.select("file_bucket").distinct().collect()
        ]
        # Postings written by an earlier version have a null file bucket.
        return _join_postings_to_files(
            postings,
            self.table.read() if None in buckets else self.table.read_buckets(buckets),
        )

    def sweep(self) -> None:
        """Compact the postings immediately, dropping the outdated ones."""
        with default_settings(self._spark, _WRITE_SETTINGS):
            self._post_last_batch()
            self.postings.replace(
                self._current_postings(), _counts_after_compaction(self._tallies())
            )

    def _updates(self, incoming_df: DataFrame) -> DataFrame:
        """Return each file's latest revision if newer than the indexed one, with added and outdated posting counts."""
        sort_key = struct(*REVISION_ORDER)
        versions_by_file = self.table.versions(
            near=incoming_df.select(*FILE_KEY)
        ).groupBy(*FILE_KEY)
        indexed_df = versions_by_file.agg(
            F.max(sort_key).alias("indexed"),
            max_by("n_postings", sort_key).alias("n_outdated"),
        )
        return (
            get_latest_by_key(incoming_df, FILE_KEY, REVISION_ORDER)
            .join(indexed_df, list(FILE_KEY), "left")
            .filter(col("indexed").isNull() | (sort_key > col("indexed")))
            .withColumn("content", ascii_lower(col("content")))
            .withColumn(
                "n_postings", array_size(array_distinct(_tokenize(col("content"))))
            )
        )

    def _merge(self, incoming_df: DataFrame, progress: Mapping[str, str]) -> None:
        super()._merge(incoming_df, progress)
        self._post_last_batch()

    def _post_last_batch(self) -> None:
        """Write the last batch's postings if missing. A crash between its two commits leaves them at most one batch behind."""
        progress = self.table.progress()
        if self.postings.has_noted(progress):
            return
        batch_df = self.table.read_last_commit().withColumn(
            "file_bucket", self.table.bucket()
        )
        counts = self._tallies()
        for name, increment in zip(counts, batch_df.groupBy().sum(*counts).first()):
            counts[name] += increment or 0
        if counts["n_outdated"] > MAX_OUTDATED_RATIO * counts["n_postings"]:
            self.postings.replace(
                self._current_postings().unionByName(_build_postings(batch_df)),
                progress | _counts_after_compaction(counts),
            )
        else:
            self.postings.append(_build_postings(batch_df), progress | counts)

    def _current_postings(self) -> DataFrame:
        """Drop most outdated postings at scan time with an approximate key filter, then exclude its false positives."""
        current_keys = materialize(self.table.read().select(*_REVISION_KEY))
        key_filter = KeyFilter(current_keys, _REVISION_KEY)
        false_positives = key_filter.passed(
            self.table.versions().select(*_REVISION_KEY)
        ).join(current_keys, _REVISION_KEY, "left_anti")
        return without(key_filter.passed(self.postings.read()), false_positives)

    def _tallies(self) -> dict[str, int]:
        """Return the total and outdated counts of stored postings."""
        progress = self.postings.progress()
        return {name: progress.get(name, 0) for name in ("n_postings", "n_outdated")}


def _counts_after_compaction(counts: Mapping[str, int]) -> dict[str, int]:
    return {"n_postings": counts["n_postings"] - counts["n_outdated"], "n_outdated": 0}


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _join_postings_to_files(postings: DataFrame, files: DataFrame) -> DataFrame:
    """Inner-join postings to ``files`` on the revision key to add the file key."""
    return postings.join(files, _REVISION_KEY).select(
        "word", *FILE_KEY, "n_hits", "first_line_no"
    )


def _build_postings(revisions: DataFrame) -> DataFrame:
    """Build one posting per word and revision. Hits are sorted, so each word's run starts with its first line number."""
    hits, run_starts = col("hits"), col("starts")

    def extract_line_hits(line: Column, index: Column) -> Column:
        return transform(
            _tokenize(line),
            lambda word: struct(word.alias("word"), (index + 1).alias("line_no")),
        )

    def mark_run_start(hit: Column, index: Column) -> Column:
        return when(~hit["word"].eqNullSafe(get(hits, index - 1)["word"]), index)

    def build_posting(start: Column, run_index: Column) -> Column:
        first_hit = get(hits, start)
        end = coalesce(get(run_starts, run_index + 1), array_size(hits))
        word = first_hit["word"].alias("word")
        first_line_no = first_hit["line_no"].alias("first_line_no")
        return struct(word, (end - start).alias("n_hits"), first_line_no)

    return (
        revisions.withColumn(
            "hits",
            sort_array(
                flatten(transform(split_lines(col("content")), extract_line_hits))
            ),
        )
        .withColumn("starts", array_compact(transform(hits, mark_run_start)))
        .select(
            *_REVISION_KEY, "file_bucket", inline(transform(run_starts, build_posting))
        )
    )
