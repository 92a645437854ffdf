"""A delta-encoded archive of every revision's content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    floor,
    format_string,
    length,
    lit,
    sha2,
    struct,
    when,
)

from revlake.functions.text import byte_count, digest
from revlake.jobs.batches import compute_input_fingerprints
from revlake.kernels.deltas import binary_delta, decode_sorted_deltas
from revlake.model import FILE_KEY, REVISION_ORDER, revisions
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import (
    along_timelines,
    previous_row,
    row_number,
    running_max,
)
from revlake.sources.stored import StoredTable

# Upper bound on the number of deltas applied to reconstruct a revision.
MAX_DEPTH = 50

_SCHEMA = "repo_id long, path string, revision_no long, is_whole boolean, payload binary, source_digest binary"


class RevisionPack:
    """An archive under ``store`` of all revisions with non-null content, numbered per file.

    A *chain* is a full snapshot and the deltas that follow it. Each complete group of :data:`MAX_DEPTH` / 2 revisions
    starts a chain at the revision whose delta saves the least space. This bounds the chain depth at a small cost in
    compression, without a sequential scan of each file's history.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.table = StoredTable(spark, f"{store}/pack", _SCHEMA)

    def pack(self, captures: DataFrame, changes: DataFrame) -> None:
        """Rebuild the archive from the given input, unless it was already built from the same input."""
        progress = compute_input_fingerprints(captures, changes)
        if not self.table.has_noted(progress):
            self.table.replace(
                _delta_encode_revisions(
                    revisions(captures, changes).dropna(subset="content")
                ),
                progress,
            )

    def read(self) -> DataFrame:
        """Return each revision with its ``content`` reconstructed from the archive alone.

        The read fails if the reconstructed content does not match the SHA-256 of its source.
        """
        revision_no = col("revision_no")
        archive_df = self.table.read().withColumns(
            {
                "opens_at": when(col("is_whole"), revision_no),
                "stored_bytes": byte_count(col("payload")),
            }
        )
        chains_df = along_timelines(
            archive_df, FILE_KEY, ["revision_no"], chain=running_max("opens_at")
        )
        sorted_df = chains_df.repartition(*FILE_KEY, "chain").sortWithinPartitions(
            *FILE_KEY, revision_no
        )
        error_message = format_string(
            "revision %d of %s in repository %d is damaged",
            revision_no,
            "path",
            "repo_id",
        )
        is_valid = assert_true(
            digest(col("payload")) == col("source_digest"), error_message
        ).isNull()
        decoded_df = decode_sorted_deltas(sorted_df).filter(is_valid)
        return decoded_df.select(
            *FILE_KEY,
            revision_no,
            when(~col("is_whole"), revision_no - 1).alias("base_revision_no"),
            (revision_no - col("chain")).cast("int").alias("depth"),
            "stored_bytes",
            byte_count(col("payload")).alias("n_bytes"),
            sha2("payload", 256).alias("sha256"),
            col("payload").cast("string").alias("content"),
        )


def _delta_encode_revisions(revisions_df: DataFrame) -> DataFrame:
    with_base_df = along_timelines(
        revisions_df,
        FILE_KEY,
        REVISION_ORDER,
        row_weight=TEXT_WEIGHT,
        revision_no=row_number(),
        base=previous_row("content"),
    )
    content = col("content").cast("binary")
    delta = col("delta")
    group_size = MAX_DEPTH // 2
    bytes_saved = coalesce(length(content) - length(delta), lit(0))
    window = Window.partitionBy(*FILE_KEY, floor((col("revision_no") - 1) / group_size))
    has_min_savings = F.min(struct(bytes_saved, "revision_no")).over(window)[
        "revision_no"
    ] == col("revision_no")
    return (
        with_base_df.withColumn(
            "delta", binary_delta(col("base.content").cast("binary"), content)
        )
        .withColumn(
            "is_whole",
            (bytes_saved <= 0)
            | (has_min_savings & (count("*").over(window) == group_size)),
        )
        .withColumns(
            {
                "payload": when(col("is_whole"), content).otherwise(delta),
                "source_digest": digest(content),
            }
        )
    )
