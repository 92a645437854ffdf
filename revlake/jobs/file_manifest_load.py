"""Load raw captures into a files table, with a manifest that records the status of every capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from revlake.functions.text import byte_count, line_count, sha256_hex
from revlake.jobs.batches import get_pending_capture_batches
from revlake.jobs.validation import capture_rejection_reason
from revlake.model import CAPTURE_ORDER, FILE_KEY
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, next_row
from revlake.sources.inputs import CAPTURES
from revlake.sources.stored import StoredTable

_SCHEMA = """
    file_id long, repo_id long, path string, content string, captured_at timestamp_ntz,
    status string, n_lines long, n_bytes long, sha256 string, section string
"""


class FileLoad:
    """Maintains the ``files``, ``quarantine`` and ``manifest`` of a single load under ``store``.

    All three are partitions written in one commit, so they stay consistent and content is read and shuffled once.
    """

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.table = StoredTable(
            spark, f"{store}/file_load", _SCHEMA, partition_by=["section"]
        )

    def load(self, captures: DataFrame) -> None:
        """Overwrite the table from ``captures``, unless this exact set is already loaded."""
        CAPTURES.check_required(captures)
        for batch in get_pending_capture_batches(captures, self.table.progress()):
            self.table.replace(
                _route_to_sections(_with_status_and_metrics(batch.rows)), batch.progress
            )

    def files(self) -> DataFrame:
        """Return the latest capture of each file, if it has a valid path and non-null content."""
        return self._section("files").select(
            "file_id", *FILE_KEY, "content", "captured_at"
        )

    def quarantine(self) -> DataFrame:
        """Return the captures whose ``status`` is ``bad_path`` or ``no_text``."""
        return self._section("quarantine").select(
            "file_id", *FILE_KEY, "content", "captured_at", "status"
        )

    def manifest(self) -> DataFrame:
        """Return each capture's size, checksum and status (``bad_path``, ``superseded``, ``no_text`` or ``loaded``)."""
        return self._section("manifest").select(
            "file_id", *FILE_KEY, "status", "n_lines", "n_bytes", "sha256"
        )

    def _section(self, name: str) -> DataFrame:
        return self.table.read().filter(col("section") == name)


def _with_status_and_metrics(captures: DataFrame) -> DataFrame:
    content = col("content")
    status = (
        capture_rejection_reason()
        .when(col("later").isNotNull(), "superseded")
        .when(content.isNull(), "no_text")
        .otherwise("loaded")
    )
    with_next = along_timelines(
        captures,
        FILE_KEY,
        CAPTURE_ORDER,
        row_weight=TEXT_WEIGHT,
        later=next_row("file_id"),
    )
    return with_next.withColumns(
        {
            "status": status,
            "n_lines": line_count(content),
            "n_bytes": byte_count(content),
            "sha256": sha256_hex(content),
        }
    )


def _route_to_sections(captures: DataFrame) -> DataFrame:
    """Route each capture to the manifest (without content) and, unless superseded, to files or quarantine."""
    status = col("status")
    sections = (
        when(status == "loaded", lit(["manifest", "files"]))
        .when(status == "superseded", lit(["manifest"]))
        .otherwise(lit(["manifest", "quarantine"]))
    )
    routed = captures.withColumn("section", explode(sections))
    return routed.withColumn(
        "content", when(col("section") != "manifest", col("content"))
    )
