"""Read and write indexed WARC web archives.

An archive is a directory with WARC files under ``records`` and a Parquet table under ``index``, which stores each
record's file, offset, length, URL and digest. Readers query the index and fetch only the byte ranges they need.
Writing the index also commits the archive: Spark publishes the output of only one attempt per task, so orphaned files
from a lost executor are never read.

Executors access the files through PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from revlake.llm.kernels import warc_files
from revlake.llm.kernels.warc_files import RESPONSE, REVISIT
from revlake.plans.salting import look_up, with_group_totals
from revlake.session import get_shuffle_partitions
from revlake.sources.filesystem import SharedPath


class WarcArchive:
    """A WARC archive at ``location``. Reads coalesce ranges up to ``max_gap`` bytes apart, up to ``max_read`` bytes."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        *,
        max_gap: int = 256 << 10,
        max_read: int = 16 << 20,
    ):
        self._spark = spark
        self._index = str(SharedPath(spark, location) / "index")
        self._records = (SharedPath(spark, location) / "records").uri()
        self._read_ranges = partial(
            warc_files.read_ranges,
            folder=self._records,
            max_gap=max_gap,
            max_read=max_read,
        )

    def write(
        self,
        pages: DataFrame,
        *,
        captured_at: datetime | None = None,
        revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
    ) -> None:
        """Write one record per ``page_id``, ``url`` and ``html`` row, plus the index. The archive must not exist yet.

        The payload is the UTF-8 encoded HTML. Identical payloads of at least ``revisit_bytes`` are deduplicated: the
        page with the highest id is a ``response`` and the rest are ``revisit`` records that refer to it. All other
        pages are responses. Output rolls over to a new file after about ``file_bytes``.

        Null HTML becomes an empty payload, a null URL is written as ``about:blank``, and null ids sort first. Duplicate
        rows produce identical records. Extra columns are ignored. Payloads are never truncated, and empty input
        produces an empty index.
        """
        payload = coalesce("html", lit("")).cast("binary")
        payloads = pages.select(
            col("page_id").cast("long"),
            "url",
            payload.alias("payload"),
            sha1(payload).alias("payload_digest"),
            length(payload).alias("payload_bytes"),
        )
        max_page_agg = F.max, struct("page_id", "url")
        grouped = with_group_totals(
            payloads,
            ["payload_digest", "payload_bytes"],
            ["page_id", "url"],
            last=max_page_agg,
        )
        is_revisit = (col("payload_bytes") >= revisit_bytes) & ~col(
            "page_id"
        ).eqNullSafe(col("last.page_id"))
        record_columns = {
            "record_type": when(is_revisit, REVISIT).otherwise(RESPONSE),
            "refers_to": when(is_revisit, col("last.page_id")),
            "refers_to_url": when(is_revisit, col("last.url")),
        }
        warc_date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            warc_files.write_files,
            folder=self._records,
            date=warc_date,
            file_bytes=file_bytes,
        )
        index = (
            grouped.withColumns(record_columns)
            .drop("last")
            .mapInArrow(write_files, from_arrow_schema(warc_files.INDEX_ARROW_SCHEMA))
        )
        index.write.parquet(self._index)

    def index(self) -> DataFrame:
        """Return each record's ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and location."""
        return self._spark.read.schema(
            from_arrow_schema(warc_files.INDEX_ARROW_SCHEMA)
        ).parquet(self._index)

    def read(self, entries: DataFrame) -> DataFrame:
        """Read the records for the given index entries, including ``payload``, which is null for revisits.

        ``payload_bytes`` and the hex-encoded ``payload_digest`` describe the full payload. They are computed from a
        response's bytes and taken from a revisit's header. A record that does not match its entry raises an error.
        """
        # Range partitioning keeps adjacent records together, and page_id splits ranges that many entries refer to.
        # Set the partition count explicitly because index entries are tiny compared with the data they fetch.
        location_columns = ["file", "offset"]
        partitioned = entries.select(
            *warc_files.INDEX_ARROW_SCHEMA.names
        ).repartitionByRange(
            get_shuffle_partitions(self._spark), *location_columns, "page_id"
        )
        return partitioned.sortWithinPartitions(*location_columns).mapInArrow(
            self._read_ranges, from_arrow_schema(warc_files.RECORDS_ARROW_SCHEMA)
        )

    def read_pages(self, entries: DataFrame) -> DataFrame:
        """Read ``page_id``, ``url`` and ``html`` for the given index entries, resolving revisits to their responses."""
        is_response = col("record_type") == RESPONSE
        first_location = F.min(struct("file", "offset", "length")).alias("place")
        response_locations = (
            self.index()
            .where(is_response)
            .groupBy("payload_digest")
            .agg(first_location)
        )
        entries = entries.select(*warc_files.INDEX_ARROW_SCHEMA.names)
        revisits = look_up(
            entries.where(~is_response),
            response_locations,
            ["payload_digest"],
            spread_by=["page_id", "url"],
        )
        resolved_revisits = (
            revisits.drop("file", "offset", "length")
            .select("*", "place.*")
            .drop("place")
        )
        records = self.read(entries.where(is_response).unionByName(resolved_revisits))
        return records.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )
