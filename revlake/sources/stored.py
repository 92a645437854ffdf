"""Parquet tables with atomic commits, so an interrupted job never leaves a partial result.

Every write goes to a new folder and then publishes a small commit file that lists the table's folders::

    <location>/_data/commit_no=3/attempt=<random>/part-*.parquet
    <location>/_commits/0000000003.json

Readers use the latest commit file, so uncommitted writes are never visible. Spark skips folders that begin with an
underscore, so reading the location directly fails instead of returning uncommitted or superseded rows. Nothing is
overwritten, and a writer can delete only its own output. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    isnull,
    lit,
    max_by,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from revlake.plans.joins import KeyFilter, fits_broadcast
from revlake.plans.salting import join_null_safe
from revlake.session import ADAPTIVE_ENABLED_CONF, materialize, get_table_buckets
from revlake.sources.filesystem import ManagedFolder, SharedPath

# Once a generation has this many folders, they are compacted into one folder of the next generation. A table with
# n commits then has O(log n) folders, and each row is rewritten O(log n) times.
FOLDERS_PER_GENERATION = 8

# A full rewrite allocates at least one bucket per this many bytes of existing table data.
BUCKET_BYTES = 1 << 30
# Parquet skips pages using min/max statistics, so sorted tables use small pages.
_SORTED_PAGE_ROWS = 2_048
# For broadcast sizing, a key (which may include a path) and its latest values count as this many narrow rows.
_UPDATE_WEIGHT = 2


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    generations: dict[str, int] = field(default_factory=dict)
    """Maps each of the table's folders, oldest first, to the number of times its rows have been compacted."""
    progress: dict[str, Any] = field(default_factory=dict)
    n_buckets: int = 0


class StoredTable:
    """A table that supports appends and full overwrites.

    With ``bucket_by``, rows are partitioned into buckets by a hash of those columns. Each full write sets the bucket
    count to the maximum of the session setting, the count required by the table's size, and ``least_buckets``.
    With ``keeps_buckets``, the count is set only once, so that other tables can reference the bucket IDs.
    Each file is sorted by ``sort_by``, so that filters on those columns can skip most pages.

    With ``in_segments``, writes avoid a shuffle: each task sorts its own partition and adds one file to each bucket.
    The bucket count is fixed at ``least_buckets``, so that the file count grows only in proportion to the row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        least_buckets: int = 1,
        in_segments: bool = False,
        keeps_buckets: bool = False,
    ) -> None:
        self._spark = spark
        self._location = SharedPath(spark, location)
        self._data = self._location / "_data"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._bucket_by = list(bucket_by)
        self._layout = [*partition_by, "bucket"] if bucket_by else list(partition_by)
        self._sort_by = list(sort_by)
        self._least_buckets = least_buckets
        self._in_segments = in_segments
        self._keeps_buckets = keeps_buckets
        self._own_folders: dict[str, ManagedFolder] = {}

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later commits do not change the returned DataFrame.

        ``near`` supplies lookup keys for partition pruning and must have at least the ``bucket_by`` columns. The
        result then contains every row that matches one of those keys, and possibly a few false positives.
        """
        head = self._head()
        return self._resolve(self._scan_near(head, near), len(head.generations))

    def read_equal(self, **literals: Column) -> DataFrame:
        """Read the rows whose ``bucket_by`` columns equal the given literals, scanning only their bucket."""
        head = self._head()
        values = {
            name: literals[name].cast(self._schema[name].dataType)
            for name in self._bucket_by
        }
        df = self._scan(
            list(head.generations),
            {"bucket": [_bucket_id(values.values(), max(head.n_buckets, 1))]},
        )
        for name, value in values.items():
            df = df.filter(F.col(name) == value)
        return self._resolve(df, len(head.generations))

    def read_buckets(self, bucket_ids: Sequence[int]) -> DataFrame:
        """Read the rows whose :meth:`bucket` is in ``bucket_ids``, scanning only those buckets."""
        folders = list(self._head().generations)
        return self._resolve(
            self._scan(folders, {"bucket": list(bucket_ids)}), len(folders)
        )

    def bucket(self) -> Column:
        """Return an expression that computes a row's current bucket ID from its ``bucket_by`` columns."""
        return _bucket_id(self._bucket_by, max(self._head().n_buckets, 1))

    def read_last_commit(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._resolve(
            self._scan(list(self._head().generations)[-1:]), n_folders=1
        )

    def has_noted(self, progress: Mapping[str, Any]) -> bool:
        return progress.items() <= self.progress().items()

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata recorded with commits, which tells a job where to resume."""
        return self._head().progress

    def append(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Atomically append ``df`` and record ``progress``."""
        self._commit(self._fold_full_generations(self._head()), df, progress=progress)

    def replace(self, df: DataFrame, progress: Mapping[str, Any] | None = None) -> None:
        """Atomically replace the table's contents with ``df`` and record ``progress``."""
        head = self._head()
        self._commit(head, df, progress=progress, replacing=list(head.generations))

    def replace_once(
        self,
        progress: Mapping[str, Any],
        build_df: Callable[[], DataFrame],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the table unless ``progress`` is recorded. ``check`` validates the staged rows before the commit."""
        if not self.has_noted(progress):
            head = self._head()
            self._commit(
                head,
                build_df(),
                progress=progress,
                replacing=list(head.generations),
                check=check,
            )

    def compact(self) -> None:
        """Compact the table into a single folder, so that reads become a plain scan."""
        head = self._head()
        if len(head.generations) > 1:
            self._fold(head, list(head.generations))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders. They are safe to delete while no job is using the table."""
        commit_folders = self._data.child_names()
        all_folders = [
            f"{name}/{attempt}"
            for name in commit_folders
            for attempt in (self._data / name).child_names()
        ]
        active_folders = self._head().generations
        return [
            str(self._data / folder)
            for folder in all_folders
            if folder not in active_folders
        ]

    def remove_own_unused_folders(self) -> None:
        """Delete the unused folders written by this instance. Any DataFrame that still reads them will fail."""
        for folder in self._own_folders.keys() - self._head().generations:
            self._own_folders.pop(folder).remove()

    def _resolve(self, versions: DataFrame, n_folders: int) -> DataFrame:
        return versions.drop("commit_no")

    def _scan(
        self,
        folders: Sequence[str],
        partition_filters: Mapping[str, list] | None = None,
    ) -> DataFrame:
        """Scan ``folders``. ``partition_filters`` maps partition columns to the values to include."""
        schema = (
            StructType(list(self._schema))
            .add("commit_no", "long")
            .add("attempt", "string")
            .add("bucket", "long")
        )
        if folders:
            reader = self._spark.read.schema(schema).option("basePath", str(self._data))
            df = reader.parquet(*(f"{self._data}/{folder}" for folder in folders))
        else:
            null_cols = {
                column.name: lit(None).cast(column.dataType) for column in schema
            }
            df = self._spark.range(0).limit(0).withColumns(null_cols)
        for name, values in (partition_filters or {}).items():
            df = df.filter(F.col(name).isin(values))
        return df.select(*self._schema.names, "commit_no")

    def _scan_near(self, head: _Commit, near: DataFrame | None) -> DataFrame:
        if near is None or not head.generations:
            return self._scan(list(head.generations))
        keys_df = near.withColumn("bucket", _bucket_id(self._bucket_by, head.n_buckets))
        partitions = keys_df.agg(
            *(
                collect_set(name).alias(name)
                for name in self._layout
                if name in keys_df.columns
            )
        )
        return KeyFilter(near, near.columns).passed(
            self._scan(list(head.generations), partitions.first().asDict())
        )

    def _head(self) -> _Commit:
        """Return the latest commit. Commit numbers are contiguous, so exponential search avoids listing them all."""

        def is_commit_missing(number: int) -> bool:
            return not self._commit_file(number).exists()

        upper_bound = 1
        while not is_commit_missing(upper_bound):
            upper_bound *= 2
        latest_number = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_commit_missing
            )
            - 1
        )
        return (
            _Commit(**json.loads(self._commit_file(latest_number).read_text()))
            if latest_number
            else _Commit()
        )

    def _commit_file(self, number: int) -> SharedPath:
        return self._location / f"_commits/{number:010d}.json"

    def _fold_full_generations(self, head: _Commit) -> _Commit:
        while len(head.generations) >= FOLDERS_PER_GENERATION:
            latest_folders = list(head.generations)[-FOLDERS_PER_GENERATION:]
            if (
                head.generations[latest_folders[0]]
                != head.generations[latest_folders[-1]]
            ):
                break
            head = self._fold(head, latest_folders)
        return head

    def _fold(self, head: _Commit, folders: Sequence[str]) -> _Commit:
        df = self._resolve(self._scan(folders), len(folders))
        if self._layout and not self._bucket_by:
            df = _repartition_for_write(df, self._layout)
        return self._commit(
            head, df, replacing=folders, generation=head.generations[folders[0]] + 1
        )

    def _commit(
        self,
        head: _Commit,
        df: DataFrame,
        *,
        progress: Mapping[str, Any] | None = None,
        replacing: Sequence[str] = (),
        generation: int = 0,
        check: Callable[[DataFrame], None] | None = None,
    ) -> _Commit:
        number = head.number + 1
        retained = {
            name: gen for name, gen in head.generations.items() if name not in replacing
        }
        n_buckets = (
            head.n_buckets
            if retained or (replacing and self._keeps_buckets)
            else self._buckets_for(replacing)
        )
        folder = self._write(df, number, n_buckets)
        if check:
            check(self._scan([folder]))
        commit = _Commit(
            number,
            {**retained, folder: generation},
            {**head.progress, **(progress or {})},
            n_buckets,
        )
        self._commit_file(number).publish_text(json.dumps(asdict(commit)))
        return commit

    def _buckets_for(self, folders: Sequence[str]) -> int:
        if self._in_segments:
            return self._least_buckets
        n_bytes = (
            sum((self._data / folder).n_bytes() for folder in folders)
            if self._bucket_by
            else 0
        )
        return max(
            get_table_buckets(self._spark), n_bytes // BUCKET_BYTES, self._least_buckets
        )

    def _write(self, df: DataFrame, number: int, n_buckets: int) -> str:
        attempt = ManagedFolder(self._data / f"commit_no={number}", "attempt=")
        folder = f"commit_no={number}/{attempt.name}"
        self._own_folders[folder] = attempt
        df, options = df.to(self._schema), {}
        if self._bucket_by:
            df = df.withColumn("bucket", _bucket_id(self._bucket_by, n_buckets))
            if not self._in_segments:
                df = _repartition_for_write(df, self._layout)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._layout, *self._sort_by)
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        df.write.options(**options).parquet(
            str(attempt), partitionBy=self._layout or None
        )
        return folder


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, where appends act as upserts.

    An upsert writes only the changed rows; readers select the latest version of each key. Keys must be unique
    within an append. Columns in ``write_once`` are immutable, and an update may leave them null to avoid rewriting
    large content. With ``large_rows``, readers first find the keys that have multiple versions. If those are few
    enough to broadcast, the rows are scanned once without a shuffle. Otherwise only the rows for those keys are
    shuffled, from a separate scan. If a ``large_rows`` table has ``write_once`` columns, all others must be narrow.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        key: Sequence[str],
        bucket_by: Sequence[str] = (),
        write_once: Sequence[str] = (),
        large_rows: bool = False,
        partition_by: Sequence[str] = (),
        keeps_buckets: bool = False,
    ) -> None:
        super().__init__(
            spark,
            location,
            schema,
            partition_by,
            bucket_by,
            keeps_buckets=keeps_buckets,
        )
        self._key = list(key)
        self._write_once = set(write_once)
        self._large_rows = large_rows

    def versions(self, near: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but without deduplication: return every row version with its ``commit_no``."""
        return self._scan_near(self._head(), near)

    def _resolve(self, versions: DataFrame, n_folders: int) -> DataFrame:
        if n_folders <= 1:
            return versions.drop("commit_no")
        if not self._large_rows:
            return self._newest(versions)
        updates = materialize(self._updates(versions))
        if fits_broadcast(updates, _UPDATE_WEIGHT):
            return self._updated_in_place(versions, updates)
        key_filter = KeyFilter(updates, self._key)
        return self._newest(key_filter.passed(versions)).unionByName(
            key_filter.refused(versions).drop("commit_no")
        )

    def _updates(self, versions: DataFrame) -> DataFrame:
        """Return each multi-version key with the commit holding its large columns and its latest mutable values."""
        base_commit = (F.min if self._write_once else F.max)("commit_no")
        latest = (
            max_by(name, "commit_no").alias(f"_newest_{name}")
            for name in self._corrected_columns()
        )
        df = versions.groupBy(*self._key).agg(
            count("*").alias("_n_versions"), base_commit.alias("_holder"), *latest
        )
        return df.filter("_n_versions > 1")

    def _updated_in_place(self, versions: DataFrame, updates: DataFrame) -> DataFrame:
        joined = join_null_safe(versions, broadcast(updates), self._key, "left")
        no_update = isnull("_holder")
        latest_values = {
            col: when(no_update, F.col(col)).otherwise(F.col(f"_newest_{col}"))
            for col in self._corrected_columns()
        }
        base_df = joined.filter(no_update | (F.col("commit_no") == F.col("_holder")))
        return base_df.withColumns(latest_values).select(*self._schema.names)

    def _corrected_columns(self) -> list[str]:
        """Return the mutable columns that an update can change without rewriting the large columns."""
        immutable_cols = {*self._key, *self._write_once}
        return (
            [name for name in self._schema.names if name not in immutable_cols]
            if self._write_once
            else []
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_values = (
            (
                F.max(name) if name in self._write_once else max_by(name, "commit_no")
            ).alias(name)
            for name in self._schema.names
            if name not in self._key
        )
        return (
            versions.groupBy(*self._key).agg(*latest_values).select(*self._schema.names)
        )


def _repartition_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition by ``partition_cols`` to avoid every task writing a file to every output partition.

    Rebalancing also splits large partitions, but Spark ignores that hint without adaptive query execution, which
    it disables for the micro-batches of stateful streams.
    """
    aqe_enabled = df.sparkSession.conf.get(ADAPTIVE_ENABLED_CONF).lower() == "true"
    return (
        df.hint("rebalance", *partition_cols)
        if aqe_enabled
        else df.repartition(*partition_cols)
    )


def _bucket_id(values: Iterable[Column | str], n_buckets: int) -> Column:
    return pmod(F.hash(*values), lit(n_buckets))
