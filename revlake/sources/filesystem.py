"""Access to small metadata files, using the same Hadoop file systems and credentials as Spark's data."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on any file system that the session can read: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, using the session's default scheme if the path has none."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if there is no such directory."""
        if not self.is_folder():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Return the schema from this Parquet file's footer as a string."""
        parquet = self._spark._jvm.org.apache.parquet
        skip_row_groups = (
            parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        )
        footer = parquet.hadoop.ParquetFileReader.readFooter(
            self._fs.getConf(), self._path, skip_row_groups
        )
        return footer.getFileMetaData().getSchema().toString()

    def n_bytes(self) -> int:
        """Return the size of this file, or the recursive size of this directory, in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    @contextmanager
    def scratch_folder(self) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted on exit."""
        scratch_dir = ManagedFolder(self, "_scratch-")
        try:
            yield str(scratch_dir)
        finally:
            scratch_dir.remove()

    def publish_text(self, text: str) -> None:
        """Atomically create this file containing ``text``. The file must not already exist."""
        temp_file = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was created by another writer")


class ManagedFolder(SharedPath):
    """A subdirectory of ``parent`` with a new random ``name``. These are the only paths that are ever deleted."""

    def __init__(self, parent: SharedPath, prefix: str) -> None:
        self.name = prefix + uuid.uuid4().hex
        super().__init__(parent._spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        if not self._fs.delete(self._path, True) and self.exists():
            raise OSError(f"{self} could not be removed")
