"""Declared schemas and readers for the input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from revlake.sources.filesystem import SharedPath

_FOOTER_BATCH_SIZE = 64

# Sentinel values, by type, that a stream reads when a file lacks a nullable column. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'missing column 9f0c62d1e7b84a35'",
    "timestamp_ntz": "TIMESTAMP_NTZ '1601-02-03 04:05:06.070809'",
}


class SchemaError(ValueError):
    """Raised when an input table does not match its declared schema."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet table at ``<data_dir>/<name>.parquet``, stored as a single file or a directory of files."""

    name: str
    schema: StructType

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table with exactly the declared columns, validating the schema of one of its files."""
        location = str(SharedPath(spark, data_dir) / self.file_name)
        self._check_columns(spark.read.parquet(location).schema, location)
        return spark.read.schema(self.schema).parquet(location)

    def read_verified(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like :meth:`read`, but validate every file's footer. Intended for jobs that persist what they read."""
        df = self.read(spark, data_dir)
        files = [unquote(uri) for uri in df.inputFiles()]
        with ThreadPoolExecutor(_FOOTER_BATCH_SIZE) as pool:
            file_by_schema = dict(
                zip(
                    pool.map(
                        lambda file: SharedPath(spark, file).parquet_schema(), files
                    ),
                    files,
                )
            )
        if len(file_by_schema) > 1:
            reader = spark.read.option("basePath", f"{data_dir}/{self.file_name}")
            for file in file_by_schema.values():
                self._check_columns(reader.parquet(file).schema, file)
        return df

    def read_stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int
    ) -> DataFrame:
        """Read the table as a stream that ingests each file once, as it arrives.

        A micro-batch fails if a column used by the stream is missing or has the wrong type in any of its files.
        """
        location = SharedPath(spark, data_dir) / self.file_name
        self._check_columns(spark.read.parquet(str(location)).schema, str(location))
        reader = spark.readStream.schema(
            StructType(list(map(_with_sentinel_default, self.schema)))
        )
        # By default, Spark ignores files modified more than a week before the latest file it has seen.
        reader = reader.option("maxFilesPerTrigger", files_per_batch).option(
            "maxFileAge", "36500d"
        )
        # A file stream requires a directory or a glob, so read a single file through a glob that matches only it.
        stream = reader.parquet(
            str(location)
            if location.is_folder()
            else f"{data_dir}/{{{self.file_name}}}"
        )
        return stream.select(*map(self._unless_missing, self.schema))

    def check_required(self, df: DataFrame) -> None:
        """Raise ``SchemaError`` if a non-nullable column contains nulls, as happens when a file lacks the column.

        Parquet stores null counts, so for valid files this reads little more than the footers.
        """
        required_cols = [field.name for field in self.schema if not field.nullable]
        if not df.filter(
            " OR ".join(f"{name} IS NULL" for name in required_cols)
        ).isEmpty():
            raise SchemaError(
                f"{self.name}: some rows lack one of {', '.join(required_cols)}"
            )

    def _unless_missing(self, field: StructField) -> Column:
        col = F.col(field.name)
        is_missing = (
            col == expr(_MISSING_COLUMN_SENTINELS[field.dataType.simpleString()])
            if field.nullable
            else col.isNull()
        )
        error = raise_error(f"{self.name}: {field.name} is missing")
        return when(is_missing, error).otherwise(col).alias(field.name)

    def _check_columns(self, actual_schema: StructType, location: str) -> None:
        """Validate the actual schema against the declared one, since Spark would read a missing column as null."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        errors = []
        for field in self.schema:
            if field.name not in actual_types:
                errors.append(f"{field.name} is missing")
            elif not _is_compatible_type(actual_types[field.name], field.dataType):
                errors.append(
                    f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
                )
        if errors:
            raise SchemaError(f"{location}: {'; '.join(errors)}")


def _with_sentinel_default(field: StructField) -> StructField:
    """Give a nullable field a sentinel default, which Spark reads instead of null when a file lacks the column."""
    metadata = (
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]}
        if field.nullable
        else {}
    )
    return StructField(field.name, field.dataType, metadata=metadata)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the types match, accepting TIMESTAMP for TIMESTAMP_NTZ because all timestamps are UTC."""
    return actual == expected or (actual, expected) == (
        TimestampType(),
        TimestampNTZType(),
    )


REPOS = InputTable(
    "repos",
    StructType()
    .add("repo_id", LongType(), nullable=False)
    .add("owner_name", StringType())
    .add("repo_name", StringType(), nullable=False)
    .add("created_at", TimestampNTZType(), nullable=False),
)

CAPTURES = InputTable(
    "repo_files",
    StructType()
    .add("file_id", LongType(), nullable=False)
    .add("repo_id", LongType(), nullable=False)
    .add("path", StringType())
    .add("content", StringType())
    .add("captured_at", TimestampNTZType(), nullable=False),
)

CHANGES = InputTable(
    "file_changes",
    StructType()
    .add("change_id", LongType(), nullable=False)
    .add("repo_id", LongType(), nullable=False)
    .add("path", StringType())
    .add("change_type", StringType())
    .add("content", StringType())
    .add("committed_at", TimestampNTZType())
    .add("pushed_at", TimestampNTZType(), nullable=False),
)

BRANCH_CHANGES = InputTable("branch_changes", CHANGES.schema)

DOCUMENTS = InputTable(
    "documents",
    StructType()
    .add("doc_id", LongType(), nullable=False)
    .add("text", StringType())
    .add("source", StringType()),
)
