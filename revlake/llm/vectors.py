"""Shared helpers for operators on labelled embeddings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, forall, lit, pmod, sequence, xxhash64
from pyspark.sql.types import StructType

from revlake.plans.latest import deduplicate_repeated_keys
from revlake.session import get_shuffle_partitions


def deduplicate_labelled_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the maximum (``label``, ``embedding``), and add ``n_dimensions``."""
    df = vectors.select(col("vec_id").cast("long"), "label", "embedding").dropna(
        subset="vec_id"
    )
    df = deduplicate_repeated_keys(df, ["vec_id"], ["label", "embedding"])
    return df.withColumn("n_dimensions", array_size("embedding"))


def is_finite(embedding: Column) -> Column:
    """Check that the vector is non-null and has no null, infinite or NaN component. Never returns null."""
    return forall(embedding, lambda value: F.abs(value) < math.inf).eqNullSafe(True)


def assign_part(n_parts: Column) -> Column:
    """Assign each row to a partition by hashing its id, so the assignment is deterministic across task retries."""
    return pmod(xxhash64("vec_id"), n_parts)


def all_part_ids(n_parts: Column) -> Column:
    return sequence(lit(0), n_parts - 1)


def group_by_task(df: DataFrame, *task_keys: str) -> GroupedData:
    """Group by ``task_keys`` with an explicit partition count, since the groups are compute-heavy for their size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *task_keys).groupBy(
        *task_keys
    )


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])
