"""Load input tables and reference SQL for the corpus queries."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, since filters pass unused columns through."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of a query with its default arguments, for validation on small tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")
