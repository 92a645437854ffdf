"""Helpers and data generators for the LLM tests. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from revlake.llm.tables import get_reference_sql

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def conversations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "conv_id long, turn long, role string, text string", rows)


def make_labelled_embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "vec_id long, embedding array<float>, label int", rows)


def with_clashing_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*column_names, "a.b", "_salt"))
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfghlmnprstaeiouaeioué", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def prose(rng: random.Random, n_words: int) -> str:
    words = [
        rng.choice([word, word, rng.choice(["the", "of", "and", "in"])])
        for word in generate_random_words(rng, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def make_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def run_reference_sql(query_name: str, data_dir: str, *table_names: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in table_names:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(get_reference_sql(query_name)).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))


def simulate_shuffle_loss(spark: SparkSession) -> None:
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
