"""Pipeline that turns raw documents into a shuffled training data mix.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake import llm
from revlake.llm.tables import read_table
from revlake.session import new_scratch_path
from revlake.sources.filesystem import SharedPath


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects, including null and blank texts.

    Texts are scored without truncation and the threshold is inclusive. Duplicate rows are all kept or all dropped.
    All input columns are preserved regardless of name, and empty input yields empty output.
    """
    return llm.QualityClassifier.fit(docs).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Rows with no id or no words are kept.

    Texts are compared without truncation. Among duplicate rows or rows sharing an id, one with the maximum text
    value is kept. All input columns are preserved regardless of name, and empty input yields empty output.
    """
    return llm.drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. The benchmark can be any size. Null and blank texts never match.

    Texts are searched without truncation and the threshold is inclusive. Duplicate rows are all kept or all dropped.
    All input columns are preserved regardless of name, and empty input yields empty output.
    """
    return llm.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size in bytes.

    Texts are never truncated, and null counts as zero bytes. Duplicate rows are sampled identically. All columns are
    preserved, but any existing ``copy_no`` or ``shuffle_key`` is overwritten. Empty input yields empty output.
    """
    return llm.poisson_mix(docs, llm.source_rates(docs, exponent=0.5))


STAGES = [
    ("quality", keep_good_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes to shared storage for the next; only the final output is kept."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    with SharedPath(spark, output_dir).scratch_folder() as scratch_dir:
        for stage_no, (name, stage) in enumerate(STAGES, start=1):
            stage_dir = output_dir if stage_no == len(STAGES) else scratch_dir
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir}/{name}.parquet")
            docs = read_table(spark, stage_dir, name)
    return docs
