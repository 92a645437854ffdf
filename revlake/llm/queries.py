"""Corpus query entry points. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from revlake import llm
from revlake.llm.tables import read_table
from revlake.session import new_scratch_path

# Allow/block rules for `url_verdicts`. A rule also applies to subdomains of its host, and the longest match wins.
URL_RULES = [
    {"verdict": "allow", "host": "com", "path": "/"},
    {"verdict": "block", "host": "example.com", "path": "/en/"},
    {"verdict": "allow", "host": "www.example.com", "path": "/en/"},
    {"verdict": "block", "host": "net", "path": "/es/"},
    {"verdict": "block", "host": "net", "path": "/fr/"},
]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality classifier on the unlabelled corpus and return each document's probability and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    return (
        llm.QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", "quality_score", "keep")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    return llm.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation with each participant in turn as the assistant, including the training spans."""
    return llm.render(
        llm.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, blocklist: DataFrame | None = None
) -> DataFrame:
    """Classify pages by ``URL_RULES``, falling back to ``blocklist.url`` (default: the ``blocklist`` table)."""
    blocked_urls = (
        read_table(spark, data_dir, "blocklist") if blocklist is None else blocklist
    )
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    return llm.filter_urls(read_table(spark, data_dir, "pages"), blocked_urls, rules)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, *, k: int = 20, query_step: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is divisible by ``query_step``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return llm.ForestIndex.build(vectors).search(
        vectors.filter(col("vec_id") % query_step == 0), k
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower means more similar."""
    target = read_table(spark, data_dir, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    return llm.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target
    )


def similar_documents(
    spark: SparkSession, data_dir: str, *, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of directly similar documents."""
    return llm.jaccard_components(
        read_table(spark, data_dir, "documents"), width=width, threshold=threshold
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size in bytes."""
    docs = read_table(spark, data_dir, "documents")
    return llm.poisson_mix(docs, llm.source_rates(docs))


def archived_pages(spark: SparkSession, data_dir: str, *, store: str = "") -> DataFrame:
    """Write the pages to a WARC archive under ``store``, read it back and return each record's metadata."""
    archive = llm.WarcArchive(spark, store or new_scratch_path(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read(archive.index())
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = "", limit: int = 1024
) -> DataFrame:
    """Each document's bytes and tokens, by default those of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    counts = llm.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def duplicate_vectors(
    spark: SparkSession, data_dir: str, *, cosine: float = 0.98
) -> DataFrame:
    """Return each vector's near-duplicate cluster within its label, its degree and its keep flag."""
    return llm.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=cosine
    ).table


def hard_negatives(
    spark: SparkSession, data_dir: str, *, query_step: int = 50
) -> DataFrame:
    """Mine the top positives and their hardest negatives for each vector whose id is divisible by ``query_step``."""
    return llm.mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), col("vec_id") % query_step == 0
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conversation prefix with its conversation count and the bytes that sharing it would save."""
    return (
        llm.PrefixTrie.build(read_table(spark, data_dir, "conversations"))
        .with_end_digests()
        .drop("node")
    )
