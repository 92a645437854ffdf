"""Tests for source sampling rates, the Poisson distribution of copy counts, and shuffle order."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import length, lit, struct, xxhash64

from revlake.llm import mixing, poisson_mix, queries, source_rates
from revlake.llm.tables import read_table
from tests.llm.support import table, uses_python_udf, with_clashing_columns
from tests.support.compare import assert_same_rows


def corpus(spark, rows):
    return table(spark, "doc_id long, source string, text string", rows)


def make_rates_df(spark, rates):
    return table(spark, "source string, rate double", rates.items())


def poisson_quantile(rate, probability):
    pmf = (math.exp(n * math.log(rate) - rate - math.lgamma(n + 1)) for n in count())
    return next(n for n, cdf in enumerate(accumulate(pmf)) if cdf > probability)


@pytest.fixture
def lopsided(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 100 = 0 THEN 'rare' WHEN id % 10 = 1 THEN NULL WHEN id % 10 = 2 THEN 'left out' ELSE 'web' END"
        " AS source",
        "repeat('x', int(id % 7)) AS text",
    )


@pytest.mark.parametrize("broadcast_steps", [0, 10_000])
def test_copy_count_is_poisson_quantile_of_document_hash(
    spark, monkeypatch, broadcast_steps
):
    monkeypatch.setattr(mixing, "BROADCAST_STEPS", broadcast_steps)
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", 300)
    rates = {"thin": 0.05, None: 1.0, "thick": 7.5, "huge": 1_200.0}
    sources = ["thin", None, "thick"] * 200 + ["huge"] * 5
    docs = corpus(
        spark, [(doc_id, source, "text") for doc_id, source in enumerate(sources)]
    )
    hashes = docs.select(
        "doc_id", "source", xxhash64(lit(5), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy_no + 1)
        for doc_id, source, doc_hash in hashes
        for copy_no in range(poisson_quantile(rates[source], doc_hash % 2**53 / 2**53))
    ]
    assert_same_rows(
        poisson_mix(docs, make_rates_df(spark, rates), seed=5).select(
            "doc_id", "copy_no"
        ),
        expected,
    )


def test_mix_matches_target_proportions_and_order_is_independent_of_partitioning(
    lopsided, configure
):
    rates = source_rates(
        lopsided, {"web": 2, "rare": 1, None: 1, "absent": 9}, epochs=2
    )
    mixed = poisson_mix(lopsided, rates).collect()
    for half in (mixed[: len(mixed) // 2], mixed[len(mixed) // 2 :]):
        sizes = Counter(row.source for row in half for _ in row.text)
        assert sizes == pytest.approx(
            {"web": 45_000, "rare": 22_500, None: 22_500}, rel=0.05
        )
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert poisson_mix(lopsided.repartition(5), rates).collect() == mixed


def test_default_weights_are_a_power_of_source_size(spark):
    docs = corpus(
        spark, [(1, "a", "x" * 9), (2, None, "x"), (3, "blank", ""), (4, "blank", None)]
    )
    rates = {row.source: row[1:] for row in source_rates(docs).collect()}
    assert rates == {
        "a": pytest.approx((9, 0.75, 7.5 / 9)),
        None: (1, 0.25, 2.5),
        "blank": (0, 0, 0),
    }
    assert {
        row.rate for row in source_rates(docs, exponent=1, size=lit(1)).collect()
    } == {1}
    assert {row.rate for row in source_rates(docs, {}).collect()} == {0}


def test_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (None, "a", None),
        (None, "a", ""),
        *[(1, "a", "twice")] * 2,
        (2, "a", "long " * 100_000),
        (3, "b", "x"),
    ]
    docs = with_clashing_columns(
        corpus(spark, rows), "row", "rate", "draw", "identity", "copy_no"
    )
    mixed = poisson_mix(docs, make_rates_df(spark, {"a": 12.0}))
    assert mixed.columns == [*docs.drop("copy_no").columns, "copy_no", "shuffle_key"]
    assert_same_rows(
        mixed.filter("copy_no = 1").drop("copy_no", "shuffle_key"),
        docs.drop("copy_no").collect()[:-1],
    )


@pytest.mark.parametrize("copies_per_task", [2, 10_000])
def test_supports_column_pruning_on_select_and_write(
    spark, monkeypatch, tmp_path, copies_per_task
):
    monkeypatch.setattr(mixing, "COPIES_PER_TASK", copies_per_task)
    docs = corpus(spark, [(doc_id, "a", f"text {doc_id}") for doc_id in range(20)])
    docs.withColumn(
        "meta", struct("source", length("text").alias("size"))
    ).write.parquet(f"{tmp_path}/docs")
    mixed = poisson_mix(
        spark.read.parquet(f"{tmp_path}/docs"), make_rates_df(spark, {"a": 3.0})
    )
    materialized = spark.createDataFrame(mixed.toArrow())
    for columns in (
        ["doc_id", "text"],
        ["doc_id", "source"],
        ["copy_no"],
        ["shuffle_key", "meta"],
        ["meta.size"],
    ):
        assert mixed.select(columns).collect() == materialized.select(columns).collect()
    mixed.drop("text").write.parquet(f"{tmp_path}/mix")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/mix"), materialized.drop("text"))


def test_empty_input_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert poisson_mix(docs, source_rates(docs)).collect() == []


def test_query_returns_about_one_epoch_without_python_udfs(spark, sample_dir):
    mixed = queries.source_mix(spark, sample_dir)
    assert not uses_python_udf(mixed)
    assert mixed.count() == pytest.approx(
        read_table(spark, sample_dir, "documents").count(), rel=0.15
    )
