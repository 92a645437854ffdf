"""End-to-end pipeline tests on synthetic documents seeded with low-quality text, duplicates and benchmark items."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from revlake.llm import decontamination
from tests.llm.support import prose, table, with_clashing_columns
from tests.support.compare import assert_same_rows

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def item(spark, tmp_path):
    text = prose(random.Random(0), 25)
    table(spark, "item_id long, text string", [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return text


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["large benchmark", "small benchmark"]
)
def test_each_stage_drops_exactly_its_target_documents(
    spark, tmp_path, item, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    clean = [
        (doc_id, prose(rng, 200), rng.choice(["web", "web", "books", None]))
        for doc_id in [*range(80), None]
    ]
    clean.append((80, prose(rng, 60_000), "books"))
    low_quality = [
        (100 + n, "### ".join(prose(rng, 50).split()), "web") for n in range(10)
    ]
    low_quality += [(110, None, None), (111, "", "")]
    duplicates = [
        (200, clean[0][1], "web"),
        (201, clean[1][1] + " The end.", None),
        clean[2],
    ]
    contaminated = [(300, f"{prose(rng, 900)} {item} {prose(rng, 900)}", "books")]
    docs_df = with_clashing_columns(
        table(spark, SCHEMA, clean + low_quality + duplicates + contaminated),
        "keep",
        "component_id",
        "rate",
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    for (name, stage), remaining in zip(
        corpus_pipeline.STAGES, [duplicates + contaminated, contaminated, []]
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        output_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(
            output_df.select("doc_id", "text", "source"), clean + remaining
        )
        docs_df = output_df

    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert not mixed_df.isEmpty()
    output_dir = Path(urlparse(mixed_df.inputFiles()[0]).path).parent
    assert list(output_dir.parent.iterdir()) == [output_dir]
    assert_same_rows(
        mixed_df, corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path))
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path, item):
    table(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
