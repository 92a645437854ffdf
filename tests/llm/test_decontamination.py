"""Test the containment search against a brute-force comparison of every document with every benchmark item."""

from __future__ import annotations

import random
import re
import string
from fractions import Fraction
from functools import cache

import pytest

from revlake.llm import decontamination, drop_contaminated, find_contamination, queries
from revlake.llm.tables import read_table
from tests.llm.support import (
    documents,
    generate_random_words,
    get_physical_plan,
    make_shingles,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps, rows_scanned

_PUNCTUATION_AS_SPACE = str.maketrans(dict.fromkeys(string.punctuation, " "))


@cache
def folded_shingles(text, width):
    return make_shingles(
        tokenize_words((text or "").casefold().translate(_PUNCTUATION_AS_SPACE)), width
    )


def brute_force_matches(docs, items, threshold=0.8):
    for item_id, item_text in set(items):
        item_shingles = folded_shingles(item_text, 5)
        for doc_id, text in docs if item_shingles else []:
            n_shared = len(
                item_shingles & folded_shingles(text, len(min(item_shingles)))
            )
            if n_shared >= Fraction(str(threshold)) * len(item_shingles):
                yield doc_id, item_id, n_shared, len(item_shingles), n_shared / len(
                    item_shingles
                )


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    items = read_table(spark, sample_dir, "benchmark").collect()
    result = queries.contaminated_documents(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert not result.isEmpty()
    assert_same_rows(result, brute_force_matches(docs, items))


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"),
    [(0.8, 20_000), (0.5, 0), (0.5, 1 << 20), (1.0, 1 << 20)],
)
def test_finds_edited_and_split_items_of_all_sizes(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(2)
    prompt = generate_random_words(rng, 12)
    items = [
        prompt * (n % 3 == 0) + generate_random_words(rng, int(1.15**n))
        for n in range(45)
    ]
    texts = []
    for item in items * 6:
        edited = [
            rng.choice([word] * 35 + ["other"])
            for word in item[: len(item) - rng.randrange(3)]
        ]
        split_index = rng.choice([0, rng.randint(0, len(edited))])
        texts.append(
            edited[split_index:]
            + generate_random_words(rng, rng.randrange(400))
            + edited[:split_index]
        )
    docs = list(enumerate(map(" ".join, texts)))
    items = list(enumerate(map(" ".join, items)))
    expected = list(brute_force_matches(docs, items, threshold))

    input_dfs = documents(spark, docs), benchmark(spark, items)
    assert_same_rows(find_contamination(*input_dfs, threshold=threshold), expected)
    clean_docs = set(docs) - {docs[pair[0]] for pair in expected}
    assert_same_rows(drop_contaminated(*input_dfs, threshold=threshold), clean_docs)


@pytest.mark.parametrize(
    "filter_bytes", [256, 1 << 16], ids=["overfull filter", "roomy filter"]
)
def test_large_benchmark_scans_corpus_once_and_broadcasts_only_bounded_filter(
    spark, monkeypatch, tmp_path, filter_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 2_000)
    monkeypatch.setattr(decontamination, "FILTER_BYTES", filter_bytes)
    rng = random.Random(5)
    prompt = generate_random_words(rng, 20)
    items = list(
        enumerate(
            " ".join(prompt + generate_random_words(rng, 20)) for _ in range(1_000)
        )
    )
    docs = list(
        enumerate(" ".join(prompt + generate_random_words(rng, 50)) for _ in range(270))
    )
    docs += [
        (300 + n, f"{docs[n][1]} {items[n % 7][1]} {items[n * 30][1]}")
        for n in range(30)
    ]
    documents(spark, docs).write.parquet(f"{tmp_path}/corpus")
    payloads = []
    real_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or real_broadcast(value),
    )

    with recorded_steps(spark) as steps:
        matches = find_contamination(
            spark.read.parquet(f"{tmp_path}/corpus"), benchmark(spark, items)
        ).collect()

    assert_same_rows(matches, brute_force_matches(docs, items))
    assert rows_scanned(steps, "corpus") == len(docs)
    assert 0 < sum(value.nbytes for value in payloads) <= filter_bytes
    # The prompt shared by all texts must not generate document-item candidate pairs.
    assert (
        max(
            step.n_rows
            for step in steps
            if re.search("row_no.*item_no", step.description)
        )
        < 100
    )


def test_large_benchmark_does_not_materialize_or_shuffle_clean_documents(
    spark, as_on_a_cluster, monkeypatch, tmp_path
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 600)
    rng = random.Random(3)
    texts = [" ".join(generate_random_words(rng, 20)) for _ in range(2_000)]
    rows = [
        *enumerate(texts),
        *((doc_id, "shares only its id") for doc_id in range(10)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    with recorded_steps(spark) as steps:
        clean_df = drop_contaminated(
            spark.read.parquet(str(tmp_path / "docs")), benchmark(spark, rows[:10])
        )
        assert_same_rows(clean_df, rows[10:])
    shuffles = [step for step in steps if step.kind == "Exchange"]
    doc_shuffles = [
        step
        for step in shuffles
        if re.search(r"doc_id|\(row_no#\w+, \d", step.description)
    ]
    assert clean_df.inputFiles() and max(step.n_rows for step in doc_shuffles) <= 20
    # The largest shuffle holds the benchmark items' shingles.
    assert max(step.n_rows for step in shuffles) == 10 * 16


@pytest.mark.parametrize("broadcast_bytes", [60, 1 << 20])
def test_handles_edge_case_documents_and_items(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    question = "Wie groß ist die Straße, die nach Übersee führt?"
    filler = " ".join(generate_random_words(random.Random(1), 120_000))
    docs = [
        (1, None),
        (2, ""),
        *[(3, question.upper())] * 2,
        (None, question),
        (4, f"{filler} «x» {question}!!"),
    ]
    docs += [(5, "two"), (6, "two, short words"), (7, "short two")]
    items = [
        (1, question),
        (1, question),
        (2, question),
        (None, "Two short"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    docs_df = with_clashing_columns(documents(spark, docs), "item_id", "containment")
    assert_same_rows(
        find_contamination(docs_df, benchmark(spark, items)),
        brute_force_matches(docs, items),
    )
    clean_df = drop_contaminated(
        docs_df, with_clashing_columns(benchmark(spark, items), "doc_id")
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 5, 7]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_empty_tables(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
