"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from revlake.llm import (
    chunks,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    queries,
)
from revlake.llm.kernels.incidence import overlap_counts
from revlake.session import HOT_GROUP_ROWS_CONF
from tests.llm.support import (
    documents,
    generate_random_words,
    simulate_shuffle_loss,
    make_shingles,
    run_reference_sql,
    with_clashing_columns,
    tokenize_words,
)
from tests.support.brute_force import find_components
from tests.support.compare import assert_same_rows
from tests.support.costs import recorded_steps


def brute_force_duplicates(rows, width, threshold):
    shingles = defaultdict(set)
    for doc_id, text in rows:
        shingles[doc_id] |= make_shingles(tokenize_words(text), width)
    shingles.pop(None, None)
    min_similarity = Fraction(str(threshold))
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0
        < len(shingles[a] & shingles[b])
        >= min_similarity * len(shingles[a] | shingles[b])
    ]
    components = find_components(shingles, links)
    degrees = Counter(endpoint for link in links for endpoint in link)
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def make_duplicate_heavy_corpus():
    """Build a corpus with a large near-duplicate group, exact duplicates, a chain of sliding windows,
    a shared passage, and texts drawn from a three-word vocabulary.
    """
    rng = random.Random(3)
    base = generate_random_words(rng, 70)
    passage = generate_random_words(rng, 50)
    chain = generate_random_words(rng, 200)
    texts = [
        [rng.choice([word] * 60 + generate_random_words(rng, 1)) for word in base]
        for _ in range(120)
    ]
    texts += [generate_random_words(rng, 20)] * 100
    texts += [chain[start : start + 60] for start in range(0, 140, 3)]
    texts += [
        passage + generate_random_words(rng, rng.randrange(25)) for _ in range(60)
    ]
    texts += [rng.choices("abc", k=rng.randrange(250)) for _ in range(80)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("similar_documents", sample_dir, "documents")
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, 0.85, 8), (5, 0.8, 512), (2, 0.4, 32)]
)
def test_finds_all_links_across_blocks(
    spark, as_on_a_cluster, monkeypatch, width, threshold, block_rows
):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 5_000)
    rows = make_duplicate_heavy_corpus()
    result = jaccard_components(
        documents(spark, rows), width=width, threshold=threshold
    )
    simulate_shuffle_loss(spark)
    assert_same_rows(result, brute_force_duplicates(rows, width, threshold))


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, 0.85, 8), (2, 0.7, 16)]
)
def test_components_are_unchanged_without_link_counts(
    spark, monkeypatch, width, threshold, block_rows
):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block_rows)
    rows = make_duplicate_heavy_corpus()
    result = jaccard_components(
        documents(spark, rows), width=width, threshold=threshold, count_links=False
    )
    simulate_shuffle_loss(spark)
    assert_same_rows(
        result, [row[:3] for row in brute_force_duplicates(rows, width, threshold)]
    )


def test_deduplicates_large_groups_without_quadratic_self_join(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 32)
    rng = random.Random(7)
    page = generate_random_words(rng, 260)
    tags = generate_random_words(rng, 40)
    first = page[:200]
    second = page[36:236]
    bridge = page[18:218]
    non_duplicate = page[60:]
    texts = [
        [*body, *suffix] for body in (first, second) for suffix in combinations(tags, 2)
    ]
    rows = list(enumerate(map(" ".join, [*texts, *texts, bridge, non_duplicate])))
    with recorded_steps(spark) as steps:
        deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(deduplicated, [rows[0], rows[-1]])
    n_sent_to_tiles = sum(
        step.n_rows for step in steps if "left_block" in step.description
    )
    assert len(texts) < n_sent_to_tiles < 5 * len(texts)


def test_three_hop_count_aggregation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 10_000)
    rows = make_duplicate_heavy_corpus()
    assert_same_rows(
        jaccard_components(documents(spark, rows)), brute_force_duplicates(rows, 5, 0.8)
    )


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    words = [f"w{i}" for i in range(23)]
    long_text = " ".join(generate_random_words(random.Random(1), 150_000))
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n"), (None, "one two")],
        *[
            (5, "One  two"),
            (6, "one\ttwo"),
            (6, "one\ttwo"),
            (7, "one two three"),
            (8, "É"),
            (9, "é"),
        ],
        *[(10, " ".join(words)), (11, " ".join(words[:20])), (12, " ".join(words[4:]))],
        *[(13, long_text), (14, long_text + " more"), (15, "left"), (15, "right")],
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "chunk", "block", "n_shingles", "component_id"
    )
    result = jaccard_components(docs, width=4, threshold=0.85).collect()
    assert_same_rows(result, brute_force_duplicates(rows, 4, 0.85))
    assert {
        row.doc_id: row.component_id for row in result if row.doc_id != row.component_id
    } == {6: 5, 11: 10, 14: 13}


def test_texts_differing_only_in_unique_words_are_linked_by_overlap(spark):
    rng = random.Random(5)
    linked_base, unlinked_base, bridged_base = (
        generate_random_words(rng, 44) for _ in range(3)
    )
    texts = [linked_base + generate_random_words(rng, 5) for _ in range(3)]
    texts += [
        base + generate_random_words(rng, 6)
        for base in (unlinked_base, bridged_base)
        for _ in range(3)
    ]
    rows = list(enumerate(map(" ".join, [*texts, bridged_base])))
    result = jaccard_components(documents(spark, rows)).sort("doc_id").collect()
    assert_same_rows(result, brute_force_duplicates(rows, 5, 0.8))
    assert [row.component_id for row in result] == [0, 0, 0, 3, 4, 5, 6, 6, 6, 6]
    assert [row.n_links for row in result] == [2, 2, 2, 0, 0, 0, 1, 1, 1, 3]


def test_reshuffles_only_rows_with_dropped_or_duplicate_ids(spark, configure):
    configure({HOT_GROUP_ROWS_CONF: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [(doc_id, f"text {doc_id % 500}") for doc_id in [*range(530), 7, 8]]
    deduplicated = drop_near_duplicates(
        documents(spark, rows).selectExpr("int(doc_id)", "text")
    )
    with recorded_steps(spark) as steps:
        assert_same_rows(deduplicated, rows[:500])
    assert 0 < max(step.n_rows for step in steps) <= 32


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b"),
        (2, "A b"),
        (2, "A b"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs = with_clashing_columns(
        documents(spark, rows), "row", "repeat_no", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text"), rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    densities = rng.choice([0.002, 0.02, 0.6], size=7_000)
    left = rng.random((90, 7_000)) < densities
    right = rng.random((60, 7_000)) < densities
    overlaps = overlap_counts(
        *((np.nonzero(block)[1], block.sum(axis=1)) for block in (left, right))
    )
    assert np.array_equal(overlaps, left.astype(float) @ right.T)
