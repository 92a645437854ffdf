"""Tests for cross-entropy difference scoring against pure-Python n-gram reference models."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from revlake.llm import chunks, cross_entropy_difference, queries
from revlake.llm.kernels import tallies
from revlake.llm.tables import read_table
from tests.llm.support import (
    documents,
    simulate_shuffle_loss,
    table,
    with_clashing_columns,
    tokenize_words,
)
from tests.support.costs import recorded_steps, rows_scanned


def reference_scores(rows, target_ids, order, smoothing):
    docs = [
        (doc_id, tokenize_words(text))
        for doc_id, text in set(rows)
        if doc_id is not None
    ]
    target_word_counts = Counter(
        word for doc_id, words in docs if doc_id in target_ids for word in words
    )

    def extract_ngrams(words):
        tokens = (
            [" start"] * order
            + [word if target_word_counts[word] > 1 else " unknown" for word in words]
            + [" end"]
        )
        return [
            [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)]
            for i in range(order, len(tokens))
        ]

    def count_ngrams(texts):
        ngrams = [
            ngram
            for words in texts
            for token_ngrams in extract_ngrams(words)
            for ngram in token_ngrams
        ]
        return Counter(ngrams) + Counter(context for context, _ in ngrams)

    target = count_ngrams(words for doc_id, words in docs if doc_id in target_ids)
    background = count_ngrams(words for _, words in docs)

    def compute_loss(words, model, scale):
        bits = 0
        for token_ngrams in extract_ngrams(words):
            probability = background[token_ngrams[0]] / background[()]
            for ngram in token_ngrams:
                probability = (model[ngram] * scale + smoothing * probability) / (
                    model[ngram[0]] * scale + smoothing
                )
            bits -= math.log2(probability)
        return bits / (len(words) + 1)

    for doc_id, words in docs:
        is_target = doc_id in target_ids
        target_loss = compute_loss(words, target - count_ngrams([words] * is_target), 1)
        background_loss = compute_loss(
            words, background - count_ngrams([words]), target[()] / background[()]
        )
        yield doc_id, is_target, len(
            words
        ) + 1, target_loss, background_loss, target_loss - background_loss


def ids(spark, values):
    return table(spark, "doc_id long", [(value,) for value in values])


@pytest.mark.parametrize(("order", "fan_out"), [(1, 100), (2, 5), (3, 100)])
def test_losses_match_reference_including_edge_case_rows(
    spark, as_on_a_cluster, monkeypatch, order, fan_out
):
    monkeypatch.setattr(chunks, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 10_000)
    rng = random.Random(order)
    lengths = [40_000, *(rng.randrange(40) for _ in range(60))]
    rows = list(
        enumerate(
            " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(n))
            for n in lengths
        )
    )
    rows += [
        (70, None),
        (71, ""),
        (72, " \n"),
        *[rows[3]] * 30 ** (order - 1),
        rows[4],
        (None, "w1 w2"),
    ]
    target_ids = [*range(1, 72, 3), 4, 999, None]
    docs = with_clashing_columns(documents(spark, rows), "chunk", "is_mark", "score")

    scores = cross_entropy_difference(
        docs, ids(spark, target_ids), order=order, smoothings=[3]
    )
    simulate_shuffle_loss(spark)

    expected = sorted(reference_scores(rows, set(target_ids), order, 3))
    assert np.allclose(sorted(scores.collect()), expected, atol=1e-4)


def test_exact_counts_are_unaffected_by_short_key_collisions(spark, monkeypatch):
    monkeypatch.setattr(tallies, "SHORT_KEY_BYTES", 1)
    rng = random.Random(9)
    rows = list(
        enumerate(
            " ".join(f"w{rng.randrange(200)}" for _ in range(100)) for _ in range(30)
        )
    )
    expected = sorted(reference_scores(rows, set(range(10)), 2, 3))
    for is_exact in (False, True):
        docs = documents(spark, rows)
        target = ids(spark, range(10))
        scores = cross_entropy_difference(
            docs, target, smoothings=[3], exact_counts=is_exact
        )
        assert np.allclose(sorted(scores.collect()), expected, atol=1e-4) == is_exact


def test_empty_target_scores_zero_and_empty_corpus_returns_no_rows(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    assert [
        row.score for row in cross_entropy_difference(docs, ids(spark, [])).collect()
    ] == [0, 0]
    assert (
        cross_entropy_difference(documents(spark, []), ids(spark, [1])).collect() == []
    )


def test_held_out_high_quality_documents_score_lower_than_low_quality(
    spark, sample_root
):
    docs, labels = (
        read_table(spark, str(sample_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores = cross_entropy_difference(
        docs, labels.where("quality = 1 AND doc_id % 2 = 0")
    )
    held_out = scores.where("NOT is_target").join(labels, "doc_id").toPandas()
    high_quality, low_quality = (
        held_out.score[held_out.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (high_quality[:, None] < low_quality).mean() > 0.9


def test_query_scores_all_documents_with_one_text_shuffle(spark, sample_dir):
    with recorded_steps(spark) as steps:
        scores = queries.cross_entropy_scores(spark, sample_dir).collect()
    assert len(scores) == read_table(spark, sample_dir, "documents").count()
    # The text column is scanned twice: once to sum sizes by ID and once to partition the texts into chunks.
    assert rows_scanned(steps, "documents", "text") == 2 * len(scores)
    size_shuffle, text_shuffle = (
        step.description
        for step in steps
        if step.kind == "Exchange" and step.n_rows >= len(scores)
    )
    assert "doc_id" in size_shuffle and "chunk" in text_shuffle


def test_selects_best_smoothing_for_target(spark):
    rng = random.Random(0)
    predictable = [
        (n, " ".join(f"w{word % 50}" for word in range(n, n + 80))) for n in range(30)
    ]
    shuffled = [(n, " ".join(rng.sample(text.split(), 80))) for n, text in predictable]
    for rows, smoothing in [(predictable, 1), (shuffled, 500)]:
        scores = cross_entropy_difference(
            documents(spark, rows), ids(spark, range(15)), smoothings=[1, 500]
        )
        assert np.allclose(
            sorted(scores.collect()),
            sorted(reference_scores(rows, set(range(15)), 2, smoothing)),
            atol=1e-4,
        )
