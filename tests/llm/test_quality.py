"""Test the label model on simulated labellers and the classifier against held-out manual labels."""

from __future__ import annotations

import base64
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from revlake.llm import QualityClassifier, quality, queries
from revlake.llm.kernels import weak_labels
from revlake.llm.quality import LabelModel
from revlake.llm.tables import read_table
from tests.llm import plain_quality
from tests.llm.support import documents, prose, table, with_clashing_columns


def make_junk_text(rng):
    """Generate synthetic low-quality text."""
    words = prose(rng, 60).split()
    return rng.choice(
        [
            "$$$ ".join(words),
            " | ".join(words),
            " ".join(words).upper(),
            f"{words[0]} " * 60,
        ]
    )


def make_unseen_junk_text(rng):
    """Generate synthetic junk text for categories that are absent from the sample tables."""

    def make_random_words(characters):
        return " ".join(
            "".join(rng.choices(characters, k=rng.randint(3, 9))) for _ in range(300)
        )

    return {
        "one letter": "a" * 50_000,
        "unbroken symbols": "$#@%" * 5_000,
        "random letters": make_random_words(string.ascii_lowercase),
        "hexadecimal": make_random_words("0123456789abcdef"),
        "base 64": base64.b64encode(rng.randbytes(3_000)).decode(),
        "base 64 in lines": base64.encodebytes(rng.randbytes(3_000)).decode(),
        "markup": "".join(f"<td id={rng.randrange(999)}></td>" for _ in range(200)),
        "columns of numbers": "\n".join(
            f"{rng.random():.4f},{rng.randrange(99)}" for _ in range(200)
        ),
        "one sentence": "This is the best page of the web. " * 100,
    }


def make_mixed_corpus():
    """Generate a corpus of clean and junk documents. Junk documents have negative IDs."""
    rng = random.Random(4)
    return [
        (doc_id, make_junk_text(rng) if doc_id < 0 else prose(rng, rng.randint(1, 150)))
        for doc_id in range(-60, 300)
    ]


def get_retained_ids(docs_df):
    return sorted(
        row.doc_id for row in QualityClassifier.fit(docs_df).filter(docs_df).collect()
    )


def test_expectation_maximisation_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.6, 0.6, 0.55])
    labels = rng.choice([1, -1], p=[0.7, 0.3], size=(50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, labels, -labels) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert (*model.accuracies, model.good_share) == pytest.approx(
        (*accuracies, 0.7), abs=0.02
    )
    is_good = labels.ravel() > 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.05


def test_quality_scores_query_matches_manual_labels(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    labelled_df = queries.quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    retention_rate = labelled_df.toPandas().groupby("quality").keep.mean()
    assert retention_rate[1] > 0.995 and retention_rate[0] < 0.03


def test_votes_posteriors_and_scores_match_python_reference(spark, sample_root):
    rng = random.Random(8)
    texts = [
        row.text
        for row in read_table(
            spark, str(sample_root / "sf0.001"), "documents"
        ).collect()
    ]
    texts += [
        *make_unseen_junk_text(rng).values(),
        *(make_junk_text(rng) for _ in range(8)),
        None,
        "",
        "Yes.",
        "数据" * 400,
        "a b " * 30,
    ]
    docs_df = documents(spark, enumerate(texts))
    classifier = QualityClassifier.fit(docs_df)

    votes = [plain_quality.votes(text) for text in texts]
    assert weak_labels.votes(pa.array(texts)).to_pylist() == votes
    assert classifier.label_model.posterior(np.array(votes)) == pytest.approx(
        plain_quality.compute_posteriors(votes), abs=1e-6
    )
    for text, example in zip(texts, weak_labels.examples(pa.array(texts)).to_pylist()):
        training_margin = np.dot(
            classifier.weights[example["features"]], example["values"]
        )
        assert training_margin == pytest.approx(
            plain_quality.compute_margin(text, classifier.weights), abs=1e-4
        )
    expected = [
        plain_quality.score(text, classifier.weights, classifier.bias) for text in texts
    ]
    assert [
        row.quality_score for row in classifier.score(docs_df).sort("doc_id").collect()
    ] == pytest.approx(expected)


def test_training_uses_every_row_of_large_sample():
    n_rows = 50_000
    sample = pa.table(
        {"features": [[index] for index in range(n_rows)], "values": [[1.0]] * n_rows}
    )
    labels = np.arange(n_rows) % 2
    weights, _ = quality._train_logistic_regression(sample, labels)
    assert np.array_equal(np.sign(weights[:n_rows]), 2 * labels - 1)


@pytest.mark.parametrize("corpus", ["sf0.001", "sf0.1", "clean prose"])
def test_rejects_unseen_junk_categories(spark, sample_root, corpus):
    if corpus == "clean prose":
        docs_df = documents(spark, make_mixed_corpus()).where("doc_id >= 0")
    else:
        docs_df = read_table(spark, str(sample_root / corpus), "documents")
    unseen_df = table(
        spark,
        "kind string, text string",
        make_unseen_junk_text(random.Random(1)).items(),
    )
    scored_df = QualityClassifier.fit(docs_df).score(unseen_df)
    assert scored_df.where("keep").select("kind", "quality_score").collect() == []


def test_fit_on_small_sample_is_independent_of_partitioning(spark):
    docs_df = documents(spark, make_mixed_corpus())
    first, second = (
        QualityClassifier.fit(docs_df.repartition(n), sample_rows=150) for n in (1, 5)
    )
    assert np.array_equal(first.weights, second.weights) and first.bias == second.bias
    assert (
        first.labeller_accuracies()
        == QualityClassifier.fit(docs_df).labeller_accuracies()
    )


@pytest.mark.parametrize("copied_id", [-1, 1])
def test_classifier_is_robust_to_heavily_duplicated_text(spark, copied_id):
    rows = make_mixed_corpus()
    rows += [
        (copied_id * doc_id, dict(rows)[copied_id]) for doc_id in range(1_000, 1_180)
    ]
    assert get_retained_ids(documents(spark, rows)) == sorted(
        doc_id for doc_id, _ in rows if doc_id >= 0
    )


def test_retains_all_of_clean_corpus_and_none_of_junk_corpus(spark):
    docs_df = documents(spark, make_mixed_corpus())
    assert get_retained_ids(docs_df.where("doc_id >= 0")) == list(range(300))
    assert get_retained_ids(docs_df.where("doc_id < 0")) == []


def test_retains_prose_in_non_latin_script(spark):
    latin_to_cjk = {
        ord(letter): 0x4E00 + ord(letter) for letter in "abcdefghijklmnopqrstuvwxyzé"
    } | {ord("."): "。"}
    rows = make_mixed_corpus()
    rows += [
        (1_000 + doc_id, text.lower().translate(latin_to_cjk))
        for doc_id, text in rows[-60:]
    ]
    assert get_retained_ids(documents(spark, rows)) == sorted(
        doc_id for doc_id, _ in rows if doc_id >= 0
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 150_000)
    edge_cases = [
        (400, None),
        (401, ""),
        (402, " \n"),
        *[(403, "Yes.")] * 2,
        (None, "It has no id."),
        (404, long_text),
    ]
    classifier = QualityClassifier.fit(
        with_clashing_columns(
            documents(spark, make_mixed_corpus() + edge_cases), "votes", "draw"
        )
    )
    docs_df = with_clashing_columns(
        documents(spark, edge_cases), "keep", "quality_score"
    )
    assert [row.keep for row in classifier.score(docs_df).collect()] == [False] * 3 + [
        True
    ] * 4
    assert classifier.filter(docs_df).collect() == docs_df.collect()[3:]


def test_classifier_fitted_on_empty_corpus_retains_text(spark):
    classifier = QualityClassifier.fit(documents(spark, []))
    assert classifier.score(documents(spark, [])).collect() == []
    assert classifier.score(documents(spark, [(1, "words")])).first()[2:] == (0.5, True)
