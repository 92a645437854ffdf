"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximization estimates their accuracies
from their agreement (Ratner et al., "Data Programming", 2016), which turns the votes into a posterior probability that
a document is good. These soft labels train a linear model on hashed words, word shapes and ratio features. That model
also classifies the documents on which the labelling functions abstain or disagree. A bounded sample misses rare kinds
of low-quality text, so it is augmented with randomly corrupted copies of some texts, labelled in the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, xxhash64

from revlake.functions.text import byte_count
from revlake.llm.kernels import weak_labels
from revlake.llm.kernels.arrays import from_list_array, row_sums
from revlake.llm.kernels.weak_labels import LABELLING_FUNCTIONS, N_FEATURES, logistic
from revlake.session import materialize

# Prior on each labelling function's accuracy, as pseudo-counts: seven correct votes out of ten.
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.7
# Correlated labelling functions agree more often than they are correct, so cap the estimated accuracy.
_MAX_ACCURACY = 0.99
_EM_STEPS, _EM_TOLERANCE = 500, 1e-9

_BATCH_SIZE, _LEARNING_RATE = 64, 1.0
# Minimum epochs and gradient steps. Small samples get extra epochs to reach the minimum step count.
_LEAST_EPOCHS, _LEAST_STEPS = 2, 600
# Initial value of AdaGrad's squared-gradient accumulators, so that a word seen once or twice gets little weight.
_GRADIENT_FLOOR = 1e-2
_N_SAMPLING_BUCKETS = 1 << 53


@dataclass(frozen=True)
class LabelModel:
    """Models labelling functions with independent errors and individual accuracies. Abstentions are uninformative."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by EM from the distinct vote patterns and their document counts."""
        model = cls(0.5, np.full(patterns.shape[1], _PRIOR_ACCURACY))
        n_votes = counts @ (patterns != 0) + _PRIOR_VOTES
        for _ in range(_EM_STEPS):
            n_good = counts * model.posterior(patterns)
            n_correct = (
                n_good @ (patterns > 0)
                + (counts - n_good) @ (patterns < 0)
                + _PRIOR_VOTES * _PRIOR_ACCURACY
            )
            accuracies = np.clip(n_correct / n_votes, 0.5, _MAX_ACCURACY)
            prev_model = model
            model = cls((n_good.sum() + 1) / (counts.sum() + 2), accuracies)
            if np.allclose(
                prev_model.posterior(patterns),
                model.posterior(patterns),
                rtol=0,
                atol=_EM_TOLERANCE,
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its row of votes."""
        return logistic(_log_odds(self.good_share) + votes @ _log_odds(self.accuracies))


@dataclass(frozen=True)
class QualityClassifier:
    """Scores documents by their ``text`` column without a shuffle. It does not detect toxicity.

    Texts are never truncated. A null or blank text scores 0, and identical texts get the same score. A classifier
    fitted to an empty table scores every non-blank text 0.5. The threshold is inclusive.
    """

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_rows: int = 20_000,
        sample_bytes: int = 32 << 20,
        corrupted_rows: int = 1_000,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the label model to the votes on all ``docs``, then train the linear model on a sample that it labels.

        Documents are sampled by a hash of ``doc_id`` and ``text``, up to ``sample_rows`` documents and about
        ``sample_bytes`` of text. Corrupted copies of about ``corrupted_rows`` of them are added, and every example
        with at least one vote is used for training. The result does not depend on partitioning.
        """
        # Safe to collect: there is one row per distinct vote pattern, regardless of corpus size.
        patterns = (
            docs.groupBy(
                arrow_udf(weak_labels.votes, weak_labels.VOTES_TYPE)("text").alias(
                    "votes"
                )
            )
            .agg(
                count("*").alias("n_docs"),
                F.sum(byte_count(col("text"))).alias("n_bytes"),
            )
            .collect()
        )
        patterns.sort()
        counts = np.array([row.n_docs for row in patterns], np.int64)
        label_model = LabelModel.fit(
            np.reshape([row.votes for row in patterns], (-1, len(LABELLING_FUNCTIONS))),
            counts,
        )

        fraction = min(
            1,
            sample_rows / max(counts.sum(), 1),
            sample_bytes / max(sum(row.n_bytes for row in patterns), 1),
        )
        sampled = _sample_documents(docs, fraction, seed, sample_rows)
        examples = materialize(
            _build_training_examples(
                sampled, spoilt_below=corrupted_rows / max(counts.sum(), 1)
            )
        )
        train_data = examples.sort("place", "is_spoilt").toArrow()
        votes = from_list_array(train_data["votes"])[0].reshape(
            -1, len(LABELLING_FUNCTIONS)
        )
        # The corpus class prior does not apply to corrupted copies, so label them with a uniform prior.
        uniform_prior_labels = replace(label_model, good_share=0.5).posterior(votes)
        labels = np.where(
            train_data["is_spoilt"].to_numpy(),
            uniform_prior_labels,
            label_model.posterior(votes),
        )
        has_votes = votes.any(axis=1)
        return cls(
            label_model,
            *_train_logistic_regression(
                train_data.filter(has_votes), labels[has_votes]
            ),
        )

    def labeller_accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labelling function, keyed by name."""
        return dict(
            zip(
                (labeller.name for labeller in LABELLING_FUNCTIONS),
                self.label_model.accuracies.tolist(),
            )
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add a ``quality_score`` in [0, 1] and a ``keep`` flag to ``docs``, replacing any columns with those names."""
        scored = docs.withColumn("quality_score", self._scores(docs))
        return scored.withColumn("keep", col("quality_score") >= threshold)

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``threshold``, with their columns unchanged."""
        return docs.filter(self._scores(docs) >= threshold)

    def _scores(self, docs: DataFrame) -> Column:
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        bias = self.bias
        return arrow_udf(
            lambda texts: weak_labels.predict_quality_scores(
                texts, weights.value, bias
            ),
            "double",
        )("text")


def _sample_documents(
    docs: DataFrame, fraction: float, seed: int, max_rows: int
) -> DataFrame:
    """Sample documents whose hash-based ``draw`` in [0, 1) is below ``fraction``, keeping the lowest ``max_rows``."""
    draw = (
        pmod(xxhash64(lit(seed), "doc_id", "text"), lit(_N_SAMPLING_BUCKETS))
        / _N_SAMPLING_BUCKETS
    )
    sampled = materialize(
        docs.select(draw.alias("draw"), "text")
        .filter(col("draw") < fraction)
        .distinct()
    )
    cutoff = (
        sampled.select("draw")
        .sort("draw")
        .limit(max_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    return sampled.filter(col("draw") <= lit(cutoff))


def _build_training_examples(sampled: DataFrame, spoilt_below: float) -> DataFrame:
    """Compute votes, features and a pseudo-random sort key, ``place``, for the ``sampled`` texts.

    Each text whose ``draw`` is below ``spoilt_below`` also contributes a corrupted copy.
    """
    corrupt_udf = arrow_udf(weak_labels.spoil, "string")
    corrupted = sampled.filter(col("draw") < spoilt_below).withColumn(
        "text", corrupt_udf("text", xxhash64("draw"))
    )
    example = arrow_udf(weak_labels.examples, weak_labels.EXAMPLE)("text")
    texts = sampled.withColumn("is_spoilt", lit(False)).union(
        corrupted.withColumn("is_spoilt", lit(True))
    )
    featurized = texts.withColumns(
        {"place": xxhash64("draw", "text"), "example": example}
    )
    return featurized.select("place", "is_spoilt", "example.*")


def _train_logistic_regression(
    train_data: pa.Table, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Train a logistic regression on soft labels with AdaGrad, and return its weights and bias."""
    weights = np.zeros(N_FEATURES)
    grad_sq_sums = np.full(N_FEATURES, _GRADIENT_FLOOR)
    bias, bias_grad_sq_sum = 0.0, _GRADIENT_FLOOR
    batch_starts = list(range(0, len(train_data), _BATCH_SIZE))
    for start in batch_starts * max(
        _LEAST_EPOCHS, math.ceil(_LEAST_STEPS / max(len(batch_starts), 1))
    ):
        batch = train_data.slice(start, _BATCH_SIZE)
        (features, lengths), (values, _) = from_list_array(
            batch["features"]
        ), from_list_array(batch["values"])
        errors = (
            logistic(bias + row_sums(weights[features] * values, lengths))
            - labels[start : start + len(batch)]
        )
        gradient = np.bincount(
            features, values * np.repeat(errors, lengths), N_FEATURES
        )[features]
        grad_sq_sums[features] += gradient**2
        weights[features] -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sums[features])
        bias_grad_sq_sum += errors.sum() ** 2
        bias -= _LEARNING_RATE * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return weights, float(bias)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
