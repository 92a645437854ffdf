"""Forecast the probability of near-term activity for each repository."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    posexplode,
    when,
)

from revlake.model import push_day
from revlake.session import materialize

_RECENT_DAYS = 28
_REGULARIZATION = 0.01

# Use this percentile of activity age as the feed's age, so that a few outlier dates do not inflate it.
_TRUSTED_SHARE = 0.98

# Pseudocount added to each label's observed weight, so that predicted probabilities never reach 0 or 1.
_SMOOTHING = 0.01


def repo_activity_forecast(
    repos: DataFrame, changes: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict each listed repository's probability ``p_active`` of a push in the ``horizon_days`` from ``cutoff``.

    A logistic regression is trained with labels from the last days before the cutoff and features from the
    history preceding those days. It is then applied to the features as of the cutoff. Later pushes only
    populate ``was_active``, the ground truth for evaluating the forecast.
    """
    if horizon_days < 1:
        raise ValueError(f"horizon_days must be positive, not {horizon_days}")
    daily_counts = materialize(
        _count_daily_changes(repos, changes, cutoff, horizon_days)
    )
    # The percentile is exact, and its aggregation buffer holds one count per calendar day.
    feed_age = ceil(percentile(when(col("age") > 0, col("age")), _TRUSTED_SHARE))
    n_rows, observed_days = daily_counts.agg(
        count("*"), greatest(feed_age, lit(2))
    ).first()

    p_active = lit(0.5)
    if n_rows > 0:
        # If the feed spans less than two horizons, take labels from its second half and scale the odds to the horizon.
        label_days = min(horizon_days, observed_days // 2)
        training_data = _records(
            daily_counts.withColumn("age", col("age") - label_days), label_days
        )
        intercept, weights = _fit_model(
            training_data, _build_features(observed_days - label_days)
        )
        terms = (
            weight * feature
            for weight, feature in zip(weights, _build_features(observed_days))
        )
        log_odds = sum(terms, lit(intercept + math.log(horizon_days / label_days)))
        p_active = 1 / (1 + exp(-log_odds))

    return _records(daily_counts, horizon_days).select(
        "repo_id", "n_past_changes", "was_active", p_active.alias("p_active")
    )


def _count_daily_changes(
    repos: DataFrame, changes: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Count changes by listed repository and ``age`` in days at the cutoff. Repositories with none get one null row."""
    pushes = changes.select(
        "repo_id", "change_id", datediff(lit(cutoff), push_day()).alias("age")
    )
    daily_counts = (
        pushes.filter(col("age") > -horizon_days)
        .distinct()
        .groupBy("repo_id", "age")
        .count()
    )
    return repos.select("repo_id").join(daily_counts, "repo_id", "left")


def _records(daily_counts: DataFrame, horizon_days: int) -> DataFrame:
    """Aggregate each repository's history (``age`` > 0) and its ``was_active`` label for the following horizon."""
    age = col("age")
    return daily_counts.groupBy("repo_id").agg(
        F.sum(when(age > 0, col("count")).otherwise(0)).alias("n_past_changes"),
        count_if(age > 0).alias("n_days"),
        count_if(age.between(1, _RECENT_DAYS)).alias("n_recent_days"),
        F.min(when(age > 0, age)).alias("idle_days"),
        (count_if(age.between(1 - horizon_days, 0)) > 0).alias("was_active"),
    )


def _build_features(observed_days: int) -> list[Column]:
    """Build the features, normalizing counts to rates because the history is longer at inference than in training."""
    return [
        log1p(col("n_past_changes") * _RECENT_DAYS / observed_days),
        log1p(col("n_days") * _RECENT_DAYS / observed_days),
        log1p(col("n_recent_days") * _RECENT_DAYS / min(observed_days, _RECENT_DAYS)),
        log1p(least("idle_days", lit(observed_days))),
    ]


def _fit_model(
    training_data: DataFrame, features: list[Column]
) -> tuple[float, list[float]]:
    """Fit a logistic regression on all repositories and return its intercept and weights.

    The features are log-scaled, so rounding to one decimal bins them into a grid whose size is independent of
    the number of repositories. The optimizer processes the bin counts in a fixed order, which makes training
    fast and deterministic regardless of input partitioning.
    """
    bin_counts = training_data.groupBy(
        array(*(F.round(feature, 1) for feature in features)).alias("cell")
    ).agg(array(count_if(~col("was_active")), count_if("was_active")).alias("counts"))
    examples = bin_counts.select("cell", posexplode("counts").alias("label", "count"))
    examples = materialize(
        examples.repartition(1).sortWithinPartitions("cell", "label")
    )
    model = LogisticRegression(weightCol="weight", regParam=_REGULARIZATION).fit(
        examples.select(
            array_to_vector(col("cell")).alias("features"),
            "label",
            (col("count") + _SMOOTHING).alias("weight"),
        )
    )
    return model.intercept, model.coefficients.toArray().tolist()
