"""Classify files as code, prose, settings or data based on their content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    floor,
    get,
    greatest,
    lit,
    log,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from revlake.functions.paths import extension
from revlake.functions.text import split_lines, strip_padding, strip_byte_order_mark
from revlake.model import FILE_KEY, get_latest_captures
from revlake.session import materialize

# File extensions used to label each kind. Prediction ties go to the kind listed first.
EXTENSIONS = {
    "prose": ("md", "log"),
    "code": ("cs", "java"),
    "settings": ("ini", "cfg"),
    "data": ("csv",),
}

_N_FOLDS = 5
_N_FEATURES = 1 << 14
_SMOOTHING = 0.05
# Weights are fixed-point integers with this many units per nat, so their sums are independent of summation order.
_WEIGHT_SCALE = 1_000_000


def file_kind_guess(captures: DataFrame) -> DataFrame:
    """Return each non-empty text file's kind according to its extension, if known, and as predicted from its content.

    The classifier is naive Bayes with uniform priors, trained on all files with a known extension. Repositories are
    hashed into folds and predictions are out-of-fold, so a repository's labels never leak into its own predictions.
    Content is read once and never shuffled. The models are broadcast, with one row per fold and hashed feature.
    """
    content = col("content")
    latest = get_latest_captures(
        captures, features=when(content != "", _extract_features(content))
    )
    kind_by_extension = create_map(
        *(
            lit(item)
            for kind, exts in EXTENSIONS.items()
            for ext in exts
            for item in (ext, kind)
        )
    )
    named_kind = try_element_at(kind_by_extension, extension(col("path")))
    fold = pmod(xxhash64("repo_id"), lit(_N_FOLDS))
    files = materialize(
        latest.dropna(subset="features").withColumns(
            {"named_kind": named_kind, "fold": fold}
        )
    )

    occurrences = files.withColumn("feature", explode("features")).drop("features")
    scores = array(*(coalesce(F.sum(kind), lit(0)) for kind in EXTENSIONS))
    prediction = get(
        lit(list(EXTENSIONS)), array_position(scores, array_max(scores)).cast("int") - 1
    )
    with_weights = occurrences.join(
        broadcast(_compute_log_likelihoods(occurrences)), ["fold", "feature"], "left"
    )
    return with_weights.groupBy(*FILE_KEY, "named_kind").agg(
        prediction.alias("guessed_kind")
    )


def _extract_features(text: Column) -> Column:
    """Extract distinct hashed features from each line's shape (such as ``a = 0``) and first word."""
    text = strip_byte_order_mark(text)
    shapes = regexp_replace(
        regexp_replace(text, r"[\p{L}\p{M}\p{So}_]+", "a"), r"\d+", "0"
    )
    shape_hashes = transform(
        split_lines(shapes), lambda line: F.hash(strip_padding(line), lit("shape"))
    )
    word_hashes = transform(
        split_lines(text),
        lambda line: F.hash(substring_index(strip_padding(line), " ", 1)),
    )
    return array_distinct(
        transform(
            concat(shape_hashes, word_hashes),
            lambda hashed: pmod(hashed, lit(_N_FEATURES)),
        )
    )


def _compute_log_likelihoods(occurrences: DataFrame) -> DataFrame:
    """Compute log-likelihoods for each ``fold`` and each ``feature`` seen in other folds, with one column per kind."""
    by_fold = occurrences.dropna(subset="named_kind").groupBy("fold", "feature")
    counts = materialize(
        by_fold.agg(
            *(count_if(col("named_kind") == kind).alias(kind) for kind in EXTENSIONS)
        )
    )
    training_counts = counts.withColumn(
        "fold", explode(array_remove(lit(list(range(_N_FOLDS))), col("fold")))
    )
    feature_counts = training_counts.groupBy("fold", "feature").agg(
        *(F.sum(kind).alias(kind) for kind in EXTENSIONS)
    )
    totals = training_counts.groupBy("fold").agg(
        struct(*(F.sum(kind).alias(kind) for kind in EXTENSIONS)).alias("total")
    )

    def log_likelihood(kind: str) -> Column:
        frequency = col(kind) / greatest(col("total")[kind], lit(1))
        return floor(log(frequency + _SMOOTHING / _N_FEATURES) * _WEIGHT_SCALE).alias(
            kind
        )

    return feature_counts.join(totals, "fold").select(
        "fold", "feature", *map(log_likelihood, EXTENSIONS)
    )
