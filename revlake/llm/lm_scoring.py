"""Score documents by how much more they resemble a target set than the corpus as a whole.

The score is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model Training
Data" (2010). Both models are trained on all their documents, and their counts stay distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from revlake.llm.chunks import DocumentChunks
from revlake.llm.kernels import ngram_models
from revlake.session import materialize


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = 2,
    min_count: int = 2,
    smoothings: Sequence[float] = (10, 100, 1_000, 10_000),
    exact_counts: bool = False,
) -> DataFrame:
    """Score every ``text`` by ``target_loss - background_loss`` in bits per token; lower is closer to the target.

    The target model is trained on the documents whose ``doc_id`` is in ``target_ids``, and the background model on
    all documents. The models share everything else:

    * Vocabulary: words that occur at least ``min_count`` times in the target. All others map to one unknown token.
      Text is split on ASCII whitespace and ASCII-lowercased, and an end-of-document token is appended.
    * Estimator: ``(count + smoothing * p) / (context count + smoothing)``, where ``p`` is the probability given a
      context one token shorter. This recurses from ``order`` tokens down to the corpus-wide unigram frequency.
    * Smoothing: the value in ``smoothings`` that minimizes the leave-one-out loss on the target documents.
    * Training size: background counts are scaled to the target's token count instead of being sampled.

    A document's own counts are subtracted from the models that score it (leave-one-out), so target and non-target
    scores are comparable. The result has ``doc_id``, ``is_target``, ``n_tokens``, both losses and ``score``.

    N-grams are keyed by a truncated hash, so about one in a million collides with another. With ``exact_counts``
    all 64 bits are shuffled, which costs three more bytes per n-gram.

    A null or blank text consists of just the end-of-document token. If the target is empty, every score is 0.
    Duplicate rows count once, and different texts with the same id each produce a row. Rows with a null id and extra
    columns are ignored. Texts are never truncated, and empty input produces an empty result.
    """
    if order < 1 or min(smoothings, default=0) <= 0:
        raise ValueError(
            f"order and smoothings must be positive, not {order} and {smoothings}"
        )
    doc_id = col("doc_id").cast("long")
    # Chunking co-locates the target markers with their documents, which avoids shuffling the texts for a join.
    markers = target_ids.select(doc_id, lit(True).alias("is_mark")).distinct()
    rows = docs.select(doc_id, "text", lit(False).alias("is_mark")).unionByName(
        markers, allowMissingColumns=True
    )
    chunks = DocumentChunks(
        rows.filter(col("doc_id").isNotNull()), whole_keys=exact_counts
    )

    model_params = {"order": order, "min_count": min_count}
    word_counts = chunks.count(ngram_models.count_words)
    ngram_counts = chunks.count(
        partial(ngram_models.count_ngrams, **model_params), word_counts
    )
    compute_losses = partial(ngram_models.losses, smoothings=smoothings, **model_params)
    candidate_losses = materialize(
        chunks.apply(
            compute_losses, ngram_models.LOSSES_SCHEMA, word_counts, ngram_counts
        )
    )

    target_bits = (
        F.sum(col("target_loss")[i] * col("n_tokens")) for i in range(len(smoothings))
    )
    totals = [
        bits or 0
        for bits in candidate_losses.filter("is_target").agg(*target_bits).first()
    ]
    best_idx = totals.index(min(totals))
    losses = candidate_losses.withColumns(
        {name: col(name)[best_idx] for name in ("target_loss", "background_loss")}
    )
    return losses.withColumn("score", col("target_loss") - col("background_loss"))
