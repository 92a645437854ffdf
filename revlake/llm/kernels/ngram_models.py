"""Counting and scoring for the target and background n-gram models. Counts are (target, background) pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm.kernels.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
    to_list_array,
)
from revlake.llm.kernels.words import combine, word_hashes

LOSSES_SCHEMA = "doc_id long, is_target boolean, n_tokens long, target_loss array<double>, background_loss array<double>"

# Special tokens are hashed because they share a key space with word hashes, and keys are distinguished by their high bits.
_START, _END, _UNKNOWN, _ANY_TOKEN = combine(
    np.arange(1, 5, dtype=np.uint64), np.uint64(0)
)


def count_words(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in a chunk and their occurrence counts in its target documents."""
    chunk = _Chunk(rows)
    words, counts = _count_by_key(
        chunk.words, np.repeat(chunk.is_target, chunk.n_words)
    )
    return words, counts[:, 0]


def count_ngrams(
    rows: pa.Table, word_totals: np.ndarray, order: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's distinct n-grams of every length up to ``order`` and their (target, background) counts."""
    chunk = _Chunk(rows)
    ngrams = np.concatenate(list(chunk.ngrams(word_totals >= min_count, order)))
    return _count_by_key(
        ngrams, np.tile(np.repeat(chunk.is_target, chunk.n_places), order + 1)
    )


def losses(
    rows: pa.Table,
    word_totals: np.ndarray,
    ngram_totals: np.ndarray,
    order: int,
    min_count: int,
    smoothings: Sequence[float],
) -> pa.Table:
    """Compute each document's leave-one-out cross-entropy in bits per token, for each model and smoothing value."""
    chunk = _Chunk(rows)
    ngrams_by_order = list(chunk.ngrams(word_totals >= min_count, order))
    keys = np.sort(np.concatenate(ngrams_by_order))
    keys = keys[is_run_start(keys)]
    totals = ngram_totals.reshape(-1, 2)
    doc_idx = lengths_to_row_indices(chunk.n_places)
    in_models = np.column_stack([chunk.is_target[doc_idx], np.ones(len(doc_idx), bool)])

    corpus_sizes = totals[keys == _ANY_TOKEN].sum(axis=0)
    scale_factors = corpus_sizes[0] / np.maximum(corpus_sizes, 1)
    context_counts = (
        np.maximum(corpus_sizes - (chunk.n_words + 1)[doc_idx, None] * in_models, 0)
        * scale_factors
    )
    probs = None
    prior_weights = np.array(smoothings, np.float32)[:, None, None]
    for ngrams in ngrams_by_order[1:]:
        key_idx, in_doc_counts = _look_up_ngrams(keys, ngrams, doc_idx)
        if probs is None:
            probs = (totals[key_idx, 1] / corpus_sizes[1]).astype(np.float32)
        counts = (
            np.maximum(totals[key_idx] - in_doc_counts[:, None] * in_models, 0)
            * scale_factors
        )
        numerators, denominators = (
            np.ascontiguousarray(pairs.T, np.float32)
            for pairs in (counts, context_counts)
        )
        probs = (numerators + prior_weights * probs) / (denominators + prior_weights)
        context_counts = np.roll(counts, 1, axis=0)

    n_tokens = chunk.n_words + 1
    starts = lengths_to_offsets(chunk.n_places)[:-1]
    probs[..., starts] = 1
    mean_loss = (
        -np.add.reduceat(np.log2(probs), starts, axis=-1, dtype=float) / n_tokens
    )
    target, background = (
        to_list_array(
            mean_loss[:, model].T.ravel(), np.full(len(starts), len(mean_loss))
        )
        for model in range(2)
    )
    columns = [chunk.doc_ids, chunk.is_target, n_tokens, target, background]
    return pa.table(
        columns,
        names=["doc_id", "is_target", "n_tokens", "target_loss", "background_loss"],
    )


class _Chunk:
    """The deduplicated documents of a chunk. Marker rows (``is_mark``) identify the ids in the target set."""

    def __init__(self, rows: pa.Table) -> None:
        docs = rows.filter(pc.invert(rows["is_mark"]))
        if len(docs["doc_id"].unique()) < len(docs):
            docs = docs.group_by(["doc_id", "text"], use_threads=False).aggregate([])
        self.doc_ids = docs["doc_id"].to_numpy()
        self.is_target = np.isin(
            self.doc_ids, rows.filter(rows["is_mark"])["doc_id"].to_numpy()
        )
        self.words, self.n_words = word_hashes(docs["text"])
        self.n_places = self.n_words + 2

    def ngrams(self, in_vocabulary: np.ndarray, order: int) -> Iterator[np.ndarray]:
        """For each n from 0 to ``order``, yield the n-gram ending at each position, including start and end tokens."""
        starts = lengths_to_offsets(self.n_places)[:-1]
        is_known = in_vocabulary[np.unique(self.words, return_inverse=True)[1]]
        tokens = np.full(self.n_places.sum(), _END)
        tokens[starts] = _START
        tokens[concat_ranges(starts + 1, self.n_words)] = np.where(
            is_known, self.words, _UNKNOWN
        )

        yield np.where(tokens == _START, _START, _ANY_TOKEN)
        contexts = np.full(len(tokens), _ANY_TOKEN)
        for _ in range(order):
            ngrams = combine(contexts, tokens)
            yield ngrams
            contexts = np.roll(ngrams, 1)
            contexts[starts] = ngrams[starts]


def _count_by_key(
    keys: np.ndarray, in_target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, background_counts = np.unique(keys, return_counts=True)
    target_keys, counts = np.unique(keys[in_target], return_counts=True)
    target_counts = np.zeros_like(background_counts)
    target_counts[np.searchsorted(unique_keys, target_keys)] = counts
    return unique_keys, np.column_stack([target_counts, background_counts])


def _look_up_ngrams(
    keys: np.ndarray, ngrams: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's index in the sorted ``keys`` and its count within its own document."""
    order = np.argsort(ngrams, kind="stable")
    run_ids = np.cumsum(is_run_start(ngrams[order], doc_idx[order])) - 1
    key_idx = np.empty(len(ngrams), np.int64)
    in_doc_counts = np.empty(len(ngrams), np.float32)
    key_idx[order] = np.searchsorted(keys, ngrams[order])
    in_doc_counts[order] = np.bincount(run_ids)[run_ids]
    return key_idx, in_doc_counts
