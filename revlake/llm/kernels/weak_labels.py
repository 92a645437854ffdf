"""Heuristic labelling functions for weak supervision of text quality, and hashed features for the classifier."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Iterator
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from revlake.kernels.values import python_values
from revlake.llm.kernels.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    row_sums,
    to_list_array,
)
from revlake.llm.kernels.words import Words, combine, text_slices, word_hashes

N_FEATURES = 1 << 18
VOTES_TYPE = "array<tinyint>"
EXAMPLE = f"struct<votes: {VOTES_TYPE}, features: array<int>, values: array<float>>"

# The most common articles, conjunctions and prepositions of English, French, German and Spanish.
FUNCTION_WORDS = """
    the a an and or of to in on at by for from with as is are was be it that this not
    le la les un une des du de et ou en dans pour sur par avec est que qui pas
    der die das den dem ein eine und oder von zu im mit für auf als ist nicht
    el los las una y o del al con para por se su es lo no
"""

# Bit flags for the character class of each byte. Non-ASCII bytes are treated as caseless letters.
_SMALL, _CAPITAL, _DIGIT, _SENTENCE_MARK, _PUNCTUATION, _SYMBOL, _BEYOND_ASCII = (
    1 << bit for bit in range(7)
)
_CHAR_CLASS_BY_CHAR = {
    **dict.fromkeys(string.ascii_lowercase, _SMALL),
    **dict.fromkeys(string.ascii_uppercase, _CAPITAL),
    **dict.fromkeys(string.digits, _DIGIT),
    **dict.fromkeys(".!?", _SENTENCE_MARK),
    **dict.fromkeys(",;:'\"()-", _PUNCTUATION),
    **dict.fromkeys(string.whitespace, 0),
}
_CHAR_CLASS_BY_BYTE = bytes(
    _CHAR_CLASS_BY_CHAR.get(chr(byte), _SYMBOL) for byte in range(128)
) + bytes([_BEYOND_ASCII] * 128)

# Smoothing term added to the word count when averaging features, so that one or two words cannot dominate the score.
_DAMPING_WORDS = 8
# Longer words are split into fragments of this many bytes, so that text without whitespace is not underweighted.
_WORD_BYTES = 32

# Bucket boundaries for the text-level features: the word count, and the ratio of words with each trait.
_WORD_COUNT_THRESHOLDS = (6, 25, 50)
_RATIO_THRESHOLDS = (0.01, 0.05, 0.3, 0.55)
_RATIO_FEATURE_VALUE = 0.25

# To corrupt a text, each character set is remapped with the given probability to a random replacement charset.
_CHAR_CORRUPTION_RATES = {
    string.ascii_lowercase: 0.7,
    ".!?": 0.5,
    string.whitespace: 0.25,
}
_REPLACEMENT_CHARSETS = [string.ascii_lowercase] * 2 + [
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
]


class LabellingFunction(NamedTuple):
    """Heuristic that votes on a text using its word trait ratios. Abstains on inconclusive ratios or too few words."""

    name: str
    least_words: int
    is_bad: Callable[[SimpleNamespace], np.ndarray]
    is_good: Callable[[SimpleNamespace], np.ndarray | bool] = lambda ratios: False


# Corrupted prose can still have articles and full stops, so these are a positive signal only if most words are plain.
# Other scripts have their own function words and punctuation, so their absence is not a negative signal there.
LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain words",
        1,
        is_bad=lambda ratios: ratios.plain <= 0.55,
        is_good=lambda ratios: ratios.plain >= 0.75,
    ),
    LabellingFunction(
        "function words",
        25,
        is_bad=lambda ratios: (ratios.function_word <= 0.05)
        & (ratios.other_script < 0.5),
        is_good=lambda ratios: (ratios.function_word >= 0.2) & (ratios.plain >= 0.6),
    ),
    LabellingFunction(
        "sentences",
        50,
        is_bad=lambda ratios: (ratios.ends_sentence <= 0.01)
        & (ratios.other_script < 0.5),
        is_good=lambda ratios: (ratios.ends_sentence >= 0.04) & (ratios.plain >= 0.6),
    ),
    LabellingFunction("symbols", 6, is_bad=lambda ratios: ratios.symbolic >= 0.3),
    LabellingFunction("shouting", 4, is_bad=lambda ratios: ratios.shouted >= 0.5),
    LabellingFunction("numbers", 6, is_bad=lambda ratios: ratios.numeric >= 0.5),
    LabellingFunction("stutter", 6, is_bad=lambda ratios: ratios.stuttered >= 0.3),
    LabellingFunction("echo", 12, is_bad=lambda ratios: ratios.echoed >= 0.6),
)


def votes(texts: pa.Array) -> pa.Array:
    """Return every labelling function's vote for each text: 1 for good, -1 for bad, 0 to abstain."""
    return pa.concat_arrays([batch.votes() for batch in _iter_word_features(texts)])


def examples(texts: pa.Array) -> pa.Array:
    """Build a training example for each text from its votes and sparse feature vector."""
    batch_fields = (
        [batch.votes(), *batch.sparse_vectors()] for batch in _iter_word_features(texts)
    )
    return pa.concat_arrays(
        [
            pa.StructArray.from_arrays(fields, ["votes", "features", "values"])
            for fields in batch_fields
        ]
    )


def predict_quality_scores(
    texts: pa.Array, weights: np.ndarray, bias: float
) -> pa.Array:
    """Return the probability that each text is good under a logistic model. Texts with no words score 0."""
    scores = []
    for batch in _iter_word_features(texts):
        word_logits = row_sums(
            weights[batch.word_features()].sum(axis=0), batch.n_words
        )
        text_logits = weights[batch.text_features()].sum(axis=0) * _RATIO_FEATURE_VALUE
        scores.append(
            logistic(
                bias + text_logits + word_logits / (batch.n_words + _DAMPING_WORDS)
            )
            * (batch.n_words > 0)
        )
    return pa.array(np.concatenate(scores))


def spoil(texts: pa.Array, seeds: pa.Array) -> pa.Array:
    """Corrupt each text with random character substitutions. The labelling functions decide if the result is bad."""
    corrupted = []
    for text, rng in zip(
        python_values(texts), map(random.Random, python_values(seeds))
    ):
        char_map = {}
        for charset, probability in _CHAR_CORRUPTION_RATES.items():
            if rng.random() < probability:
                char_map.update(
                    zip(
                        map(ord, charset),
                        rng.choices(rng.choice(_REPLACEMENT_CHARSETS), k=len(charset)),
                    )
                )
        corrupted.append(text and text.translate(char_map))
    return pa.array(corrupted, texts.type)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _to_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (N_FEATURES - 1)


def _iter_word_features(texts: pa.Array) -> Iterator[_WordFeatures]:
    stopword_hashes = np.sort(word_hashes(pa.array([FUNCTION_WORDS]))[0])
    return (
        _WordFeatures(Words(batch), stopword_hashes) for batch in text_slices(texts)
    )


class _WordFeatures:
    """Per-word traits for a batch of texts. A *plain* word has letters and no noise flag, such as repetition."""

    def __init__(self, words: Words, stopword_hashes: np.ndarray) -> None:
        is_fragment = words.cut(_WORD_BYTES)
        self.n_words = words.counts
        self._sizes = words.ends - words.starts
        self._owners = lengths_to_row_indices(words.counts)
        self._first_words = lengths_to_offsets(words.counts)[:-1][words.counts > 0]
        self._hashes = words.hashes()
        byte_classes = np.frombuffer(
            words.data.translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        class_masks = np.bitwise_or.reduceat(byte_classes, words.starts)

        has_letters = class_masks & (_SMALL | _CAPITAL | _BEYOND_ASCII) > 0
        noise_flags = {
            "symbolic": class_masks & _SYMBOL > 0,
            "shouted": (class_masks & (_SMALL | _CAPITAL) == _CAPITAL)
            & (self._sizes > 2),
            "numeric": (class_masks & _DIGIT > 0) & ~has_letters,
            "stuttered": self._hashes == self._previous(self._hashes),
            "echoed": self._ends_repeated_triple(),
            "run_on": is_fragment & (class_masks & _BEYOND_ASCII == 0),
        }
        is_plain = has_letters & ~np.logical_or.reduce(list(noise_flags.values()))
        is_stopword = (
            stopword_hashes.take(
                np.searchsorted(stopword_hashes, self._hashes), mode="clip"
            )
            == self._hashes
        )
        self._traits = {
            **noise_flags,
            "plain": is_plain,
            "other_script": class_masks & (_SMALL | _CAPITAL | _BEYOND_ASCII)
            == _BEYOND_ASCII,
            "function_word": is_plain & is_stopword,
            "ends_sentence": is_plain
            & (byte_classes[words.ends - 1] == _SENTENCE_MARK),
        }
        n_words = np.maximum(self.n_words, 1)
        self._shares = {
            name: row_sums(has_trait, self.n_words) / n_words
            for name, has_trait in self._traits.items()
        }

    def votes(self) -> pa.Array:
        ratios = SimpleNamespace(**self._shares)
        columns = []
        for labelling_fn in LABELLING_FUNCTIONS:
            vote = np.where(
                labelling_fn.is_bad(ratios), -1, labelling_fn.is_good(ratios)
            )
            columns.append(vote * (self.n_words >= labelling_fn.least_words))
        return to_list_array(
            np.column_stack(columns).astype(np.int8).ravel(),
            np.full(len(self.n_words), len(columns)),
        )

    def word_features(self) -> np.ndarray:
        """Return three rows of hashed feature indices: unigram, word shape with length bucket, and shape bigram."""
        shapes = np.ones(len(self._hashes), np.uint16)
        for has_trait in self._traits.values():
            shapes = shapes << 1 | has_trait
        shapes = shapes.astype(np.uint64)
        log_sizes = np.frexp(self._sizes)[1].astype(np.uint64)
        return _to_feature_indices(
            np.stack(
                [
                    self._hashes,
                    combine(shapes, log_sizes),
                    combine(self._previous(shapes), shapes),
                ]
            )
        )

    def text_features(self) -> np.ndarray:
        """Return one row of hashed feature indices per trait: its ratio bucket crossed with text length and script."""
        text_buckets = 2 * np.searchsorted(
            _WORD_COUNT_THRESHOLDS, self.n_words, side="right"
        ) + (self._shares["other_script"] >= 0.5)
        ratio_buckets = np.searchsorted(
            _RATIO_THRESHOLDS, np.stack(list(self._shares.values()))
        )
        ratio_buckets += (len(_RATIO_THRESHOLDS) + 1) * np.arange(len(ratio_buckets))[
            :, None
        ]
        return _to_feature_indices(
            combine(ratio_buckets.view(np.uint64), text_buckets.view(np.uint64))
        )

    def sparse_vectors(self) -> tuple[pa.Array, pa.Array]:
        word_keys, counts = np.unique(
            self._owners * N_FEATURES + self.word_features(), return_counts=True
        )
        text_keys = (
            np.arange(len(self.n_words)) * N_FEATURES + self.text_features()
        ).ravel()
        values = counts / (self.n_words[word_keys // N_FEATURES] + _DAMPING_WORDS)
        keys = np.append(word_keys, text_keys)
        values = np.append(values, np.full(len(text_keys), _RATIO_FEATURE_VALUE))
        order = np.argsort(keys, kind="stable")
        row_indices, features = np.divmod(keys[order], N_FEATURES)
        lengths = np.bincount(row_indices, minlength=len(self.n_words))
        return to_list_array(features.astype(np.int32), lengths), to_list_array(
            values[order].astype(np.float32), lengths
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self._first_words] = 0
        return shifted

    def _ends_repeated_triple(self) -> np.ndarray:
        bigrams = combine(self._previous(self._hashes), self._hashes)
        trigrams = combine(self._previous(bigrams), self._hashes) + self._owners.view(
            np.uint64
        )
        order = np.argsort(trigrams)
        is_repeat = np.ones(len(trigrams), bool)
        is_repeat[
            np.minimum.reduceat(order, np.flatnonzero(is_run_start(trigrams[order])))
        ] = False
        return is_repeat
