"""Word-by-word, pure-Python reference implementation of the quality classifier's votes, posteriors and scores."""

from __future__ import annotations

import math
import re

from revlake.llm.kernels.weak_labels import FUNCTION_WORDS, N_FEATURES

_WORD_FEATURES = "symbolic shouted numeric stuttered echoed run_on plain other_script function_word ends_sentence".split()
_FUNCTION_WORD_SET = set(FUNCTION_WORDS.encode().split())


def extract_word_features(text: str | None) -> list[tuple[bytes, dict[str, bool]]]:
    words = []
    seen_trigrams = set()
    trigram = (None, None, None)
    for token in (text or "").encode().split():
        for word in (token[start : start + 32] for start in range(0, len(token), 32)):
            lower, upper, digit, non_ascii, symbol = (
                bool(re.search(pattern, word))
                for pattern in (
                    b"[a-z]",
                    b"[A-Z]",
                    b"[0-9]",
                    b"[\x80-\xff]",
                    b"[^a-zA-Z0-9\x80-\xff.!?,;:'\"()-]",
                )
            )
            has_letters = lower or upper or non_ascii
            trigram = (*trigram[1:], word.lower())
            noise_flags = [
                symbol,
                upper and not lower and len(word) > 2,
                digit and not has_letters,
            ]
            noise_flags += [
                trigram[1] == trigram[2],
                trigram in seen_trigrams,
                len(token) > 32 and not non_ascii,
            ]
            is_plain = has_letters and not any(noise_flags)
            prose_flags = [
                is_plain and word.lower() in _FUNCTION_WORD_SET,
                is_plain and word[-1] in b".!?",
            ]
            words.append(
                (
                    word,
                    dict(
                        zip(
                            _WORD_FEATURES,
                            [
                                *noise_flags,
                                is_plain,
                                non_ascii and not (lower or upper),
                                *prose_flags,
                            ],
                        )
                    ),
                )
            )
            seen_trigrams.add(trigram)
    return words


def compute_feature_ratios(words: list) -> dict[str, float]:
    return {
        name: sum(features[name] for _, features in words) / max(len(words), 1)
        for name in _WORD_FEATURES
    }


def votes(text: str | None) -> list[int]:
    words = extract_word_features(text)
    ratios = compute_feature_ratios(words)
    is_latin = ratios["other_script"] < 0.5
    is_mostly_plain = ratios["plain"] >= 0.6
    rules = [
        (1, ratios["plain"] <= 0.55, ratios["plain"] >= 0.75),
        (
            25,
            ratios["function_word"] <= 0.05 and is_latin,
            ratios["function_word"] >= 0.2 and is_mostly_plain,
        ),
        (
            50,
            ratios["ends_sentence"] <= 0.01 and is_latin,
            ratios["ends_sentence"] >= 0.04 and is_mostly_plain,
        ),
        (6, ratios["symbolic"] >= 0.3, False),
        (4, ratios["shouted"] >= 0.5, False),
        (6, ratios["numeric"] >= 0.5, False),
        (6, ratios["stuttered"] >= 0.3, False),
        (12, ratios["echoed"] >= 0.6, False),
    ]
    return [
        0 if len(words) < min_words else -1 if is_bad else int(is_good)
        for min_words, is_bad, is_good in rules
    ]


def compute_posteriors(vote_matrix: list[list[int]]) -> list[float]:
    good_prior, accuracies = 0.5, [0.7] * len(vote_matrix[0])

    def likelihood(row: list[int], label: int) -> float:
        return math.prod(
            accuracy if vote == label else 1 - accuracy
            for vote, accuracy in zip(row, accuracies)
            if vote
        )

    for _ in range(500):
        joint = [
            (good_prior * likelihood(row, 1), (1 - good_prior) * likelihood(row, -1))
            for row in vote_matrix
        ]
        posteriors = [good / (good + bad) for good, bad in joint]
        good_prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
        for labeller, labeller_votes in enumerate(zip(*vote_matrix)):
            correct_probs = [
                prob if vote > 0 else 1 - prob
                for vote, prob in zip(labeller_votes, posteriors)
                if vote
            ]
            accuracies[labeller] = min(
                max((sum(correct_probs) + 7) / (len(correct_probs) + 10), 0.5), 0.99
            )
    return posteriors


def compute_margin(text: str | None, weights) -> float:
    words = extract_word_features(text)
    margin = 0.0
    prev_shape = 0
    for word, features in words:
        shape = int("1" + "".join(str(int(flag)) for flag in features.values()), 2)
        hashes = (
            word_hash(word),
            pair_hash(shape, len(word).bit_length()),
            pair_hash(prev_shape, shape),
        )
        margin += sum(weights[feature_hash % N_FEATURES] for feature_hash in hashes) / (
            len(words) + 8
        )
        prev_shape = shape
    ratios = compute_feature_ratios(words)
    doc_bucket = 2 * sum(len(words) >= threshold for threshold in (6, 25, 50)) + (
        ratios["other_script"] >= 0.5
    )
    for index, ratio in enumerate(ratios.values()):
        ratio_bucket = 5 * index + sum(
            ratio > threshold for threshold in (0.01, 0.05, 0.3, 0.55)
        )
        margin += weights[pair_hash(ratio_bucket, doc_bucket) % N_FEATURES] / 4
    return margin


def score(text: str | None, weights, bias: float) -> float:
    return (
        1 / (1 + math.exp(-bias - compute_margin(text, weights)))
        if (text or "").encode().split()
        else 0
    )


def word_hash(word: bytes) -> int:
    parts = {
        start: word.lower()[start : start + 8].rjust(8, b"\0")
        for start in range(0, len(word), 8)
    }
    return pair_hash(
        len(word),
        sum(
            pair_hash(start, int.from_bytes(part, "little"))
            for start, part in parts.items()
        ),
    )


def pair_hash(first: int, second: int) -> int:
    """Hash two integers using the SplitMix64 finaliser."""
    value = (first * 0x9E3779B97F4A7C15 + second) % 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value
