"""Represent similarity thresholds as exact fractions, so rounding never drops a pair exactly at the threshold."""

from __future__ import annotations

from fractions import Fraction


def exact_share(threshold: float) -> Fraction:
    fraction = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return fraction
