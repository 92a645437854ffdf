"""Blocked Bloom filter layout and probe. A hash's low bits select one bit per word, and the rest select the block."""

from __future__ import annotations

import numpy as np

WORDS, WORD_BITS, CHOICE_BITS = 8, 32, 5
BLOCK_SHIFT = WORDS * CHOICE_BITS


def probe(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the signed 64-bit ``hashes`` whose bit is set in every word of their block."""
    block_indices = (hashes.view(np.uint64) >> BLOCK_SHIFT).view(np.int64) % len(blocks)
    candidates = np.arange(len(hashes))
    for word in range(WORDS):
        bit_positions = hashes[candidates] >> word * CHOICE_BITS & WORD_BITS - 1
        candidates = candidates[
            blocks[block_indices[candidates], word] >> bit_positions & 1 == 1
        ]
    might_contain = np.zeros(len(hashes), bool)
    might_contain[candidates] = True
    return might_contain
