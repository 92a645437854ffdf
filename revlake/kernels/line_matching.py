"""Line-level longest common subsequence (LCS) length of two texts."""

from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from revlake.kernels.values import python_values

# Number of old-text lines matched per stripe. Caps the bit masks at 8 MB regardless of text length.
STRIPE_LINES = 8192


def common_line_count(old: Column, new: Column) -> Column:
    """Return the LCS length of the two texts in lines, or null if either is null."""
    return arrow_udf(_count_common_lines, "long")(old, new)


def longest_common_subsequence(
    old: list[str], new: list[str], stripe_lines: int = STRIPE_LINES
) -> int:
    """Compute the exact LCS length with the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001).

    Lines unique to one side are dropped first, then the common prefix and suffix are trimmed, which leaves
    little or no work for a typical edit.
    """
    common_lines = set(old).intersection(new)
    old, new = [line for line in old if line in common_lines], [
        line for line in new if line in common_lines
    ]
    if old == new:
        return len(old)
    prefix_len = _common_prefix_length(old, new)
    old, new = old[prefix_len:], new[prefix_len:]
    suffix_len = _common_prefix_length(reversed(old), reversed(new))
    old, new = old[: len(old) - suffix_len], new[: len(new) - suffix_len]

    length = prefix_len + suffix_len
    carries = [0] * len(new)
    for start in range(0, len(old), stripe_lines):
        length += _match_stripe(old[start : start + stripe_lines], new, carries)
    return length


def _match_stripe(stripe: list[str], new: list[str], carries: list[int]) -> int:
    """Count the matches that ``stripe`` adds. Updates ``carries`` in place with the carry bits for the next stripe."""
    match_masks = defaultdict(int)
    for index, line in enumerate(stripe):
        match_masks[line] |= 1 << index
    unmatched = full_mask = (1 << len(stripe)) - 1
    for index, line in enumerate(new):
        if line in match_masks or carries[index]:
            candidates = unmatched & match_masks.get(line, 0)
            total = unmatched + candidates + carries[index]
            carries[index] = total >> len(stripe)
            unmatched = (total | (unmatched - candidates)) & full_mask
    return len(stripe) - unmatched.bit_count()


def _common_prefix_length(old: Iterable[str], new: Iterable[str]) -> int:
    length = 0
    for old_line, new_line in zip(old, new):
        if old_line != new_line:
            break
        length += 1
    return length


def _count_common_lines(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
    counts = [
        (
            None
            if old is None or new is None
            else longest_common_subsequence(old.split("\n"), new.split("\n"))
        )
        for old, new in zip(python_values(old_texts), python_values(new_texts))
    ]
    return pa.array(counts, pa.int64())
