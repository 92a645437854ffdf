"""Compute single-hunk patches and revert them in later revisions."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from revlake.kernels.values import python_values

# Start and end sentinels. They contain a line feed, so they cannot collide with a real line.
_START, _END = "\nstart", "\nend"

_PATCH_ARROW_TYPE = pa.struct(
    {"start": pa.int32(), "old": pa.list_(pa.string()), "new": pa.list_(pa.string())}
)
_REVERT_RESULT_ARROW_TYPE = pa.struct(
    {"n_places": pa.int64(), "reverted_content": pa.string()}
)


def compute_patch(old: Column, new: Column) -> Column:
    """Return the hunk between the common prefix and suffix of two different texts, with one context line per side."""

    def make_patches(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(make_patch, python_values(old_texts), python_values(new_texts)),
            _PATCH_ARROW_TYPE,
        )

    return arrow_udf(make_patches, from_arrow_type(_PATCH_ARROW_TYPE))(old, new)


def undone(patch: Column, text: Column) -> Column:
    """Revert ``patch`` in ``text``, returning its new block's match count (``n_places``) and the ``reverted_content``."""

    def revert_patches(patches: pa.Array, texts: pa.Array) -> pa.Array:
        results = (
            revert_patch(text, **patch)
            for patch, text in zip(patches.to_pylist(), python_values(texts))
        )
        return pa.array(results, _REVERT_RESULT_ARROW_TYPE)

    # Mark the UDF nondeterministic, or Spark may evaluate it once per field selected from the result.
    return arrow_udf(
        revert_patches, from_arrow_type(_REVERT_RESULT_ARROW_TYPE)
    ).asNondeterministic()(patch, text)


def make_patch(
    old_text: str | None, new_text: str | None
) -> tuple[int, list[str], list[str]] | None:
    if old_text is None or new_text is None:
        return None
    old = _split_with_sentinels(old_text)
    new = _split_with_sentinels(new_text)
    prefix_len = _common_prefix_length(old, new)
    suffix_len = _common_prefix_length(old[prefix_len:][::-1], new[prefix_len:][::-1])
    return (
        prefix_len - 1,
        old[prefix_len - 1 : len(old) - suffix_len + 1],
        new[prefix_len - 1 : len(new) - suffix_len + 1],
    )


def revert_patch(
    text: str | None, start: int, old: list[str], new: list[str]
) -> tuple[int, str | None]:
    lines = [] if text is None else _split_with_sentinels(text)
    match_offsets = list(_find_occurrences(new, lines))
    if not match_offsets:
        return 0, None
    nearest = min(match_offsets, key=lambda offset: abs(offset - start))
    lines[nearest : nearest + len(new)] = old
    return len(match_offsets), "\n".join(lines[1:-1])


def _split_with_sentinels(text: str) -> list[str]:
    return [_START, *text.split("\n"), _END]


def _common_prefix_length(left: list[str], right: list[str]) -> int:
    mismatches = (
        index
        for index, (left_line, right_line) in enumerate(zip(left, right))
        if left_line != right_line
    )
    return next(mismatches, min(len(left), len(right)))


def _find_occurrences(pattern: list[str], lines: list[str]) -> Iterator[int]:
    """Yield match offsets using the Knuth-Morris-Pratt prefix function, in linear time even if all lines are equal."""
    combined = [*pattern, None, *lines]
    prefix_table = [0]
    for index in range(1, len(combined)):
        length = prefix_table[-1]
        while length and combined[index] != combined[length]:
            length = prefix_table[length - 1]
        prefix_table.append(length + (combined[index] == combined[length]))
        if prefix_table[-1] == len(pattern):
            yield index - 2 * len(pattern)
