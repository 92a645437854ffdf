"""Whole-word search across all files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    inline,
    lit,
    regexp_count,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from revlake.functions.text import whole_word_pattern, strip_byte_order_mark
from revlake.model import FILE_KEY, get_latest_captures


def code_search(captures: DataFrame, word: str) -> DataFrame:
    """Return lines matching ``word`` as a whole word (ASCII case-insensitive), with the previous and next lines.

    Only matching content is split into lines, and only matches and their context are shuffled. The keys of
    non-matching captures are still shuffled, because they may supersede a matching capture.
    """
    pattern = whole_word_pattern(word)
    content, lines = col("content"), col("lines")

    def match_line(line: Column, index: Column) -> Column:
        match_with_context = struct(
            (index + 1).cast("long").alias("line_no"),
            line.alias("line_text"),
            regexp_count(line, lit(pattern)).cast("long").alias("n_matches"),
            get(lines, index - 1).alias("line_before"),
            get(lines, index + 1).alias("line_after"),
        )
        return when(line.rlike(pattern), match_with_context)

    with_lines = captures.withColumn(
        "lines", when(content.rlike(pattern), _split_display_lines(content))
    )
    return get_latest_captures(
        with_lines, hits=array_compact(transform(lines, match_line))
    ).select(*FILE_KEY, inline("hits"))


def _split_display_lines(text: Column) -> Column:
    """Split ``text`` into lines for display, removing the byte order mark and one trailing CR per line."""
    return split(regexp_replace(strip_byte_order_mark(text), r"\r\z", ""), r"\r?\n")
