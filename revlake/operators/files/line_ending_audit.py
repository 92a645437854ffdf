"""Audit line endings and byte order marks in each repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    max_by,
    replace,
    struct,
    when,
)

from revlake.functions.text import BYTE_ORDER_MARK
from revlake.model import get_latest_captures

# Candidates for a repository's dominant style, in tie-breaking order.
_LINE_ENDING_STYLES = ["lf", "crlf", "cr"]


def line_ending_audit(captures: DataFrame) -> DataFrame:
    """Count text files, files with a BOM and files missing a final newline, by repository and line ending style.

    The style is ``lf``, ``crlf``, ``cr``, ``mixed`` or ``none``. ``is_usual`` flags the repository's dominant
    style, so its other rows count the files to review.
    """
    content = col("content")
    files = get_latest_captures(
        captures,
        style=_detect_line_ending_style(content),
        has_bom=content.startswith(BYTE_ORDER_MARK),
        is_unterminated=(content != "")
        & ~content.endswith("\n")
        & ~content.endswith("\r"),
    )
    style_counts = (
        files.dropna(subset="style")
        .groupBy("repo_id", "style")
        .agg(
            count("*").alias("n_files"),
            count_if("has_bom").alias("n_bom"),
            count_if("is_unterminated").alias("n_unterminated"),
        )
    )
    priority = array_position(lit(_LINE_ENDING_STYLES), col("style"))
    sort_key = when(priority > 0, struct("n_files", -priority))
    # Each window partition has one row per style, so at most five rows.
    dominant_style = max_by("style", sort_key).over(Window.partitionBy("repo_id"))
    return style_counts.withColumn("is_usual", col("style").eqNullSafe(dominant_style))


def _detect_line_ending_style(text: Column) -> Column:
    """Return the line ending style of ``text``, or null for null input."""
    without_crlf = replace(text, lit("\r\n"))
    has_bare_cr_or_lf = without_crlf.contains("\r") | without_crlf.contains("\n")
    return (
        when(~text.contains("\r"), when(text.contains("\n"), "lf").otherwise("none"))
        .when(~text.contains("\n"), "cr")
        .when(has_bare_cr_or_lf, "mixed")
        .when(text.isNotNull(), "crlf")
    )
