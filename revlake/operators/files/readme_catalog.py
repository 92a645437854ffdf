"""Repository catalog with titles and descriptions extracted from README files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract

from revlake.functions.text import (
    MULTILINE_FLAGS,
    PADDING_CHARS,
    strip_padding,
    strip_byte_order_mark,
)
from revlake.model import CAPTURE_ORDER
from revlake.plans.latest import get_latest_by_key

_README_PATH_PATTERN = r"(?i)\Areadme\.md\z"
_TITLE_LINE_PATTERN = rf"{MULTILINE_FLAGS}^[{PADDING_CHARS}]*+# [{PADDING_CHARS}]*+(.+)"
_PROSE_LINE_PATTERN = rf"{MULTILINE_FLAGS}^[{PADDING_CHARS}]*+([^#\n].*)"


def readme_catalog(repos: DataFrame, captures: DataFrame) -> DataFrame:
    """Return every repository in ``repos`` with its README title and description, or null where missing.

    The README is the latest capture of ``readme.md`` (ASCII case-insensitive) in the repository root. The title is
    the first top-level heading, and the description is the first non-empty line that does not start with ``#``.
    """
    text = strip_byte_order_mark(col("content"))
    candidates = captures.filter(col("path").rlike(_README_PATH_PATTERN)).select(
        "repo_id",
        *CAPTURE_ORDER,
        col("path").alias("readme_path"),
        _extract_first_match(text, _TITLE_LINE_PATTERN).alias("title"),
        _extract_first_match(text, _PROSE_LINE_PATTERN).alias("description"),
    )
    readmes = get_latest_by_key(candidates, ["repo_id"], CAPTURE_ORDER).drop(
        *CAPTURE_ORDER
    )
    return repos.select("repo_id", "repo_name").join(readmes, "repo_id", "left")


def _extract_first_match(text: Column, line_pattern: str) -> Column:
    return nullif(strip_padding(regexp_extract(text, line_pattern, 1)), lit(""))
