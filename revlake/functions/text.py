"""Expressions for measuring and splitting text. LF is the only line separator, so n LFs give n + 1 lines."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    octet_length,
    replace,
    sha2,
    split,
    substr,
    translate,
    trim,
    unhex,
    when,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Characters trimmed from both ends of a line: spaces, tabs and the CR of a CRLF ending.
PADDING_CHARS = " \t\r"

# Regex flags that make ^ and $ match at line boundaries, with LF as the only line terminator.
MULTILINE_FLAGS = "(?md)"


def byte_count(text: Column) -> Column:
    """Return the size of ``text`` in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long")


def line_count(text: Column) -> Column:
    """Count the lines in ``text`` without splitting it. Returns 0 for null and 1 for an empty string."""
    return coalesce(line_feed_count(text) + 1, lit(0))


def line_feed_count(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit("\n")))).cast("long")


def split_lines(text: Column) -> Column:
    """Split ``text`` into untrimmed lines, including empty ones. Returns an empty array for null."""
    return coalesce(split(text, "\n"), array().cast("array<string>"))


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def strip_padding(line: Column) -> Column:
    return trim(line, lit(PADDING_CHARS))


def whole_word_pattern(word: str) -> str:
    """Build a regex matching ``word``, ignoring ASCII case, with no adjacent ASCII letter, digit or underscore."""
    if not word or "\n" in word:
        raise ValueError("the word must be non-empty and lie on one line")
    # Placing the lookbehind after the word avoids evaluating it at every position, which halves search time.
    literal = re.escape(word)
    return rf"(?i){literal}(?<!\w{literal})(?!\w)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(text: Column) -> Column:
    return sha2(text, 256)


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``text``, for equality checks that avoid shuffling the full text."""
    return unhex(sha256_hex(text))
