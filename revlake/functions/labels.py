"""Parsing of version labels: lines that contain only a version such as ``v4.10`` and optional padding.

A version is encoded as a single integer, major part first, so that versions compare numerically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    regexp_extract_all,
    split,
    substring_index,
    transform,
)

from revlake.functions.text import MULTILINE_FLAGS, PADDING_CHARS, strip_byte_order_mark

_LABEL_LINE_PATTERN = rf"{MULTILINE_FLAGS}^[{PADDING_CHARS}]*+[vV]([0-9]{{1,9}}\.[0-9]{{1,9}})[{PADDING_CHARS}]*+$"
_MINORS_PER_MAJOR = 10**9


def extract_label_versions(text: Column) -> Column:
    """Return the encoded version of each label in ``text`` in line order, or null for null text."""
    version_strings = regexp_extract_all(
        strip_byte_order_mark(text), lit(_LABEL_LINE_PATTERN), 1
    )
    return transform(version_strings, _encode_version)


def split_on_labels(text: Column) -> Column:
    """Split ``text`` into the segment before each label, plus the segment after the last label."""
    return split(strip_byte_order_mark(text), _LABEL_LINE_PATTERN)


def major(version: Column) -> Column:
    return call_function("div", version, lit(_MINORS_PER_MAJOR)).cast("int")


def minor(version: Column) -> Column:
    return (version % _MINORS_PER_MAJOR).cast("int")


def format_version(version: Column) -> Column:
    """Format an encoded version as a string like ``4.10``, without leading zeros. Null input returns null."""
    return concat(
        major(version).cast("string"), lit("."), minor(version).cast("string")
    )


def _encode_version(number: Column) -> Column:
    major_part = substring_index(number, ".", 1)
    minor_part = substring_index(number, ".", -1)
    return major_part.cast("long") * _MINORS_PER_MAJOR + minor_part.cast("long")
