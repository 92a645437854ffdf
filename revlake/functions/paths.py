"""Expressions for repository-relative paths. Folder paths have a trailing slash, and the root is ``''``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    octet_length,
    replace,
    sequence,
    substring_index,
    transform,
    when,
)

from revlake.functions.text import ascii_lower


def is_valid_path(path: Column) -> Column:
    """Check that ``path`` is non-null and has no empty, ``.`` or ``..`` segment. Never returns null."""
    wrapped = concat(lit("/"), path, lit("/"))
    return path.isNotNull() & ~(
        wrapped.contains("//") | wrapped.contains("/./") | wrapped.contains("/../")
    )


def depth(path: Column) -> Column:
    """Count the slashes in ``path``, which gives the depth of a folder or of a file's parent folder."""
    return octet_length(path) - octet_length(replace(path, lit("/")))


def folder_at_depth(path: Column, level: Column) -> Column:
    """Return the ancestor folder of ``path`` at depth ``level``."""
    prefix = call_function("substring_index", path, lit("/"), level)
    return when(level == 0, "").otherwise(concat(prefix, lit("/")))


def ancestor_folders(path: Column) -> Column:
    """Return the ancestor folders of ``path``, excluding the root. Like file paths, they have no trailing slash."""
    levels = F.slice(sequence(lit(0), depth(path)), 2, depth(path))
    return transform(
        levels, lambda level: call_function("substring_index", path, lit("/"), level)
    )


def extension(path: Column) -> Column:
    """Return the ASCII-lowercased suffix after the last dot in the file name, or ``''`` if there is no dot."""
    file_name = substring_index(path, "/", -1)
    return when(
        file_name.contains("."), ascii_lower(substring_index(file_name, ".", -1))
    ).otherwise("")
