"""Extract version labels and their associated text from files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    last,
    lit,
    nullif,
    posexplode,
    rtrim,
    struct,
    substring_index,
    when,
    zip_with,
)

from revlake.functions.labels import (
    extract_label_versions,
    major,
    minor,
    split_on_labels,
)
from revlake.functions.text import PADDING_CHARS, line_feed_count, strip_padding
from revlake.model import FILE_KEY, get_latest_captures


def version_labels(captures: DataFrame) -> DataFrame:
    """Return one row per label line, with the nearest preceding line that is neither empty nor a label.

    Each capture is reduced to one small struct per label before the shuffle. The window that accumulates
    the line offsets covers a single file and reuses the existing partitioning by file.
    """
    content = col("content")
    label_offsets = zip_with(
        extract_label_versions(content), split_on_labels(content), _locate_label
    )
    labels = (
        get_latest_captures(captures, steps=array_compact(label_offsets))
        .select(*FILE_KEY, posexplode("steps").alias("label_no", "step"))
        .select(*FILE_KEY, "label_no", "step.*")
    )
    running_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("label_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return labels.select(
        *FILE_KEY,
        (F.sum("lines_down").over(running_window) + 1).alias("line_no"),
        major(col("version")).alias("major"),
        minor(col("version")).alias("minor"),
        last(nullif("last_text", lit("")), ignorenulls=True)
        .over(running_window)
        .alias("labelled_text"),
    )


def _locate_label(version: Column, stretch: Column) -> Column:
    """Return a label's version with the line feed count and last non-blank line (or ``''``) of the segment before it."""
    last_line = substring_index(rtrim(stretch, lit(PADDING_CHARS + "\n")), "\n", -1)
    label_offset = struct(
        version.alias("version"),
        line_feed_count(stretch).alias("lines_down"),
        strip_padding(last_line).alias("last_text"),
    )
    return when(version.isNotNull(), label_offset)
