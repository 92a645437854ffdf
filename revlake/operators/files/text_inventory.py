"""Document, line and byte counts per corpus source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from revlake.functions.text import byte_count, line_count


def text_inventory(documents: DataFrame) -> DataFrame:
    """Count the documents, lines and UTF-8 bytes per source. Documents with a null source form one group.

    A document with null text is counted with zero lines. Only partial aggregates are shuffled, so skew
    across sources adds no cost.
    """
    return documents.groupBy("source").agg(
        count("*").alias("n_docs"),
        F.sum(line_count(col("text"))).alias("n_lines"),
        F.sum(byte_count(col("text"))).alias("n_bytes"),
    )
