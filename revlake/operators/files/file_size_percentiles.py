"""Text file size percentiles by extension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, percentile_approx

from revlake.functions.paths import extension
from revlake.model import get_latest_captures

# Each estimate is an actual file size, with a relative rank error of at most about 1 / _ACCURACY.
_ACCURACY = 10_000


def file_size_percentiles(captures: DataFrame) -> DataFrame:
    """Compute the exact text file count and maximum size, and approximate p50, p90 and p99 sizes, per extension.

    Sizes are in UTF-8 bytes. Tasks shuffle fixed-size sketches, so no single task sorts all sizes for an extension.
    """
    sizes = get_latest_captures(
        captures, n_bytes=octet_length("content").cast("long")
    ).dropna(subset="n_bytes")
    summary = sizes.groupBy(extension(col("path")).alias("extension")).agg(
        count("*").alias("n_files"),
        percentile_approx("n_bytes", [0.5, 0.9, 0.99], _ACCURACY).alias("estimates"),
        F.max("n_bytes").alias("max_bytes"),
    )
    estimates = col("estimates")
    return summary.select(
        "extension",
        "n_files",
        estimates[0].alias("p50_bytes"),
        estimates[1].alias("p90_bytes"),
        estimates[2].alias("p99_bytes"),
        "max_bytes",
    )
