"""Pass the caller's columns through an operator unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame


def alias_passthrough_columns(df: DataFrame, *exclude: str) -> DataFrame:
    """Alias all columns not in ``exclude`` to avoid collisions with helper columns. Restore the names with ``toDF``.

    The columns are not packed into a struct, since Spark fails to prune one that has passed through two generators.
    """
    return df.toDF(
        *(
            name if name.lower() in exclude else f"_carried_{i}"
            for i, name in enumerate(df.columns)
        )
    )
