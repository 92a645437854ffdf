"""Exact per-row inversion counts for groups of any size, without a self-join.

Rows are ranked in their expected order, and any two ranks are ordered by their first differing digit. Each row is
therefore exploded into one row per digit and windowed with the rows that share the prefix before that digit. Running
digit counts then give the number of earlier rows with a higher or lower rank. A group of n rows costs O(n log n)
regardless of the number of inversions, and large windows are sliced like any other timeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftright,
)

from revlake.plans.timeline import (
    along_timelines,
    group_size,
    row_number,
    running_count,
)
from revlake.session import materialize

_DIGIT_BITS = 3
_BASE = 1 << _DIGIT_BITS


def with_inversion_counts(
    df: DataFrame, keys: Sequence[str], due: Sequence[str], actual: Sequence[str]
) -> DataFrame:
    """Add each row's inversion counts between the expected (``due``) and ``actual`` orderings of its group.

    ``n_overtaking`` counts rows expected later that arrived earlier; ``n_overtaken`` counts rows expected earlier that
    arrived later. ``df`` should be narrow. Rows in a group that tie in either ordering must be duplicates and are
    counted once. Null is a valid key and sorts first.
    """
    ranked = materialize(
        along_timelines(df, keys, due, _number=row_number(), _n_rows=group_size())
    )
    rank = col("_number") - 1
    digit = col("_digit")
    shifts = sequence(lit(0), length(F.bin(col("_n_rows") - 1)) - 1, lit(_DIGIT_BITS))
    leading_digits = call_function("shiftright", rank, col("_shift"))
    exploded = ranked.withColumn("_shift", explode(shifts)).withColumns(
        {
            "_prefix": shiftright(leading_digits, _DIGIT_BITS),
            "_digit": (leading_digits % _BASE).cast("int"),
        }
    )

    counts = {
        f"_n_from_{min_digit}": running_count(digit >= min_digit)
        for min_digit in range(_BASE)
    }
    counted = along_timelines(
        exploded,
        [*keys, "_shift", "_prefix"],
        actual,
        merge=lambda unique, _: unique,
        **counts,
    )
    n_at_least = array(*counts, lit(0))
    return counted.groupBy(*df.columns).agg(
        F.sum(n_at_least[digit + 1]).alias("n_overtaking"),
        (F.max(rank) - F.sum(n_at_least[0] - n_at_least[digit])).alias("n_overtaken"),
    )
