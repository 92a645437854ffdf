"""Salted joins and group aggregates that avoid sending all rows of a key to one task.

Each row gets a *salt* hashed from columns that vary within its group, and rows are shuffled by key and salt. Per-key
data is replicated only to the salts that occur for that key. A hot key therefore spreads across most tasks, a rare key
needs one copy, and the plan is independent of the data. The input is scanned twice, once for only a few columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from revlake.session import get_shuffle_partitions

# With one salt per task, a key has no more partial aggregates to merge than in a regular aggregation. Salts are
# hashed to tasks, though, so too few of them would be distributed unevenly.
_MIN_SALTS = 128

# An aggregate function that can merge its own partial results (`sum`, `min` or `max`) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def row_count() -> AggregateSpec:
    return F.sum, lit(1)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    **totals: AggregateSpec,
) -> DataFrame:
    """Add the group-level aggregates in ``totals`` to every row, pre-aggregating by salt. Null is a valid key."""
    salted = _add_salt(df, spread_by)
    partials = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in totals.items())
    )
    window = Window.partitionBy(*keys)
    group_totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}
    )
    return join_null_safe(salted, group_totals, [*keys, "_salt"], "left").drop("_salt")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted, null-safe ``inner`` or ``left`` join to a ``lookup_df`` that has few rows per key."""
    salted = _add_salt(df, spread_by)
    salted_lookup = join_null_safe(
        salted.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _add_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add a deterministic salt hashed from ``spread_by``, so task retries send each row to the same partition."""
    n_salts = max(get_shuffle_partitions(df.sparkSession), _MIN_SALTS)
    return df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(n_salts)).cast("int"))
