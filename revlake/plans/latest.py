"""Deduplicate to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct

from revlake.plans.joins import KeyFilter
from revlake.session import materialize


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per value of ``keys``, choosing a row with the greatest ``order``.

    Map-side aggregation keeps only each task's latest row per key before the shuffle, so a hot key costs
    no more than any other.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order)).alias("latest"))
    return latest.select(*keys, "latest.*").select(*df.columns)


def deduplicate_repeated_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`get_latest_by_key`, optimized for wide rows with few duplicate keys.

    Only the keys and candidate duplicates are shuffled. Keys are counted eagerly, and if there are any
    duplicates, the resulting plan scans ``df`` twice.
    """
    duplicate_keys = materialize(df.groupBy(*keys).count().filter(col("count") > 1))
    if not duplicate_keys.count():
        return df
    key_filter = KeyFilter(duplicate_keys, keys)
    return key_filter.refused(df).union(
        get_latest_by_key(key_filter.passed(df), keys, order)
    )
