"""Expressions for ``timestamp_ntz`` values. None of them depend on the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, trunc


def timestamp_literal(value: datetime) -> Column:
    """Convert ``value`` to a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"give {value} as a UTC time without a zone")
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_day(timestamp: Column) -> Column:
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(truncate_to_day(timestamp), "month")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return (
        (timestamp - timestamp_literal(datetime(1970, 1, 1))).cast("decimal(19, 6)")
        * 1_000_000
    ).cast("long")


def whole_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("long")
