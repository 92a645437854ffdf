"""Ordered window functions, such as ``row_number`` and ``lag``, over groups of any size.

Spark evaluates each window partition in a single task, which a hot file or repository would overload. This module
evaluates the window per slice instead. Each slice also receives the last row of the previous slice, which is all that
:func:`previous_row` needs. Other functions combine their slice-local results with one summary per slice, computed by
rescanning only the columns they use.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    coalesce,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
)

from revlake.plans.salting import join_null_safe
from revlake.plans.slices import IS_OVERLAP, SLICE, Slices

MergeFunction = Callable[[DataFrame, list[str]], DataFrame]


def along_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    merge: MergeFunction = lambda rows, subset: rows.dropDuplicates(subset),
    row_weight: int = 1,
    sized_like: DataFrame | None = None,
    **functions: WindowFunction,
) -> DataFrame:
    """Add a column for each window function, partitioning by ``keys`` and sorting by ``order``.

    The result has one row per value of ``keys`` and ``order``. ``merge`` collapses rows that match on the columns
    passed to it; by default it drops duplicates. A higher ``row_weight`` means fewer rows per slice.

    Slice boundaries are sampled eagerly. Pass ``sized_like`` to sample a DataFrame that is cheaper to scan. It may
    have more groups than ``rows``, but must not have more positions within a group.
    """
    slices = Slices(rows if sized_like is None else sized_like, keys, order, row_weight)
    summary_funcs = {
        name: func
        for name, func in functions.items()
        if isinstance(func, _SummarizedWindowFunction)
    }
    overlap_funcs = {
        name: func for name, func in functions.items() if name not in summary_funcs
    }
    if slices.has_crowded_position:
        # Merging first costs an extra shuffle, but lets Spark collapse hot positions map-side.
        partitioned = slices.deal(
            merge(rows, [*keys, *order]), overlap=bool(overlap_funcs)
        )
    else:
        partitioned = merge(
            slices.deal(rows, overlap=bool(overlap_funcs)),
            [*slices.columns, *order, IS_OVERLAP],
        )

    window = Window.partitionBy(*slices.columns).orderBy(*order)
    result = (
        partitioned.withColumns(
            {name: func.within_slice(window) for name, func in overlap_funcs.items()}
        )
        .filter(~F.col(IS_OVERLAP))
        .withColumns(
            {name: func.within_slice(window) for name, func in summary_funcs.items()}
        )
    )
    if slices.n_cuts and summary_funcs:
        sliced = slices.mark(merge(slices.in_cut_groups(rows), [*keys, *order]))
        carryover = broadcast(
            _compute_slice_carryover(sliced, keys, order, summary_funcs)
        )
        result = join_null_safe(result, carryover, slices.columns, "left").withColumns(
            {
                name: func.combine(F.col(name), F.col("_carried")[name])
                for name, func in summary_funcs.items()
            }
        )
    return result.drop(SLICE, IS_OVERLAP, "_carried")


@dataclass(frozen=True)
class WindowFunction:
    within_slice: Callable[[WindowSpec], Column]
    """Evaluates the function over a single slice's window."""


@dataclass(frozen=True)
class _SummarizedWindowFunction(WindowFunction):
    """A window function that needs more from other slices than just the previous row."""

    summarize: Callable[[Column], Column]
    """Aggregates one slice into a summary, given each row's position."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carryover from the other slices, given a window over the group's summaries."""
    combine: Callable[[Column, Column], Column]
    """Combines the slice-local value with the carryover, which is null for unsliced groups."""


def previous_row(*cols: str) -> WindowFunction:
    """Return ``cols`` from the previous row as a struct, or null for a group's first row."""
    return WindowFunction(within_slice=lambda window: lag(struct(*cols)).over(window))


def next_row(*cols: str) -> WindowFunction:
    """Return ``cols`` from the next row as a struct, or null for a group's last row."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: lead(struct(*cols)).over(window),
        summarize=lambda position: min_by(struct(*cols), position),
        carry=lambda first, window: lead(first).over(window),
        combine=coalesce,
    )


def first_row(*cols: str) -> WindowFunction:
    """Return ``cols`` from the group's first row as a struct."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: F.first(struct(*cols)).over(window),
        summarize=lambda position: min_by(struct(*cols), position),
        carry=lambda first, window: F.first(first).over(window),
        combine=lambda slice_first, group_first: coalesce(group_first, slice_first),
    )


def last_row(*cols: str) -> WindowFunction:
    """Return ``cols`` from the group's last row as a struct."""
    frame = Window.unboundedPreceding, Window.unboundedFollowing
    return _SummarizedWindowFunction(
        within_slice=lambda window: F.last(struct(*cols)).over(
            window.rowsBetween(*frame)
        ),
        summarize=lambda position: max_by(struct(*cols), position),
        carry=lambda last, window: F.last(last).over(window.rowsBetween(*frame)),
        combine=lambda slice_last, group_last: coalesce(group_last, slice_last),
    )


def running_count(condition: Column) -> WindowFunction:
    """Count the group's rows that satisfy ``condition``, up to and including the current row."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: count_if(condition).over(window),
        summarize=lambda position: count_if(condition),
        carry=lambda count, window: F.sum(count).over(window) - count,
        combine=lambda count, carryover: count + coalesce(carryover, lit(0)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return running_count(lit(True))


def group_size() -> WindowFunction:
    """Return the total number of rows in the group."""
    frame = Window.unboundedPreceding, Window.unboundedFollowing
    return _SummarizedWindowFunction(
        within_slice=lambda window: F.count("*").over(window.rowsBetween(*frame)),
        summarize=lambda position: F.count("*"),
        carry=lambda count, window: F.sum(count).over(window.rowsBetween(*frame)),
        combine=lambda slice_count, group_count: coalesce(group_count, slice_count),
    )


def running_sum(col: str) -> WindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: F.sum(col).over(window),
        summarize=lambda position: F.sum(col),
        carry=lambda total, window: F.sum(total).over(window) - total,
        combine=lambda total, carryover: total + coalesce(carryover, lit(0)),
    )


def running_xor(col: str) -> WindowFunction:
    """Return the cumulative bitwise XOR of a non-null column, including the current row."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: bit_xor(col).over(window),
        summarize=lambda position: bit_xor(col),
        carry=lambda bits, window: bit_xor(bits).over(window).bitwiseXOR(bits),
        combine=lambda bits, carryover: bits.bitwiseXOR(coalesce(carryover, lit(0))),
    )


def running_max(col: str) -> WindowFunction:
    """Return the cumulative maximum of a column, including the current row."""
    return _SummarizedWindowFunction(
        within_slice=lambda window: F.max(col).over(window),
        summarize=lambda position: F.max(col),
        carry=lambda slice_max, window: F.max(slice_max).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=greatest,
    )


def preceding_max(col: str) -> WindowFunction:
    """Return the maximum of a column over all preceding rows, or null for a group's first row."""
    frame = Window.unboundedPreceding, -1
    return replace(
        running_max(col),
        within_slice=lambda window: F.max(col).over(window.rowsBetween(*frame)),
    )


def _compute_slice_carryover(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    functions: Mapping[str, _SummarizedWindowFunction],
) -> DataFrame:
    summaries = sliced.groupBy(*keys, SLICE).agg(
        *(
            func.summarize(struct(*order)).alias(name)
            for name, func in functions.items()
        )
    )
    window = Window.partitionBy(*keys).orderBy(SLICE)
    carryover = struct(
        *(
            func.carry(F.col(name), window).alias(name)
            for name, func in functions.items()
        )
    )
    return summaries.select(*keys, SLICE, carryover.alias("_carried"))
