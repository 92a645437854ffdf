"""Cutting the groups that are too large for one task into consecutive slices of their order.

The cuts come from a sample of the keys and the order alone. Every row then finds its slice where it is read, so
large and ordinary groups share one scan and one shuffle. Where the cuts fall never changes a result.

Every task gets its own copy of the constants in a plan, so a plan holds one *page* of cuts at most. If there are more,
it holds the last cut of each page, by which a row finds its page in a table that an executor gets only once. The
groups that have cuts go to such a table too, once they would fill more than a page.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampNTZType

from revlake.functions.times import to_epoch_micros
from revlake.session import hot_group_rows

SLICE, IS_OVERLAP = "_slice", "_is_overlap"

# A row that carries a text weighs as much as this many that do not.
TEXT_WEIGHT = 32

# This bounds all that is collected or broadcast about slices. Beyond it an even share of the cuts is kept, so
# the slices of all groups grow alike and no large group is left whole.
MAX_CUTS = 50_000
PAGE_CUTS = 255

_SAMPLED_ROWS_PER_SLICE = 8
_MIN_SLICE_ROWS = 3


class Slices:
    """The slices of the groups of ``keys`` in ``rows``. Making this runs a small job.

    A *position* is a value of ``keys`` and ``order``. A slice ends with the position that is its cut.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_weight: int = 1,
    ) -> None:
        self._group = f"xxhash64({', '.join(f'{key}, isnull({key})' for key in keys)})"
        is_time = {
            field.name: field.dataType == TimestampNTZType() for field in rows.schema
        }
        places = (
            (to_epoch_micros(col(name)) if is_time[name] else col(name)).alias(name)
            for name in order
        )
        self._position = struct(expr(self._group).alias("_group"), *places)
        positions = rows.select(self._position.alias("position"))
        cuts = _sample_boundaries(
            positions,
            max(hot_group_rows(rows.sparkSession) // row_weight, _MIN_SLICE_ROWS),
        )

        self.n_cuts = len(cuts)
        self.columns = [*keys, SLICE] if cuts else list(keys)
        """What :meth:`deal` partitions by."""
        self.has_crowded_position = any(cut.is_crowded for cut in cuts)
        """Whether some position has more rows than a slice should, which no cut can part."""
        self._cut_groups = sorted({cut.group for cut in cuts})
        self._cut_group_table = None
        if len(self._cut_groups) > PAGE_CUTS:
            table = rows.sparkSession.createDataFrame(
                pa.table({"_cut_group": self._cut_groups})
            )
            self._cut_group_table = broadcast(table)

        cuts_type = f"array<{positions.dtypes[0][1]}>"
        self._pages = None
        if self.n_cuts > PAGE_CUTS:
            pages = [
                _boundaries_to_json(cuts[start : start + PAGE_CUTS])
                for start in range(0, self.n_cuts, PAGE_CUTS)
            ]
            table = rows.sparkSession.createDataFrame(
                pa.table({"_page_no": range(len(pages)), "_page": pages})
            )
            self._pages = broadcast(
                table.withColumn("_page", from_json("_page", cuts_type))
            )
            cuts = cuts[PAGE_CUTS - 1 : -1 : PAGE_CUTS]
        self._cuts_in_plan = from_json(lit(_boundaries_to_json(cuts)), cuts_type)

    def in_cut_groups(self, rows: DataFrame) -> DataFrame:
        return self._flagged(rows).filter("_is_sliced").drop("_is_sliced")

    def in_whole_groups(self, rows: DataFrame) -> DataFrame:
        return self._flagged(rows).filter("NOT _is_sliced").drop("_is_sliced")

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the number of each row's slice. It rises along a group, and is 0 throughout a group without cuts."""
        return self._locate(rows).drop("_is_cut")

    def deal(self, rows: DataFrame, *, overlap: bool = False) -> DataFrame:
        """Shuffle ``rows`` by slice. With ``overlap``, the rows at a cut also head the next slice, marked as such."""
        marked = self._locate(rows).withColumn(IS_OVERLAP, lit(False))
        if overlap and self.n_cuts:
            copies = explode(
                when(col("_is_cut"), lit([False, True])).otherwise(lit([False]))
            )
            own_slice = col(SLICE) + col(IS_OVERLAP).cast("int")
            marked = marked.withColumn(IS_OVERLAP, copies).withColumn(SLICE, own_slice)
        return marked.drop("_is_cut").repartition(*self.columns)

    def _flagged(self, rows: DataFrame) -> DataFrame:
        """``rows`` with whether their group has a cut."""
        if self._cut_group_table is None:
            is_listed = (
                f"{self._group} IN ({', '.join(map(str, self._cut_groups))})"
                if self.n_cuts
                else "false"
            )
            return rows.withColumn("_is_sliced", expr(is_listed))
        joined = rows.join(
            self._cut_group_table, expr(f"{self._group} = _cut_group"), "left"
        )
        return joined.withColumn("_is_sliced", isnotnull("_cut_group")).drop(
            "_cut_group"
        )

    def _locate(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their slice, and whether they end it."""
        if not self.n_cuts:
            return rows.withColumn(SLICE, lit(0))
        rows = self._flagged(rows)
        is_sliced = col("_is_sliced")
        page = self._cuts_in_plan
        n_earlier = lit(0)
        if self._pages is not None:
            rows = rows.withColumn("_page_no", when(is_sliced, self._n_before(page)))
            rows = rows.join(self._pages, "_page_no", "left")
            page = col("_page")
            n_earlier = col("_page_no") * PAGE_CUTS
        return (
            rows.withColumn(
                SLICE, when(is_sliced, n_earlier + self._n_before(page)).otherwise(0)
            )
            .withColumn(
                "_is_cut",
                is_sliced & (get(page, col(SLICE) - n_earlier) == self._position),
            )
            .drop("_is_sliced", "_page_no", "_page")
        )

    def _n_before(self, cuts: Column) -> Column:
        """How many of ``cuts``, which are one page or one of each page, come before the row's position."""
        most = max(min(self.n_cuts, PAGE_CUTS), self.n_cuts // PAGE_CUTS)
        steps = lit([1 << power for power in reversed(range(most.bit_length()))])

        def search(position: Column) -> Column:
            def advance(count: Column, step: Column) -> Column:
                return when(
                    get(cuts, count + step - 1) < position, count + step
                ).otherwise(count)

            return aggregate(steps, lit(0), advance)

        # As the element of an array, the position is computed once and not at every step of the binary search.
        return transform(array(self._position), search)[0]


def _boundaries_to_json(cuts: Sequence[Row]) -> str:
    """As JSON the cuts reach the JVM in one call, whatever their types."""
    return f"[{','.join(cut.json for cut in cuts)}]"


def _sample_boundaries(positions: DataFrame, slice_rows: int) -> list[Row]:
    per_slice = min(_SAMPLED_ROWS_PER_SLICE, slice_rows)
    count = col("count")
    group = col("position._group")
    so_far = F.sum(count).over(Window.partitionBy(group).orderBy("position"))
    return (
        positions.sample(fraction=per_slice / slice_rows, seed=0)
        .groupBy("position")
        .count()
        .withColumns(
            {"is_cut": so_far % per_slice < count, "is_crowded": count >= per_slice}
        )
        .filter("is_cut")
        .sort(desc("is_crowded"), xxhash64("position"))
        .limit(MAX_CUTS)
        .sort("position")
        .select(group.alias("group"), to_json("position").alias("json"), "is_crowded")
        .collect()
    )
