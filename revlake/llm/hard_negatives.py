"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

The positive and negative searches are both exact and use LEMP pruning (Teflioudi, Gemulla and Mykytiuk, "Fast
Retrieval of Large Entries in a Matrix Product", 2015). An inner product is the product of two norms and a cosine, so
among vectors of similar norm, an anchor's score threshold implies a minimum cosine, which in turn bounds each
coordinate. A *bucket* of such vectors keeps one sorted list per coordinate. The lists for the anchor's *focus*
coordinates are range-scanned and intersected, and the remaining candidates are verified in integer arithmetic.

On the cluster, rows are partitioned by norm class into *shards* and anchors into *blocks*, both of bounded size. Each
task searches the buckets of one shard for one block and returns only its top-k rows. Anchors skip classes whose norms
are too small to reach their threshold. A hot label or heavily duplicated vector is spread over as many shards as needed.

Shards are searched in *waves* of increasing size, each starting from the score thresholds reached by earlier waves.
This narrows the scan ranges, and a wave returns only rows that can enter the current top k, not every shard's top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    map_from_entries,
    map_keys,
    map_values,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from revlake.llm.kernels import lemp
from revlake.llm.thresholds import exact_share
from revlake.llm.vectors import (
    group_by_task,
    all_part_ids,
    is_finite,
    deduplicate_labelled_vectors,
    assign_part,
)
from revlake.plans.joins import look_up_with_auto_broadcast
from revlake.session import materialize, get_shuffle_partitions

# Approximate size limit of a shard or block, in rows or vector components, whichever is reached first.
PART_ROWS = 32_768
PART_COMPONENTS = 1 << 21
# Shards shrink to keep every task busy, down to this many rows.
MIN_SHARD_ROWS = 256
# Shards per norm class in the first wave. Each later wave multiplies the total searched by this factor.
WAVE_GROWTH = 16

_NO_FLOOR, _NO_CEILING = -(1 << 63), (1 << 63) - 1
# Class c holds norms below 2 ** c. Beyond this class, scores could overflow 64 bits.
_MAX_LENGTH_CLASS = 31
_NORM_TOLERANCE_FACTOR = 1 + 1e-9


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    band: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
) -> DataFrame:
    """Build training triplets from the ``vec_id``, ``label`` and ``embedding`` columns of ``vectors``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a row's score is its integer inner product with the
    anchor. Rows are ranked by descending score, then ascending id. ``is_anchor`` is a predicate on those three
    columns. An anchor's positives are the top ``n_positives`` other rows with its label. A positive's negatives are the
    top ``n_negatives`` rows with a different label whose score is within ``band`` times the positive's, inclusive. The
    upper bound excludes rows that are likely mislabelled. There may be fewer of either, and a positive with a negative
    score has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Empty input produces an empty result.

    A row is excluded if its id, label or vector is null, if a component is null or not finite, or if the quantized
    vector's norm is 2 ** 31 or more. Zero and empty vectors score 0. Any dimension is supported, but only vectors of
    the same dimension are compared. Duplicate ids are resolved by keeping the greatest row. Other columns are ignored.
    """
    min_ratio, max_ratio = map(exact_share, band)
    if min(n_positives, n_negatives) < 1 or min_ratio > max_ratio or scale <= 0:
        raise ValueError(
            "both counts and the scale must be positive, and the band must ascend"
        )
    rows = materialize(_with_vector_norms(deduplicate_labelled_vectors(vectors), scale))
    anchors = rows.filter(is_anchor)
    search = _ScoreBandSearch(rows, scale)

    unbounded_anchors = anchors.withColumns(
        {"floors": array(lit(_NO_FLOOR)), "ceilings": array(lit(_NO_CEILING))}
    )
    positives = search.best(
        unbounded_anchors,
        n_positives,
        among=["n_dimensions", "label"],
        differing="vec_id",
    )
    positives = materialize(
        positives.select(
            "anchor_id",
            (col("rank") - 1).alias("band"),
            col("vec_id").alias("positive_id"),
            col("score").alias("positive_score"),
        ).filter(col("positive_score") >= 0)
    )
    bounded_anchors = anchors.join(
        _compute_score_bands(positives, min_ratio, max_ratio), "vec_id"
    )
    negatives = search.best(
        bounded_anchors, n_negatives, among=["n_dimensions"], differing="label"
    )
    return negatives.join(positives, ["anchor_id", "band"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


class _ScoreBandSearch:
    """Top-k search over ``rows`` within the score bands given by each anchor's ``floors`` and ``ceilings``."""

    def __init__(self, rows: DataFrame, scale: float) -> None:
        self._rows, self._scale = rows, scale
        self._shard_rows = min(
            PART_ROWS,
            max(
                MIN_SHARD_ROWS, rows.count() / get_shuffle_partitions(rows.sparkSession)
            ),
        )

    def best(
        self, anchors: DataFrame, k: int, among: list[str], differing: str
    ) -> DataFrame:
        """Return the top ``k`` rows per band that match the anchor on ``among`` and differ from it on ``differing``."""
        shard_counts = self._rows.groupBy(*among, "length_class").agg(
            _part_count_agg(self._shard_rows).alias("n_shards")
        )
        shards_by_class = map_from_entries(
            collect_list(struct("length_class", "n_shards"))
        )
        layout = shard_counts.groupBy(*among).agg(
            shards_by_class.alias("shards_by_class")
        )
        block_counts = anchors.groupBy(*among).agg(
            _part_count_agg(PART_ROWS).alias("n_blocks")
        )
        layout = materialize(layout.join(block_counts, among))
        rows, anchors = (
            look_up_with_auto_broadcast(
                df, layout, among, ["vec_id"], row_weight=_MAX_LENGTH_CLASS
            )
            for df in (self._rows, anchors.drop("length_class"))
        )

        first_wave, *later_waves = _iter_shard_waves(layout)
        top_k = _select_top_k(
            self._search_wave(rows, anchors, first_wave, k, among, differing), k
        )
        for wave in later_waves:
            top_k = materialize(top_k)
            candidates = self._search_wave(
                rows,
                _tighten_lower_bounds(anchors, top_k, k),
                wave,
                k,
                among,
                differing,
            )
            top_k = _select_top_k(candidates.unionByName(top_k.drop("rank")), k)
        return top_k

    def _search_wave(
        self,
        rows: DataFrame,
        anchors: DataFrame,
        wave: range,
        k: int,
        among: list[str],
        differing: str,
    ) -> DataFrame:
        """Return the top ``k`` rows per band from each shard whose id is in ``wave``."""
        n_blocks = col("n_blocks")
        n_shards = col("shards_by_class")[col("length_class")]
        shards = rows.withColumn("shard", assign_part(n_shards)).filter(
            col("shard").between(wave[0], wave[-1])
        )
        shards = shards.withColumn("block", explode(all_part_ids(n_blocks)))
        blocks = (
            anchors.withColumn("length_class", explode(map_keys("shards_by_class")))
            .filter(
                col("length") * F.pow(2.0, "length_class") * _NORM_TOLERANCE_FACTOR
                >= array_min("floors")
            )
            .filter(n_shards > wave.start)
            .withColumn(
                "shard",
                explode(
                    sequence(lit(wave.start), F.least(n_shards, lit(wave.stop)) - 1)
                ),
            )
            .withColumn("block", assign_part(n_blocks))
        )
        tile_keys = [*among, "length_class", "shard", "block"]
        scale = self._scale
        shards, blocks = (
            group_by_task(_realias_columns(df.drop("shards_by_class")), *tile_keys)
            for df in (shards, blocks)
        )
        return shards.cogroup(blocks).applyInArrow(
            lambda shard, block: lemp.search_shard(
                shard, block, scale=scale, k=k, differing=differing
            ),
            lemp.RESULTS_SCHEMA,
        )


def _iter_shard_waves(layout: DataFrame) -> Iterator[range]:
    """Yield the range of shard ids for each wave. Always yields at least one wave."""
    n_shards = (
        layout.agg(F.max(array_max(map_values("shards_by_class")))).first()[0] or 1
    )
    wave = range(WAVE_GROWTH)
    while wave.start < n_shards:
        yield wave
        wave = range(wave.stop, wave.stop * WAVE_GROWTH)


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "vec_id")
    )
    return found.withColumn("rank", rank).filter(col("rank") <= k)


def _tighten_lower_bounds(anchors: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Raise each band's lower bound to its ``k``-th score, if any. The bound is inclusive, as a tie can win on id."""
    full_bands = top_k.filter(col("rank") == k).groupBy(
        col("anchor_id").alias("vec_id")
    )
    kth_scores = full_bands.agg(
        map_from_entries(collect_list(struct("band", "score"))).alias("reached")
    )
    lower_bounds = transform(
        "floors", lambda bound, band: greatest(bound, try_element_at("reached", band))
    )
    return (
        anchors.join(kth_scores, "vec_id", "left")
        .withColumn("floors", lower_bounds)
        .drop("reached")
    )


def _with_vector_norms(rows: DataFrame, scale: float) -> DataFrame:
    """Filter to valid rows and add the quantized vector's L2 norm (``length``) and norm class (``length_class``)."""

    def add_square(acc: Column, value: Column) -> Column:
        return acc + F.pow(floor(value.cast("double") * scale), 2)

    valid_rows = rows.filter(col("label").isNotNull() & is_finite(col("embedding")))
    return (
        valid_rows.withColumn(
            "length", sqrt(aggregate("embedding", lit(0.0), add_square))
        )
        .withColumn("length_class", floor(log2(greatest("length", lit(0.5)))) + 1)
        .filter(col("length") < 2**_MAX_LENGTH_CLASS)
    )


def _compute_score_bands(
    positives: DataFrame, least: Fraction, most: Fraction
) -> DataFrame:
    """Compute, per anchor, the inclusive integer score bounds for the negatives of each of its positives."""

    def compute_bounds(ratio: Fraction, rounding_offset: int) -> Column:
        def scale_score(score: Column) -> Column:
            scaled = score.cast("decimal(19, 0)") * ratio.numerator + rounding_offset
            return call_function("div", scaled, lit(ratio.denominator))

        return transform(
            sort_array(collect_list("positive_score"), asc=False), scale_score
        )

    return positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        compute_bounds(least, rounding_offset=least.denominator - 1).alias("floors"),
        compute_bounds(most, rounding_offset=0).alias("ceilings"),
    )


def _part_count_agg(rows_per_part: float) -> Column:
    """Return an aggregate expression for the number of shards or blocks a group needs."""
    return ceil(
        greatest(count("*") / rows_per_part, F.sum("n_dimensions") / PART_COMPONENTS)
    )


def _realias_columns(df: DataFrame) -> DataFrame:
    """Re-alias all columns to avoid ambiguous references when both sides of a cogroup derive from one DataFrame."""
    return df.toDF(*df.columns)
