"""Mix sources to target weights by Poisson replication, using only built-in Spark functions.

Each source's target share of the mix determines its *rate*: the expected number of copies of each of its documents.
A document's copy count is drawn from the Poisson distribution with that mean by inverse transform sampling on a hash
of the document. Documents are therefore sampled independently, no source needs a sort or window regardless of its
size, and a retried task produces the same copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    sequence,
    sort_array,
    sqrt,
    try_element_at,
    when,
    xxhash64,
)

from revlake.functions.text import byte_count
from revlake.llm.columns import alias_passthrough_columns
from revlake.plans.salting import join_null_safe, look_up
from revlake.session import materialize, get_shuffle_partitions

# Broadcast the per-source CDF tables if they have at most this many entries in total (32 MB).
BROADCAST_STEPS = 4_000_000
# Replication of a document with more copies than this is split across tasks.
COPIES_PER_TASK = 10_000

# The CDF table covers this many standard deviations around the mean, plus extra entries for small means.
# The truncated tails have less probability mass than the resolution of the uniform draw.
_DEVIATIONS, _SPARE_STEPS = 9, 12
_HASH_RANGE = 1 << 53


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, its ``target_share`` of the mix, and the required sampling ``rate``.

    Shares are proportional to ``weights``; unlisted sources have weight 0. Without ``weights``, shares are
    proportional to source size raised to ``exponent``, which flattens the distribution. The mix is ``epochs`` times
    as large as ``docs``. ``size`` measures a document, e.g. in tokens, and defaults to the byte length of ``text``.

    Null is treated as a regular source. The weight of a missing or zero-size source is redistributed to the others.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = byte_count(col("text")) if size is None else greatest(size, lit(0))
    sources = docs.groupBy("source").agg(F.sum(size).alias("size"))
    weight = (
        F.pow("size", exponent)
        if weights is None
        else _source_weight(col("source"), weights)
    )
    sources = materialize(
        sources.withColumn("weight", when(col("size") > 0, weight).otherwise(0.0))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = when(share > 0, share * epochs * (total_size or 0) / col("size")).otherwise(
        0.0
    )
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def poisson_mix(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Replicate the rows of ``docs`` at the ``rate`` of their ``source`` and shuffle them into a global random order.

    Each copy has the columns of ``docs``, a 1-based ``copy_no`` and the ``shuffle_key`` that the result is sorted by.
    These two replace any existing columns of the same names. ``rates`` has one row per source, as returned by
    :func:`source_rates`; sources missing from it are dropped.

    Sampling is deterministic given ``seed``, ``doc_id`` and ``text``, including nulls. Duplicate rows each get the
    same copies. Texts are never truncated, and empty input produces an empty result.
    """
    cdf_tables = materialize(_build_poisson_cdf_tables(rates))
    cdf_length = array_size("cumulative")
    n_entries, max_copies = cdf_tables.agg(
        F.sum(cdf_length), F.max(col("least_count") + cdf_length)
    ).first()
    doc_hash = xxhash64(lit(seed), "doc_id", "text")
    docs = docs.drop("copy_no", "shuffle_key")
    aliased = alias_passthrough_columns(docs, "doc_id", "text", "source")
    rows = aliased.withColumn("identity", doc_hash)
    if (n_entries or 0) <= BROADCAST_STEPS:
        rows = join_null_safe(rows, broadcast(cdf_tables), ["source"])
    else:
        rows = look_up(rows, cdf_tables, ["source"], spread_by=["identity"])

    n_copies = col("least_count") + array_size(
        F.filter("cumulative", lambda prob: prob <= col("draw"))
    )
    with_draws = rows.withColumn("draw", _hash_to_uniform(col("identity")))
    with_counts = with_draws.select(
        *aliased.columns, "identity", n_copies.alias("n_copies")
    )
    copies = _replicate_rows(
        with_counts, spread_runs=(max_copies or 0) > COPIES_PER_TASK
    )
    shuffle_key = _hash_to_uniform(xxhash64("identity", "copy_no"))
    keyed = copies.select(*aliased.columns, "copy_no", shuffle_key).toDF(
        *docs.columns, "copy_no", "shuffle_key"
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a pass to sample range bounds.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = (col("shuffle_key") * n_partitions).cast("int")
    return keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(by_name)).cast("array<string>"), lit(list(by_name.values()))
    )
    weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
        try_element_at(weight_map, source)
    )
    return coalesce(weight, lit(0.0))


def _build_poisson_cdf_tables(rates: DataFrame) -> DataFrame:
    """Tabulate each source's Poisson CDF as a ``cumulative`` array that starts at ``least_count`` copies.

    Each probability is the previous one times ``rate / count``. These ratios are accumulated in log space and
    normalized at the end, because ``exp(-rate)`` underflows at high rates.
    """
    rate, count = col("rate"), col("count")
    half_width = _DEVIATIONS * sqrt(rate) + _SPARE_STEPS
    counts = sequence(
        greatest(floor(rate - half_width), lit(0)), ceil(rate + half_width)
    )
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy(count)
    return (
        rates.filter(rate > 0)
        .select("source", rate, explode(counts).alias("count"))
        .withColumn(
            "log_odds", F.sum(log(rate / greatest(count, lit(1)))).over(running_window)
        )
        .withColumn(
            "odds", exp(col("log_odds") - F.max("log_odds").over(source_window))
        )
        .withColumn(
            "chance",
            F.sum("odds").over(running_window) / F.sum("odds").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min(count).alias("least_count"),
            sort_array(collect_list("chance")).alias("cumulative"),
        )
    )


def _replicate_rows(df: DataFrame, spread_runs: bool) -> DataFrame:
    """Replicate each row ``n_copies`` times, exploding into batches and then into copies to bound array sizes."""
    n_copies = col("n_copies")
    start = col("first_copy")
    batch_starts = when(n_copies > 0, sequence(lit(1), n_copies, lit(COPIES_PER_TASK)))
    batches = df.withColumn("first_copy", explode(batch_starts))
    if spread_runs:
        batches = batches.repartition(
            get_shuffle_partitions(df.sparkSession), "identity", "first_copy"
        )
    return batches.withColumn(
        "copy_no",
        explode(sequence(start, least(start + COPIES_PER_TASK - 1, n_copies))),
    )


def _hash_to_uniform(hashed: Column) -> Column:
    """Map a hash to a uniform value in [0, 1)."""
    return pmod(hashed, lit(_HASH_RANGE)) / _HASH_RANGE
