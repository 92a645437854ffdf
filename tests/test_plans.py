"""Tests that skew-aware plans match the standard plans and balance rows across partitions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_xor,
    col,
    count,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from revlake.plans import slices, timeline
from revlake.plans.components import connected_components
from revlake.plans.joins import (
    KeyFilter,
    join_in_blocks,
    look_up_with_auto_broadcast,
    without,
)
from revlake.plans.latest import get_latest_by_key, deduplicate_repeated_keys
from revlake.plans.salting import look_up, row_count, with_group_totals
from revlake.session import HOT_GROUP_ROWS_CONF
from tests.support import brute_force
from tests.support.compare import assert_same_rows


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame: key 0 has half of the rows, mostly tied on time, and key 1 has an eighth."""
    configure(
        {
            HOT_GROUP_ROWS_CONF: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    return spark.range(0, 8_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 8 = 1 THEN 1 ELSE 2 + id % 500 END AS key",
        "IF(id % 5 = 0, hash(id) % 50, 0) AS time",
        "id",
        "IF(id % 3 = 0, NULL, hash(id, 1)) AS value",
    )


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def apply_all_window_functions(df):
    functions = {
        "number": timeline.row_number(),
        "n_values": timeline.running_count(col("value").isNotNull()),
        "greatest": timeline.running_max("value"),
        "first": timeline.first_row("id"),
        "last": timeline.last_row("id"),
        "before": timeline.previous_row("value"),
        "after": timeline.next_row("value"),
    }
    return timeline.along_timelines(df, ["key"], ["time", "id"], **functions).select(
        *df.columns, *functions
    )


@pytest.mark.parametrize(
    ("max_cuts", "partitions", "n_copies"),
    [(1_000, 8, 500), (1_000, 60, 2), (3, 3, 500)],
)
def test_sliced_windows_match_native_windows(
    skewed, monkeypatch, configure, max_cuts, partitions, n_copies
):
    monkeypatch.setattr(slices, "MAX_CUTS", max_cuts)
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    copies_df = (
        skewed.filter("id IN (3, 4)")
        .withColumn("copy", explode(array_repeat("id", n_copies)))
        .drop("copy")
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    expected = skewed.select(
        "*",
        row_number().over(window),
        count("value").over(window),
        F.max("value").over(window),
        first(struct("id")).over(window),
        last(struct("id")).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
    )
    assert_same_rows(apply_all_window_functions(skewed.union(copies_df)), expected)


@pytest.mark.parametrize(
    "page_cuts", [1, 8, 23], ids=["single cuts", "full last page", "one cut over"]
)
def test_slice_assignment_is_independent_of_page_size(skewed, monkeypatch, page_cuts):
    def assign_slices():
        return slices.Slices(skewed, ["key"], ["value", "id"]).deal(
            skewed, overlap=True
        )

    monkeypatch.setattr(slices, "MAX_CUTS", 24)
    expected = assign_slices().collect()
    assert len(expected) == 8_000 + 24
    monkeypatch.setattr(slices, "PAGE_CUTS", page_cuts)
    assert_same_rows(assign_slices(), expected)


def test_many_slice_boundaries_are_not_inlined_in_plan_and_preserve_window_results(
    skewed, configure
):
    expected = apply_all_window_functions(skewed)
    configure({HOT_GROUP_ROWS_CONF: "5"})
    slicer = slices.Slices(skewed, ["key"], ["time", "id"])
    plan = slicer.mark(skewed)._jdf.queryExecution().analyzed().toString()
    assert slicer.n_cuts > 1_000 and 0 < plan.count('"time":') < 20
    assert_same_rows(apply_all_window_functions(skewed), expected)


def test_running_sums_and_xors_are_carried_across_slices(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    functions = {
        "total": timeline.running_sum("time"),
        "bits": timeline.running_xor("id"),
    }
    result_df = timeline.along_timelines(
        skewed, ["key"], ["time", "id"], **functions
    ).select("id", *functions)
    assert_same_rows(
        result_df,
        skewed.select("id", F.sum("time").over(window), bit_xor("id").over(window)),
    )


def test_row_number_handles_hot_null_key(skewed):
    df = skewed.withColumn("key", nullif("key", lit(0)))
    row_numbers_df = (
        apply_all_window_functions(df).filter("key IS NULL").select("number")
    )
    assert_same_rows(row_numbers_df, [(i,) for i in range(1, 4_001)])


def test_hot_key_is_balanced_across_partitions_despite_tied_timestamps(
    skewed, configure
):
    configure({"spark.sql.shuffle.partitions": "24"})
    assert max_partition_fraction(apply_all_window_functions(skewed)) < 0.1


def test_exactly_the_hot_keys_are_sliced_when_boundaries_are_capped(
    skewed, monkeypatch
):
    monkeypatch.setattr(slices, "MAX_CUTS", 25)
    slicer = slices.Slices(skewed, ["key"], ["time", "id"])
    assert slicer.n_cuts == 25
    assert_same_rows(
        slicer.in_cut_groups(skewed).select("key").distinct(), [(0,), (1,)]
    )


def test_many_hot_keys_are_not_inlined_in_plan_and_each_row_is_routed_once(
    skewed, configure
):
    configure({HOT_GROUP_ROWS_CONF: "5"})
    df = skewed.withColumn("key", expr("IF(id < 7000, nullif(id % 700, 0), id)"))
    slicer = slices.Slices(df, ["key"], ["id"])
    assert " IN (" not in slicer.mark(df)._jdf.queryExecution().analyzed().toString()
    assert_same_rows(slicer.in_cut_groups(df), df.filter("id < 7000"))
    assert_same_rows(slicer.in_whole_groups(df), df.filter("id >= 7000"))


def test_slice_boundaries_are_deterministic(skewed):
    assert_same_rows(
        *(slices.Slices(skewed, ["key"], ["time", "id"]).mark(skewed) for _ in range(2))
    )


def test_higher_row_weight_produces_smaller_slices(skewed):
    hot_df = skewed.filter("key = 0")
    boundary_counts = [
        slices.Slices(hot_df, ["key"], ["id"], row_weight).n_cuts
        for row_weight in (1, 5)
    ]
    assert boundary_counts == pytest.approx([40, 200], rel=0.2)


def test_group_totals_match_window_and_avoid_skew_with_null_key(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    skewed = skewed.withColumn("key", nullif("key", lit(0)))
    totals_df = with_group_totals(
        skewed, ["key"], ["id"], n=row_count(), least=(F.min, "value")
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        totals_df,
        skewed.select("*", count("*").over(window), F.min("value").over(window)),
    )
    assert max_partition_fraction(totals_df) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_native_join_and_avoids_skew(
    spark, skewed, configure, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS key", "id * 7 AS found")
    joined_df = look_up(skewed, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.2


def test_block_join_matches_native_join_and_avoids_skew(spark, skewed):
    right_df = spark.range(12).selectExpr("id % 4 AS key", "id AS partner")
    joined_df = join_in_blocks(
        skewed, right_df, ["key"], n_blocks=when(col("key") < 2, 200).otherwise(1)
    )
    assert_same_rows(joined_df, skewed.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.2


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = {
        row.id
        for row in KeyFilter(spark.range(0, 100_000, 20), ["id"])
        .passed(spark.range(100_000))
        .collect()
    }
    assert matches >= set(range(0, 100_000, 20))
    assert len(matches) < 5_200


def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, either_plan
):
    rng = random.Random(5)
    edges = [
        *pairwise(rng.sample([f"shuffled {i}" for i in range(90)], 90)),
        *pairwise(f"sorted {i:03d}" for i in range(90)),
        *(("the hub", f"spoke {i}") for i in range(90)),
        *((f"n{rng.randrange(140)}", f"n{rng.randrange(140)}") for _ in range(70)),
        *[("～", "\U0001f600"), ("\U0001f600", "～"), ("alone", "alone")],
    ]
    components = brute_force.find_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component, key=str.encode)) for node, component in components.items()
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"])), expected
    )


@pytest.mark.parametrize(("n_keys", "is_broadcast"), [(50, True), (2_000, False)])
def test_lookup_table_is_broadcast_only_when_row_count_is_small(
    spark, skewed, configure, n_keys, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = skewed.withColumn("key", nullif("key", lit(0)))
    lookup_df = spark.range(n_keys).select(nullif(col("id") * 3, lit(0)).alias("key"))
    is_matched = f"coalesce(key % 3 = 0 AND key < {3 * n_keys}, true)"
    matched_df = look_up_with_auto_broadcast(df, lookup_df, ["key"], ["id"])
    unmatched_df = without(df, lookup_df)
    for result_df in (matched_df, unmatched_df):
        assert (
            "hashpartitioning"
            not in result_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
    assert_same_rows(matched_df, df.filter(is_matched))
    assert_same_rows(unmatched_df, df.filter(f"NOT {is_matched}"))


@pytest.mark.parametrize("key", ["id", "value"])
def test_deduplicate_repeated_keys_matches_get_latest_by_key(skewed, key):
    assert_same_rows(
        deduplicate_repeated_keys(skewed, [key], ["time", "id"]),
        get_latest_by_key(skewed, [key], ["time", "id"]),
    )


def test_key_filter_flags_match_filtered_rows(skewed):
    key_filter = KeyFilter(skewed.filter("id % 9 = 0"), ["id"])
    flagged_df = key_filter.flagged(skewed, "is_wanted")
    assert flagged_df.count() == skewed.count()
    assert_same_rows(
        flagged_df.filter("is_wanted").drop("is_wanted"), key_filter.passed(skewed)
    )
