"""Tests that the generic operators match their single-task equivalents and stay parallel under key skew."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lead,
    ntile,
    spark_partition_id,
)

from secondsale.features import queries
from secondsale.operators import copies, partition_sums
from secondsale.operators.copies import count_copies, explode_copies
from secondsale.operators.joins import (
    find_hot_keys,
    lookup_join,
    semi_join,
    bloom_prefilter,
)
from secondsale.operators.ordered import (
    assign_ntiles,
    with_running_totals,
    top_k_per_group,
    with_next_value,
)
from secondsale.operators.votes import weighted_mode
from secondsale.sources.literal import literal_table
from tests.building import LARGE_DATA_SETTINGS, settings
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def ordered_rows(spark):
    """Return skewed data: one dominant group, one that fits in a single slice, and several single-row groups."""
    groups = [0] * 300 + [1] * 20 + list(range(2, 30))
    rows = [(group, 7 * index % 1009, index % 5) for index, group in enumerate(groups)]
    return literal_table(spark, rows, "g int, x int, n int")


def max_partition_fraction(df) -> float:
    sizes = Counter(row[0] for row in df.select(spark_partition_id(), "*").collect())
    return max(sizes.values()) / sizes.total()


def test_running_totals_match_window_and_distribute_skewed_group(ordered_rows):
    window = Window.partitionBy("g")
    totals = with_running_totals(ordered_rows, ["g"], ["x"], ["n"])
    assert_rows(
        totals,
        ordered_rows.select(
            "*", F.sum("n").over(window.orderBy("x")), F.sum("n").over(window)
        ),
    )
    assert max_partition_fraction(totals) < 0.6


def test_with_next_value_matches_lead_across_slices(ordered_rows):
    expected = ordered_rows.select(
        "*", lead("x").over(Window.partitionBy("g").orderBy("x"))
    )
    assert_rows(with_next_value(ordered_rows, ["g"], "x", "next_x"), expected)


def test_assign_ntiles_matches_ntile_when_duplicates_span_tiles(spark):
    rng = random.Random(5)
    sizes = (1, 4, 5, 7, 23, 101)
    rows = [
        (size, rng.choice([3, 3, 3, rng.randrange(9)]))
        for size in sizes
        for _ in range(size)
    ]
    df = literal_table(spark, rows, "g int, x int")
    ntiles_df = explode_copies(
        assign_ntiles(count_copies(df), ["g"], ["x"], 5), ["g", "x", "block"]
    )
    assert_rows(
        ntiles_df,
        df.select("*", ntile(5).over(Window.partitionBy("g").orderBy("x")) - 1),
    )


def test_explode_copies_distributes_heavily_duplicated_row(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 10)
    exploded_df = explode_copies(
        literal_table(spark, [(1, 1001), (2, 10), (3, 1)], "key long, copies long"),
        ["key"],
    )
    assert_rows(exploded_df.groupBy("key").count(), [(1, 1001), (2, 10), (3, 1)])
    assert max_partition_fraction(exploded_df) < 0.3


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark):
    df = spark.range(60_000, numPartitions=8).select(
        "id", expr("if(id % 2 = 0, 0, id % 1000)").alias("key")
    )
    counts_df = df.groupBy("key").agg(count("*").alias("size"))
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, low_thresholds):
        lookup_join_df, plain_join_df = (
            joined_df.groupBy("key").agg(F.sum(col("id") * col("size")))
            for joined_df in (
                lookup_join(df, counts_df, ["key"]),
                df.join(counts_df, "key", "left"),
            )
        )
        assert_rows(lookup_join_df, plain_join_df)
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_salting_distributes_duplicates_without_changing_results(spark):
    df = spark.range(9_000, numPartitions=16).select(
        expr("if(id % 3 = 0, id, -5)").alias("key")
    )
    lookup_df = literal_table(
        spark, [(-5, "hot"), (3, "cold"), (4, "unused")], "key long, name string"
    )
    hot_keys = find_hot_keys(df, ["key"])
    salted_df = lookup_join(df, lookup_df, ["key"], hot=hot_keys)
    assert (
        len(hot_keys) == 1
        and find_hot_keys(df.filter("key >= 0"), ["key"])
        == find_hot_keys(df.limit(0), ["key"])
        == []
    )
    assert_rows(salted_df, df.join(lookup_df, "key", "left"))
    assert_rows(
        semi_join(df, lookup_df.union(lookup_df), ["key"], hot_keys),
        df.join(lookup_df, "key", "left_semi"),
    )
    assert (
        max_partition_fraction(salted_df)
        < 0.45
        < max_partition_fraction(lookup_join(df, lookup_df, ["key"]))
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-5_000, 5_000, 7).selectExpr("int(id) AS id")
    retained_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(-10_000, 10_000), keys_df, ["id"]
        ).collect()
    }
    assert retained_ids >= set(range(-5_000, 5_000, 7)) and len(retained_ids) < 1_450


def test_top_k_applies_partial_limit_before_shuffle(ordered_rows):
    top_df = top_k_per_group(ordered_rows.filter("g < 3"), ["g"], [desc("n"), "x"], 2)
    assert_rows(
        top_df.select("g", "n", "place"),
        [(0, 4, 1), (0, 4, 2), (1, 4, 1), (1, 4, 2), (2, 0, 1)],
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_weighted_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, 5, None, None),
        (1, 2, 7, None),
        (1, 1, 3, None),
        (1, 1, 3, None),
        (2, 3, 9, 0),
        (2, 2, 1, 1),
    ]
    df = literal_table(spark, rows, "key int, weight int, a int, b int")
    modes_df = weighted_mode(df, "key", "weight", {"a": "x", "b": "y"})
    assert_rows(modes_df, [(1, 3, None), (2, 9, 0)])


def test_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(partition_sums, "FAN_IN", 2)
    df = spark.range(1000, numPartitions=7).filter("id < 700")
    total = partition_sums.sum_statistics(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), 7
    )
    assert total.tolist() == [700, sum(range(700))]


@pytest.mark.parametrize("n_partitions", [5, 16])
def test_sum_statistics_collects_single_row_to_driver(spark, monkeypatch, n_partitions):
    df = spark.range(1000, numPartitions=n_partitions)
    collected = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda sums_df: collected.extend(original_collect(sums_df)) or collected,
    )
    assert partition_sums.sum_statistics(
        df, lambda batch: np.array([len(batch)]), n_partitions
    ).tolist() == [1000]
    assert len(collected) == 1


def test_purchase_scan_uses_predicate_pushdown_and_column_pruning(spark, small_market):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_physical_plan(queries.label_pairs_at_cutoff(spark, small_market))
    assert "EqualTo(action_type,2)" in plan
    assert (
        "struct<user_id:bigint,seller_id:bigint,time_stamp:int,action_type:int>" in plan
    )
