"""Tests comparing each generic operator with the plain window or loop it replaces."""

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
    last,
    lit,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from tests.support import (
    assert_same_table,
    get_physical_plan,
    session_settings,
    collect_tuples,
    values,
)
from txlens.functions.times import floor_div
from txlens.operators.busy_keys import apply_by_key_size
from txlens.operators.intervals import covering_nodes, ancestor_nodes
from txlens.operators.joins import join_on
from txlens.operators.lookback import with_previous_value, with_trailing_aggregates
from txlens.operators.partitioned import Partitioned
from txlens.operators.quantiles import exact_quantiles
from txlens.operators.runs import merge_runs
from txlens.operators.scans import (
    WindowAggregate,
    with_window_aggregates,
    scan_by_range,
    scan_in_one_task,
    with_global_row_number,
)

pytestmark = pytest.mark.usefixtures("spread")


@pytest.fixture(scope="module")
def events(spark):
    """Return events with positive and negative ticks, a hot key, a null key and null values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            tick,
            rng.choice([None, 1, 5, -3, 40]),
        )
        for tick in rng.sample(range(-900, 900), 500)
    ]
    return spark.createDataFrame(rows, "key string, tick long, value long").cache()


@pytest.mark.parametrize("keys", [["key"], []])
def test_scans_match_native_window_aggregates(events, keys):
    value, order_by = col("value"), [col("tick")]
    aggregates = {
        "so_far": WindowAggregate(F.sum, value),
        "lowest_before": WindowAggregate(F.min, value, "before_row"),
        "overall": WindowAggregate(F.sum, value, "whole_key"),
    }
    window = Window.partitionBy(*keys).orderBy(*order_by)
    expected = events.withColumns(
        {
            "so_far": F.sum(value).over(window),
            "lowest_before": F.min(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "overall": F.sum(value).over(Window.partitionBy(*keys)),
        }
    ).toArrow()
    assert_same_table(
        with_window_aggregates(
            events, keys, order_by, floor_div(col("tick"), 7), **aggregates
        ),
        expected,
    )
    assert_same_table(scan_by_range(events, keys, order_by, **aggregates), expected)
    assert_same_table(scan_in_one_task(events, keys, order_by, **aggregates), expected)


def test_global_row_number_matches_unpartitioned_window(events):
    order_by = [desc("value"), col("tick")]
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    assert_same_table(
        with_global_row_number(events, order_by, "place"),
        events.withColumn("place", row_number),
    )


def test_rows_are_routed_by_key_size(events):
    def tag_with(branch):
        return lambda df: df.select("key", lit(branch).alias("way"))

    key_counts = Counter(values(events, "key"))
    for threshold in (key_counts[None] - 1, key_counts[None], key_counts["hot"]):
        actual_df = apply_by_key_size(
            events, "key", tag_with("ordinary"), tag_with("busy"), threshold
        )
        expected = {
            (key, "busy" if n > threshold else "ordinary"): n
            for key, n in key_counts.items()
        }
        assert Counter(collect_tuples(actual_df)) == expected


@pytest.mark.parametrize("min_shard_rows", [100, 100_000])
def test_partitioned_table_joins_without_reshuffle(spark, min_shard_rows):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).alias("key")
    left_df = spark.range(9_000).select(key, "id")
    right_df = spark.range(0, 600, 2).select("id", -col("id")).toDF("key", "value")
    expected = left_df.join(right_df, "key").toArrow()
    with Partitioned(left_df, "key", min_shard_rows) as table:
        joined_df = table.join(right_df)
        assert_same_table(joined_df, expected)
        assert (
            "Exchange"
            not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
        )
        partition_sizes = Counter(
            values(joined_df.withColumn("task", spark_partition_id()), "task")
        )
    assert (max(partition_sizes.values()) < 1_500) == (min_shard_rows == 100)


def test_small_partitioned_table_joins_aggregate_without_reshuffle(spark):
    df = spark.range(9_000).select((col("id") % 500).alias("key"), "id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        with Partitioned(df, "key") as table:
            joined_df = table.join(df.filter("id < 700").groupBy("key").count())
            assert (
                "Exchange"
                not in get_physical_plan(joined_df).partition("InMemoryTableScan")[0]
            )
            assert (
                joined_df.rdd.getNumPartitions()
                == spark.sparkContext.defaultParallelism
            )


def test_trailing_aggregates_match_sliding_window(events):
    value = col("value")
    window = Window.partitionBy("key").orderBy("tick")
    actual_df = with_trailing_aggregates(
        events,
        ["key"],
        col("tick"),
        30,
        sums={"total": value},
        minima={"lowest": value},
        counts={"recent": (lit(1), 4)},
    )
    expected_df = events.withColumns(
        {
            "lowest": F.min(value).over(window.rangeBetween(-29, 0)),
            "total": zeroifnull(F.sum(value).over(window.rangeBetween(-29, 0))),
            "recent": count("*").over(window.rangeBetween(-3, 0)),
        }
    )
    assert_same_table(actual_df, expected_df)


def test_trailing_sum_keeps_precision_after_huge_value_leaves_window(spark):
    df = spark.createDataFrame(
        [(0, 1e300), (9, 0.25), (10, 0.5)], "tick long, value double"
    )
    totals_df = with_trailing_aggregates(
        df, [], col("tick"), 10, sums={"total": col("value")}
    )
    assert dict(collect_tuples(totals_df, "tick", "total"))[10] == 0.75


def test_previous_value_is_found_across_block_boundaries(events):
    timestamped_df = events.withColumn("timestamp", timestamp_seconds("tick"))
    actual_df = with_previous_value(timestamped_df, ["key"], col("value"), 5).select(
        "tick", "recent.value"
    )
    window = Window.partitionBy("key").orderBy("tick").rangeBetween(-5, -1)
    expected_df = events.select("tick", last("value", True).over(window).alias("value"))
    assert_same_table(actual_df, expected_df)


def test_merge_runs_handles_nested_intervals(spark):
    bounds_df = spark.createDataFrame(
        [(0, 100), (5, 6), (50, 51), (110, 110), (121, 130)], ["a", "b"]
    )
    intervals_df = bounds_df.select(*map(timestamp_seconds, "ab")).toDF(
        "first_time", "last_time"
    )
    runs_df = merge_runs(intervals_df, [], 10, [count("*").alias("spans")])
    actual_df = runs_df.select(
        unix_seconds("first_time"), unix_seconds("last_time"), "spans"
    )
    assert sorted(collect_tuples(actual_df)) == [(0, 110, 4), (121, 130, 1)]


def test_exact_quantiles_match_numpy(events):
    probabilities = {"least": 0, "third": 1 / 3, "median": 0.5, "tail": 0.99, "most": 1}
    df = events.select("key", (col("tick") % 97 / 7).alias("x"))
    rows = collect_tuples(df)
    for key, total, *quantiles in collect_tuples(
        exact_quantiles(df, ["key"], col("x"), probabilities)
    ):
        group_values = [x for row_key, x in rows if row_key == key]
        assert total == len(group_values)
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_interval_shares_one_node_with_contained_points_and_none_with_others(spark):
    points = [-106_751_992, *range(-9, 10), 20_000, 106_751_991]
    intervals = [
        (start, end)
        for start in points
        for end in [*points, None]
        if end is None or start < end
    ]
    ancestors = spark.createDataFrame([(point,) for point in points], "p long")
    ancestors = dict(
        collect_tuples(ancestors.select("p", ancestor_nodes(col("p")).alias("nodes")))
    )
    intervals_df = spark.createDataFrame(intervals, "a long, b long")
    for start, end, nodes in collect_tuples(
        intervals_df.withColumn("nodes", covering_nodes(col("a"), col("b")))
    ):
        for point in points:
            in_interval = start <= point and (end is None or point < end)
            assert sum(node in ancestors[point] for node in nodes) == in_interval


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(key, xxhash64("id").alias("value"))
    max_df = skewed_df.groupBy("key").agg(F.max("value").alias("highest"))
    below_max_df = join_on(
        skewed_df, max_df, ["key"], where=col("value") < col("highest")
    )
    result_df = below_max_df.groupBy("key").count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, small_partition_conf):
        assert result_df.collect() == [(0, 29_999)]
    assert "skew=true" in get_physical_plan(result_df)
