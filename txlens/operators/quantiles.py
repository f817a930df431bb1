"""Exact order statistics for groups of any size.

Spark's `percentile` holds all of a group's values in one task. This module counts each distinct
value first, then uses a distributed cumulative count to find its positions in sorted order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, greatest, least, when

from txlens.operators.scans import WindowAggregate, scan_by_range


def value_positions(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return a cumulative frequency table with one row per key and distinct `value`.

    `copies` is the value's count, `through` the cumulative count and `total` the key's row count.
    """
    value_counts_df = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("copies")
    )
    return scan_by_range(
        value_counts_df,
        keys,
        [col("value")],
        through=WindowAggregate(F.sum, col("copies")),
        total=WindowAggregate(F.sum, col("copies"), "whole_key"),
    )


def value_at(position: Column) -> Column:
    """Return an aggregate over `value_positions` for the value at a zero-based sorted position."""
    in_range = (position >= col("through") - col("copies")) & (
        position < col("through")
    )
    return F.max(when(in_range, col("value")))


def _interpolate_quantile(probability: float) -> Column:
    position = (col("total") - 1) * float(probability)
    low = value_at(floor(position))
    high = value_at(ceil(position))
    weight = F.max(position - floor(position))
    return least(high, greatest(low, low * (1 - weight) + high * weight))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each key's `total` row count and named, interpolated quantiles of a non-null value."""
    quantiles = [
        _interpolate_quantile(prob).alias(name) for name, prob in probabilities.items()
    ]
    grouped = value_positions(df, keys, value).groupBy(*keys)
    return grouped.agg(F.max("total").alias("total"), *quantiles)
