"""Aggregations based on fixed-size sketches, which avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from txlens.functions.casts import to_double
from txlens.functions.numbers import finite_or_null
from txlens.functions.predicates import all_not_null, unflagged
from txlens.functions.times import utc_day
from txlens.schema import RECEIVER, REGION, SENDER

# 2^14 registers give a standard error of 0.8%.
LOG_REGISTERS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_ONE_IN = 500
_NUM_HASH_BUCKETS = 1 << 14


def build_activity_sketches(silver: DataFrame) -> DataFrame:
    """Build row counts and mergeable sender/receiver HLL sketches per unflagged region and day."""

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which must still count as an address.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG_REGISTERS)

    valid_df = silver.filter(
        unflagged("dq_flag_region") & all_not_null(REGION, "timestamp")
    )
    return valid_df.groupBy(REGION, utc_day("timestamp").alias("event_day")).agg(
        count("*").alias("row_count"),
        build_sketch(SENDER).alias("senders"),
        build_sketch(RECEIVER).alias("receivers"),
    )


def estimate_active_addresses(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct senders and receivers per region and day, per region, and overall."""

    def estimate_distinct(column: str) -> Column:
        # A self-union forces the estimate to use only the sketch's registers, which makes it
        # independent of insertion order.
        merged = hll_union_agg(column)
        return hll_sketch_estimate(hll_union(merged, merged)).alias(column)

    return sketches_df.rollup(REGION, "event_day").agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct("senders"),
        estimate_distinct("receivers"),
    )


def estimate_amount_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate quantiles of the finite raw amounts for each transaction type."""
    parsed_df = raw_df.select(
        "transaction_type", to_double(col("amount")).alias("amount")
    )
    probabilities = list(AMOUNT_QUANTILES.values())
    type_stats_df = parsed_df.groupBy("transaction_type").agg(
        count(finite_or_null("amount")).alias("row_count"),
        percentile_approx(
            finite_or_null("amount"), probabilities, QUANTILE_ACCURACY
        ).alias("found"),
    )
    quantiles = [
        col("found")[index].alias(name) for index, name in enumerate(AMOUNT_QUANTILES)
    ]
    return type_stats_df.filter(col("row_count") > 0).select(
        "transaction_type", "row_count", *quantiles
    )


def find_heavy_hitter_receivers(
    raw_df: DataFrame, one_in_n: int = HEAVY_HITTER_ONE_IN
) -> DataFrame:
    """Return the receivers that account for at least 1 / `one_in_n` of rows with a receiver.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, so the second pass counts only addresses in those buckets. Results are exact.
    """
    bucket = pmod(xxhash64(RECEIVER), lit(_NUM_HASH_BUCKETS)).alias("counter")
    bucketed_df = raw_df.filter(all_not_null(RECEIVER)).select(RECEIVER, bucket)
    meets_threshold = col("count") * one_in_n >= col("total_rows")
    # The unpartitioned window has at most `_NUM_HASH_BUCKETS` rows; at most `one_in_n` are broadcast.
    total = F.sum("count").over(Window.partitionBy())
    heavy_buckets_df = (
        bucketed_df.groupBy("counter")
        .count()
        .withColumn("total_rows", total)
        .filter(meets_threshold)
    )
    candidates_df = bucketed_df.join(
        broadcast(heavy_buckets_df.drop("count")), "counter"
    )
    heavy_hitters_df = (
        candidates_df.groupBy(RECEIVER, "total_rows").count().filter(meets_threshold)
    )
    return heavy_hitters_df.select(
        RECEIVER, col("count").alias("estimated_rows"), "total_rows"
    )
