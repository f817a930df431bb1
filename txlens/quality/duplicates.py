"""Reports on duplicate key conflicts and on payment retries that deduplication misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    min_by,
    unix_seconds,
    when,
    xxhash64,
)

from txlens.functions.numbers import is_finite
from txlens.functions.predicates import all_not_null, is_fraud
from txlens.functions.times import DAY, time_bucket
from txlens.operators.joins import join_on
from txlens.operators.runs import merge_runs
from txlens.plans.silver import VERSION_COLUMNS, survivor_rank, type_and_flag
from txlens.schema import DUPLICATE_KEY, IDENTITY, RECEIVER, SENDER
from txlens.sources.scratch import materialize

RETRY_GAP_SECONDS = 10


def _has_conflicting_values(name: str) -> Column:
    partly_null = count(name).between(1, count("*") - 1)
    return partly_null | (F.min(name) != F.max(name))


def find_duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return each duplicated key with its conflicting columns, retained type and resolution rule.

    Duplicates are rare, so they are found by shuffling key hashes before full rows are compared.
    As long as Spark sizes that list as small enough to broadcast, no other rows are shuffled.
    """
    typed = type_and_flag(raw).withColumn("key_hash", xxhash64(*DUPLICATE_KEY))
    duplicate_hashes = (
        typed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates = join_on(
        typed, materialize(duplicate_hashes, "repeated"), ["key_hash"], "semi"
    )
    versions = candidates.groupBy(*DUPLICATE_KEY, *VERSION_COLUMNS).count()

    differing_columns = [
        when(_has_conflicting_values(name), name) for name in sorted(VERSION_COLUMNS)
    ]
    decided_by = (
        when(count("*") == 1, "identical")
        .when(count_if(is_fraud()) == 1, "fraud_priority")
        .otherwise("tie_break")
    )
    key_summary = versions.groupBy(*IDENTITY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
        min_by("transaction_type", survivor_rank()).alias("kept_type"),
        decided_by.alias("decided_by"),
    )
    return key_summary.filter(col("row_count") > 1)


def find_retried_payments(
    silver: DataFrame, gap_seconds: int = RETRY_GAP_SECONDS
) -> DataFrame:
    """Find runs of payments with the same sender, receiver and amount, up to `gap_seconds` apart.

    Runs are first detected within each day. Only those near midnight are merged across days.
    """
    payment_key = [SENDER, RECEIVER, "amount"]
    aggregates = [F.sum("attempts").alias("attempts")]
    valid_payments = silver.filter(
        all_not_null("timestamp", SENDER, RECEIVER) & is_finite("amount")
    )
    attempts = valid_payments.select(*payment_key, "timestamp").distinct()
    intervals = attempts.withColumns(
        {
            "day": time_bucket("timestamp", DAY),
            "first_time": col("timestamp"),
            "last_time": col("timestamp"),
            "attempts": lit(1),
        }
    )
    daily_runs = merge_runs(intervals, [*payment_key, "day"], gap_seconds, aggregates)

    near_day_start = unix_seconds("first_time") - gap_seconds < col("day") * DAY
    near_day_end = unix_seconds("last_time") + gap_seconds >= (col("day") + 1) * DAY
    near_midnight = near_day_start | near_day_end
    is_retried = col("attempts") > 1
    partition_day = when(~near_midnight, col("day"))
    candidates = daily_runs.filter(is_retried | near_midnight).withColumn(
        "day", partition_day
    )
    runs = merge_runs(candidates, [*payment_key, "day"], gap_seconds, aggregates)
    return runs.filter(is_retried).drop("day")
