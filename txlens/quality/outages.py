"""Detection of periods when the source system dropped values, for reporting to its owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds

from txlens.functions.grading import (
    ERROR_COLUMNS,
    MINIMUM_CONFORMITY,
    conformity_pct,
    error_counts,
    grade_conformity,
    passes_quality_gate,
)
from txlens.functions.predicates import all_not_null
from txlens.functions.times import HOUR, time_bucket
from txlens.operators.runs import merge_runs

MIN_HOURS = 2


def find_outages(
    silver: DataFrame,
    min_conformity: float = MINIMUM_CONFORMITY,
    min_hours: int = MIN_HOURS,
) -> DataFrame:
    """Find runs of at least `min_hours` consecutive clock hours that each fail the quality gate.

    A run spans `started_at` (inclusive) to `ended_at` (exclusive). An hour with no rows ends it.
    """
    hourly_counts = (
        silver.filter(all_not_null("timestamp"))
        .groupBy(time_bucket("timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("silver_rows"), *error_counts())
    )
    failing_hours = hourly_counts.filter(
        ~passes_quality_gate(
            conformity_pct("problem_rows", "silver_rows"), min_conformity
        )
    )
    start = col("hour") * HOUR
    intervals = failing_hours.withColumns(
        {
            "first_time": timestamp_seconds(start),
            "last_time": timestamp_seconds(start + HOUR),
        }
    )
    # There is one row per failing hour, so the merge scales with the time range, not data volume.
    sums = [F.sum(name).alias(name) for name in ("silver_rows", *ERROR_COLUMNS)]
    return (
        merge_runs(intervals, [], 0, [count("*").alias("hours"), *sums])
        .filter(col("hours") >= min_hours)
        .withColumnsRenamed({"first_time": "started_at", "last_time": "ended_at"})
        .withColumns(grade_conformity("silver_rows"))
    )
