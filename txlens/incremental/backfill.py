"""Backfill late-arriving rows into a Silver table partitioned by day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, unix_date, zeroifnull
from pyspark.sql.types import DateType, StructField, StructType

from txlens.functions.predicates import is_fraud
from txlens.incremental.merge import union_merge_candidates, merge_order
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key
from txlens.plans.publish import with_event_day
from txlens.plans.silver import type_and_flag
from txlens.schema import SILVER_KEY, SILVER_SCHEMA
from txlens.sources.scratch import materialize
from txlens.sources.tables import (
    rebalance_partitions,
    overwrite_partitions,
    write_table,
)

_SCHEMA = StructType([*SILVER_SCHEMA, StructField("event_day", DateType())])


def write_partitioned_by_day(silver: DataFrame, path: str) -> None:
    """Overwrite the table with one partition per UTC day."""
    write_table(
        rebalance_partitions(with_event_day(silver), "event_day"), path, "event_day"
    )


def backfill_days(raw: DataFrame, path: str) -> DataFrame:
    """Rebuild existing partitions that have late rows, and return statistics for every partition.

    Rows with no existing partition are left for the regular load. Partitions without late rows
    are neither read for the rebuild nor modified.
    """
    existing = raw.sparkSession.read.schema(_SCHEMA).parquet(path)
    incoming = with_event_day(type_and_flag(raw))
    late_counts = incoming.groupBy("event_day").agg(count("*").alias("late_rows"))
    existing_counts = existing.groupBy("event_day").agg(count("*").alias("rows_before"))
    counts_before = materialize(
        existing_counts.join(late_counts, "event_day", "left"), "days"
    )

    # Collects only one integer per day; filtering on literals enables partition pruning.
    late_days = (
        counts_before.filter(col("late_rows") > 0)
        .select(unix_date("event_day"))
        .collect()
    )
    is_late_day = unix_date("event_day").isin([day for (day,) in late_days])
    candidates = union_merge_candidates(
        existing.filter(is_late_day), incoming.filter(is_late_day)
    )
    rebuilt = with_event_day(first_per_key(candidates, SILVER_KEY, merge_order()))
    current = (
        overwrite_partitions(rebuilt, path, "event_day") if late_days else existing
    )

    counts_after = current.groupBy("event_day").agg(
        count("*").alias("rows_after"), count_if(is_fraud()).alias("fraud_rows_after")
    )
    return join_on(counts_before, counts_after, ["event_day"]).select(
        "event_day",
        zeroifnull("late_rows").alias("late_rows"),
        isnotnull("late_rows").alias("rewritten"),
        "rows_before",
        "rows_after",
        "fraud_rows_after",
    )
