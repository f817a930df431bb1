"""Merge overlapping or nearby time spans into runs (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from txlens.functions.times import MICROS, micros_between


def span_bounds() -> list[Column]:
    """Return aggregates for the earliest start and latest end of a group of spans."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    ]


def merge_runs(
    spans_df: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Merge each key's spans (`first_time` to `last_time`) that are at most `gap_seconds` apart.

    The result is also a table of spans, so a hot key can be merged within each period first and
    then across periods. `agg_exprs` are the aggregates to compute for each run.
    """
    window = Window.partitionBy(*keys).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "_opens", micros_between(prev_max_end, "first_time") > gap_seconds * MICROS
        )
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(*span_bounds(), *agg_exprs)
        .drop("_run")
    )
