"""Profiling of the raw string columns, used to choose quality rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from txlens.functions.addresses import is_well_formed, normalize_address
from txlens.functions.casts import parse_as
from txlens.operators.joins import join_on
from txlens.schema import COLUMN_TYPES, QUALITY_RULES, RAW_COLUMNS, RECEIVER, SENDER
from txlens.sources.scratch import materialize


def _most_frequent_value(name: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, choosing the lowest on ties."""
    return F.min(when(isnotnull(name), struct(-col("count"), name)))[name]


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, length range and mode of every raw column."""
    unpivoted = raw.unpivot([], list(RAW_COLUMNS), "column_name", "value")
    # Placeholders guarantee one output row per column, even when the table is empty.
    placeholders = raw.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(RAW_COLUMNS))), lit(None), lit(0)
    )
    value_counts = unpivoted.groupBy("column_name", "value").count().union(placeholders)
    return value_counts.groupBy("column_name").agg(
        F.sum(when(isnull("value"), col("count"))).alias("null_count"),
        count("value").alias("distinct_count"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        _most_frequent_value("value").alias("top_value"),
        F.max(when(isnotnull("value"), col("count"))).alias("top_count"),
    )


def find_cast_failures(raw: DataFrame) -> DataFrame:
    """Return the raw values that cast to null without setting a flag, with their row counts."""
    sentinels = {rule.column: rule.sentinel for rule in QUALITY_RULES}

    def get_unparseable_value(name: str) -> Column:
        text = col(name)
        not_sentinel = ~text.eqNullSafe(sentinels.get(name))
        return when(
            not_sentinel & parse_as(text, COLUMN_TYPES[name]).isNull(), text
        ).alias(name)

    cast_columns = [
        name for name, data_type in COLUMN_TYPES.items() if data_type != StringType()
    ]
    unpivoted = raw.select(*map(get_unparseable_value, cast_columns)).unpivot(
        [], cast_columns, "column_name", "raw_value"
    )
    by_value = unpivoted.filter(isnotnull("raw_value")).groupBy(
        "column_name", "raw_value"
    )
    failures = materialize(by_value.agg(count("*").alias("row_count")), "losses")
    totals = failures.groupBy("column_name").agg(
        F.sum("row_count").alias("column_losses")
    )
    return join_on(failures, totals, ["column_name"])


def find_spelling_variants(raw: DataFrame) -> DataFrame:
    """Return malformed or inconsistently spelled addresses, with their most frequent spelling."""
    occurrences = raw.select(explode(array(SENDER, RECEIVER)).alias("spelling"))
    spelling_counts = (
        occurrences.filter(isnotnull("spelling")).groupBy("spelling").count()
    )
    addresses = (
        spelling_counts.withColumn("normal_address", normalize_address("spelling"))
        .groupBy("normal_address")
        .agg(
            is_well_formed("normal_address").alias("well_formed"),
            count("*").alias("spellings"),
            F.sum("count").alias("uses"),
            _most_frequent_value("spelling").alias("main_spelling"),
            F.max("count").alias("main_uses"),
        )
    )
    return addresses.filter(~col("well_formed") | (col("spellings") > 1))
