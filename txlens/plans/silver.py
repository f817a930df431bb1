"""Bronze to Silver: cast raw strings, flag sentinel values and deduplicate transactions."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, isnull, struct

from txlens.functions.casts import epoch_to_timestamp, parse_as, to_integer
from txlens.functions.predicates import fraud_label
from txlens.operators.ranking import first_per_key
from txlens.schema import (
    COLUMN_TYPES,
    DUPLICATE_KEY,
    FLAGS,
    FRAUD_TYPES,
    QUALITY_RULES,
    RAW_COLUMNS,
    RAW_SCHEMA,
    SILVER_COLUMNS,
    SILVER_KEY,
    QualityRule,
)
from txlens.sources.tables import overwrite_table, require_columns, require_non_empty

log = logging.getLogger(__name__)

# Non-key columns, which can differ between versions of the same transaction.
VERSION_COLUMNS = tuple(name for name in SILVER_COLUMNS if name not in SILVER_KEY)


def type_and_flag(
    raw_df: DataFrame,
    keep: Sequence[str] = (),
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Cast raw columns, add one flag per rule and pass `keep` columns through. No rows are dropped.

    Flags use an exact match on the raw string, so an empty field produces a null flag. Malformed
    text other than the sentinel produces a null value and a false flag.
    """
    typed_cols = [
        parse_as(col(name), dtype).alias(name)
        for name, dtype in COLUMN_TYPES.items()
        if name != "timestamp"
    ]
    flag_cols = [(col(rule.column) == rule.sentinel).alias(rule.flag) for rule in rules]
    timestamp_col = epoch_to_timestamp(col("timestamp_unix")).alias("timestamp")
    with_epoch_df = raw_df.withColumn("timestamp_unix", to_integer(col("timestamp")))
    return with_epoch_df.select(
        *keep, timestamp_col, "timestamp_unix", *typed_cols, *flag_cols
    )


def survivor_order(
    *priority_cols: Column, fraud_types: Sequence[str] = FRAUD_TYPES
) -> list[Column]:
    """Return the deduplication order: fraud first, `priority_cols`, then non-key columns ascending.

    This is a total order, so the result is deterministic across partitionings and task retries.
    """
    return [
        fraud_label(fraud_types).desc(),
        *priority_cols,
        *map(asc_nulls_last, VERSION_COLUMNS),
    ]


def survivor_rank() -> Column:
    """Return `survivor_order` as a struct for aggregates. The row to keep has the minimum value."""
    tiebreakers = (
        expr for name in VERSION_COLUMNS for expr in (isnull(name), col(name))
    )
    return struct(~fraud_label(), *tiebreakers)


def deduplicate(
    typed_df: DataFrame,
    keys: Sequence[str] = DUPLICATE_KEY,
    fraud_types: Sequence[str] = FRAUD_TYPES,
) -> DataFrame:
    """Keep one row per key, preferring records labelled as fraud even if they are flagged."""
    return first_per_key(typed_df, keys, survivor_order(fraud_types=fraud_types))


def clean_and_deduplicate(raw_df: DataFrame) -> DataFrame:
    """Cast, flag and deduplicate raw rows into Silver rows, retaining `timestamp_unix`."""
    return deduplicate(type_and_flag(raw_df))


def build_silver(raw_df: DataFrame, silver_path: str) -> DataFrame:
    """Overwrite Silver from raw rows in one scan and one shuffle, and return the saved table.

    Fails before writing anything if the input is empty or missing a required column.
    """
    validated_df = require_non_empty(
        require_columns(raw_df, RAW_COLUMNS).to(RAW_SCHEMA)
    )
    before_dedup = Observation()
    after_dedup = Observation()
    row_count = count("*").alias("rows")
    flag_counts = [count_if(flag).alias(flag) for flag in FLAGS]
    typed_df = type_and_flag(validated_df).observe(
        before_dedup, row_count, *flag_counts
    )
    silver_df = (
        deduplicate(typed_df).select(*SILVER_COLUMNS).observe(after_dedup, row_count)
    )
    saved_df = overwrite_table(silver_df, silver_path)

    input_metrics = dict(before_dedup.get)
    rows_read = input_metrics.pop("rows")
    rows_written = after_dedup.get["rows"]
    log.info("raw rows: %d; flags before deduplication: %s", rows_read, input_metrics)
    log.info(
        "duplicates removed: %d; rows saved: %d, at %s",
        rows_read - rows_written,
        rows_written,
        silver_path,
    )
    return saved_df
