"""Upsert new and corrected transactions into the Silver table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, count, lit, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from txlens.operators.ranking import first_per_key
from txlens.plans.silver import deduplicate, survivor_order, type_and_flag
from txlens.schema import SILVER_COLUMNS, SILVER_KEY, SILVER_SCHEMA
from txlens.sources.keyed import KeyedTable, day_partition
from txlens.sources.scratch import ScratchTables

log = logging.getLogger(__name__)

_IMPORT, _FIRST_MERGE = 0, 1
_SCHEMA = StructType(
    [
        *SILVER_SCHEMA,
        StructField("merge_action", StringType()),
        StructField("merge_number", LongType()),
    ]
)


def merged_silver(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table. Each row records the merge that last wrote it and its action."""
    return KeyedTable(spark, path, _SCHEMA, SILVER_KEY, day_partition("timestamp"))


def union_merge_candidates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the Silver columns of both inputs, with an `incoming` flag marking the source."""
    flagged = existing.select(*SILVER_COLUMNS, lit(False).alias("incoming"))
    return flagged.union(incoming.select(*SILVER_COLUMNS, lit(True)))


def merge_order() -> list[Column]:
    """Return the merge precedence: fraud first, then existing before incoming, then lowest row."""
    return survivor_order(asc("incoming"))


def import_history(history: DataFrame, path: str) -> None:
    """Initialize the table from Silver history, unless it is already initialized.

    Appended loads may contain duplicate keys. Deduplicating once here avoids a full scan per merge.
    """
    table = merged_silver(history.sparkSession, path)
    if table.next_commit() > _IMPORT:
        log.info("%s already exists; history is not imported again", path)
        return
    audit_columns = {"merge_action": lit("kept"), "merge_number": lit(_IMPORT)}
    table.commit(_IMPORT, deduplicate(history, SILVER_KEY).withColumns(audit_columns))


def merge_messages(messages: DataFrame, path: str) -> DataFrame:
    """Upsert raw messages, reading only affected partitions and writing only new or updated rows.

    Returns the full table, with `merge_action` indicating whether this merge `inserted`, `updated`
    or `kept` each row.
    """
    table = merged_silver(messages.sparkSession, path)
    merge_number = max(table.next_commit(), _FIRST_MERGE)
    scratch = ScratchTables(messages.sparkSession, "merge")
    incoming = scratch.save(deduplicate(type_and_flag(messages), SILVER_KEY))
    candidates = union_merge_candidates(table.lookup(incoming, SILVER_KEY), incoming)

    # Each side has at most one row per key here.
    is_matched = count("*").over(Window.partitionBy(*SILVER_KEY)) == 2
    action = when(is_matched, "updated").otherwise("inserted")
    annotated = candidates.withColumns(
        {"merge_action": action, "merge_number": lit(merge_number)}
    )
    table.commit(
        merge_number,
        first_per_key(annotated, SILVER_KEY, merge_order()).filter("incoming"),
    )
    scratch.release(incoming)

    current_action = when(
        col("merge_number") == merge_number, col("merge_action")
    ).otherwise("kept")
    return table.read().select(*SILVER_COLUMNS, current_action.alias("merge_action"))
