"""SCD Type 2 history of each receiver's latest valid sale.

Closed versions are partitioned by end date, and current versions are stored in separate partitions.
Each current version also lists its receiver's sale days, so a merge reads only the partitions that
contain affected periods, regardless of how late a sale arrives.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from txlens.functions.predicates import all_not_null, is_valid_sale
from txlens.functions.times import WEEK, time_bucket
from txlens.operators.joins import join_on
from txlens.operators.scans import WindowAggregate, with_window_aggregates
from txlens.schema import RECEIVER
from txlens.sources.keyed import (
    NULL_DAY_PARTITION,
    KeyedTable,
    day_partition,
    hash_partition,
    day_start,
)
from txlens.sources.scratch import ScratchTables

_SCHEMA = (
    StructType()
    .add(RECEIVER, StringType())
    .add("valid_from", TimestampType())
    .add("valid_to", TimestampType())
    .add("amount", DoubleType())
    .add("sale_days", ArrayType(LongType()))
)


def _table(spark: SparkSession, path: str) -> KeyedTable:
    # Keyed by `valid_to`, rows never change partition: closing or splitting a period only adds a key.
    partition = when(
        isnull("valid_to"), NULL_DAY_PARTITION - hash_partition(RECEIVER)
    ).otherwise(day_partition("valid_to"))
    return KeyedTable(spark, path, _SCHEMA, [RECEIVER, "valid_to"], partition)


def stored_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read one version per receiver and sale time, valid until the next sale (exclusive)."""
    versions = _table(spark, path).read().drop("sale_days")
    return versions.withColumn("is_current", isnull("valid_to"))


def _get_affected_receivers(table: KeyedTable, sales: DataFrame) -> DataFrame:
    """Return each receiver in `sales` with its `new_days` and its current version, if any."""
    new_days = sales.groupBy(RECEIVER).agg(
        collect_set(day_partition("valid_from")).alias("new_days")
    )
    current = table.lookup(
        sales.withColumn("valid_to", lit(None).cast("timestamp")), [RECEIVER]
    )
    return join_on(new_days, current, [RECEIVER], "left")


def _get_adjacent_closed_versions(table: KeyedTable, receivers: DataFrame) -> DataFrame:
    """Return closed versions a new sale may fall in: those ending on its day or the next sale day."""

    def get_candidate_end_days(day: Column) -> Column:
        return F.slice(F.filter("sale_days", lambda sale_day: sale_day >= day), 1, 2)

    end_days = explode(
        array_distinct(flatten(transform("new_days", get_candidate_end_days)))
    )
    lookup_keys = receivers.select(RECEIVER, end_days.alias("day"))
    return table.lookup(
        lookup_keys.withColumn("valid_to", day_start(col("day"))), [RECEIVER]
    )


def _get_period_boundaries(existing: DataFrame, sales: DataFrame) -> DataFrame:
    """Return period boundaries. Rows with a null `is_sale` only mark the end of a stored period."""
    stored_state = struct("valid_to", "amount").alias("stored")
    starts = existing.select(*sales.columns, stored_state).unionByName(
        sales, allowMissingColumns=True
    )
    ends = existing.filter(all_not_null("valid_to")).select(
        RECEIVER, col("valid_to").alias("valid_from")
    )
    boundaries = starts.withColumn("is_sale", lit(True)).unionByName(
        ends, allowMissingColumns=True
    )
    max_aggs = (F.max(name).alias(name) for name in ("amount", "stored", "is_sale"))
    return boundaries.groupBy(RECEIVER, "valid_from").agg(*max_aggs)


def merge_sales(typed: DataFrame, path: str) -> None:
    """Merge the valid sales in `typed` into the version history.

    A newer sale closes the current period, and a late-arriving sale splits the period containing it.
    Only changed closed versions and the affected receivers' current versions are written.
    """
    table = _table(typed.sparkSession, path)
    scratch = ScratchTables(typed.sparkSession, "sales")
    valid_sales = typed.filter(is_valid_sale() & all_not_null(RECEIVER, "timestamp"))
    sales = scratch.save(
        valid_sales.select(RECEIVER, col("timestamp").alias("valid_from"), "amount")
    )
    receivers = scratch.save(_get_affected_receivers(table, sales))
    current = receivers.filter(all_not_null("valid_from")).select(_SCHEMA.names)
    boundaries = scratch.replace(
        sales,
        _get_period_boundaries(
            current.union(_get_adjacent_closed_versions(table, receivers)), sales
        ),
    )

    start = col("valid_from")
    next_sale = WindowAggregate(F.min, start, "before_row")
    periods = with_window_aggregates(
        boundaries,
        [RECEIVER],
        [start.desc()],
        -time_bucket(start, WEEK),
        valid_to=next_sale,
    )
    is_current = isnull("valid_to")
    is_unchanged = struct("valid_to", "amount").eqNullSafe(col("stored"))
    upserts = periods.filter(col("is_sale") & (is_current | ~is_unchanged))
    merged_days = sort_array(array_union("new_days", coalesce("sale_days", "new_days")))
    sale_days = receivers.select(RECEIVER, merged_days.alias("sale_days"))
    table.commit(
        table.next_commit(), join_on(upserts, sale_days, [RECEIVER], "left", is_current)
    )
    scratch.release(receivers, boundaries)
