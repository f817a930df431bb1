"""A cached, pre-partitioned table for iterative jobs that repeatedly join on the same key."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

MIN_SHARD_ROWS = 100_000
MAX_HOT_KEYS = 10_000
_MIN_PARTITION_ROWS = 50_000


def get_hot_key_shard_counts(
    rows: DataFrame, key: str, total_rows: int, min_shard_rows: int
) -> dict:
    """Return the shard count of each key that needs salting, for at most `MAX_HOT_KEYS` keys."""
    rows_per_shard = max(min_shard_rows, math.ceil(total_rows / MAX_HOT_KEYS))
    if total_rows <= rows_per_shard:
        return {}
    hot_keys_df = rows.groupBy(key).count().filter(col("count") > rows_per_shard)
    return {
        value: math.ceil(count / rows_per_shard)
        for value, count in hot_keys_df.collect()
    }


def _reduced_partition_count(spark: SparkSession, total_rows: int) -> int | None:
    """Return a partition count below `spark.sql.shuffle.partitions` for a small table, else None.

    Spark never coalesces cached partitions, so each one would cost a task in every iteration.
    """
    num_partitions = max(
        total_rows // _MIN_PARTITION_ROWS, spark.sparkContext.defaultParallelism
    )
    return (
        num_partitions
        if num_partitions < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else None
    )


class Partitioned:
    """A DataFrame partitioned once by its join key, so each join shuffles only the other side.

    The data stays cached within a `with` block, and lost partitions are recomputed from `rows`.
    Hot keys are salted by row hash, so their rows should be distinct. The key must not be null.
    """

    def __init__(self, rows: DataFrame, key: str, min_shard_rows: int = MIN_SHARD_ROWS):
        total_rows = rows.count()
        self._key = key
        self._hot = get_hot_key_shard_counts(rows, key, total_rows, min_shard_rows)
        self._join_keys = [key, "_shard"] if self._hot else [key]
        if self._hot:
            rows = rows.withColumn(
                "_shard", pmod(F.hash(*rows.columns), self._shards())
            )
        self._partitions = _reduced_partition_count(rows.sparkSession, total_rows)
        repartition_args = (
            [self._partitions, *self._join_keys]
            if self._partitions
            else self._join_keys
        )
        self._rows = rows.repartition(*repartition_args).sortWithinPartitions(
            *self._join_keys
        )

    def __enter__(self) -> "Partitioned":
        # Spark only uses a cached table's partitioning once the cache is materialized.
        self._rows.persist().count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._rows.unpersist()

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with a DataFrame that has one row per key."""
        if self._hot:
            other = other.withColumn(
                "_shard", explode(sequence(lit(0), self._shards() - 1))
            )
        if self._partitions:
            # Otherwise Spark reshuffles the cached rows to match the side with more partitions.
            other = other.coalesce(self._partitions)
        return self._rows.join(other, self._join_keys).drop("_shard")

    def _shards(self) -> Column:
        key, hot_keys = col(self._key), list(self._hot)
        shard_counts = map_from_arrays(lit(hot_keys), lit(list(self._hot.values())))
        return when(key.isin(hot_keys), shard_counts[key]).otherwise(1)
