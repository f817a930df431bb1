"""Block-partitioned graph iteration that avoids reshuffling edges.

Vertices are partitioned into blocks by ID. Each block's edges are shuffled once and cached as
arrays, called its layout. In each step, two blocks exchange a single row of values in an order
known to both layouts, instead of one row with vertex IDs for every edge between them.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod

from txlens.graph import parcels
from txlens.graph.parcels import MESSAGE_SCHEMA

_MIN_BLOCK_EDGES = 100_000
_MAX_BLOCK_EDGES = 1_500_000

# Serialize this code with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(parcels)


class BlockPartitioner:
    """Partitions a graph into enough blocks to use all cores, and more to limit edges per task."""

    def __init__(self, spark: SparkSession, edges: int):
        cores = spark.sparkContext.defaultParallelism
        task_waves = math.ceil(edges / _MAX_BLOCK_EDGES / cores)
        self.count = max(2, min(task_waves * cores, edges // _MIN_BLOCK_EDGES))

    def dealt(self, rows: DataFrame, vertex: Column | str) -> DataFrame:
        """Add a `block` column with the ID of the block that owns `vertex`."""
        return rows.withColumn("block", pmod(vertex, lit(self.count)).cast("int"))

    def placed(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per block. Layouts must be cached with this partitioning."""
        return rows.repartitionById(self.count, "block")

    def each(
        self, func: Callable[..., pa.Table], rows: DataFrame, *settings
    ) -> DataFrame:
        """Apply `func(block, block_rows, *settings)` to each block and return the messages."""
        return _group_by_block(self.placed(rows)).applyInArrow(
            lambda key, block_rows: func(key[0].as_py(), block_rows, *settings),
            MESSAGE_SCHEMA,
        )

    def step(
        self,
        func: Callable[..., pa.Table],
        layout: DataFrame,
        rows: DataFrame,
        *settings,
        schema: str = MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply `func(block, block_layout, block_rows, *settings)` to each block.

        A layout already partitioned by `placed` is not reshuffled.
        """
        cogrouped = _group_by_block(layout).cogroup(_group_by_block(self.placed(rows)))
        return cogrouped.applyInArrow(
            lambda key, block_layout, block_rows: func(
                key[0].as_py(), block_layout, block_rows, *settings
            ),
            schema,
        )


def _group_by_block(rows: DataFrame) -> GroupedData:
    # Re-alias the columns so one query plan can reuse the same layout in several steps.
    return rows.toDF(*rows.columns).groupBy("block")
