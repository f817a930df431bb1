"""Running aggregates over a key's full history, without sending all of its rows to one task.

Each key's rows are split into consecutive blocks, and each block is pre-aggregated to one row. These
partial aggregates are accumulated per key to give the initial value of each block's own window.
"""

from collections.abc import Callable, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from txlens.sources.scratch import materialize

_FIRST = Window.unboundedPreceding
_FRAME_ENDS = {"before_row": -1, "up_to_row": 0, "whole_key": Window.unboundedFollowing}


class WindowAggregate(NamedTuple):
    """An aggregate applying `combine` (sum, min or max) to `value` over a per-key window frame."""

    combine: Callable[[Column | str], Column]
    value: Column
    over: Literal["up_to_row", "before_row", "whole_key"] = "up_to_row"


def scan_in_one_task(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    **folds: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate using a plain window, for keys known to have few rows."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: agg.combine(agg.value).over(
                window.rowsBetween(_FIRST, _FRAME_ENDS[agg.over])
            )
            for name, agg in folds.items()
        }
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    block: Column,
    **folds: WindowAggregate
) -> DataFrame:
    """Add one column per aggregate. Within a key, `block` must be non-decreasing in `order`."""
    key_window = Window.partitionBy(*keys).orderBy("_block")
    block_window = Window.partitionBy(*keys, "_block").orderBy(desc("_carried"), *order)

    values_df = rows.withColumns(
        {"_block": block, **{name: agg.value for name, agg in folds.items()}}
    )
    block_aggs = []
    seed_cols = {"_carried": lit(True)}
    running_cols = {}
    for name, agg in folds.items():
        agg_expr = agg.combine(name)
        last_block = Window.unboundedFollowing if agg.over == "whole_key" else -1
        last_row = -1 if agg.over == "before_row" else 0
        block_aggs.append(agg_expr.alias(name))
        seed_cols[name] = agg_expr.over(key_window.rowsBetween(_FIRST, last_block))
        running_cols[name] = agg_expr.over(block_window.rowsBetween(_FIRST, last_row))

    # Union each block's initial values in as an extra first row to avoid a join.
    seed_df = values_df.groupBy(*keys, "_block").agg(*block_aggs).withColumns(seed_cols)
    whole_key_cols = [name for name, agg in folds.items() if agg.over == "whole_key"]
    return (
        values_df.drop(*whole_key_cols)
        .withColumn("_carried", lit(False))
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumns(running_cols)
        .filter(~col("_carried"))
        .select(*rows.columns, *folds)
    )


def scan_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    **folds: WindowAggregate
) -> DataFrame:
    """Apply `with_window_aggregates` over evenly sized range partitions, regardless of skew.

    Range boundaries are sampled, so the blocks are materialized to keep both passes consistent.
    """
    ranged_df = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    return with_window_aggregates(
        materialize(ranged_df, "ranges"), keys, order, col("_range"), **folds
    ).drop("_range")


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global row number, starting from 1, using a single distributed sort.

    Rows are numbered within each range partition, then offset by the sizes of preceding partitions.
    """
    id_cols = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    ranged_df = materialize(rows.orderBy(*order).withColumns(id_cols), "positions")
    # There is one row per partition here, which keeps both the window and the broadcast small.
    sizes_df = ranged_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max(output_col).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_range")) - col("last")
    joined_df = ranged_df.join(
        broadcast(sizes_df.select("_range", offset.alias("_shift"))), "_range"
    )
    return joined_df.select(
        *rows.columns, (col(output_col) + col("_shift")).alias(output_col)
    )
