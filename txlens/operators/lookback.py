"""Window operations with a bounded lookback period.

Time is split into blocks, and rows near the end of a block are replicated into the next. Windows
are partitioned by key and block, so a hot key spreads over as many tasks as it has blocks.
Callers pre-aggregate to about one row per key and timestamp, which bounds the partition size by
the block width.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lag,
    last,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from txlens.functions.times import MICROS, floor_div

_BLOCK_WIDTH_FACTOR = 12


def overlapping_blocks(
    df: DataFrame, time_col: Column, overlap: int, width: int
) -> DataFrame:
    """Add `_clock`, `_block` and `_copy`, copying each block's last `overlap` ticks to the next."""
    in_overlap = pmod("_clock", lit(width)) >= width - overlap
    copy_flags = when(in_overlap, lit([False, True])).otherwise(lit([False]))
    return (
        df.withColumn("_clock", time_col)
        .withColumn("_copy", explode(copy_flags))
        .withColumn(
            "_block", floor_div(col("_clock"), width) + col("_copy").cast("long")
        )
    )


def _drop_overlap_rows(blocks: DataFrame) -> DataFrame:
    return blocks.filter(~col("_copy")).drop("_clock", "_block", "_copy")


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    seconds: int,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `recent`: the `timestamp` and `value` of the key's last prior row with a non-null value.

    It is null if that row is more than `seconds` older. `ties` lists timestamp tie-breaker columns.
    """
    lookback = seconds * MICROS
    blocks = overlapping_blocks(
        df, unix_micros("timestamp"), lookback, lookback * _BLOCK_WIDTH_FACTOR
    )
    window = Window.partitionBy("_block", *keys).orderBy("_clock", *ties)
    candidate = when(value.isNotNull(), struct("timestamp", value.alias("value")))
    previous = last(candidate, True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    in_lookback = col("_clock") - unix_micros("recent.timestamp") <= lookback
    with_previous = blocks.withColumn("recent", previous)
    return _drop_overlap_rows(
        with_previous.withColumn("recent", when(in_lookback, col("recent")))
    )


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: Column,
    span: int,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
    counts: Mapping[str, tuple[Column, int]] | None = None,
    neighbours: Mapping[str, tuple[Column, int]] | None = None,
) -> DataFrame:
    """Add per-key aggregates over the trailing window (`time_col` - `span`, `time_col`].

    Spark recomputes a sliding frame for every row. This instead combines two cumulative frames, a
    prefix of the current block and a suffix of the previous one, in linear time and without
    floating-point subtraction. `counts` are integer sums, each over its own shorter span.
    `neighbours` are values lagged by a row offset, null beyond the current and previous blocks.
    """
    unbounded = Window.unboundedPreceding
    block_window = Window.partitionBy("_block", *keys)
    ordered_window = block_window.orderBy("_clock")
    prefix_frame = ordered_window.rangeBetween(unbounded, 0)
    suffix_frame = block_window.orderBy(desc("_clock")).rangeBetween(
        unbounded, span - 1
    )

    def partial_aggregates(agg_func, value: Column) -> tuple[Column, Column]:
        current = when(~col("_copy"), value)
        previous = when(col("_copy"), value)
        return agg_func(current).over(prefix_frame), agg_func(previous).over(
            suffix_frame
        )

    new_cols = {
        name: least(*partial_aggregates(F.min, value))
        for name, value in (minima or {}).items()
    }
    for name, value in sums.items():
        current, previous = partial_aggregates(F.sum, value)
        new_cols[name] = zeroifnull(current) + zeroifnull(previous)
    for name, (value, count_span) in (counts or {}).items():
        expired = F.sum(value).over(ordered_window.rangeBetween(unbounded, -count_span))
        new_cols[name] = F.sum(value).over(prefix_frame) - zeroifnull(expired)
    for name, (value, offset) in (neighbours or {}).items():
        new_cols[name] = lag(value, offset).over(ordered_window)
    return _drop_overlap_rows(
        overlapping_blocks(df, time_col, span, span).withColumns(new_cols)
    )
