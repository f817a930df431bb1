"""Top-k rows per key.

Spark applies a small rank limit both before and after the shuffle, so each map task emits at most
`k` rows per key, regardless of skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "top_rank",
) -> DataFrame:
    """Return the top `k` rows per key, numbered from 1 in `rank_col`. Null keys form a group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, with all of its columns."""
    return top_per_key(df, keys, order, 1, "_rank").drop("_rank")
