"""Skew handling: a cheap path for ordinary keys and an equivalent distributed one for hot keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from txlens.operators.joins import join_on
from txlens.sources.scratch import materialize

MAX_ROWS_PER_TASK = 200_000


def apply_by_key_size(
    df: DataFrame,
    key: str,
    ordinary: Callable[[DataFrame], DataFrame],
    busy: Callable[[DataFrame], DataFrame],
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Apply `ordinary` to keys with at most `max_rows` rows and `busy` to the rest, then union.

    `ordinary` may process all rows of a key in a single task; `busy` must not.
    """
    hot_key_counts = df.groupBy(key).count().filter(col("count") > max_rows)
    hot_keys = materialize(hot_key_counts.select(key), "busy")
    if hot_keys.isEmpty():
        return ordinary(df)
    ordinary_rows, hot_rows = (
        join_on(df, hot_keys, [key], how) for how in ("anti", "semi")
    )
    return ordinary(ordinary_rows).unionByName(busy(hot_rows))
