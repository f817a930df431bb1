"""Joins that let adaptive query execution (AQE) split hot keys at runtime."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on identically named join keys.

    AQE splits a hot key of `left` across many tasks, but only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain `=` join next to an
    aggregate on the same key meets neither condition. A null-safe join hash-partitions on derived
    expressions, so it meets both. Spark still broadcasts a side that it measures as small.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
