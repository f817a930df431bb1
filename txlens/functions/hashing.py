"""Row hashes for sampling and fingerprinting independent of row order."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def row_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))


def hash_to_uniform(columns: Sequence[Column | str], seed: int) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(row_hash(columns, seed), 11) / 2**53
