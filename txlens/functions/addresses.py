"""Address normalization, validation and binary encoding."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    translate,
    trim,
    unhex,
    when,
)


def normalize_address(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters only."""
    trimmed = trim(column)
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return when(trimmed.rlike("[A-Z]"), lowercased).otherwise(trimmed)


def is_well_formed(column: str) -> Column:
    """Return true for `0x` followed by exactly 40 lowercase hexadecimal digits."""
    return col(column).rlike(r"\A0x[0-9a-f]{40}\z")


def pack_address(column: str) -> Column:
    """Losslessly encode any string as binary, halving the size of a well-formed address.

    The encoding does not preserve sort order.
    """
    compact_bytes = unhex(concat(lit("01"), substring(column, 3, 40)))
    raw_bytes = concat(lit(b"\0"), col(column).cast("binary"))
    return when(is_well_formed(column), compact_bytes).otherwise(raw_bytes)


def unpack_address(column: str) -> Column:
    """Decode the output of `pack_address` back to the original string."""
    tag = substring(column, 1, 1)
    payload = substr(column, lit(2))
    hex_address = concat(lit("0x"), lower(F.hex(payload)))
    return when(tag == lit(b"\1"), hex_address).otherwise(payload.cast("string"))


def with_packed(rows: DataFrame, *columns: str) -> DataFrame:
    """Pack the given columns. Use before shuffles whose size is dominated by addresses."""
    return rows.withColumns({name: pack_address(name) for name in columns})


def with_unpacked(rows: DataFrame, *columns: str) -> DataFrame:
    """Unpack columns encoded by `with_packed`."""
    return rows.withColumns({name: unpack_address(name) for name in columns})
