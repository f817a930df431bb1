"""Casts from raw strings that return null for malformed values, regardless of ANSI mode.

Strings are validated with a regex before casting. Otherwise Spark would parse `12d` and `0x1p3` as
numbers, and incur the cost of an exception for every value it cannot parse.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, timestamp_seconds, when
from pyspark.sql.types import DataType, DoubleType, IntegralType, TimestampType

_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_DECIMAL_PATTERN = r"\A\s*+([+-]?)(?=\.?\d)(\d*+)\.\d*+\s*+\z"
_DOUBLE_PATTERN = (
    r"\A\s*+[+-]?(?:(?=\.?\d)\d*+\.?\d*+(?:[eE][+-]?\d++)?|(?i:nan|inf|infinity))\s*+\z"
)

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def to_integer(text: Column, data_type: DataType | str = "long") -> Column:
    """Parse an integer, truncating any fraction; null for exponents, overflow or malformed input."""
    truncated = regexp_replace(text, _DECIMAL_PATTERN, "$10$2")
    digits = when(text.rlike(_INTEGER_PATTERN), text).when(
        text.rlike(_DECIMAL_PATTERN), truncated
    )
    return digits.try_cast(data_type)


def to_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity; null for any other input."""
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return when(
        seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse raw text as `data_type`. Timestamps are read as epoch seconds; strings are unchanged."""
    if isinstance(data_type, TimestampType):
        return epoch_to_timestamp(to_integer(text))
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    if isinstance(data_type, DoubleType):
        return to_double(text)
    return text.try_cast(data_type)
