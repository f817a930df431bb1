"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
)

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS = 1_000_000


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def date_from_epoch_day(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a date."""
    epoch_day = col(epoch_day) if isinstance(epoch_day, str) else epoch_day
    return date_from_unix_date(epoch_day.cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_epoch_day(time_bucket(timestamp, DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), MICROS)
