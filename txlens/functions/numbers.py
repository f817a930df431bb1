"""Predicates and conversions for amounts and scores, which may be null, NaN or infinite."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rint, try_divide, when

# Amounts in this range can be summed exactly as decimal cents.
_MIN_MONEY = 0.01
_MONEY_LIMIT = 1e12

# Scores are summed in millionths, scaled down by a power of two so large scores cannot overflow.
_MILLIONTH = 2.0**-20
_SCORE_SCALE = 1e6 * _MILLIONTH


def is_finite(column: str) -> Column:
    """Return true for finite values. Spark orders NaN above infinity, so a range check suffices."""
    return (col(column) > -math.inf) & (col(column) < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), col(column))


def is_positive(column: str = "amount") -> Column:
    """Return true for finite values greater than zero."""
    return (col(column) > 0.0) & (col(column) < math.inf)


def positive_or_zero(column: str = "amount") -> Column:
    """Return the value if it is finite and positive, otherwise 0."""
    return when(is_positive(column), col(column)).otherwise(0.0)


def is_money(column: str = "amount") -> Column:
    """Return true for amounts of at least one cent and below one trillion."""
    return (col(column) >= _MIN_MONEY) & (col(column) < _MONEY_LIMIT)


def to_cents(column: str = "amount") -> Column:
    """Cast the amount to an exact decimal, rounded half up to cents."""
    return col(column).try_cast("decimal(18,2)")


def money_sum(amount: Column) -> Column:
    """Sum decimal amounts exactly, returning a maximum-precision decimal."""
    return F.sum(amount).cast("decimal(38,2)")


def score_total(score: Column) -> Column:
    """Return a scaled sum of scores for `rounded_mean`. Totals are additive across groups.

    A plain sum of doubles depends on row order, which can change a mean that lies on a rounding
    boundary. Scores with up to six decimals are whole numbers of millionths, which sum exactly.
    """
    millionths = rint(score * 1e6)
    exact = when(millionths / 1e6 == score, millionths * _MILLIONTH)
    return F.sum(exact.otherwise(score * _SCORE_SCALE))


def rounded_mean(total: Column, score_count: Column) -> Column:
    """Return the mean from a `score_total`, rounded half up to four decimals; null if no scores."""
    return F.round(try_divide(total, score_count * _SCORE_SCALE), 4)


def mean_score(score: Column) -> Column:
    """Aggregate the non-null scores into their `rounded_mean`."""
    return rounded_mean(score_total(score), count(score))
