"""Shared row predicates. They use three-valued logic: a null flag never passes a filter."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from txlens.schema import FLAGS, FRAUD_TYPES, RECEIVER, SENDER


def is_fraud(fraud_types: Iterable[str] = FRAUD_TYPES) -> Column:
    """Return true if the transaction type is a fraud type; null if the type is null."""
    return col("transaction_type").isin(*fraud_types)


def fraud_label(fraud_types: Iterable[str] = FRAUD_TYPES) -> Column:
    """Return `is_fraud`, treating a null transaction type as not fraud."""
    return coalesce(is_fraud(fraud_types), lit(False))


def has_type(transaction_type: str) -> Column:
    """Return true if the transaction type matches exactly."""
    return col("transaction_type") == transaction_type


def any_flag(flags: Iterable[str] = FLAGS) -> Column:
    """Return true if any flag is set, otherwise null if any is null, otherwise false."""
    return reduce(or_, map(col, flags))


def unflagged(*flags: str) -> Column:
    """Return true if all the given flags are non-null and false."""
    return ~any_flag(flags)


def is_valid_sale() -> Column:
    """Return true for sales whose amount is not flagged."""
    return has_type("sale") & unflagged("dq_flag_amount")


def has_regional_score() -> Column:
    """Return true if neither the risk score nor the region is flagged."""
    return unflagged("dq_flag_risk_score", "dq_flag_region")


def has_two_parties() -> Column:
    """Return true if the sender and receiver are both non-null and differ."""
    return col(SENDER) != col(RECEIVER)


def all_not_null(*columns: str) -> Column:
    """Return true if all columns are non-null. Unlike `dropna`, this is pushed down to the scan."""
    return reduce(and_, (col(column).isNotNull() for column in columns))
