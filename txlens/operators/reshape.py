"""Operators that explode one row into several in a single scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnotnull, lit, struct

from txlens.schema import RECEIVER, SENDER


def stack_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return a generator column that emits one row per record. Records must have the same fields."""
    structs = [
        struct(*(col.alias(name) for name, col in record.items())) for record in records
    ]
    return inline(array(*structs))


def unpivot_parties(payments_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each payment into one row per non-null party.

    The result contains `address`, `counterparty`, `sent` and the given `columns`.
    """
    parties = stack_records(
        {
            "address": F.col(party),
            "counterparty": F.col(counterparty),
            "sent": lit(party == SENDER),
        }
        for party, counterparty in ((SENDER, RECEIVER), (RECEIVER, SENDER))
    )
    projected_df = payments_df.select(SENDER, RECEIVER, *columns)
    return (
        projected_df.select(parties, "*")
        .drop(SENDER, RECEIVER)
        .filter(isnotnull("address"))
    )
