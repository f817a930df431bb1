"""Backtest the savings and cost of blocking a receiver after its first fraudulent payment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when, zeroifnull

from txlens.functions.numbers import is_money, money_sum, to_cents
from txlens.functions.predicates import all_not_null, fraud_label, is_fraud
from txlens.functions.times import DAY, HOUR, MICROS, WEEK, micros_between
from txlens.operators.joins import join_on
from txlens.operators.reshape import stack_records
from txlens.schema import RECEIVER
from txlens.sources.scratch import materialize

REACTION_SECONDS = (0, 600, HOUR, DAY, WEEK)


def _backtest_metrics(reaction_seconds: int) -> dict[str, Column]:
    is_blocked = micros_between("first_fraud", "timestamp") > reaction_seconds * MICROS
    is_blocked_fraud = is_blocked & col("fraud")
    is_blocked_legitimate = is_blocked & ~col("fraud")

    def sum_amount_if(condition: Column) -> Column:
        return zeroifnull(money_sum(when(condition, col("amount"))))

    return {
        "reaction_seconds": lit(reaction_seconds),
        "blocked_fraud_rows": count_if(is_blocked_fraud),
        "blocked_fraud_amount": sum_amount_if(is_blocked_fraud),
        "blocked_honest_rows": count_if(is_blocked_legitimate),
        "blocked_honest_amount": sum_amount_if(is_blocked_legitimate),
        "fraud_share_blocked": try_divide(
            count_if(is_blocked_fraud), count_if("fraud")
        ),
    }


def backtest(
    silver: DataFrame, reactions: Sequence[int] = REACTION_SECONDS
) -> DataFrame:
    """Count and sum the fraudulent and legitimate payments blocked for each reaction time.

    A receiver is blocked permanently once more than that time has passed since it first received a
    fraudulent payment. Only payments with a receiver, a timestamp and a valid amount are replayed.
    """
    payments_df = silver.filter(all_not_null(RECEIVER, "timestamp") & is_money())
    fraud_by_receiver = payments_df.filter(is_fraud()).groupBy(RECEIVER)
    first_fraud_df = materialize(
        fraud_by_receiver.agg(F.min("timestamp").alias("first_fraud")), "blocklist"
    )
    labelled_df = payments_df.withColumns(
        {"fraud": fraud_label(), "amount": to_cents()}
    )
    return join_on(labelled_df, first_fraud_df, [RECEIVER]).agg(
        stack_records(map(_backtest_metrics, reactions))
    )
