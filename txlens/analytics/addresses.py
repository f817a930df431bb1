"""Per-address aggregates of sent and received payments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, nullif, when

from txlens.functions.numbers import (
    finite_or_null,
    is_money,
    money_sum,
    positive_or_zero,
    to_cents,
)
from txlens.functions.predicates import all_not_null, is_fraud
from txlens.functions.times import utc_day
from txlens.operators.reshape import unpivot_parties
from txlens.schema import RECEIVER, SENDER


def build_address_profiles(silver_df: DataFrame) -> DataFrame:
    """Compute volume, exact counterparty count, fraud, mean risk and active period per address."""
    is_sent = col("sent")
    is_received = ~col("sent")
    parties_df = unpivot_parties(
        silver_df,
        "timestamp",
        positive_or_zero().alias("amount"),
        finite_or_null("risk_score").alias("score"),
        is_fraud().alias("fraud"),
    )
    return parties_df.groupBy("address").agg(
        count_if(is_sent).alias("sent_rows"),
        count_if(is_received).alias("received_rows"),
        F.sum(_amount_if(is_sent)).alias("sent_amount"),
        F.sum(_amount_if(is_received)).alias("received_amount"),
        count_distinct(nullif("counterparty", "address")).alias("counterparties"),
        count_if(is_sent & col("fraud")).alias("fraud_sent"),
        count_if(is_received & col("fraud")).alias("fraud_received"),
        avg(when(is_sent, col("score"))).alias("avg_sent_risk"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def compute_daily_balances(silver_df: DataFrame) -> DataFrame:
    """Compute exact inflow, outflow and running balance per address and active day."""
    payments_df = silver_df.filter(
        all_not_null("timestamp", SENDER, RECEIVER) & is_money()
    )
    event_day = utc_day("timestamp").alias("event_day")
    parties_df = unpivot_parties(payments_df, event_day, to_cents().alias("amount"))
    daily_df = parties_df.groupBy("address", "event_day").agg(
        money_sum(_amount_if(~col("sent"))).alias("inflow"),
        money_sum(_amount_if(col("sent"))).alias("outflow"),
    )
    # There is one row per address and day, so the number of days bounds each window partition.
    running_window = Window.partitionBy("address").orderBy("event_day")
    return daily_df.withColumn(
        "balance", F.sum(col("inflow") - col("outflow")).over(running_window)
    )


def _amount_if(condition: Column) -> Column:
    return when(condition, col("amount")).otherwise(0)
