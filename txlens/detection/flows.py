"""Detect pass-through payments and round-trip sales."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, struct, when

from txlens.functions.addresses import pack_address, with_packed, with_unpacked
from txlens.functions.numbers import is_money, positive_or_zero, to_cents
from txlens.functions.predicates import all_not_null, has_two_parties, is_valid_sale
from txlens.functions.times import DAY, HOUR, seconds_between
from txlens.operators.joins import join_on
from txlens.operators.lookback import with_previous_value
from txlens.operators.reshape import unpivot_parties
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import materialize

FORWARDED_SHARE = Decimal("0.9")


def forwarded_payments(
    silver: DataFrame, seconds: int = HOUR, share: Decimal = FORWARDED_SHARE
) -> DataFrame:
    """Find payments that forward `share` to 100% of the sender's latest inflow within `seconds`.

    The inflow is looked up once per (sender, timestamp), however many payments share that key. Ties
    on timestamp are broken by largest amount, then lowest payer address. Only the few keys whose
    amount range overlaps the qualifying range are joined back to individual payments.
    """
    valid_df = silver.filter(has_two_parties() & all_not_null("timestamp") & is_money())
    payments_df = valid_df.select(
        SENDER, RECEIVER, "timestamp", to_cents().alias("amount")
    )
    amount_desc_key = (-col("amount")).alias("rank")
    inflow = when(~col("sent"), struct(amount_desc_key, "counterparty", "amount"))
    sent_amount = when(col("sent"), col("amount"))
    activity_df = (
        with_packed(unpivot_parties(payments_df, "timestamp", "amount"), "address")
        .groupBy("timestamp", "address")
        .agg(
            F.min(inflow).alias("receipt"),
            F.min(sent_amount).alias("least"),
            F.max(sent_amount).alias("most"),
        )
    )
    packed_inflow = col("receipt").withField(
        "counterparty", pack_address("receipt.counterparty")
    )
    activity_df = activity_df.withColumn("receipt", packed_inflow.dropFields("rank"))
    with_inflow_df = with_previous_value(
        activity_df, ["address"], col("receipt"), seconds
    )
    received_amount = col("recent.value.amount")
    is_candidate = (col("least") <= received_amount) & (
        col("most") >= received_amount * share
    )
    sources_df = with_inflow_df.filter(is_candidate).select(
        col("address").alias(SENDER),
        "timestamp",
        col("recent.value.counterparty").alias("source_address"),
        col("recent.timestamp").alias("source_time"),
        received_amount.alias("source_amount"),
    )
    is_forwarded = col("amount").between(
        col("source_amount") * share, col("source_amount")
    )
    join_keys = ["timestamp", SENDER]
    packed_df = with_packed(payments_df, SENDER, RECEIVER)
    forwarded_df = join_on(
        packed_df, materialize(sources_df, "sources"), join_keys, where=is_forwarded
    ).distinct()
    return with_unpacked(forwarded_df, SENDER, RECEIVER, "source_address")


def mutual_sales(silver: DataFrame, seconds: int = DAY) -> DataFrame:
    """Find address pairs with sales in opposite directions at most `seconds` whole seconds apart.

    The closest opposite sales are always adjacent in time, so each timestamp is compared only with
    the previous one. The counts and the total cover all of a pair's sales.
    """
    is_a_to_b = col(SENDER) < col(RECEIVER)
    pair_keys = {
        "address_a": least(SENDER, RECEIVER),
        "address_b": greatest(SENDER, RECEIVER),
    }
    aggregates = {
        "sales_a_to_b": count_if(is_a_to_b),
        "sales_b_to_a": count_if(~is_a_to_b),
        "total_amount": F.sum(positive_or_zero()),
    }
    pair_sales_df = (
        silver.filter(is_valid_sale() & has_two_parties() & all_not_null("timestamp"))
        .withColumns(pair_keys)
        .transform(with_packed, *pair_keys)
        .groupBy(*pair_keys, "timestamp")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    has_a_to_b = col("sales_a_to_b") > 0
    has_b_to_a = col("sales_b_to_a") > 0
    seconds_since_previous = seconds_between("recent.timestamp", "timestamp")
    gap = when(has_a_to_b & has_b_to_a, 0).when(
        has_a_to_b != col("recent.value"), seconds_since_previous
    )
    round_trips_df = (
        with_previous_value(pair_sales_df, list(pair_keys), has_a_to_b, seconds + 1)
        .groupBy(*pair_keys)
        .agg(
            F.min(gap).alias("min_gap_seconds"),
            *(F.sum(name).alias(name) for name in aggregates)
        )
        .filter(col("min_gap_seconds") <= seconds)
    )
    return with_unpacked(round_trips_df, *pair_keys)
