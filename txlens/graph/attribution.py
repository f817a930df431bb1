"""Attribute each address's holdings to fraud using FIFO tracing.

An address spends its receipts first in, first out, and never before they arrive. Any spending
beyond its receipts is treated as a clean opening balance. A payment is funded pro rata by the
receipts it draws on, and a fraudulent payment counts entirely as fraud proceeds. As a result, money
is conserved, links point forward in time, and the link table has at most twice as many rows as
there are payments.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from txlens.functions.numbers import is_money, money_sum, to_cents
from txlens.functions.predicates import all_not_null, fraud_label, has_two_parties
from txlens.operators.busy_keys import MAX_ROWS_PER_TASK, apply_by_key_size
from txlens.operators.joins import join_on
from txlens.operators.reshape import unpivot_parties
from txlens.operators.scans import (
    WindowAggregate,
    scan_by_range,
    scan_in_one_task,
    with_global_row_number,
)
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables

# Shares are decimals so that their sums do not depend on row order.
_SHARE = "decimal(19,18)"
_AMOUNT = "decimal(20,2)"
# Sentinel source ID representing all fraudulent payments; its fraud share is 1.
_FRAUD_SOURCE_ID = -1
# Sums with more terms are not expanded; they are deferred until their sources are solved.
_MAX_SUBSTITUTION_TERMS = 16


def _value_for_direction(sent: bool, column: str) -> Column:
    return when(col("sent") == sent, col(column)).otherwise(0)


def _compute_fifo_offsets(
    sides: DataFrame, scan: Callable[..., DataFrame]
) -> DataFrame:
    """Compute the end offset (`ends`) of each receipt and payment in its address's FIFO queue."""
    order = [asc("timestamp"), desc("sent"), asc("counterparty"), asc("fraud")]
    running_totals = scan(
        sides,
        ["address"],
        order,
        step=WindowAggregate(F.sum, lit(1)),
        got=WindowAggregate(F.sum, _value_for_direction(False, "amount")),
        spent=WindowAggregate(F.sum, _value_for_direction(True, "amount")),
    )
    shortfall = greatest(col("spent") - col("got"), lit(0))
    pruned = running_totals.drop("timestamp", "counterparty")
    funded = scan(
        pruned, ["address"], [col("step")], own=WindowAggregate(F.max, shortfall)
    )
    end_offset = when(col("sent"), col("spent") - col("own")).otherwise(col("got"))
    return funded.withColumn("ends", end_offset).drop("got", "spent", "own")


def _build_funding_links(sides: DataFrame, scan: Callable[..., DataFrame]) -> DataFrame:
    """Link each `payment` to the non-fraudulent `next` payments that it funds.

    `part` is the amount contributed and `whole` is the total amount of `next`. A null `next` marks
    the unspent part. Each address's queue is scanned in reverse, and the interval between two
    adjacent end offsets is assigned to the first receipt and the first payment that end beyond it.
    """
    # Duplicate each address's first event as step 0 to mark the start of its queue.
    is_start = explode(
        when(col("step") == 1, lit([False, True])).otherwise(lit([False]))
    )
    start_overrides = {
        name: when(col("start"), 0).otherwise(col(name)) for name in ("step", "ends")
    }
    event = struct("step", "payment", "amount", "fraud")
    intervals = scan(
        _compute_fifo_offsets(sides, scan)
        .withColumn("start", is_start)
        .withColumns(start_overrides),
        ["address"],
        [desc("ends"), desc("step")],
        until=WindowAggregate(F.min, col("ends"), "before_row"),
        source=WindowAggregate(F.min, when(~col("sent"), event), "before_row"),
        target=WindowAggregate(F.min, when(col("sent"), event), "before_row"),
    )
    target_not_fraud = ~col("target.fraud").eqNullSafe(True)
    return intervals.filter((col("until") > col("ends")) & target_not_fraud).select(
        col("source.payment").alias("payment"),
        col("target.payment").alias("next"),
        (col("until") - col("ends")).alias("part"),
        col("target.amount").alias("whole"),
        col("source.fraud").alias("from_fraud"),
    )


def _combine_terms(terms: DataFrame) -> DataFrame:
    """Sum terms by payment and source, and add each payment's count of `unknown` sources."""
    summed = terms.groupBy("payment", "source").agg(
        F.sum("share").cast(_SHARE).alias("share")
    )
    counts = summed.groupBy("payment").agg(
        count_if(col("source") != _FRAUD_SOURCE_ID).alias("unknown")
    )
    return join_on(summed, counts, ["payment"])


def _substitute_sources(terms: DataFrame, step: int) -> DataFrame:
    """Substitute sources with their own terms where the resulting sums stay short.

    A source with at most one unknown source of its own is always substituted, which halves every
    linear chain. A source with a few unknowns is substituted once it falls in the same block of
    2^step payments, as in a parallel prefix sum, which has the same effect on money that cycles
    among a few addresses. A source with no terms is clean and is dropped. A solved payment is
    retained while an unsolved payment references it.
    """
    unknown = col("unknown")
    is_known = col("source") == _FRAUD_SOURCE_ID
    unsolved = terms.filter(unknown > 0)
    referenced_ids = unsolved.select(col("source").alias("payment")).distinct()
    solved_sources = join_on(
        terms.filter(unknown == 0), referenced_ids, ["payment"], "semi"
    )

    identity_term = ["payment", "payment", lit(1).cast(_SHARE), unknown, lit(False)]
    substitutions = (
        terms.filter(unknown <= _MAX_SUBSTITUTION_TERMS)
        .select("payment", "source", "share", unknown, lit(True))
        .union(terms.filter(unknown > 1).select(identity_term).distinct())
        .toDF("source", "via", "factor", "width", "expanded")
    )
    same_block = shiftright("payment", min(step, 63)) == shiftright(
        "source", min(step, 63)
    )
    should_expand = (col("width") <= 1) | (
        same_block & (greatest("width", unknown) <= _MAX_SUBSTITUTION_TERMS)
    )
    join_condition = col("expanded") == should_expand
    substituted = join_on(
        unsolved.filter(~is_known), substitutions, ["source"], where=join_condition
    )
    share = (col("share") * col("factor")).cast(_SHARE)
    unchanged_terms = unsolved.filter(is_known).union(solved_sources).drop("unknown")
    return unchanged_terms.union(substituted.select("payment", "via", share))


def _compute_fraud_shares(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Compute the `share` of fraud proceeds in each non-fraudulent `payment` that contains any.

    A payment's share is a sum of terms, each a fraction (`share`) of the share of an earlier
    payment (`source`). Links point forward in time, so every iteration solves at least the
    earliest remaining payments.
    """
    source = when(col("from_fraud"), _FRAUD_SOURCE_ID).otherwise(col("payment"))
    share = (col("part").cast(_AMOUNT) / col("whole").cast(_AMOUNT)).cast(_SHARE)
    terms = links.filter(all_not_null("next")).select("next", source, share)
    iterations = [
        scratch.save(_combine_terms(terms.toDF("payment", "source", "share")))
    ]
    while not iterations[-1].filter(col("unknown") > 0).isEmpty():
        iterations.append(
            scratch.save(
                _combine_terms(_substitute_sources(iterations[-1], len(iterations)))
            )
        )
    solved = scratch.together(iterations).filter(col("unknown") == 0)
    return solved.select("payment", "share").distinct()


def compute_fraud_holdings(
    silver: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute each address's `received` and `held` totals and the fraud proceeds in each.

    Proceeds are traced through any number of payments, and only per-address totals are rounded to
    cents. `fraud_share` is the fraction of the held amount due to fraud, or null if nothing is held.
    """
    scratch = ScratchTables(silver.sparkSession, "attribution")
    aggregated = (
        silver.filter(has_two_parties() & all_not_null("timestamp") & is_money())
        .groupBy("timestamp", SENDER, RECEIVER, fraud_label().alias("fraud"))
        .agg(F.sum(to_cents()).alias("amount"))
    )
    order = [col(name) for name in ("timestamp", SENDER, RECEIVER, "fraud")]
    payments = scratch.save(with_global_row_number(aggregated, order, "payment"))
    links = scratch.save(
        apply_by_key_size(
            unpivot_parties(payments, "payment", "timestamp", "amount", "fraud"),
            "address",
            ordinary=partial(_build_funding_links, scan=scan_in_one_task),
            busy=partial(_build_funding_links, scan=scan_by_range),
            max_rows=max_rows,
        )
    )
    receipts = (
        payments.join(_compute_fraud_shares(links, scratch), "payment", "left")
        .join(links.filter(isnull("next")), "payment", "left")
        .groupBy(col(RECEIVER).alias("address"))
    )
    proceeds_share = when(col("fraud"), lit(1).cast(_SHARE)).otherwise(col("share"))
    amount = col("amount").cast(_AMOUNT)
    unspent = col("part").cast(_AMOUNT)
    totals = {
        "received": amount,
        "fraud_received": amount * proceeds_share,
        "held": unspent,
        "fraud_held": unspent * proceeds_share,
    }
    holdings = receipts.agg(
        *(zeroifnull(money_sum(v)).alias(name) for name, v in totals.items())
    )
    share = try_divide(col("fraud_held").cast("double"), col("held").cast("double"))
    return holdings.withColumn("fraud_share", share)
