"""Detect fan-in bursts: many distinct senders paying one receiver at once, as in phishing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from txlens.functions.addresses import with_packed, with_unpacked
from txlens.functions.predicates import all_not_null, has_two_parties, is_fraud
from txlens.functions.times import HOUR, MICROS
from txlens.operators.joins import join_on
from txlens.operators.lookback import overlapping_blocks
from txlens.operators.ranking import first_per_key
from txlens.operators.reshape import stack_records
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import materialize

MIN_SENDERS = 5
_COUNT_COLUMNS = ("senders", "fraud_senders")


def _sender_window_bounds(
    count_col: str, condition: Column, window_micros: int
) -> list[Column]:
    """Compute when a sender's previous-block payments expire and when it first pays in this block."""
    is_copy = col("_copy")
    event_micros = col("_clock")
    return [
        F.max(when(condition & is_copy, event_micros + window_micros)).alias(
            f"{count_col}_leave"
        ),
        F.min(when(condition & ~is_copy, event_micros)).alias(f"{count_col}_enter"),
    ]


def _steps(count_col: str, window_micros: int) -> list[dict[str, Column]]:
    """Build the +1/-1 events (up to three per block) that a sender contributes to `count_col`."""
    exit_time = col(f"{count_col}_leave")
    entry_time = col(f"{count_col}_enter")
    has_gap = coalesce(exit_time < entry_time, lit(True))
    events = [
        (when(exit_time.isNotNull(), col("_block") * window_micros), 1),
        (when(has_gap, exit_time), -1),
        (when(has_gap, entry_time), 1),
    ]
    return [
        {
            "instant": event_time,
            **{name: lit(delta if name == count_col else 0) for name in _COUNT_COLUMNS},
        }
        for event_time, delta in events
    ]


def _prune_sparse_blocks(blocks_df: DataFrame, min_senders: int) -> DataFrame:
    """Drop (receiver, block) groups with too few rows to contain `min_senders` senders.

    Rows are counted by hashed key. A collision is harmless: it only retains an unneeded block.
    """
    hashed_df = blocks_df.withColumn("_cell", xxhash64(RECEIVER, "_block"))
    dense_keys_df = (
        hashed_df.groupBy("_cell")
        .count()
        .filter(col("count") >= min_senders)
        .select("_cell")
    )
    packed_df = with_packed(hashed_df, SENDER, RECEIVER)
    return join_on(packed_df, materialize(dense_keys_df, "crowds"), ["_cell"], "semi")


def fan_in_peaks(
    silver: DataFrame, seconds: int = HOUR, min_senders: int = MIN_SENDERS
) -> DataFrame:
    """Return each receiver's peak distinct sender count in a sliding window, and the window's end.

    The count is exact without collecting sets of senders. Each sender adds 1 on entering the window
    and subtracts 1 on leaving, so the count is a running sum per receiver and time block.
    """
    window_micros = seconds * MICROS
    payments_df = silver.filter(has_two_parties() & all_not_null("timestamp"))
    blocks_df = overlapping_blocks(
        payments_df, unix_micros("timestamp"), window_micros, window_micros
    )
    sender_bounds_df = (
        _prune_sparse_blocks(blocks_df, min_senders)
        .groupBy(RECEIVER, "_block", SENDER)
        .agg(
            *_sender_window_bounds("senders", lit(True), window_micros),
            *_sender_window_bounds("fraud_senders", is_fraud(), window_micros),
        )
    )
    events = stack_records(
        event
        for count_col in _COUNT_COLUMNS
        for event in _steps(count_col, window_micros)
    )
    deltas_df = (
        sender_bounds_df.select(RECEIVER, "_block", events)
        .filter(all_not_null("instant"))
        .groupBy(RECEIVER, "_block", "instant")
        .agg(*(F.sum(count_col).alias(count_col) for count_col in _COUNT_COLUMNS))
    )
    running_window = Window.partitionBy("_block", RECEIVER).orderBy("instant")
    running_counts_df = deltas_df.select(
        RECEIVER,
        timestamp_micros("instant").alias("peak_at"),
        F.sum("senders").over(running_window).alias("peak_senders"),
        F.sum("fraud_senders").over(running_window).alias("fraud_senders"),
    )
    bursts_df = running_counts_df.filter(col("peak_senders") >= min_senders)
    peaks_df = first_per_key(
        bursts_df, [RECEIVER], [desc("peak_senders"), asc("peak_at")]
    )
    return with_unpacked(peaks_df, RECEIVER)
