"""Detect sender account misuse from payment velocity, amount outliers and region changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    lag,
    median,
    try_divide,
    unix_micros,
    when,
)

from txlens.functions.addresses import with_packed, with_unpacked
from txlens.functions.numbers import (
    is_money,
    is_positive,
    money_sum,
    positive_or_zero,
    to_cents,
)
from txlens.functions.predicates import all_not_null, is_fraud, unflagged
from txlens.functions.times import (
    DAY,
    HOUR,
    MICROS,
    seconds_between,
    time_bucket,
    utc_day,
)
from txlens.operators.busy_keys import MAX_ROWS_PER_TASK, apply_by_key_size
from txlens.operators.joins import join_on
from txlens.operators.lookback import with_previous_value, with_trailing_aggregates
from txlens.operators.quantiles import exact_quantiles
from txlens.schema import RECEIVER, REGION, SENDER
from txlens.sources.scratch import materialize

# Scale factor and standard outlier threshold of the modified z-score (Iglewicz and Hoaglin).
NORMAL_QUARTILE = 0.6745
OUTLIER_SCORE = 3.5
MIN_PAYMENTS = 10
MIN_SILENT_DAYS = 14


def compute_velocity(silver: DataFrame) -> DataFrame:
    """Compute trailing 1h and 24h activity and time since the last payment, per sender and timestamp."""
    timestamp_totals = (
        silver.filter(all_not_null(SENDER, "timestamp"))
        .groupBy(SENDER, "timestamp")
        .agg(count("*").alias("rows"), F.sum(positive_or_zero()).alias("amount"))
    )
    timestamp = col("timestamp")
    trailing = with_trailing_aggregates(
        timestamp_totals,
        [SENDER],
        unix_micros(timestamp),
        DAY * MICROS,
        sums={"rows_24h": col("rows"), "amount_24h": col("amount")},
        counts={"rows_1h": (col("rows"), HOUR * MICROS)},
        neighbours={"previous": (timestamp, 1), "next": (timestamp, -1)},
    )
    # Only a day's last row and the first row after an inactive day share a partition across days.
    day_bucket = when(all_not_null("previous", "next"), time_bucket(timestamp, DAY))
    cross_day_lag = lag(timestamp).over(
        Window.partitionBy(day_bucket, SENDER).orderBy(timestamp)
    )
    previous = coalesce("previous", cross_day_lag)
    gap_seconds = seconds_between(previous, timestamp).alias("seconds_since_previous")
    return trailing.select(
        SENDER, timestamp, "rows_1h", "rows_24h", "amount_24h", gap_seconds
    )


def region_changes(silver: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Return events where a sender changes region within `seconds` of its previous event."""
    event_columns = [SENDER, "timestamp", REGION]
    events = silver.filter(
        unflagged("dq_flag_region") & all_not_null(*event_columns)
    ).select(event_columns)
    events = with_packed(events, SENDER).distinct()
    lagged = with_previous_value(events, [SENDER], col(REGION), seconds, ties=[REGION])
    return with_unpacked(
        lagged.filter(col("recent.value") != col(REGION)), SENDER
    ).select(
        *event_columns,
        col("recent.value").alias("previous_region"),
        seconds_between("recent.timestamp", "timestamp").alias("gap_seconds"),
    )


def find_reactivations(
    silver: DataFrame, min_inactive_days: int = MIN_SILENT_DAYS
) -> DataFrame:
    """Return days on which a dormant sender becomes active and exceeds its previous daily peak."""
    daily_totals = (
        silver.filter(all_not_null(SENDER, "timestamp") & is_money())
        .groupBy(SENDER, utc_day("timestamp").alias("event_day"))
        .agg(
            money_sum(to_cents()).alias("paid"),
            count_if(is_fraud()).alias("fraud_rows"),
        )
    )
    # Each sender has one row per day here, so partition size is bounded by the number of days.
    window = Window.partitionBy(SENDER).orderBy("event_day")
    with_history = daily_totals.withColumns(
        {
            "silent_days": date_diff("event_day", lag("event_day").over(window)) - 1,
            "earlier_peak": F.max("paid").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    was_dormant = col("silent_days") >= min_inactive_days
    return with_history.filter(was_dormant & (col("paid") > col("earlier_peak")))


def _median_inputs() -> dict[str, Column]:
    """Map each median column to its input expression. The second depends on the first."""
    deviation = F.abs(col("amount") - col("median_amount"))
    return {"median_amount": col("amount"), "median_deviation": deviation}


def _with_medians_by_window(payments: DataFrame) -> DataFrame:
    sender_window = Window.partitionBy(SENDER)
    with_counts = payments.withColumn("total", count("*").over(sender_window))
    rows = with_counts.filter(col("total") >= MIN_PAYMENTS).drop("total")
    for name, expr in _median_inputs().items():
        rows = rows.withColumn(name, median(expr).over(sender_window))
    return rows


def _with_medians_by_scan(rows: DataFrame) -> DataFrame:
    for name, expr in _median_inputs().items():
        medians = exact_quantiles(rows, [SENDER], expr, {name: 0.5})
        eligible_medians = medians.filter(col("total") >= MIN_PAYMENTS).drop("total")
        rows = join_on(rows, materialize(eligible_medians, "medians"), [SENDER])
    return rows


def outlying_amounts(silver: DataFrame, max_rows: int = MAX_ROWS_PER_TASK) -> DataFrame:
    """Return payments far above the sender's exact median, scaled by median absolute deviation.

    For senders with up to `max_rows` payments, both medians are computed in one shuffle. Larger
    senders (hot keys) are distributed across many tasks.
    """
    valid_rows = silver.filter(all_not_null(SENDER) & is_positive())
    payments = with_packed(
        valid_rows.select(SENDER, RECEIVER, "timestamp", "amount"), SENDER, RECEIVER
    )
    rows = apply_by_key_size(
        payments, SENDER, _with_medians_by_window, _with_medians_by_scan, max_rows
    )
    scaled_deviation = NORMAL_QUARTILE * (col("amount") - col("median_amount"))
    scored = rows.withColumn(
        "robust_score", try_divide(scaled_deviation, "median_deviation")
    )
    return with_unpacked(
        scored.filter(col("robust_score") > OUTLIER_SCORE), SENDER, RECEIVER
    )
