"""Risk score trends, segment rollups, quantiles and fraud alert threshold metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    try_divide,
)

from txlens.functions.numbers import (
    finite_or_null,
    is_finite,
    rounded_mean,
    score_total,
)
from txlens.functions.predicates import (
    all_not_null,
    has_regional_score,
    is_fraud,
    unflagged,
)
from txlens.functions.times import DAY, date_from_epoch_day, time_bucket
from txlens.operators.quantiles import exact_quantiles
from txlens.operators.scans import WindowAggregate, scan_by_range
from txlens.schema import REGION, SENDER

SEGMENT_COLUMNS = (REGION, "age_group", "anomaly")
SCORE_QUANTILES = {
    "min_score": 0.0,
    "p50": 0.5,
    "p90": 0.9,
    "p99": 0.99,
    "max_score": 1.0,
}


def regional_trend(silver_df: DataFrame) -> DataFrame:
    """Compute each region's daily, 7-day rolling and previous-day mean risk scores."""
    daily_df = (
        silver_df.filter(
            has_regional_score() & is_finite("risk_score") & all_not_null("timestamp")
        )
        .groupBy(REGION, time_bucket("timestamp", DAY).alias("day"))
        .agg(
            count("*").alias("scored_rows"),
            score_total(col("risk_score")).alias("total"),
        )
    )

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy(REGION)
            .orderBy("day")
            .rangeBetween(start_offset, end_offset)
        )
        return rounded_mean(
            F.sum("total").over(window), F.sum("scored_rows").over(window)
        )

    return daily_df.select(
        REGION,
        date_from_epoch_day("day").alias("event_day"),
        "scored_rows",
        rolling_mean(0, 0).alias("avg_risk_score"),
        rolling_mean(-6, 0).alias("avg_risk_score_7d"),
        rolling_mean(-1, -1).alias("previous_day_avg"),
    )


def segment_rollup(silver_df: DataFrame) -> DataFrame:
    """Roll up row, sender and fraud counts and mean score by region, age group and anomaly label.

    Distinct sender counts are exact. `depth` is the number of grouping columns (0 = grand total).
    """
    per_sender_df = (
        silver_df.filter(has_regional_score())
        .groupBy(*SEGMENT_COLUMNS, SENDER)
        .agg(
            count("*").alias("rows"),
            count_if(is_fraud()).alias("fraud"),
            score_total(finite_or_null("risk_score")).alias("total"),
            count(finite_or_null("risk_score")).alias("scores"),
        )
    )
    segments_df = per_sender_df.rollup(*SEGMENT_COLUMNS).agg(
        (len(SEGMENT_COLUMNS) - bit_count(grouping_id())).alias("depth"),
        F.sum("rows").alias("row_count"),
        count_distinct(SENDER).alias("senders"),
        F.sum("fraud").alias("fraud_rows"),
        rounded_mean(F.sum("total"), F.sum("scores")).alias("avg_risk_score"),
    )
    return segments_df.select("depth", *segments_df.drop("depth").columns)


def score_quantiles(silver_df: DataFrame) -> DataFrame:
    """Compute the exact min, median, p90, p99 and max of each region's finite risk scores."""
    scored_df = silver_df.filter(has_regional_score() & is_finite("risk_score"))
    quantiles_df = exact_quantiles(
        scored_df, [REGION], col("risk_score"), SCORE_QUANTILES
    )
    return quantiles_df.withColumnRenamed("total", "scored_rows")


def threshold_curve(silver_df: DataFrame) -> DataFrame:
    """Compute precision, recall and false positive rate for alerting at or above each score."""
    per_score_df = (
        silver_df.filter(unflagged("dq_flag_risk_score") & is_finite("risk_score"))
        .groupBy(col("risk_score").alias("threshold"))
        .agg(count("*").alias("rows"), count_if(is_fraud()).alias("fraud"))
    )
    curve_df = scan_by_range(
        per_score_df,
        [],
        [desc("threshold")],
        alerts=WindowAggregate(F.sum, col("rows")),
        true_alerts=WindowAggregate(F.sum, col("fraud")),
        all_fraud=WindowAggregate(F.sum, col("fraud"), "whole_key"),
        all_honest=WindowAggregate(F.sum, col("rows") - col("fraud"), "whole_key"),
    )
    false_positives = col("alerts") - col("true_alerts")
    return curve_df.select(
        "threshold",
        "alerts",
        "true_alerts",
        try_divide("true_alerts", "alerts").alias("alert_precision"),
        try_divide("true_alerts", "all_fraud").alias("recall"),
        try_divide(false_positives, "all_honest").alias("false_alarm_rate"),
    )
