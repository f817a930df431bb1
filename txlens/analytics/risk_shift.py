"""Mix/rate decomposition of the period-over-period change in each region's mean risk score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, try_divide

from txlens.functions.numbers import is_finite
from txlens.functions.predicates import has_regional_score
from txlens.schema import REGION


def _select_scores(silver: DataFrame, score_alias: str, segment_col: str) -> DataFrame:
    scored_df = silver.filter(has_regional_score() & is_finite("risk_score"))
    return scored_df.select(REGION, segment_col, col("risk_score").alias(score_alias))


def _weighted_mean(value: Column, weight_col: str) -> Column:
    return try_divide(F.sum(value * col(weight_col)), F.sum(weight_col))


def decompose_risk_shift(
    history_df: DataFrame, batch_df: DataFrame, segment_col: str = "transaction_type"
) -> DataFrame:
    """Return each region's old and new mean finite score, and decompose their difference.

    `mix_effect` comes from traffic moving between segments, and `score_effect` from scores changing
    within them (Kitagawa, 1955). A segment present in only one period counts toward the mix effect.
    Both effects are null for a region that has scores in only one period.
    """
    old_df = _select_scores(history_df, "old", segment_col)
    new_df = _select_scores(batch_df, "new", segment_col)
    segment_stats_df = (
        old_df.unionByName(new_df, allowMissingColumns=True)
        .groupBy(REGION, segment_col)
        .agg(
            count("old").alias("old_rows"),
            count("new").alias("new_rows"),
            coalesce(avg("old"), avg("new")).alias("old_mean"),
            coalesce(avg("new"), avg("old")).alias("new_mean"),
        )
    )
    old_mean = col("old_mean")
    new_mean = col("new_mean")
    midpoint = (old_mean + new_mean) / 2
    half_delta = (new_mean - old_mean) / 2
    return segment_stats_df.groupBy(REGION).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        _weighted_mean(old_mean, "old_rows").alias("old_mean"),
        _weighted_mean(new_mean, "new_rows").alias("new_mean"),
        (
            _weighted_mean(midpoint, "new_rows") - _weighted_mean(midpoint, "old_rows")
        ).alias("mix_effect"),
        (
            _weighted_mean(half_delta, "old_rows")
            + _weighted_mean(half_delta, "new_rows")
        ).alias("score_effect"),
    )
