"""Risk, receiver and address reports that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txlens.analytics import addresses, receivers, risk, risk_shift, sketches
from txlens.plans.silver import clean_and_deduplicate
from txlens.sources.scratch import new_scratch_path
from txlens.sources.tables import overwrite_table, read_dataset


def top_receivers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three receivers in each region by latest sale amount.

    This is the Gold ranking for regional teams. A sale is attributed to its sender's region, so a
    receiver can rank in several regions.
    """
    return receivers.top_by_region(read_dataset(spark, data_dir, "silver_history"))


def top_receivers_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three receivers as of the end of each day.

    Every build overwrites Gold, so this reconstructs its history. A sale remains current, with no
    expiry, until its receiver makes a newer one.
    """
    return receivers.top_as_of_each_day(read_dataset(spark, data_dir, "silver_history"))


def receiver_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all receivers by total sales to measure sales concentration.

    Totals are exact to the cent. `cumulative_share` is the fraction of the total sales amount that
    goes to receivers at or above each rank.
    """
    return receivers.compute_concentration(
        read_dataset(spark, data_dir, "silver_history")
    )


def regional_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily, 7-day rolling and previous-day mean risk scores.

    This reveals increases that the all-time mean would hide. The rolling window covers seven
    calendar days and weights all rows equally.
    """
    return risk.regional_trend(read_dataset(spark, data_dir, "silver_history"))


def regional_risk_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the change in each region's mean risk score between history and the new load.

    The change is split into a mix effect (transaction type shares) and a rate effect (scores within
    each type). The first points to a change in traffic, the second to the scoring system.
    """
    new_load_df = clean_and_deduplicate(
        read_dataset(spark, data_dir, "bronze_transactions")
    )
    return risk_shift.decompose_risk_shift(
        read_dataset(spark, data_dir, "silver_history"), new_load_df
    )


def risk_segment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate risk and fraud by region, age group and anomaly label, with subtotals.

    This shows which segments drive a region's mean. Distinct sender counts are exact at all levels.
    """
    return risk.segment_rollup(read_dataset(spark, data_dir, "silver_history"))


def risk_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact risk score quantiles for each region.

    Regions with equal means can differ in their upper tails, which drive alerts.
    """
    return risk.score_quantiles(read_dataset(spark, data_dir, "silver_history"))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the upstream risk score detects fraud at each threshold.

    Reports precision, recall and false positive rate for alerting at or above each distinct score.
    Use it to choose a threshold with an alert volume that investigators can handle.
    """
    return risk.threshold_curve(read_dataset(spark, data_dir, "silver_history"))


def address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per address from its sent and received payments.

    The profile is the starting point for an investigation: volumes, distinct counterparties, fraud
    in both directions, mean risk, and first and last activity.
    """
    return addresses.build_address_profiles(
        read_dataset(spark, data_dir, "silver_history")
    )


def address_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's daily inflow, outflow and running balance.

    Sums are exact to the cent. Balances start from zero, so they are net flows and can be negative;
    the final balances of all addresses sum to zero.
    """
    return addresses.compute_daily_balances(
        read_dataset(spark, data_dir, "silver_history")
    )


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender and receiver counts from stored daily sketches.

    Distinct counts are not additive, but sketches are mergeable. Regional and overall estimates are
    derived from the daily sketches without rescanning the source.
    """
    daily_sketches_df = sketches.build_activity_sketches(
        read_dataset(spark, data_dir, "silver_history")
    )
    return sketches.estimate_active_addresses(
        overwrite_table(daily_sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the raw amounts for each transaction type.

    The median, 90th and 99th percentiles inform manual review thresholds. They are estimated in a
    single pass and do not depend on Silver.
    """
    return sketches.estimate_amount_quantiles(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivers that account for at least 0.2% of the raw rows.

    These are exchanges or the targets of stuck senders, and they are the hot keys in every job that
    groups by receiver. The counts are exact.
    """
    return sketches.find_heavy_hitter_receivers(
        read_dataset(spark, data_dir, "bronze_transactions")
    )
