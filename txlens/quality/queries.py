"""Data quality reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txlens.plans.silver import clean_and_deduplicate
from txlens.quality import (
    conformity,
    drift,
    duplicates,
    outages,
    profiling,
    region_recovery,
    resends,
    rules,
    sampling,
)
from txlens.sources.tables import read_dataset


def flag_counts_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and null flags in the raw export, before and after deduplication.

    The quality report covers only deduplicated rows and treats empty values as passing. This shows
    how much each of those choices hides, for every rule and for `any` rule.
    """
    return conformity.flag_counts(read_dataset(spark, data_dir, "bronze_transactions"))


def daily_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the raw export's quality for each day.

    A load can pass the quality gate even if individual days are unusable. Days are in UTC, rows
    without a valid timestamp are grouped under a null day, and counts reconcile with the report.
    """
    return conformity.conformity_by_day(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def quality_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of two or more consecutive hours in which the new load fails the quality gate.

    Each period includes its start, end and error counts per rule, so that the source's owners can
    find the root cause.
    """
    return outages.find_outages(
        clean_and_deduplicate(read_dataset(spark, data_dir, "bronze_transactions"))
    )


def conformity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical conformity by region, transaction type and age group, with all subtotals.

    This shows whether errors are evenly distributed or concentrated in one segment.
    """
    return conformity.conformity_by_segment(
        read_dataset(spark, data_dir, "silver_history")
    )


def gold_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows dropped or used when building each Gold table.

    Every row is counted once per table, under the first rule that drops it or as `used`, so an
    auditor can reconcile the raw total with the published figures.
    """
    return conformity.row_funnel(read_dataset(spark, data_dir, "bronze_transactions"))


def regional_risk_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean risk score, with and without regions imputed from the sender.

    The regional table excludes rows with a flagged region. If the two means agree, that exclusion
    does not bias the result.
    """
    return region_recovery.risk_with_imputed_regions(
        read_dataset(spark, data_dir, "silver_history")
    )


def sentinel_rule_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw export's conformity to each stored rule and to all rules combined.

    A newly discovered sentinel value can be measured by adding a row to `sentinel_rules`, without
    a release. The overall row has a null `rule_id`.
    """
    raw = read_dataset(spark, data_dir, "bronze_transactions")
    return rules.rule_conformity(raw, read_dataset(spark, data_dir, "sentinel_rules"))


def silent_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cast to null without setting a flag, such as an amount of `12,5`.

    The quality gate counts such rows as conforming. Frequent values are candidates for a new rule.
    """
    return profiling.find_cast_failures(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, length range and mode of every raw column.

    Run this first on a new source to spot sentinel values, hot keys and pasted text.
    """
    return profiling.profile_columns(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def address_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that are malformed or that occur with different case or padding.

    All other jobs compare addresses exactly, so they treat each spelling as a separate address.
    This shows how many rows are affected.
    """
    return profiling.find_spelling_variants(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw export's duplicated keys, their conflicting columns and how each is resolved.

    Exact duplicates are harmless. `tie_break` means that the source sent conflicting versions and
    no business rule could resolve them.
    """
    return duplicates.find_duplicate_conflicts(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of payments with the same sender, receiver and amount, up to ten seconds apart.

    A retry has a new timestamp, so deduplication keeps it and volumes are overstated.
    """
    return duplicates.find_retried_payments(
        read_dataset(spark, data_dir, "silver_history")
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries with the same rows as an earlier delivery, regardless of packaging.

    They do not affect Silver, but they inflate the raw total and any table written in append mode.
    """
    return resends.find_resends(read_dataset(spark, data_dir, "bronze_deliveries"))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column drift between the new load and historical data.

    A changed unit or renamed category violates no rule, but raises the population stability index.
    By convention, an index below 0.1 is stable and one above 0.25 needs investigation.
    """
    new_load = clean_and_deduplicate(
        read_dataset(spark, data_dir, "bronze_transactions")
    )
    return drift.population_stability(
        read_dataset(spark, data_dir, "silver_history"), new_load
    )


def sampled_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quality gate metrics from a 5% sample of transactions.

    This is a cheap way to check whether a full build is likely to pass.
    """
    return sampling.preview_conformity(
        read_dataset(spark, data_dir, "bronze_transactions")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 distinct historical rows per region and transaction type for manual review.

    Rare combinations are always covered, `weight` extrapolates findings to the full table, and the
    sample is deterministic for a given table.
    """
    return sampling.stratified_sample(read_dataset(spark, data_dir, "silver_history"))
