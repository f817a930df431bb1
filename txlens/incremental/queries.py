"""Incremental load queries over a data directory. Each run writes to a new shared scratch path."""

from contextlib import closing
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from txlens.incremental import backfill, lateness, merge, regional, sale_versions
from txlens.incremental.recall import SilverWithLineage
from txlens.incremental.retention import Retention
from txlens.incremental.star import StarSchema
from txlens.plans import intake
from txlens.plans.silver import clean_and_deduplicate, type_and_flag
from txlens.sources.bronze import DeliveryBronze
from txlens.sources.scratch import materialize, new_scratch_path
from txlens.sources.tables import read_dataset

RETENTION_CUTOFF = datetime(2025, 3, 1, tzinfo=timezone.utc)


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the transaction feed into Silver history and return the merged table.

    New keys are inserted, and existing rows are updated only by a fraud report. `merge_action`
    records the action taken. The merge is idempotent.
    """
    path = new_scratch_path(spark, "silver")
    merge.import_history(read_dataset(spark, data_dir, "silver_history"), path)
    return merge.merge_messages(read_dataset(spark, data_dir, "transaction_feed"), path)


def silver_day_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Silver history with late-arriving rows from the raw export.

    Only the daily partitions with late rows are rebuilt and overwritten. Returns each day's row
    counts before and after the backfill.
    """
    path = new_scratch_path(spark, "silver")
    backfill.write_partitioned_by_day(
        read_dataset(spark, data_dir, "silver_history"), path
    )
    return backfill.backfill_days(
        read_dataset(spark, data_dir, "bronze_transactions"), path
    )


def regional_risk_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the regional risk table for each load day in the feed.

    Each day adds its new scores and retracts those of the rows it supersedes, so every snapshot
    matches a full rebuild as of that day.
    """
    feed = read_dataset(spark, data_dir, "transaction_feed")
    return regional.refresh_regional_risk(feed, new_scratch_path(spark, "regional"))


def latest_sale_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 table of each receiver's latest sale from history, then merge the feed.

    Each version is valid over [`valid_from`, `valid_to`), which supports point-in-time lookups.
    A late-arriving sale splits the period that contains it.
    """
    path = new_scratch_path(spark, "versions")
    sale_versions.merge_sales(read_dataset(spark, data_dir, "silver_history"), path)
    feed = read_dataset(spark, data_dir, "transaction_feed")
    sale_versions.merge_sales(type_and_flag(feed), path)
    return sale_versions.stored_versions(spark, path)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lateness and redelivery metrics for the feed.

    `past_days_touched` indicates the lookback a reload needs to capture all late rows.
    """
    return lateness.lateness_by_day(read_dataset(spark, data_dir, "transaction_feed"))


def delivery_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back deliveries that fail their quality gate and return the changes to Silver.

    If a recalled row displaced a valid duplicate from another delivery, that duplicate is restored.
    Keys that appear in no other delivery are deleted.
    """
    deliveries = read_dataset(spark, data_dir, "bronze_deliveries")
    with closing(
        DeliveryBronze(deliveries, new_scratch_path(spark, "rejected"))
    ) as bronze:
        versions = materialize(intake.clean_per_delivery(bronze.rows()), "versions")
    silver = SilverWithLineage(spark, new_scratch_path(spark, "silver"))
    silver.load(versions)
    return silver.recall(intake.grade_deliveries(versions).filter("not passed"))


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows from before March 2025 to a cold table and count rows by day and outcome.

    The live table retains rows of watchlisted addresses for investigations, each receiver's latest
    sale for the ranking, and rows with a null timestamp.
    """
    retention = Retention.under(spark, new_scratch_path(spark, "retention"))
    retention.start_from(read_dataset(spark, data_dir, "silver_history"))
    return retention.expire(
        read_dataset(spark, data_dir, "address_watchlist"), RETENTION_CUTOFF
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history and then the new batch into the star schema, and return the address dimension.

    Reports join on integer surrogate keys, so existing keys never change and new addresses continue
    the sequence. Each address includes its fact counts as sender and as receiver.
    """
    star = StarSchema(spark, new_scratch_path(spark, "star"))
    star.load(read_dataset(spark, data_dir, "silver_history"), 1)
    incoming = clean_and_deduplicate(
        read_dataset(spark, data_dir, "bronze_transactions")
    )
    star.load(materialize(incoming, "silver", dense=True), 2)
    return star.address_usage()
