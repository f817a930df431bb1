"""Streaming entry points: each processes all available input in a data folder and returns its table."""

from pyspark.sql import DataFrame, SparkSession

from txlens.schema import DELIVERY_SCHEMA, FEED_SCHEMA
from txlens.sources.scratch import new_scratch_path
from txlens.sources.tables import dataset_path
from txlens.streaming.ingest import ArchiveIngest
from txlens.streaming.outflows import FraudOutflows
from txlens.streaming.runner import FeedJob, read_stream
from txlens.streaming.sessions import SenderSessions
from txlens.streaming.silver import SilverUpsert, TopReceivers
from txlens.streaming.windows import QualityWindows, RegionalRiskWindows


def _run_feed_job(spark: SparkSession, data_dir: str, kind: type[FeedJob]) -> DataFrame:
    job = kind(spark, new_scratch_path(spark, "stream"))
    feed_df = read_stream(
        spark, dataset_path(data_dir, "transaction_feed"), FEED_SCHEMA
    )
    job.start(feed_df).awaitTermination()
    return job.result()


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all valid deliveries and return their typed and flagged rows.

    Each delivery is appended atomically and exactly once, even across restarts. Invalid deliveries
    are quarantined without stopping the stream. Rows are not deduplicated.
    """
    job = ArchiveIngest(spark, new_scratch_path(spark, "stream"))
    deliveries_df = read_stream(
        spark, dataset_path(data_dir, "bronze_deliveries"), DELIVERY_SCHEMA
    )
    job.start(deliveries_df).awaitTermination()
    return job.result()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the silver table and return the result.

    After every batch, the table matches a full rebuild over all messages so far: a fraud report
    replaces the stored row however late it arrives.
    """
    return _run_feed_job(spark, data_dir, SilverUpsert)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's conformity rate per hour of arrival.

    Hours below the quality threshold are also written to an alert table, so an outage is detected
    while it is ongoing rather than at the next build.
    """
    return _run_feed_job(spark, data_dir, QualityWindows)


def stream_regional_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's mean risk score over sliding 24-hour windows.

    Windows start every six hours from midnight UTC. A late message updates the windows that contain
    its transaction time.
    """
    return _run_feed_job(spark, data_dir, RegionalRiskWindows)


def stream_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each receiver's latest sale that was not later reported as fraud, and the top three.

    If that sale is retracted, the receiver falls back to its previous sale, if any, or is removed.
    """
    return _run_feed_job(spark, data_dir, TopReceivers)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's activity and compute volume and risk per session.

    An inactivity gap of more than 30 minutes ends a session. A late message can extend a session or
    merge two.
    """
    return _run_feed_job(spark, data_dir, SenderSessions)


def stream_fraud_outflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for fraud messages whose receiver transferred funds out within an hour.

    These are the cases in which a freeze is most urgent. An alert is updated as transfers arrive,
    whether they arrive before or after the fraud message.
    """
    return _run_feed_job(spark, data_dir, FraudOutflows)
