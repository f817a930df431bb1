"""Incremental sessionization of sender activity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, count_if, lit, pmod, unix_seconds

from txlens.functions.numbers import finite_or_null, positive_or_zero
from txlens.functions.predicates import all_not_null, fraud_label
from txlens.functions.times import DAY, time_bucket
from txlens.operators.ranking import first_per_key
from txlens.operators.runs import merge_runs
from txlens.schema import SENDER
from txlens.sources.keyed import DELETED_COLUMN, day_partition
from txlens.streaming.runner import MESSAGE_KEY, DeduplicatingFeedJob

SESSION_GAP_SECONDS = 1_800

_SESSION_SCHEMA = f"""
    {SENDER} string, first_time timestamp, last_time timestamp,
    messages bigint, fraud_messages bigint, total_amount double, max_risk_score double
"""


def _session_merge_aggregations() -> list[Column]:
    sums = [
        F.sum(name).alias(name)
        for name in ("messages", "fraud_messages", "total_amount")
    ]
    return [*sums, F.max("max_risk_score").alias("max_risk_score")]


class SenderSessions(DeduplicatingFeedJob):
    """Maintains the `sessions` table. A late message can extend a session or merge two sessions.

    Sessions are partitioned by UTC day, so a batch reads only the partitions it affects. A session
    that spans midnight is stored as daily segments, which `result` merges. A sender's messages in
    the same 30-minute bucket always share a session, so they are pre-aggregated to at most 48 rows
    per sender per day.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        keys = [SENDER, "first_time"]
        self.sessions = self._table(
            "sessions", _SESSION_SCHEMA, keys, day_partition("first_time")
        )

    def extract(self, typed_df: DataFrame) -> DataFrame:
        derived_cols = {
            "fraud": fraud_label(),
            "paid": positive_or_zero(),
            "score": finite_or_null("risk_score"),
        }
        valid_df = typed_df.filter(all_not_null(SENDER, "timestamp"))
        return valid_df.withColumns(derived_cols).select(
            *MESSAGE_KEY, SENDER, "timestamp", *derived_cols
        )

    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket("timestamp", SESSION_GAP_SECONDS).alias("cell")
        buckets_df = messages_df.groupBy(SENDER, bucket).agg(
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.count("*").alias("messages"),
            count_if("fraud").alias("fraud_messages"),
            F.sum("paid").alias("total_amount"),
            F.max("score").alias("max_risk_score"),
            lit(True).alias("is_change"),
        )
        lookup_keys_df = messages_df.withColumnRenamed("timestamp", "first_time")
        existing_df = self._scratch.save(
            self.sessions.lookup(lookup_keys_df, [SENDER], before=batch_id)
        )
        intervals_df = buckets_df.drop("cell").unionByName(
            existing_df, allowMissingColumns=True
        )
        daily_intervals_df = intervals_df.withColumn("day", day_partition("first_time"))
        aggregations = [
            *_session_merge_aggregations(),
            F.max("is_change").alias("is_change"),
        ]
        merged_df = merge_runs(
            daily_intervals_df, [SENDER, "day"], SESSION_GAP_SECONDS, aggregations
        )

        # Delete each existing session unless a merged session has the same sender and start time.
        tombstones_df = existing_df.withColumns(
            {DELETED_COLUMN: lit(True), "is_change": lit(True)}
        )
        candidates_df = merged_df.unionByName(tombstones_df, allowMissingColumns=True)
        deduplicated_df = first_per_key(
            candidates_df, self.sessions.keys, [asc_nulls_first(DELETED_COLUMN)]
        )
        self.sessions.commit(batch_id, deduplicated_df.filter("is_change"))
        self._scratch.release(existing_df)

    def result(self) -> DataFrame:
        start_seconds, end_seconds = (
            pmod(unix_seconds(name), DAY) for name in ("first_time", "last_time")
        )
        near_midnight = (start_seconds < SESSION_GAP_SECONDS) | (
            end_seconds >= DAY - SESSION_GAP_SECONDS
        )
        segments_df = self.sessions.read()
        # At most two segments per sender per day are near midnight, which bounds the window partition size.
        boundary_df = segments_df.filter(near_midnight)
        merged_df = merge_runs(
            boundary_df, [SENDER], SESSION_GAP_SECONDS, _session_merge_aggregations()
        )
        return segments_df.filter(~near_midnight).unionByName(merged_df)
