"""Alerts for outgoing transfers made soon after receiving a fraudulent payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from txlens.functions.numbers import positive_or_zero
from txlens.functions.predicates import all_not_null, fraud_label, has_type, is_fraud
from txlens.functions.times import HOUR, time_bucket
from txlens.operators.joins import join_on
from txlens.operators.lookback import with_trailing_aggregates
from txlens.schema import RECEIVER, SENDER
from txlens.sources.keyed import day_partition
from txlens.streaming.runner import MESSAGE_KEY, DeduplicatingFeedJob

_BUCKET_KEY = ["hour", "address"]
_EVENT_SCHEMA = """
    message_id bigint, address string, timestamp timestamp, hour timestamp,
    fraud boolean, paid double
"""
_ALERT_SCHEMA = f"""
    message_id bigint, {RECEIVER} string, timestamp timestamp,
    outflows bigint, outflow_amount double, first_outflow_at timestamp
"""


def _hour_start(hour_offset: Column | int = 0) -> Column:
    return timestamp_seconds((time_bucket("timestamp", HOUR) + hour_offset) * HOUR)


def _get_neighboring_buckets(
    events_df: DataFrame, hour_offsets: list[int]
) -> DataFrame:
    exploded_df = events_df.withColumn("shift", explode(lit(hour_offsets)))
    return exploded_df.select(_hour_start(col("shift")).alias("hour"), "address")


def _aggregate_outflows_after_fraud(events_df: DataFrame) -> DataFrame:
    """Aggregate the next hour's transfers for each address and second with a fraud message."""
    is_transfer = ~col("fraud")
    per_second_df = events_df.groupBy("timestamp", "address", "fraud").agg(
        F.count("*").alias("rows"), F.sum("paid").alias("paid")
    )
    # Negate the timestamp so that the following hour becomes a trailing window. The window starts
    # one second after the fraud message.
    reversed_time = -unix_seconds("timestamp") - col("fraud").cast("long")
    sum_columns = {"outflows": col("rows"), "outflow_amount": col("paid")}
    windowed_df = with_trailing_aggregates(
        per_second_df,
        ["address"],
        reversed_time,
        HOUR,
        sums={name: when(is_transfer, value) for name, value in sum_columns.items()},
        minima={"first_outflow_at": when(is_transfer, col("timestamp"))},
    )
    return windowed_df.filter(col("fraud") & (col("outflows") > 0)).drop(
        "fraud", "rows", "paid"
    )


class FraudOutflows(DeduplicatingFeedJob):
    """Maintains `alerts`, one per fraud message whose receiver makes transfers within the next hour.

    Fraud messages and transfers may arrive in any order. Each batch recomputes only the affected
    (hour, address) buckets, using running sums to avoid joining every fraud message to every transfer.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.events = self._table(
            "events", _EVENT_SCHEMA, ["message_id"], day_partition("hour")
        )
        self.alerts = self._table(
            "alerts", _ALERT_SCHEMA, ["message_id"], day_partition("timestamp")
        )

    def extract(self, typed_df: DataFrame) -> DataFrame:
        """Select fraud messages with the receiver as `address`, and transfers with the sender."""
        address = when(is_fraud(), col(RECEIVER)).when(
            has_type("transfer"), col(SENDER)
        )
        event_columns = {
            "address": address,
            "fraud": fraud_label(),
            "paid": positive_or_zero(),
        }
        events_df = typed_df.withColumns(event_columns).select(
            *MESSAGE_KEY, "timestamp", *event_columns
        )
        return events_df.filter(all_not_null("address", "timestamp"))

    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        new_df = messages_df.withColumn("hour", _hour_start()).select(
            self.events.schema.names
        )
        self.events.commit(batch_id, new_df)
        neighbors_df = self.events.lookup(
            _get_neighboring_buckets(new_df, [-1, 0, 1]), _BUCKET_KEY, before=batch_id
        )
        prior_df = self._scratch.save(neighbors_df)
        affected_buckets_df = _get_neighboring_buckets(
            new_df.filter(~col("fraud")), [-1, 0]
        ).distinct()
        fraud_df = new_df.union(
            join_on(prior_df, affected_buckets_df, _BUCKET_KEY, "semi")
        ).filter("fraud")
        alerts_df = join_on(
            fraud_df,
            _aggregate_outflows_after_fraud(new_df.union(prior_df)),
            ["timestamp", "address"],
        )
        self.alerts.commit(batch_id, alerts_df.withColumnRenamed("address", RECEIVER))
        self._scratch.release(prior_df)

    def result(self) -> DataFrame:
        return self.alerts.read()
