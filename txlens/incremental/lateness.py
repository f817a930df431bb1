"""Message lateness and redelivery metrics, used to size the lookback window for reloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    unix_seconds,
    when,
)

from txlens.functions.times import DAY, HOUR, utc_day
from txlens.plans.silver import type_and_flag


def lateness_by_day(messages: DataFrame) -> DataFrame:
    """Summarize messages, redeliveries, delay buckets and past event days affected per load day."""
    dedup_key = ["message_id", "received_at"]
    delivery_counts = (
        type_and_flag(messages, keep=dedup_key).groupBy(*dedup_key, "timestamp").count()
    )
    delay = unix_seconds("received_at") - unix_seconds("timestamp")
    event_day = utc_day("timestamp")
    load_day = utc_day("received_at")
    return delivery_counts.groupBy(load_day.alias("load_day")).agg(
        count("*").alias("messages"),
        F.sum(col("count") - 1).alias("redeliveries"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, HOUR)).alias("within_hour"),
        count_if(delay.between(HOUR + 1, DAY)).alias("within_day"),
        count_if(delay > DAY).alias("over_day"),
        count_distinct(when(event_day < load_day, event_day)).alias(
            "past_days_touched"
        ),
    )
