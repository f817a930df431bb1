"""Schemas, keys and quality rules for the transaction tables.

Bronze is the raw export, with all columns as strings. Silver is typed, flagged and deduplicated.
Gold holds the published results.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SENDER = "sending_address"
RECEIVER = "receiving_address"
REGION = "location_region"

# Source columns in export order, mapped to their Silver data types.
COLUMN_TYPES = {
    "timestamp": TimestampType(),
    "sending_address": StringType(),
    "receiving_address": StringType(),
    "amount": DoubleType(),
    "transaction_type": StringType(),
    "location_region": StringType(),
    "ip_prefix": DoubleType(),
    "login_frequency": IntegerType(),
    "session_duration": IntegerType(),
    "purchase_pattern": StringType(),
    "age_group": StringType(),
    "risk_score": DoubleType(),
    "anomaly": StringType(),
}
RAW_COLUMNS = tuple(COLUMN_TYPES)


class QualityRule(NamedTuple):
    """A rule that sets `flag` when the raw value of `column` exactly matches `sentinel`."""

    name: str
    column: str
    sentinel: str
    flag: str


# Sentinels that the source system writes for missing values.
QUALITY_RULES = (
    QualityRule("amount", "amount", "none", "dq_flag_amount"),
    QualityRule("risk_score", "risk_score", "none", "dq_flag_risk_score"),
    QualityRule("region", "location_region", "0", "dq_flag_region"),
)
FLAGS = tuple(rule.flag for rule in QUALITY_RULES)

# Transaction types classified as fraud.
FRAUD_TYPES = ("scam", "phishing")

# A transaction is identified by epoch second, sender and receiver. The timestamp comes first so
# that most sort comparisons resolve on the first column; addresses share a common prefix.
DUPLICATE_KEY = ("timestamp_unix", SENDER, RECEIVER)
SILVER_KEY = ("timestamp", SENDER, RECEIVER)
# The deduplication key in output column order.
IDENTITY = (SENDER, RECEIVER, "timestamp_unix")

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

SILVER_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in COLUMN_TYPES.items()]
    + [StructField(flag, BooleanType()) for flag in FLAGS]
)
SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)

# The Silver schema plus epoch seconds, which distinguish times outside the timestamp range.
TYPED_SCHEMA = StructType(
    [SILVER_SCHEMA[0], StructField("timestamp_unix", LongType()), *SILVER_SCHEMA[1:]]
)

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        *RAW_SCHEMA,
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("zip_bytes", BinaryType()),
        StructField("plain_csv", StringType()),
    ]
)
