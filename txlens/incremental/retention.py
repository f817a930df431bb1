"""Archive old rows from live Silver to a cold table, unless a retention exemption applies."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id, when
from pyspark.sql.types import LongType, StructField, StructType

from txlens.functions.addresses import normalize_address
from txlens.functions.predicates import all_not_null, is_valid_sale
from txlens.functions.times import utc_day
from txlens.operators.joins import join_on
from txlens.schema import RECEIVER, SENDER, SILVER_COLUMNS, SILVER_SCHEMA
from txlens.sources import files
from txlens.sources.keyed import DELETED_COLUMN, KeyedTable, day_partition
from txlens.sources.scratch import ScratchTables

# Silver may contain duplicate rows, so each stored row gets a surrogate key.
_SCHEMA = StructType([*SILVER_SCHEMA, StructField("row_id", LongType())])


def with_retention_outcome(
    silver: DataFrame, watchlist: DataFrame, cutoff: datetime
) -> DataFrame:
    """Add the first matching `outcome`: `undated`, `recent`, `held`, `latest_sale` or `expired`.

    A row is held if either party was ever watchlisted. Latest sales are retained for the ranking.
    """
    event_time = col("timestamp")
    valid_watchlist = watchlist.filter(all_not_null("address"))
    candidates = silver.filter(event_time < cutoff)
    for party in (SENDER, RECEIVER):
        watchlisted = valid_watchlist.select(
            normalize_address("address"), lit(True)
        ).distinct()
        normalized = candidates.withColumn("normal", normalize_address(party))
        candidates = join_on(
            normalized,
            watchlisted.toDF("normal", f"{party}_listed"),
            ["normal"],
            "left",
        )
    latest_sales = (
        silver.filter(is_valid_sale())
        .groupBy(RECEIVER)
        .agg(F.max(event_time).alias("last_sale"))
    )
    outcome = (
        when(col(f"{SENDER}_listed") | col(f"{RECEIVER}_listed"), "held")
        .when(is_valid_sale() & (event_time == col("last_sale")), "latest_sale")
        .otherwise("expired")
    )
    classified = join_on(candidates, latest_sales, [RECEIVER], "left").select(
        *silver.columns, outcome
    )
    recent_or_undated = silver.filter(event_time.isNull() | (event_time >= cutoff))
    retention_reason = when(event_time.isNull(), "undated").otherwise("recent")
    return recent_or_undated.withColumn("outcome", retention_reason).union(classified)


class Retention:
    """Manages the `live` and `cold` tables, both partitioned by day."""

    def __init__(self, spark: SparkSession, live_path: str, cold_path: str):
        self.live = KeyedTable(
            spark, live_path, _SCHEMA, ["row_id"], day_partition("timestamp")
        )
        self.cold = KeyedTable(
            spark, cold_path, _SCHEMA, ["row_id"], day_partition("timestamp")
        )

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "Retention":
        """Create an instance with both tables under `root`."""
        return cls(spark, files.join_path(root, "live"), files.join_path(root, "cold"))

    def start_from(self, history: DataFrame) -> None:
        """Initialize the live table from Silver rows, including duplicates, if it does not exist."""
        if not self.live.next_commit():
            scratch = ScratchTables(history.sparkSession, "retention")
            row_id = monotonically_increasing_id().alias("row_id")
            history_with_ids = scratch.save(history.select(*SILVER_COLUMNS, row_id))
            self.live.commit(0, history_with_ids)
            scratch.release(history_with_ids)

    def expire(self, watchlist: DataFrame, cutoff: datetime) -> DataFrame:
        """Archive expired rows and count the rows of both tables by `event_day` and `outcome`.

        Rows are committed to the cold table before being deleted from the live one. An interrupted
        run loses no data, and a retry neither duplicates nor skips rows.
        """
        classified = with_retention_outcome(self.live.read(), watchlist, cutoff)
        commit_id = self.cold.next_commit()
        self.cold.commit(commit_id, classified.filter(col("outcome") == "expired"))
        null_cols = {name: lit(None) for name in SILVER_COLUMNS if name != "timestamp"}
        tombstones = self.cold.committed(commit_id).withColumns(
            {**null_cols, DELETED_COLUMN: lit(True)}
        )
        self.live.commit(self.live.next_commit(), tombstones)
        self.live.compact()

        archived = self.cold.read().withColumn("outcome", lit("expired"))
        all_rows = with_retention_outcome(self.live.read(), watchlist, cutoff).union(
            archived
        )
        event_day = utc_day("timestamp").alias("event_day")
        return all_rows.groupBy(event_day, "outcome").agg(count("*").alias("row_count"))
