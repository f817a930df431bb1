"""Stream readers, writers and base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from txlens.plans.silver import type_and_flag
from txlens.sources import files
from txlens.sources.keyed import KeyedTable, day_partition
from txlens.sources.scratch import ScratchTables

# Process a backlog in batches of this size to limit the work lost on failure.
BYTES_PER_BATCH = 256 << 30

# Duplicates match on both columns, so deduplication only needs the message's own day partition.
MESSAGE_KEY = ["message_id", "received_at"]


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream."""
    if files.is_file(spark, path):
        # The streaming file source only accepts folders and glob patterns.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(path)


def create_stream_writer(
    stream_df: DataFrame, root: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every `interval`, or uses `availableNow` if it is None.

    The checkpoint is stored alongside the job's tables, since neither is usable without the other.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", files.join_path(root, "checkpoint")
    )
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


class FeedJob(ABC):
    """Base class for jobs that merge each feed micro-batch into keyed tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._scratch = ScratchTables(spark, "batch")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, it is retried with the same data and batch ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(self, feed_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint under `root`."""
        return (
            create_stream_writer(feed_df, self.root, interval)
            .foreachBatch(self.apply)
            .start()
        )

    def _table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        partition_expr: Column,
    ) -> KeyedTable:
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return KeyedTable(
            self.spark,
            files.join_path(self.root, name),
            parsed_schema,
            keys,
            partition_expr,
        )


class DeduplicatingFeedJob(FeedJob):
    """A feed job that deduplicates redelivered messages to avoid double counting.

    Processed message IDs are stored in the `seen` table, partitioned by the day of `received_at`.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = "message_id bigint, received_at timestamp"
        self.seen = self._table(
            "seen", schema, ["message_id"], day_partition("received_at")
        )

    @abstractmethod
    def extract(self, typed_df: DataFrame) -> DataFrame:
        """Select the messages relevant to the job, with `MESSAGE_KEY` and the columns it needs."""

    @abstractmethod
    def count(self, messages_df: DataFrame, batch_id: int) -> None:
        """Like `apply`, but for extracted messages deduplicated within and across batches."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        extracted_df = self.extract(type_and_flag(batch_df, keep=MESSAGE_KEY))
        duplicates_df = self.seen.lookup(batch_df, ["message_id"], before=batch_id)
        messages_df = self._scratch.save(
            extracted_df.distinct().join(duplicates_df, "message_id", "anti")
        )
        self.seen.commit(batch_id, messages_df)
        self.count(messages_df, batch_id)
        self._scratch.release(messages_df)
