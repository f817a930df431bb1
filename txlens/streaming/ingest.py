"""Exactly-once ingestion of deliveries as they land."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from txlens.plans.silver import type_and_flag
from txlens.schema import DELIVERY_SCHEMA, TYPED_SCHEMA
from txlens.sources import deliveries, files
from txlens.streaming.runner import create_stream_writer

_LANDING_SCHEMA = DELIVERY_SCHEMA[:2]
_QUARANTINE_REASON_COLUMNS = ("origin", "status", "missing_columns")
_OUTPUT_SCHEMA = StructType(
    [
        *_LANDING_SCHEMA,
        *TYPED_SCHEMA,
        *(
            StructField(name, StringType())
            for name in (*_QUARANTINE_REASON_COLUMNS, "destination")
        ),
    ]
)


@dataclass(frozen=True)
class ArchiveIngest:
    """Appends typed and flagged rows, and quarantines invalid deliveries with a failure reason.

    Both go to one file sink, partitioned by `destination`. Each archive is therefore opened only
    once, and the sink's metadata log commits each batch atomically.
    """

    spark: SparkSession
    root: str
    member: str = deliveries.DEFAULT_MEMBER

    def start(
        self, deliveries_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint under `root`."""
        unpacked_df = deliveries.unpack(
            deliveries_df.select(DELIVERY_SCHEMA.names), self.member
        )
        blocks_df = unpacked_df.filter(~col("status").eqNullSafe("ok")).hint(
            "rebalance"
        )
        keep_columns = [*_LANDING_SCHEMA.names, *_QUARANTINE_REASON_COLUMNS]
        typed_df = type_and_flag(
            deliveries.parse_data_rows(blocks_df, keep_columns, with_verdicts=True),
            keep_columns,
        )
        destination = when(isnull("status"), "typed").otherwise("quarantine")
        writer = create_stream_writer(
            typed_df.withColumn("destination", destination), self.root, interval
        )
        return writer.start(
            files.join_path(self.root, "rows"), "parquet", partitionBy="destination"
        )

    def result(self) -> DataFrame:
        """Return all ingested rows, typed and flagged, with their delivery ID and landing time."""
        return self._stored("typed").select(*_LANDING_SCHEMA.names, *TYPED_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        """Return all quarantined deliveries with their failure reasons."""
        return self._stored("quarantine").select(
            *_LANDING_SCHEMA.names, *_QUARANTINE_REASON_COLUMNS
        )

    def _stored(self, destination: str) -> DataFrame:
        df = self.spark.read.schema(_OUTPUT_SCHEMA).parquet(
            files.join_path(self.root, "rows")
        )
        return df.filter(col("destination") == destination)
