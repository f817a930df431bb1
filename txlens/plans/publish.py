"""Publish Silver for downstream teams as a date-partitioned catalog table or split by its flags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, when

from txlens.functions.predicates import any_flag
from txlens.functions.times import utc_day
from txlens.schema import FLAGS, SILVER_COLUMNS
from txlens.session import ObjectStore
from txlens.sources.tables import rebalance_partitions, write_by_destination


def with_event_day(silver_df: DataFrame) -> DataFrame:
    """Select the Silver columns and add `event_day`, the UTC date of the transaction."""
    return silver_df.select(*SILVER_COLUMNS, utc_day("timestamp").alias("event_day"))


def publish_to_catalog(
    silver_df: DataFrame, uri: str, table_name: str, store: ObjectStore | None = None
) -> DataFrame:
    """Overwrite the table at `uri`, partitioned by day, register it, and read it back by name.

    The object store's endpoint and credentials are set on the session, never in the catalog.
    """
    if store:
        store.attach(silver_df.sparkSession)
    catalog = silver_df.sparkSession.catalog
    # Replacing a managed table would delete its files, and a view would shadow the new table.
    if (
        catalog.tableExists(table_name)
        and catalog.getTable(table_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table_name} already names a view or a managed table")
    rebalanced_df = rebalance_partitions(with_event_day(silver_df), "event_day")
    writer = rebalanced_df.write.options(path=uri, partitionOverwriteMode="static")
    writer.saveAsTable(
        table_name, format="parquet", mode="overwrite", partitionBy="event_day"
    )
    return silver_df.sparkSession.table(table_name)


def quarantine_flagged(silver_df: DataFrame, root: str) -> DataFrame:
    """Overwrite `root/destination=clean`, `=flagged` and `=undecided`, and summarise them.

    A row is undecided when no flag is raised but one is unknown. The summary counts the stored
    rows of each combination of flags.
    """
    destination = (
        when(any_flag(), "flagged").when(~any_flag(), "clean").otherwise("undecided")
    )
    routed_df = silver_df.select(*SILVER_COLUMNS, destination.alias("destination"))
    saved_df = write_by_destination(
        routed_df, root, "destination", ["clean", "flagged", "undecided"]
    )
    return saved_df.groupBy(*FLAGS, "destination").agg(count("*").alias("row_count"))
