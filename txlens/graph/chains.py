"""Trace money mule chains, in which each payment forwards an earlier one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, zeroifnull

from txlens.detection.flows import forwarded_payments
from txlens.operators.joins import join_on
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables

_PAYMENT_COLUMNS = (SENDER, RECEIVER, "timestamp", "amount")
_RECEIPT_COLUMNS = ("source_address", SENDER, "source_time", "source_amount")


def _payment_struct(columns: tuple[str, ...]) -> Column:
    return struct(
        *(col(column).alias(name) for column, name in zip(columns, _PAYMENT_COLUMNS))
    )


def _pointer_jump(links: DataFrame) -> DataFrame:
    """Point each payment at its origin's origin. It stays `open` while more jumps may be possible."""
    parent_links = links.toDF("origin", "further", "further_hops", "further_open")
    return join_on(links, parent_links, ["origin"], "left").select(
        "payment",
        coalesce("further", "origin").alias("origin"),
        (col("hops") + zeroifnull("further_hops")).alias("hops"),
        col("further_open").eqNullSafe(True).alias("open"),
    )


def trace_chains(silver: DataFrame) -> DataFrame:
    """Return each forwarded payment with its chain's origin payment and its distance in `hops`.

    Pointer jumping doubles the distance covered per iteration, so even long chains converge quickly.
    """
    scratch = ScratchTables(silver.sparkSession, "chains")
    links = scratch.save(
        forwarded_payments(silver).select(
            _payment_struct(_PAYMENT_COLUMNS).alias("payment"),
            _payment_struct(_RECEIPT_COLUMNS).alias("origin"),
            lit(1).alias("hops"),
            lit(True).alias("open"),
        )
    )
    while not links.filter("open").isEmpty():
        links = scratch.replace(links, _pointer_jump(links))
    return links.select(
        "payment.*",
        "hops",
        col("origin")[SENDER].alias("origin_address"),
        col("origin.timestamp").alias("origin_time"),
        col("origin.amount").alias("origin_amount"),
    )
