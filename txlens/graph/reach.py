"""Reachability from watchlisted addresses and fraudulent payments, over paths of any length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from txlens.functions.addresses import normalize_address
from txlens.functions.predicates import (
    all_not_null,
    has_two_parties,
    has_type,
    is_fraud,
)
from txlens.graph.network import traverse_breadth_first
from txlens.operators.joins import join_on
from txlens.operators.reshape import unpivot_parties
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables


def _nearest_listed(followed: DataFrame) -> DataFrame:
    return (
        followed.groupBy(RECEIVER)
        .agg(F.min("nearest_listed"))
        .toDF("address", "nearest_listed")
    )


def hops_from_watchlist(silver: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the nearest watchlisted address and the hop distance from it for each address.

    Matching ignores case, padding and listing periods. Unreachable addresses are omitted.
    """
    scratch = ScratchTables(silver.sparkSession, "hops")
    pairs = scratch.save(silver.select(SENDER, RECEIVER).distinct())
    normalized = normalize_address("address").alias("normal")
    parties = (
        unpivot_parties(pairs)
        .select("address")
        .distinct()
        .select("address", normalized)
    )
    watchlisted = join_on(
        parties, watchlist.select(normalized).distinct(), ["normal"], "semi"
    )

    seeds = watchlisted.select("address", col("address").alias("nearest_listed"))
    edges = pairs.filter(has_two_parties()).withColumnRenamed(SENDER, "address")
    reachable = traverse_breadth_first(seeds, edges, "address", _nearest_listed)
    scratch.release(pairs)
    return reachable.select("address", "hops", "nearest_listed")


def _first_receipts(payments: DataFrame, is_direct: bool) -> DataFrame:
    earliest = payments.groupBy(RECEIVER).agg(F.min("timestamp"), lit(is_direct))
    return earliest.toDF("address", "exposed_at", "is_direct")


def _propagate_exposure(followed: DataFrame) -> DataFrame:
    later_transfers = followed.filter(col("timestamp") > col("exposed_at"))
    return _first_receipts(later_transfers, is_direct=False)


def earliest_exposure(silver: DataFrame) -> DataFrame:
    """Return each address's earliest possible exposure to fraud proceeds and whether it was direct.

    A fraudulent payment exposes its receiver. A transfer propagates exposure if its sender was
    exposed strictly earlier.
    """
    scratch = ScratchTables(silver.sparkSession, "exposure")
    payments = silver.filter(has_two_parties() & all_not_null("timestamp"))
    transfers = payments.filter(has_type("transfer")).withColumnRenamed(
        SENDER, "address"
    )
    edges = scratch.save(transfers.select("address", RECEIVER, "timestamp").distinct())

    seeds = _first_receipts(payments.filter(is_fraud()), is_direct=True)
    exposures = traverse_breadth_first(
        seeds, edges, "address", _propagate_exposure, measure="exposed_at"
    )
    scratch.release(edges)
    is_direct = min_by("is_direct", "exposed_at").alias("is_direct")
    return exposures.groupBy("address").agg(
        F.min("exposed_at").alias("exposed_at"), is_direct
    )
