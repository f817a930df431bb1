"""Entry points for running graph analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txlens.graph import (
    attribution,
    chains,
    communities,
    components,
    rank,
    reach,
    triangles,
)
from txlens.sources.tables import read_dataset


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into rings connected by fraudulent payments.

    Victims and receivers connected by any path of fraudulent payments, in either direction, belong
    in one investigation. Each ring is identified by its minimum address.
    """
    return components.rings(read_dataset(spark, data_dir, "silver_history"))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of addresses whose sales form cycles, a pattern typical of wash trading.

    Each group is a strongly connected component of the sales graph. A low number of edges per
    member suggests a deliberate cycle.
    """
    return components.circular_groups(read_dataset(spark, data_dir, "silver_history"))


def payment_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer cycles between three addresses.

    Funds that return to their owner through two intermediaries indicate layering. `loop_amount` is
    the maximum amount that could have completed the cycle.
    """
    return triangles.find_transfer_triangles(
        read_dataset(spark, data_dir, "silver_history")
    )


def forwarding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each forwarded payment back through all money mules to the originating payment.

    A single forwarded payment may be a coincidence, but several consecutive `hops` rarely are.
    """
    return chains.trace_chains(read_dataset(spark, data_dir, "silver_history"))


def watchlist_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's hop distance from the watchlist.

    Addresses a few payments downstream of a watchlisted address warrant closer review. Each row
    includes the nearest watchlisted address. Unreachable addresses are omitted.
    """
    history = read_dataset(spark, data_dir, "silver_history")
    return reach.hops_from_watchlist(
        history, read_dataset(spark, data_dir, "address_watchlist")
    )


def fraud_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the addresses that fraud proceeds could have reached, and their earliest exposure.

    A transfer propagates exposure only if it occurs after its sender was exposed, so every traced
    path is in chronological order.
    """
    return reach.earliest_exposure(read_dataset(spark, data_dir, "silver_history"))


def fraud_amount_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each address's holdings is attributable to fraud.

    Tracing identifies who may be exposed; this quantifies the exposure for recovery claims.
    Received funds are assumed to be spent first in, first out (FIFO).
    """
    return attribution.compute_fraud_holdings(
        read_dataset(spark, data_dir, "silver_history")
    )


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each address by its centrality in the payment graph.

    Scores are amount-weighted PageRank and sum to 1. Receiving from highly ranked addresses
    counts for more than volume alone, which helps prioritize investigations.
    """
    return rank.compute_flow_ranks(read_dataset(spark, data_dir, "silver_history"))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's trading community, with that community's risk and share of fraud.

    An address with a clean record is still suspect if its close counterparties are involved in
    fraud. Communities are detected by modularity optimization.
    """
    return communities.trading_communities(
        read_dataset(spark, data_dir, "silver_history")
    )
