"""Named fraud detection queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txlens.detection import (
    attribute_rules,
    blocklist,
    bursts,
    flows,
    investigation,
    senders,
    shared_victims,
    watchlist,
)
from txlens.sources.scratch import new_scratch_path
from txlens.sources.tables import read_dataset


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sender's trailing one-hour and one-day velocity at every payment timestamp.

    These are the inputs for rate limits. Only earlier and simultaneous payments count, so the
    metrics are point-in-time correct and match what a live check would have seen.
    """
    return senders.compute_velocity(read_dataset(spark, data_dir, "silver_history"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far larger than their sender's typical amounts.

    The score is the distance from the sender's median in median absolute deviations (MAD), which is
    robust to outliers. A sender needs at least ten payments to establish a baseline.
    """
    return senders.outlying_amounts(read_dataset(spark, data_dir, "silver_history"))


def region_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that change region within an hour.

    Impossible travel suggests that a second person is using the account. Each row includes the
    previous region and the elapsed seconds.
    """
    return senders.region_changes(read_dataset(spark, data_dir, "silver_history"))


def dormant_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders that return after 14 or more inactive days and pay more than on any prior day.

    This pattern is typical of a dormant account being taken over and drained. Days are UTC, and
    sums are exact to the cent.
    """
    return senders.find_reactivations(read_dataset(spark, data_dir, "silver_history"))


def fan_in_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receivers paid by five or more distinct senders within one hour.

    A phishing campaign collects from many victims at once. Each row reports the receiver's peak
    one-hour sliding window, whose fraud sender count helps distinguish campaigns from exchanges.
    """
    return bursts.fan_in_peaks(read_dataset(spark, data_dir, "silver_history"))


def pass_through_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that forward nearly all of what their sender has just received.

    A money mule keeps a small fee and forwards the rest. A payment qualifies if it is 90% to 100%
    of the sender's latest inflow and follows it within an hour. Each row includes that inflow.
    """
    return flows.forwarded_payments(read_dataset(spark, data_dir, "silver_history"))


def round_trip_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address pairs with sales in both directions within a day.

    Such wash trades move no value, but they can inflate an address's rank among the top receivers.
    The counts and the total cover all of the pair's valid sales.
    """
    return flows.mutual_sales(read_dataset(spark, data_dir, "silver_history"))


def watchlist_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each watchlist entry's address sent and received while it was listed.

    Every entry gets a row, with zeros if nothing matches. External lists are entered manually, so
    address matching ignores case and padding.
    """
    watchlist_df = read_dataset(spark, data_dir, "address_watchlist")
    return watchlist.screen_watchlist(
        watchlist_df, read_dataset(spark, data_dir, "silver_history")
    )


def blocklist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest blocking each receiver after its first fraudulent payment.

    One row per reaction time, from zero to a week, compares the fraud prevented with the legitimate
    payments blocked. This quantifies the value of a faster response.
    """
    return blocklist.backtest(read_dataset(spark, data_dir, "silver_history"))


def fraud_attribute_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent attribute combinations with at least twice the overall fraud rate.

    Each is a candidate for a human-readable screening rule. The minimum support is 0.5% of all
    rows, and unconstrained attributes are null.
    """
    return attribute_rules.mine_fraud_rules(
        read_dataset(spark, data_dir, "silver_history")
    )


def similar_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of fraud receivers with overlapping sets of victims.

    A fraudster who rotates addresses keeps targeting the same victims. The result includes every
    pair with three or more victims each and a Jaccard similarity of at least 0.3.
    """
    return shared_victims.find_similar_pairs(
        read_dataset(spark, data_dir, "silver_history")
    )


def investigation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ranked case for each address flagged by any of the five detectors.

    Addresses flagged by more detectors rank first. The alerts are stored alongside the queue,
    each with its evidence.
    """
    history_df = read_dataset(spark, data_dir, "silver_history")
    return investigation.publish_queue(
        history_df, new_scratch_path(spark, "investigation")
    )
