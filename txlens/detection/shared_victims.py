"""Detect fraud receivers with heavily overlapping victim sets, which suggests a single operator."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, greatest, least, lit

from txlens.functions.predicates import all_not_null, is_fraud
from txlens.operators.joins import join_on
from txlens.operators.scans import WindowAggregate, scan_by_range
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables

MIN_SIMILARITY = Fraction(3, 10)
MIN_VICTIMS = 3


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check Jaccard similarity against `threshold`, given two sets' overlap and summed sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _get_shared_victim_links(silver: DataFrame, min_victims: int) -> DataFrame:
    """Return the (`address`, `victim`) pairs whose victim is shared with another address.

    `size` is the address's total victim count. `rank` orders its shared victims by descending
    frequency.
    """
    scratch = ScratchTables(silver.sparkSession, "victims")
    fraud = silver.filter(is_fraud() & all_not_null(SENDER, RECEIVER))
    links = scratch.save(
        fraud.select(RECEIVER, SENDER).toDF("address", "victim").distinct()
    )
    set_sizes = links.groupBy("address").agg(count("*").alias("size"))
    victim_frequencies = links.groupBy("victim").agg(count("*").alias("spread"))
    eligible_links = join_on(
        links, set_sizes.filter(col("size") >= min_victims), ["address"]
    )
    shared_links = join_on(
        eligible_links, victim_frequencies.filter(col("spread") > 1), ["victim"]
    )
    order = [desc("spread"), asc("victim")]
    ranked = scan_by_range(
        shared_links, ["address"], order, rank=WindowAggregate(F.sum, lit(1))
    )
    return scratch.replace(links, ranked.select("victim", "address", "size", "rank"))


def find_similar_pairs(
    silver: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_victims: int = MIN_VICTIMS,
) -> DataFrame:
    """Return all receiver pairs whose victim sets have a Jaccard similarity of at least `threshold`.

    Uses the prefix and positional filters of Xiao et al. (WWW 2008). The overlap of two receivers
    is bounded by the rank of their rarest shared victim, so candidate generation only joins on
    victims with a large enough rank. An exchange that is a victim of every receiver ranks first
    and generates no candidates. Exact overlaps are then counted with joins, which avoids
    collecting a receiver's victims in one place.
    """
    links = _get_shared_victim_links(silver, min_victims)
    other_links = links.toDF("victim", "other", "other_size", "other_rank")
    size = col("size")
    other_size = col("other_size")
    other_rank = col("other_rank")

    # In each pair, `address` has the smaller victim set and `other` the larger.
    smaller = links.filter(_meets_jaccard_threshold(col("rank"), size * 2, threshold))
    min_match_size = greatest(other_rank, lit(min_victims))
    larger = other_links.filter(
        _meets_jaccard_threshold(other_rank, other_size + min_match_size, threshold)
    )
    is_ordered = (size < other_size) | (
        (size == other_size) & (col("address") < col("other"))
    )
    positional_filter = _meets_jaccard_threshold(
        least("rank", other_rank), size + other_size, threshold
    )
    pair_keys = ["address", "size", "other", "other_size"]
    candidates = join_on(
        larger, smaller, ["victim"], where=is_ordered & positional_filter
    )

    candidate_links = join_on(
        candidates.select(pair_keys).distinct(),
        links.select("address", "victim"),
        ["address"],
    )
    common = join_on(
        candidate_links, other_links.select("other", "victim"), ["other", "victim"]
    )
    overlap = col("count")
    similar = (
        common.groupBy(pair_keys)
        .count()
        .filter(_meets_jaccard_threshold(overlap, size + other_size, threshold))
    )
    return similar.select(
        least("address", "other").alias("address_a"),
        greatest("address", "other").alias("address_b"),
        overlap.alias("shared_victims"),
        (overlap / (size + other_size - overlap)).alias("similarity"),
    )
