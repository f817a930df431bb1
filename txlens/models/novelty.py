"""Unsupervised novelty detection for new transactions.

The score is a sum of surprisal terms, in nats. Each feature contributes the surprisal of its
category under the sender's distribution, smoothed towards the global distribution. A burst term
measures how far the receiver's payment count in that hour exceeds its historical rate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from txlens.functions.addresses import unpack_address, with_packed, with_unpacked
from txlens.functions.predicates import all_not_null
from txlens.functions.times import HOUR, time_bucket
from txlens.models.features import BEHAVIOUR_FEATURES, category
from txlens.operators.busy_keys import apply_by_key_size
from txlens.operators.joins import join_on
from txlens.operators.ranking import top_per_key
from txlens.operators.reshape import stack_records
from txlens.operators.scans import with_global_row_number
from txlens.schema import IDENTITY, RECEIVER, SENDER
from txlens.sources import files
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import overwrite_table, require_non_empty, write_table

# Pseudo-count: each sender starts with this many payments that follow the global distribution.
PRIOR_PAYMENTS = 3
# Catch-all category, whose count is the sender's total number of payments.
_ANY = "any"
# Extra categories that count payments received per address and payments per clock hour.
_RECEIPT, _CLOCK_HOUR = "receipt", "clock_hour"
# Number of most frequent categories in the per-sender and global lookups. Payments in any other
# category fall back to a join with one row per feature, which gives the same score.
_OWN_AT_HAND, _COMMON_AT_HAND = 256, 4_096


def _feature_values() -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in BEHAVIOUR_FEATURES.items()]


def _categories() -> dict[str, Column]:
    """Return the category expression for each column of `_feature_values`."""
    return {name: F.expr(category(name, name)) for name in BEHAVIOUR_FEATURES}


def _count_sender_categories(sent: DataFrame) -> DataFrame:
    categories = array(lit(_ANY), *_categories().values())
    exploded = sent.select("owner", explode(categories).alias("category"))
    return exploded.groupBy("owner", "category").count()


def _count_sender_categories_colocated(sent: DataFrame) -> DataFrame:
    """Co-locate each sender's rows before counting, to shuffle per payment, not per category."""
    return _count_sender_categories(
        sent.repartition("owner").sortWithinPartitions("owner")
    )


def train_novelty(history: DataFrame, model_path: str) -> None:
    """Save baseline statistics covering every category as three tables.

    `counts` holds payments per address and category, `shares` holds global category frequencies,
    and `totals` is a single row with the number of payments and of hours with at least one payment.
    """
    sent = require_non_empty(history).select(
        col(SENDER).alias("owner"), *_feature_values()
    )
    sender_counts = apply_by_key_size(
        with_packed(sent, "owner"),
        "owner",
        _count_sender_categories_colocated,
        _count_sender_categories,
    )
    hour = time_bucket("timestamp", HOUR).cast("string")
    extra_keys = [(col(RECEIVER), _RECEIPT), (hour, _CLOCK_HOUR)]
    extras = history.select(
        stack_records({"owner": o, "category": lit(c)} for o, c in extra_keys)
    )
    extras = with_packed(extras, "owner").groupBy("owner", "category").count()
    counts = with_unpacked(sender_counts.union(extras), "owner")
    counts = overwrite_table(counts, files.join_path(model_path, "counts"))

    category_col = col("category")
    totals = counts.filter(category_col.isin(_ANY, _CLOCK_HOUR)).agg(
        F.sum(when(category_col == _ANY, col("count"))).alias("payments"),
        greatest(
            count_if((category_col == _CLOCK_HOUR) & all_not_null("owner")), lit(1)
        ).alias("hours"),
    )
    payments, _ = overwrite_table(totals, files.join_path(model_path, "totals")).first()
    shares = counts.groupBy("category").agg((F.sum("count") / payments).alias("share"))
    write_table(shares, files.join_path(model_path, "shares"))


def _select_category_counts(
    counts: DataFrame, name: str, owner: str, count_col: str
) -> DataFrame:
    return (
        counts.filter(col("category") == name)
        .select("owner", "count")
        .toDF(owner, count_col)
    )


def _surprise(payments: Column, count: Column, share: Column) -> Column:
    smoothed_count = zeroifnull(count) + PRIOR_PAYMENTS * share
    return log((zeroifnull(payments) + PRIOR_PAYMENTS) / smoothed_count)


def _reason(name: str, size: Column) -> Column:
    return struct(size.alias("size"), lit(name).alias("name"))


def _rarity_summary() -> list[Column]:
    """Return `rarity`, the sum of the feature surprisals, and `largest`, the top contributor."""
    surprisals = {name: col(f"{name}_surprise") for name in BEHAVIOUR_FEATURES}
    largest = greatest(*(_reason(*term) for term in surprisals.items()))
    return [sum(surprisals.values()).alias("rarity"), largest.alias("largest")]


def _with_rarity_from_lookup(
    rows: DataFrame, owner_counts: DataFrame, shares: DataFrame
) -> DataFrame:
    """Add the `_rarity_summary` columns with one shuffle. `rarity` is null on a lookup miss."""
    category_col = col("category")
    categories = _categories()
    sender_counts = owner_counts.filter(~category_col.isin(_RECEIPT, _CLOCK_HOUR))
    top_counts = top_per_key(
        sender_counts,
        ["owner"],
        [category_col != _ANY, desc("count"), category_col],
        _OWN_AT_HAND,
    )
    count_map = map_from_entries(collect_list(struct(category_col, "count")))
    rows = join_on(
        rows,
        top_counts.groupBy("owner").agg(count_map).toDF(SENDER, "own"),
        [SENDER],
        "left",
    )

    top_shares = shares.orderBy(desc("share"), category_col).limit(_COMMON_AT_HAND)
    sender_lookup = col("own")
    is_lookup_complete = sender_lookup.isNull() | (F.size(sender_lookup) < _OWN_AT_HAND)
    for name, value in categories.items():
        surprisal = _surprise(
            sender_lookup[_ANY], sender_lookup[category_col], col("share")
        )
        joined = rows.withColumn("category", value).join(
            broadcast(top_shares), "category", "left"
        )
        rows = joined.withColumn(
            f"{name}_surprise",
            when(
                is_lookup_complete | sender_lookup[category_col].isNotNull(), surprisal
            ),
        ).drop("category", "share")
    return rows.select(*IDENTITY, "clock_hour", *BEHAVIOUR_FEATURES, *_rarity_summary())


def _compute_rarities(
    rows: DataFrame, owner_counts: DataFrame, shares: DataFrame, payments: int
) -> DataFrame:
    """Compute `_rarity_summary` per `row` for any category. Unseen ones get a count of 0.5."""
    encoded = rows.withColumns(_categories())
    with_totals = join_on(
        encoded,
        _select_category_counts(owner_counts, _ANY, SENDER, "payments"),
        [SENDER],
        "left",
    )
    unpivoted = with_totals.unpivot(
        ["row", SENDER, "payments"], list(BEHAVIOUR_FEATURES), "attribute", "category"
    )
    with_shares = join_on(unpivoted, shares, ["category"], "left")
    sender_counts = owner_counts.withColumnRenamed("owner", SENDER)
    matched_counts = join_on(sender_counts, rows.select(SENDER), [SENDER], "semi")
    with_counts = join_on(with_shares, matched_counts, [SENDER, "category"], "left")

    share = coalesce("share", lit(0.5 / payments))
    surprisal = _surprise(col("payments"), col("count"), share)
    surprisals = {
        name: F.max(when(col("attribute") == name, surprisal))
        for name in BEHAVIOUR_FEATURES
    }
    columns = (expr.alias(f"{name}_surprise") for name, expr in surprisals.items())
    return with_counts.groupBy("row").agg(*columns).select("row", *_rarity_summary())


def _score_bursts(load: DataFrame, receiver_counts: DataFrame, hours: int) -> DataFrame:
    """Compute the Poisson surprisal of repeat payments per receiver and hour, if above baseline."""
    keys = [RECEIVER, "clock_hour"]
    hourly_counts = (
        load.filter(all_not_null(*keys)).groupBy(keys).count().filter(col("count") > 1)
    )
    observed = col("count") - 1
    expected = (zeroifnull("receipts") + 1) / hours
    bursts = join_on(hourly_counts, receiver_counts, [RECEIVER], "left").filter(
        observed > expected
    )
    return bursts.select(
        *keys,
        (observed * log(observed / expected) - observed + expected).alias("burst"),
    )


def rank_by_novelty(load: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's `outlier_score`, `main_reason` and 1-based `outlier_rank`."""
    spark = load.sparkSession
    names = ("counts", "shares", "totals")
    counts, shares, totals = (
        spark.read.parquet(files.join_path(model_path, name)) for name in names
    )
    payments, hours = totals.first()

    scratch = ScratchTables(spark, "novelty")
    owner_counts = with_packed(counts.filter(all_not_null("owner")), "owner")
    rows = load.select(
        *IDENTITY,
        time_bucket("timestamp", HOUR).alias("clock_hour"),
        *_feature_values(),
    )
    is_lookup_miss = isnull("rarity")
    fallback_cols = {
        "row": monotonically_increasing_id(),
        **{name: col(name) for name in BEHAVIOUR_FEATURES},
    }
    rows = _with_rarity_from_lookup(
        with_packed(rows, SENDER, RECEIVER), owner_counts, shares
    )
    rows = scratch.save(
        rows.withColumns(
            {n: when(is_lookup_miss, expr) for n, expr in fallback_cols.items()}
        )
    )
    # Materialize the lookup misses so Spark knows their size and can choose to broadcast them.
    misses = scratch.save(rows.filter(is_lookup_miss).drop("rarity", "largest"))
    with_rarity = rows.filter(~is_lookup_miss)
    if not misses.isEmpty():
        with_rarity = with_rarity.unionByName(
            misses.join(
                _compute_rarities(misses, owner_counts, shares, payments), "row"
            )
        )

    bursts = _score_bursts(
        rows,
        _select_category_counts(owner_counts, _RECEIPT, RECEIVER, "receipts"),
        hours,
    )
    burst = zeroifnull("burst")
    scored = join_on(with_rarity, bursts, [RECEIVER, "clock_hour"], "left").select(
        *IDENTITY,
        (col("rarity") + burst).alias("outlier_score"),
        greatest("largest", _reason("receiver_burst", burst))["name"].alias(
            "main_reason"
        ),
    )
    # Materialize first: a global sort reads its input twice, once to sample the partition ranges.
    scored = scratch.replace(rows, scored)
    order = [
        desc("outlier_score"),
        unpack_address(SENDER),
        unpack_address(RECEIVER),
        col("timestamp_unix"),
    ]
    ranked = with_global_row_number(scored, order, "outlier_rank")
    scratch.release(scored, misses)
    return with_unpacked(ranked, SENDER, RECEIVER)


def reason_summary(ranked: DataFrame) -> DataFrame:
    """Return the transaction count, mean score and best rank for each `main_reason`."""
    return ranked.groupBy("main_reason").agg(
        F.count("*").alias("rows"),
        avg("outlier_score").alias("mean_score"),
        F.min("outlier_rank").alias("best_rank"),
    )
