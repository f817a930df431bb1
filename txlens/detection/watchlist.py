"""Aggregate the activity of watchlisted addresses during their listing periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    nullif,
    pmod,
    unix_micros,
    zeroifnull,
)

from txlens.functions.addresses import normalize_address
from txlens.functions.numbers import positive_or_zero
from txlens.functions.predicates import all_not_null
from txlens.functions.times import DAY, MICROS
from txlens.operators.joins import join_on
from txlens.operators.reshape import unpivot_parties, stack_records

# Maps each time bucket width to its parent bucket's width, in microseconds.
_PARENT_BUCKET_WIDTHS = {
    DAY * MICROS: None,
    300 * MICROS: DAY * MICROS,
    1: 300 * MICROS,
}
_TOTAL_COLUMNS = ("sent_rows", "received_rows", "sent_amount", "received_amount")


def _bucket_start(time_column: str, width: int | None) -> Column:
    if width is None:
        return lit(None).cast("long")
    return unix_micros(time_column) - pmod(unix_micros(time_column), lit(width))


def _bucket_within_listing(start: Column, width: Column | int) -> Column:
    """Check that the bucket is fully within the entry's listing period. Null bounds are unbounded."""
    starts_in_range = isnull("listed_at") | (start >= unix_micros("listed_at"))
    return starts_in_range & (
        isnull("delisted_at") | (start + width <= unix_micros("delisted_at"))
    )


def _activity_aggregates() -> list[Column]:
    totals = [zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS]
    return [*totals, F.max("last_hit_at").alias("last_hit_at")]


def _aggregate_activity_by_bucket(silver: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate totals per watchlisted address for every time bucket in which it is active."""
    timestamped = silver.filter(all_not_null("timestamp"))
    party_rows = unpivot_parties(
        timestamped, "timestamp", positive_or_zero().alias("amount")
    )
    normalized = party_rows.withColumn("address", normalize_address("address"))
    sent = col("sent").cast("int")
    received = (~col("sent")).cast("int")
    measures = [sent, received, sent * col("amount"), received * col("amount")]
    buckets = stack_records(
        {
            "width": lit(width).cast("long"),
            "parent": _bucket_start("timestamp", parent_width),
            "cell": _bucket_start("timestamp", width),
        }
        for width, parent_width in _PARENT_BUCKET_WIDTHS.items()
    )
    return (
        join_on(normalized, entries.select("address"), ["address"], "semi")
        .withColumns(
            {**dict(zip(_TOTAL_COLUMNS, measures)), "last_hit_at": col("timestamp")}
        )
        .select("*", buckets)
        .groupBy("address", "width", "parent", "cell")
        .agg(*_activity_aggregates())
    )


def _build_lookup_keys(entries: DataFrame) -> DataFrame:
    """Build each entry's join keys: one for all daily buckets and one per partial boundary bucket."""
    lookups = []
    for width, parent_width in _PARENT_BUCKET_WIDTHS.items():
        first, last = (
            _bucket_start(bound, parent_width) for bound in ("listed_at", "delisted_at")
        )
        if parent_width is None:
            parents = [(first, lit(True))]
        else:
            boundaries = (first, nullif(last, first))
            parents = [
                (p, p.isNotNull() & ~_bucket_within_listing(p, parent_width))
                for p in boundaries
            ]
        lookups += [
            {"width": lit(width).cast("long"), "parent": parent, "needed": needed}
            for parent, needed in parents
        ]
    return entries.select("*", stack_records(lookups)).filter("needed")


def screen_watchlist(watchlist: DataFrame, silver: DataFrame) -> DataFrame:
    """Return each entry's sent and received totals from `listed_at` until `delisted_at`.

    Address matching ignores case and surrounding spaces. A high-volume address may be listed many
    times, so entries are joined to pre-aggregated buckets instead of individual payments. Each
    period is covered by full days, then five-minute buckets within its two boundary days, then
    exact timestamps within its two boundary buckets.
    """
    address = normalize_address("address").alias("address")
    entries = watchlist.select("entry_id", address, "listed_at", "delisted_at")
    matched = join_on(
        _build_lookup_keys(entries),
        _aggregate_activity_by_bucket(silver, entries),
        ["address", "width", "parent"],
        "left",
        where=_bucket_within_listing(col("cell"), col("width")),
    )
    return matched.groupBy("entry_id").agg(*_activity_aggregates())
