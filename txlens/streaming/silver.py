"""Incremental updates to the Silver table and the top receivers ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    flatten,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from txlens.functions.predicates import is_valid_sale
from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key, top_per_key
from txlens.plans.gold import SALE_COLUMNS, TOP_RECEIVERS, largest_first
from txlens.plans.silver import survivor_order, type_and_flag
from txlens.schema import DUPLICATE_KEY, RECEIVER, TYPED_SCHEMA
from txlens.sources import files
from txlens.sources.keyed import (
    DELETED_COLUMN,
    day_partition,
    hash_partition,
    day_start,
)
from txlens.sources.scratch import cached
from txlens.sources.tables import write_table
from txlens.streaming.runner import FeedJob

_SALE_SCHEMA = f"{RECEIVER} string, amount double, timestamp timestamp"


class SilverUpsert(FeedJob):
    """Upserts into `silver` so that it matches a full batch build of all messages received so far."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.silver = self._table(
            "silver", TYPED_SCHEMA, DUPLICATE_KEY, day_partition("timestamp")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert messages that have a new key or take precedence over the existing row."""
        with cached(type_and_flag(batch_df)) as typed_df:
            existing_df = self.silver.lookup(typed_df, DUPLICATE_KEY, before=batch_id)
            combined_df = existing_df.withColumn("is_new", lit(False)).union(
                typed_df.select("*", lit(True))
            )
            deduplicated_df = first_per_key(
                combined_df, DUPLICATE_KEY, [*survivor_order(), asc("is_new")]
            )
            self.silver.commit(batch_id, deduplicated_df.filter("is_new"))

    def result(self) -> DataFrame:
        return self.silver.read()


def _rank_top_receivers(sales_df: DataFrame) -> DataFrame:
    top_sales_df = (
        sales_df.select(*SALE_COLUMNS).orderBy(largest_first()).limit(TOP_RECEIVERS)
    )
    return top_per_key(top_sales_df, [], largest_first(), TOP_RECEIVERS)


class TopReceivers(SilverUpsert):
    """Maintains Silver, `latest_sales` (one row per receiver) and the top-three table `gold`.

    Each receiver's row holds its latest sale and the days on which it has a valid sale. If a late
    fraud report invalidates that sale, finding the previous one reads a single Silver day partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{_SALE_SCHEMA}, sale_days array<bigint>"
        self.latest = self._table(
            "latest_sales", schema, [RECEIVER], hash_partition(RECEIVER)
        )
        self.leaders = self._table(
            "leaders", f"{_SALE_SCHEMA}, top_rank int", ["top_rank"], lit(0)
        )
        self.gold_path = files.join_path(root, "gold")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        receivers_df = self._scratch.save(
            self._receivers(self.silver.committed(batch_id), batch_id)
        )
        changes_df = self._scratch.replace(receivers_df, self._changes(receivers_df))
        self.latest.commit(batch_id, changes_df)
        self.leaders.commit(batch_id, self._leaders_after(changes_df, batch_id))
        self._scratch.release(changes_df)
        write_table(
            self.leaders.committed(batch_id).orderBy("top_rank"), self.gold_path
        )

    def result(self) -> DataFrame:
        ranks_df = self.leaders.read().select(RECEIVER, "top_rank")
        return join_on(
            self.latest.read().drop("sale_days"), ranks_df, [RECEIVER], "left"
        )

    def _receivers(self, upserted_df: DataFrame, batch_id: int) -> DataFrame:
        """Return each affected receiver's `stored` row, updated `sale_days` and latest `sale`.

        `sale` is null if it falls on a day covered by neither the batch nor the stored sale.
        """
        day = day_partition("timestamp")
        sale = struct("timestamp", "amount")
        affected_df = upserted_df.groupBy(RECEIVER).agg(
            collect_set(day).alias("touched_days")
        )
        valid_sales_df = self.silver.lookup(upserted_df, [RECEIVER]).filter(
            is_valid_sale()
        )
        sales_agg_df = valid_sales_df.groupBy(RECEIVER).agg(
            F.max(sale).alias("found_sale"), collect_set(day).alias("found_days")
        )
        existing_df = self.latest.lookup(upserted_df, [RECEIVER], before=batch_id)
        state_df = existing_df.select(
            RECEIVER, struct(sale.alias("sale"), "sale_days").alias("stored")
        )
        joined_df = join_on(
            join_on(affected_df, sales_agg_df, [RECEIVER], "left"),
            state_df,
            [RECEIVER],
            "left",
        )

        unaffected_days = array_except("stored.sale_days", "touched_days")
        sale_days = sort_array(
            flatten(array_compact(array(unaffected_days, "found_days")))
        )
        latest_day = array_max("sale_days")
        updated_sale = when(
            latest_day == day_partition("found_sale.timestamp"), col("found_sale")
        )
        existing_sale = when(
            latest_day == day_partition("stored.sale.timestamp"), col("stored.sale")
        )
        return joined_df.withColumn("sale_days", sale_days).withColumn(
            "sale", coalesce(updated_sale, existing_sale)
        )

    def _changes(self, receivers_df: DataFrame) -> DataFrame:
        """Return the `latest_sales` rows to upsert or delete."""
        unresolved_df = receivers_df.filter(isnull("sale") & (size("sale_days") > 0))
        lookup_keys_df = unresolved_df.withColumn(
            "timestamp", day_start(array_max("sale_days"))
        )
        earlier_sales_df = self.silver.lookup(lookup_keys_df, [RECEIVER]).filter(
            is_valid_sale()
        )
        fallback_df = earlier_sales_df.groupBy(RECEIVER).agg(
            F.max(struct("timestamp", "amount"))
        )
        joined_df = join_on(
            receivers_df, fallback_df.toDF(RECEIVER, "previous"), [RECEIVER], "left"
        )
        resolved_df = joined_df.withColumn("sale", coalesce("sale", "previous"))
        new_state = when(isnotnull("sale"), struct("sale", "sale_days"))
        changes_df = resolved_df.filter(~new_state.eqNullSafe(col("stored")))
        return changes_df.select(
            RECEIVER, "sale.*", "sale_days", isnull("sale").alias(DELETED_COLUMN)
        )

    def _leaders_after(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the updated top receivers, with tombstones for ranks that are no longer filled.

        Ranks only the previous top receivers and the changed receivers. Falls back to a full scan
        of `latest_sales` if a top receiver was deleted or its amount decreased.
        """
        old_top_df = self.leaders.read(before=batch_id)
        old_amounts_df = old_top_df.select(RECEIVER, col("amount").alias("old_amount"))
        deleted_or_decreased = col(DELETED_COLUMN) | (
            array("amount") < array("old_amount")
        )
        if join_on(
            changes_df, old_amounts_df, [RECEIVER], "semi", deleted_or_decreased
        ).isEmpty():
            unchanged_df = join_on(
                old_top_df, changes_df.select(RECEIVER), [RECEIVER], "anti"
            )
            new_top_df = _rank_top_receivers(
                unchanged_df.unionByName(changes_df.filter(~col(DELETED_COLUMN)), True)
            )
        else:
            new_top_df = _rank_top_receivers(self.latest.read())
        candidates_df = new_top_df.unionByName(
            old_top_df.withColumn(DELETED_COLUMN, lit(True)), allowMissingColumns=True
        )
        return first_per_key(
            candidates_df, ["top_rank"], [asc_nulls_first(DELETED_COLUMN)]
        )
