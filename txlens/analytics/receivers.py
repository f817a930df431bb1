"""Receiver rankings by region, over time, and by total sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, lead, lit

from txlens.functions.numbers import is_money, money_sum, to_cents
from txlens.functions.predicates import all_not_null, is_valid_sale, unflagged
from txlens.functions.times import DAY, date_from_epoch_day, time_bucket
from txlens.operators.intervals import covering_nodes, ancestor_nodes
from txlens.operators.ranking import top_per_key
from txlens.operators.scans import WindowAggregate, scan_by_range
from txlens.plans.gold import SALE_COLUMNS, TOP_RECEIVERS, largest_first, latest_sales
from txlens.schema import RECEIVER, REGION


def top_by_region(silver_df: DataFrame, k: int = TOP_RECEIVERS) -> DataFrame:
    """Return the top `k` receivers per unflagged region by latest sale amount in that region."""
    latest_df = latest_sales(
        silver_df.filter(unflagged("dq_flag_region")), within=[REGION]
    )
    ranked_df = top_per_key(latest_df, [REGION], largest_first(), k)
    return ranked_df.select(REGION, "top_rank", *SALE_COLUMNS)


def top_as_of_each_day(silver_df: DataFrame, k: int = TOP_RECEIVERS) -> DataFrame:
    """Return the top `k` receivers as of the end of each day that has a valid sale.

    A receiver's last sale of a day remains current until its next day with a sale. To avoid a row
    per receiver per day, each validity interval is split into a few segment tree nodes (aligned day
    ranges). Each node keeps its top `k` sales, and each day joins only the nodes that contain it.
    """
    sales_df = silver_df.filter(is_valid_sale() & all_not_null("timestamp"))
    dated_sales_df = sales_df.withColumn("day", time_bucket("timestamp", DAY))
    # There is one row per receiver and day, so the number of days bounds each window partition.
    next_sale_day = lead("day").over(Window.partitionBy(RECEIVER).orderBy("day"))
    intervals_df = latest_sales(dated_sales_df, within=["day"]).withColumn(
        "until", next_sale_day
    )

    top_per_interval_df = top_per_key(
        intervals_df, ["day", "until"], largest_first(), k
    )
    node_col = explode(covering_nodes(col("day"), col("until"))).alias("node")
    node_sales_df = top_per_interval_df.select(node_col, *SALE_COLUMNS)
    top_per_node_df = top_per_key(node_sales_df, ["node"], largest_first(), k)

    day_nodes_df = (
        dated_sales_df.select("day")
        .distinct()
        .withColumn("node", explode(ancestor_nodes(col("day"))))
    )
    ranked_df = top_per_key(
        day_nodes_df.join(top_per_node_df, "node"), ["day"], largest_first(), k
    )
    return ranked_df.select(
        date_from_epoch_day("day").alias("as_of_day"), "top_rank", *SALE_COLUMNS
    )


def compute_concentration(silver_df: DataFrame) -> DataFrame:
    """Rank all receivers by their exact total of valid sales and add the cumulative share."""
    totals_df = (
        silver_df.filter(is_valid_sale() & all_not_null(RECEIVER) & is_money())
        .groupBy(RECEIVER)
        .agg(
            count("*").alias("sale_count"), money_sum(to_cents()).alias("total_amount")
        )
    )
    ranked_df = scan_by_range(
        totals_df,
        [],
        [desc("total_amount"), asc(RECEIVER)],
        sales_rank=WindowAggregate(F.sum, lit(1)),
        so_far=WindowAggregate(F.sum, col("total_amount")),
        overall=WindowAggregate(F.sum, col("total_amount"), "whole_key"),
    )
    cumulative_share = col("so_far").cast("double") / col("overall").cast("double")
    return ranked_df.withColumn("cumulative_share", cumulative_share).drop(
        "so_far", "overall"
    )
