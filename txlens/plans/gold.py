"""Silver to Gold: mean risk score per region and top receivers by latest sale amount."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from txlens.functions.numbers import mean_score
from txlens.functions.predicates import has_regional_score, is_valid_sale
from txlens.operators.ranking import first_per_key
from txlens.schema import RECEIVER, REGION
from txlens.sources.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

TOP_RECEIVERS = 3
SALE_COLUMNS = (RECEIVER, "amount", "timestamp")


def riskiest_first() -> list[Column]:
    """Return the sort order for regions: mean risk score descending, then region ascending."""
    return [desc_nulls_last("avg_risk_score"), asc_nulls_last(REGION)]


def latest_first() -> list[Column]:
    """Return the sort order for sales: timestamp, then amount, descending. NaN sorts as largest."""
    return [desc_nulls_last("timestamp"), desc_nulls_last("amount")]


def largest_first() -> list[Column]:
    """Return the sort order for receivers: amount descending, then address ascending."""
    return [desc_nulls_last("amount"), asc_nulls_last(RECEIVER)]


def mean_risk_by_region(silver: DataFrame) -> DataFrame:
    """Return the mean risk score per region, highest first. Includes rows with a flagged amount."""
    avg_risk = mean_score(col("risk_score")).alias("avg_risk_score")
    return (
        silver.filter(has_regional_score())
        .groupBy(REGION)
        .agg(avg_risk)
        .orderBy(riskiest_first())
    )


def latest_sales(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid sale for each combination of receiver and `within` columns."""
    sales_df = silver.filter(is_valid_sale()).select(*within, *SALE_COLUMNS)
    return first_per_key(sales_df, [RECEIVER, *within], latest_first())


def largest_latest_sales(silver: DataFrame, k: int = TOP_RECEIVERS) -> DataFrame:
    """Return the top `k` receivers by latest valid sale amount. Older sales are ignored."""
    return latest_sales(silver).orderBy(largest_first()).limit(k)


def _publish(
    spark: SparkSession,
    silver: str,
    gold_path: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    silver_df = read_table(spark, silver)
    # A Parquet count only reads file footers; observing the scan would block filter pushdown.
    if log.isEnabledFor(logging.INFO):
        log.info("Silver rows: %d; publishing %s", silver_df.count(), gold_path)
    return overwrite_table(transform(silver_df), gold_path)


def publish_regional_risk(
    spark: SparkSession, silver: str, gold_path: str
) -> DataFrame:
    """Overwrite the regional risk table from `silver` (path or table name) and return it sorted."""
    return _publish(spark, silver, gold_path, mean_risk_by_region).orderBy(
        riskiest_first()
    )


def publish_top_receivers(
    spark: SparkSession, silver: str, gold_path: str
) -> DataFrame:
    """Overwrite the top receivers table from `silver` (path or table name) and return it sorted."""
    return _publish(spark, silver, gold_path, largest_latest_sales).orderBy(
        largest_first()
    )
