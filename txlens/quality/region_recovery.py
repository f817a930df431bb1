"""Check whether excluding rows with a missing region biases the regional risk table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, when, zeroifnull

from txlens.functions.numbers import finite_or_null, rounded_mean, score_total
from txlens.functions.predicates import all_not_null, unflagged
from txlens.operators.ranking import first_per_key
from txlens.schema import REGION, SENDER


def risk_with_imputed_regions(silver: DataFrame) -> DataFrame:
    """Compute each region's mean finite risk score, with and without imputed regions.

    A flagged region is imputed with the sender's most frequent region, choosing the lowest on ties.
    Rows from senders with no known region are excluded.
    """
    score = when(unflagged("dq_flag_risk_score"), finite_or_null("risk_score"))
    region_flag = col("dq_flag_region")
    per_sender = silver.groupBy(SENDER, REGION, region_flag).agg(
        count("*").alias("rows"),
        count(score).alias("scores"),
        score_total(score).alias("total"),
    )
    observed = per_sender.filter(~region_flag & all_not_null(REGION))
    top_region = first_per_key(observed, [SENDER], [desc("rows"), asc(REGION)]).select(
        SENDER, REGION
    )
    imputed = per_sender.filter(region_flag).drop(REGION).join(top_region, SENDER)

    def sum_if(name: str, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col(name))))

    by_region = observed.unionByName(imputed).groupBy(REGION)
    return by_region.agg(
        sum_if("scores", ~region_flag).alias("scored_rows"),
        rounded_mean(
            sum_if("total", ~region_flag), sum_if("scores", ~region_flag)
        ).alias("avg_risk_score"),
        sum_if("scores", region_flag).alias("recovered_rows"),
        rounded_mean(F.sum("total"), F.sum("scores")).alias("avg_with_recovered"),
    )
