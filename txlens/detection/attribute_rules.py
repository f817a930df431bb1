"""Association rule mining for session attribute combinations with an elevated fraud rate."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    isnull,
    when,
    zeroifnull,
)

from txlens.functions.predicates import is_fraud
from txlens.schema import REGION
from txlens.sources.scratch import materialize

ATTRIBUTES = (REGION, "ip_prefix", "login_frequency", "purchase_pattern", "age_group")
MIN_SUPPORT = Fraction(1, 200)
MIN_LIFT = Fraction(2)


def _sum_counts() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "fraud_rows")]


def _collapse_rare_values(combinations_df: DataFrame, min_rows: int) -> DataFrame:
    """Replace values below the minimum support with null and re-aggregate the counts.

    Each attribute has at most 1 / minimum support frequent values, so few rows reach the driver.
    """
    by_attribute = combinations_df.groupingSets(
        [[name] for name in ATTRIBUTES], *ATTRIBUTES
    )
    frequent_rows = (
        by_attribute.agg(*_sum_counts()).filter(col("row_count") >= min_rows).collect()
    )

    def null_if_rare(name: str) -> Column:
        frequent_values = [row[name] for row in frequent_rows if row[name] is not None]
        return when(col(name).isin(frequent_values), col(name)).alias(name)

    return combinations_df.groupBy(*map(null_if_rare, ATTRIBUTES)).agg(*_sum_counts())


def mine_fraud_rules(
    silver: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_lift: Fraction = MIN_LIFT,
) -> DataFrame:
    """Return all combinations of one or more attribute values meeting `min_support` and `min_lift`.

    Unconstrained attributes are null. `lift` is the rule's fraud rate divided by the overall rate.
    """
    counts_df = silver.groupBy(*ATTRIBUTES).agg(
        count("*").alias("row_count"), count_if(is_fraud()).alias("fraud_rows")
    )
    combinations_df = materialize(counts_df, "attributes")
    total_rows, total_fraud_rows = combinations_df.agg(*_sum_counts()).first()
    min_rows = math.ceil(total_rows * min_support)

    cube = _collapse_rare_values(combinations_df, min_rows).cube(*ATTRIBUTES)
    candidates_df = cube.agg(*_sum_counts(), bit_count(grouping_id()).alias("free"))
    null_count = sum(isnull(name).cast("int") for name in ATTRIBUTES)
    is_rule = (col("free") == null_count) & (col("free") < len(ATTRIBUTES))

    # Products of counts are compared as decimals, which are exact and do not overflow.
    observed = col("fraud_rows").cast("decimal(19,0)") * total_rows
    expected = col("row_count").cast("decimal(19,0)") * total_fraud_rows
    meets_min_lift = (expected > 0) & (
        observed * min_lift.denominator >= expected * min_lift.numerator
    )
    rules_df = candidates_df.filter(
        is_rule & meets_min_lift & (col("row_count") >= min_rows)
    )
    return rules_df.withColumn(
        "lift", observed.cast("double") / expected.cast("double")
    ).drop("free")
