"""Deterministic hash-based sampling, unaffected by row order, duplicates or task retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, least, lit

from txlens.functions.grading import unrounded_conformity_pct, rule_outcomes
from txlens.functions.hashing import hash_to_uniform
from txlens.operators.joins import join_on
from txlens.operators.ranking import top_per_key
from txlens.operators.reshape import stack_records
from txlens.plans.silver import deduplicate, type_and_flag
from txlens.schema import DUPLICATE_KEY, REGION, SILVER_COLUMNS

STRATUM = (REGION, "transaction_type")


def preview_conformity(
    raw: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Estimate each rule's conformity from a sample, shuffling only the sampled rows.

    Sampling is by deduplication key, so each sampled key retains the same row as in a full build.
    """
    sample = deduplicate(
        type_and_flag(raw).filter(hash_to_uniform(DUPLICATE_KEY, seed) < fraction)
    )
    per_rule = stack_records(
        {
            "rule_name": lit(name),
            "sampled_rows": count("*"),
            "sampled_errors": count_if(flag),
        }
        for name, flag in rule_outcomes().items()
    )
    estimate = unrounded_conformity_pct("sampled_errors", "sampled_rows")
    return sample.agg(per_rule).withColumn("estimated_pct", estimate)


def stratified_sample(
    silver: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` distinct rows per region and type, with sampling weights."""
    distinct_rows = silver.select(*SILVER_COLUMNS).distinct()
    order = [col(name) for name in ("draw", *SILVER_COLUMNS)]
    hashed = distinct_rows.withColumn("draw", hash_to_uniform(SILVER_COLUMNS, seed))
    sample = top_per_key(hashed, STRATUM, order, per_stratum).select(*SILVER_COLUMNS)
    stratum_sizes = distinct_rows.groupBy(*STRATUM).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return join_on(sample, stratum_sizes, STRATUM).withColumn("weight", weight)
