"""Quality gate error counts, broken down by stage, day and segment.

Raw rows are counted in a separate scan that reads at most three columns. Counting them during
deduplication would replace the window group limit with a sort-based aggregate and be no faster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from txlens.functions.grading import (
    ERROR_COLUMNS,
    conformity_pct,
    error_counts,
    grade_conformity,
    rule_outcomes,
)
from txlens.functions.predicates import has_regional_score, has_type, is_valid_sale
from txlens.functions.times import utc_day
from txlens.operators.joins import join_on
from txlens.operators.reshape import stack_records
from txlens.plans.gold import TOP_RECEIVERS
from txlens.plans.silver import deduplicate, clean_and_deduplicate, type_and_flag
from txlens.schema import FLAGS, RECEIVER, REGION

CUBE_DIMENSIONS = (REGION, "transaction_type", "age_group")


def flag_counts(raw: DataFrame) -> DataFrame:
    """Count total, flagged and null-flag rows per rule, before and after deduplication."""
    typed = type_and_flag(raw)
    before = typed.select(*FLAGS, lit("before").alias("stage"))
    after = deduplicate(typed).select(*FLAGS, lit("after").alias("stage"))

    def build_rule_metrics(name: str, flag: Column) -> dict[str, Column]:
        metrics = {"rule_name": lit(name)}
        for stage in ("before", "after"):
            in_stage = col("stage") == stage
            metrics[f"rows_{stage}"] = count_if(in_stage)
            metrics[f"flagged_{stage}"] = count_if(in_stage & flag)
            metrics[f"unknown_{stage}"] = count_if(in_stage & flag.isNull())
        return metrics

    return before.union(after).agg(
        stack_records(build_rule_metrics(*rule) for rule in rule_outcomes().items())
    )


def conformity_by_day(raw: DataFrame) -> DataFrame:
    """Compute error counts and a grade per UTC day, exposing outages that overall totals mask."""
    typed = type_and_flag(raw)
    day = utc_day("timestamp").alias("event_day")
    raw_counts = typed.groupBy(day).agg(F.count("*").alias("raw_rows"))
    silver_counts = (
        deduplicate(typed)
        .groupBy(day)
        .agg(F.count("*").alias("silver_rows"), *error_counts())
    )
    return join_on(raw_counts, silver_counts, ["event_day"]).withColumns(
        grade_conformity("silver_rows")
    )


def conformity_by_segment(silver: DataFrame) -> DataFrame:
    """Compute a cube of error counts over region, transaction type and age group.

    `summed_over` is the grouping ID: bits 4, 2 and 1 mark the respective dimension as rolled up.
    Rows are pre-aggregated at the finest grain, so the cube expands groups rather than input rows.
    """
    segment_counts = silver.groupBy(*CUBE_DIMENSIONS).agg(
        F.count("*").alias("row_count"), *error_counts()
    )
    count_columns = ("row_count", *ERROR_COLUMNS)
    grouping_id = F.grouping_id().cast("int").alias("summed_over")
    cube = segment_counts.cube(*CUBE_DIMENSIONS).agg(
        grouping_id, *(F.sum(c).alias(c) for c in count_columns)
    )
    pct = conformity_pct("problem_rows", "row_count").alias("conformity_pct")
    return cube.select("summed_over", *CUBE_DIMENSIONS, *count_columns, pct)


def row_funnel(raw: DataFrame) -> DataFrame:
    """Count, for each Gold table, the raw rows dropped by each rule and the rows used."""
    has_score = has_regional_score()
    is_sale = has_type("sale")
    amount_flag = col("dq_flag_amount")
    conditions = {
        "silver": lit(True),
        "bad_score": ~has_score,
        "unknown_score": has_score.isNull(),
        "null_score": has_score & isnull("risk_score"),
        "scores": has_score & isnotnull("risk_score"),
        "sales": is_sale,
        "bad_amount": is_sale & amount_flag,
        "unknown_amount": is_sale & amount_flag.isNull(),
        "valid_sales": is_valid_sale(),
    }
    # Wrap the address in a struct so that null counts as a distinct receiver.
    receiver_count = count_distinct(when(is_valid_sale(), struct(RECEIVER))).alias(
        "receivers"
    )
    counts = clean_and_deduplicate(raw).agg(
        receiver_count, *(count_if(c).alias(n) for n, c in conditions.items())
    )

    duplicate_count = col("raw") - col("silver")
    top_receiver_count = least("receivers", lit(TOP_RECEIVERS))
    funnels = {
        "regional_risk": {
            "duplicate": duplicate_count,
            "flagged": col("bad_score"),
            "null_flag": col("unknown_score"),
            "null_score": col("null_score"),
            "used": col("scores"),
        },
        "top_receivers": {
            "duplicate": duplicate_count,
            "not_sale": col("silver") - col("sales"),
            "flagged": col("bad_amount"),
            "null_flag": col("unknown_amount"),
            "superseded": col("valid_sales") - col("receivers"),
            "outranked": col("receivers") - top_receiver_count,
            "used": top_receiver_count,
        },
    }
    steps = stack_records(
        {"gold_table": lit(table), "outcome": lit(outcome), "row_count": count}
        for table, outcomes in funnels.items()
        for outcome, count in outcomes.items()
    )
    return counts.withColumn("raw", raw.agg(F.count("*")).scalar()).select(steps)
