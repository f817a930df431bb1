"""Tests for the risk, receiver and address reports."""

import bisect
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, isnull, lit, timestamp_seconds, when

from tests.support import (
    assert_matches_definition,
    assert_same_table,
    make_payment,
    run_sql,
    make_silver_df,
    collect_tuples,
)
from txlens.analytics import queries, receivers, risk_shift, sketches
from txlens.plans.queries import typed_flagged

SQL_DEFINED_QUERIES = [
    queries.top_receivers_by_region,
    queries.top_receivers_as_of_day,
    queries.receiver_concentration,
    queries.regional_risk_trend,
    queries.risk_segment_rollup,
    queries.risk_score_quantiles,
    queries.score_threshold_curve,
    queries.address_profile,
    queries.address_daily_balance,
    queries.approx_heavy_receivers,
    queries.regional_risk_shift,
]

EXACT_ACTIVITY_SQL = """
    SELECT
        location_region, timestamp::DATE AS day, count(*),
        count(DISTINCT sending_address), count(DISTINCT receiving_address)
    FROM silver_history
    WHERE NOT dq_flag_region AND location_region IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ROLLUP (location_region, day)
    HAVING count(*) > 0
"""


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, spread, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_old_sale_regains_top_rank_when_larger_sale_is_superseded(spark):
    seconds_per_day = 86_400
    sales = [
        ("old", -9_000 * seconds_per_day, 5.0),
        ("new", 0, 9.0),
        ("new", 40 * seconds_per_day, 1.0),
    ]
    silver = make_silver_df(
        spark, *(make_payment("payer", *sale, "sale") for sale in sales)
    )
    top_receivers = receivers.top_as_of_each_day(silver, k=1).orderBy("as_of_day")
    assert collect_tuples(top_receivers, "receiving_address") == [
        ("old",),
        ("new",),
        ("old",),
    ]


def test_risk_shift_decomposes_into_mix_and_score_effects(spark):
    def make_rows(region, *type_scores):
        columns = ("location_region", "transaction_type", "risk_score")
        return [dict(zip(columns, (region, *row))) for row in type_scores]

    sale, scam = ("sale", 20.0), ("scam", 80.0)
    history_df = make_silver_df(
        spark, *make_rows("mix", sale), *make_rows("scores", sale, scam)
    )
    rescored = make_rows("scores", ("sale", 30.0), scam)
    batch_df = make_silver_df(
        spark, *make_rows("mix", sale, scam), *rescored, *make_rows("unseen", sale)
    )
    shift_df = risk_shift.decompose_risk_shift(history_df, batch_df)
    effects = sorted(
        collect_tuples(shift_df, "location_region", "mix_effect", "score_effect")
    )
    assert effects == [("mix", 30.0, 0.0), ("scores", 0.0, 5.0), ("unseen", None, None)]


def test_active_address_estimates_are_close_to_exact_counts(spark, any_dir):
    exact = [
        tuple(row.values()) for row in run_sql(EXACT_ACTIVITY_SQL, any_dir).to_pylist()
    ]
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_active_addresses(spark, any_dir))
    }
    assert len(estimates) == len(exact)
    for region, day, row_count, *distinct_counts in exact:
        assert estimates[region, day][0] == row_count
        assert estimates[region, day][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=3
        )


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    silver = spark.range(0, 120_000, 1, 1).select(
        col("id").cast("string").alias("sending_address"),
        (col("id") % 7_001).cast("string").alias("receiving_address"),
        timestamp_seconds(when(col("id") < 60_000, 0).otherwise(col("id") * 90)),
        lit("Asia"),
        lit(False),
    )
    silver = silver.toDF(
        *silver.columns[:2], "timestamp", "location_region", "dq_flag_region"
    )
    baseline_df = sketches.estimate_active_addresses(
        sketches.build_activity_sketches(silver)
    )
    sketches_with_duplicates = sketches.build_activity_sketches(
        silver.union(silver).repartition(5)
    )
    assert_same_table(
        sketches.estimate_active_addresses(sketches_with_duplicates),
        baseline_df.withColumn("row_count", col("row_count") * 2),
    )
    (overall,) = collect_tuples(
        baseline_df.filter(isnull("location_region")), "senders", "receivers"
    )
    assert overall == pytest.approx((120_000, 7_001), rel=0.03)


def test_amount_quantiles_are_observed_values_within_rank_error(spark, any_dir):
    amounts = defaultdict(list)
    for tx_type, amount in collect_tuples(
        typed_flagged(spark, any_dir), "transaction_type", "amount"
    ):
        if amount is not None and math.isfinite(amount):
            bisect.insort(amounts[tx_type], amount)
    actual = collect_tuples(queries.approx_amount_quantiles(spark, any_dir))
    assert {tx_type: row_count for tx_type, row_count, *_ in actual} == {
        k: len(v) for k, v in amounts.items()
    }
    for tx_type, row_count, *estimates in actual:
        for quantile, estimate in zip(
            sketches.AMOUNT_QUANTILES.values(), estimates, strict=True
        ):
            ranks = [
                n for n, amount in enumerate(amounts[tx_type], 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.001 * row_count + 1
            )
