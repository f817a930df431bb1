"""Tests for the data quality reports."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_matches_definition,
    assert_same_table,
    timestamp_at,
    make_payment,
    make_raw_df,
    run_sql,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.definitions import sql_definition
from txlens.quality import (
    drift,
    duplicates,
    outages,
    queries,
    region_recovery,
    rules,
    sampling,
)
from txlens.schema import SILVER_COLUMNS
from txlens.sources.tables import read_dataset

SQL_DEFINED_QUERIES = [
    queries.flag_counts_before_after,
    queries.daily_conformity,
    queries.conformity_cube,
    queries.gold_row_funnel,
    queries.sentinel_rule_conformity,
    queries.silent_cast_losses,
    queries.bronze_column_profile,
    queries.address_spelling_variants,
    queries.duplicate_conflicts,
    queries.near_duplicate_rows,
    queries.load_drift,
    queries.quality_outages,
    queries.regional_risk_recovery,
]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, spread, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_rule_conformity_matches_sql_definition_above_inline_limit(spark, awkward_dir):
    raw_df = read_dataset(spark, awkward_dir, "bronze_transactions")
    rules_df = read_dataset(spark, awkward_dir, "sentinel_rules")
    expected = run_sql(sql_definition("sentinel_rule_conformity"), awkward_dir)
    assert_same_table(rules.rule_conformity(raw_df, rules_df, max_inline=2), expected)


def test_rule_sentinel_can_equal_mask_for_valid_values(spark):
    rules_df = spark.createDataFrame(
        [(1, "amount", "-")], ["rule_id", "column_name", "sentinel"]
    )
    report_df = rules.rule_conformity(
        make_raw_df(spark, {"amount": "-"}, {}, {"amount": "--"}), rules_df
    )
    assert values(report_df, "error_rows") == [1, 1]


def test_retry_run_spans_midnight_and_ends_when_max_gap_is_exceeded(spark):
    offsets = [-25, -15, -5, -5, 5, 16, 86_390, 86_400]
    runs_df = duplicates.find_retried_payments(
        make_silver_df(spark, *(make_payment("a", "b", t) for t in offsets))
    )
    actual = sorted(collect_tuples(runs_df, "first_time", "last_time", "attempts"))
    assert actual == [
        (timestamp_at(-25), timestamp_at(5), 4),
        (timestamp_at(86_390), timestamp_at(86_400), 2),
    ]


def test_outages_end_at_passing_or_empty_hour_and_exclude_single_hours(spark):
    flagged_hours = [-1, 0, 1, 3, 5, 6]
    flagged_rows = (
        {"timestamp": timestamp_at(hour * 3_600 + 59), "dq_flag_region": True}
        for hour in flagged_hours
    )
    outages_df = outages.find_outages(
        make_silver_df(spark, *flagged_rows, {"timestamp": timestamp_at(2 * 3_600)})
    )
    assert sorted(
        collect_tuples(outages_df, "started_at", "ended_at", "hours", "region_errors")
    ) == [
        (timestamp_at(-3_600), timestamp_at(2 * 3_600), 3, 3),
        (timestamp_at(5 * 3_600), timestamp_at(7 * 3_600), 2, 2),
    ]


def test_missing_region_is_imputed_only_from_same_non_null_sender(spark):
    missing_region_row = {
        "location_region": "0",
        "dq_flag_region": True,
        "risk_score": 100.0,
    }
    silver_df = make_silver_df(
        spark,
        *(
            {"location_region": region, "risk_score": 10.0}
            for region in ("Europe", "Asia", "Europe")
        ),
        {"location_region": "Asia", "risk_score": 10.0, "sending_address": None},
        *(
            {**missing_region_row, "sending_address": sender}
            for sender in ("payer", "stranger", None)
        ),
    )
    actual = sorted(
        collect_tuples(region_recovery.risk_with_imputed_regions(silver_df))
    )
    assert actual == [("Asia", 2, 10.0, 0, 10.0), ("Europe", 2, 10.0, 1, 40.0)]


def test_identical_tables_have_zero_drift(spark, awkward_dir):
    history_df = read_dataset(spark, awkward_dir, "silver_history")
    assert (
        values(drift.population_stability(history_df, history_df), "stability_index")
        == [0.0] * 7
    )


def test_preview_is_within_five_standard_errors_of_full_build(spark, data_dir):
    full_counts_df = queries.flag_counts_before_after(spark, data_dir)
    counts_by_rule = {
        rule_name: counts
        for rule_name, *counts in collect_tuples(
            full_counts_df, "rule_name", "rows_after", "flagged_after"
        )
    }
    preview = collect_tuples(queries.sampled_conformity(spark, data_dir))
    assert [rule_name for rule_name, *_ in preview] == list(counts_by_rule)
    for rule_name, sample_size, error_count, estimate in preview:
        row_count, flagged_count = counts_by_rule[rule_name]
        error_rate = flagged_count / row_count
        margin = (
            500 * math.sqrt(error_rate * (1 - error_rate) / sample_size)
            + 300 / sample_size
        )
        assert abs(sample_size - 0.05 * row_count) <= 5 * math.sqrt(0.05 * row_count)
        assert estimate == pytest.approx((1 - error_count / sample_size) * 100)
        assert abs(estimate - (1 - error_rate) * 100) <= margin


def test_preview_of_empty_input_has_null_estimates(spark, empty_dir):
    preview_df = queries.sampled_conformity(spark, empty_dir).drop("rule_name")
    assert collect_tuples(preview_df) == [(0, 0, None)] * 4


@pytest.mark.parametrize(
    ("sample", "table"),
    [
        (sampling.preview_conformity, "bronze_transactions"),
        (sampling.stratified_sample, "silver_history"),
    ],
)
def test_sampling_is_independent_of_row_order_and_duplicates(
    spark, awkward_dir, sample, table
):
    df = read_dataset(spark, awkward_dir, table)
    assert_same_table(sample(df.union(df).repartition(5)), sample(df))


def test_audit_sample_fills_every_stratum_with_distinct_rows(spark, data_dir):
    distinct_df = read_dataset(spark, data_dir, "silver_history").distinct()
    stratum_sizes = Counter(collect_tuples(distinct_df, *sampling.STRATUM))
    sample_df = queries.audit_sample(spark, data_dir)
    sample_counts = Counter(
        collect_tuples(sample_df, *sampling.STRATUM, "stratum_rows", "weight")
    )
    assert sample_counts == {
        (*key, n, n / min(n, 20)): min(n, 20) for key, n in stratum_sizes.items()
    }
    assert sample_df.select(*SILVER_COLUMNS).exceptAll(distinct_df).isEmpty()


def test_audit_sample_has_no_temporal_bias(spark):
    rows = (
        {"location_region": str(n % 50), "timestamp": timestamp_at(n)}
        for n in range(10_000)
    )
    sample_df = sampling.stratified_sample(make_silver_df(spark, *rows))
    assert (
        430 <= sample_df.filter(col("timestamp") < timestamp_at(5_000)).count() <= 570
    )
