"""Tests for type casting, quality flags, deduplication and the Silver job. Malformed values are synthetic."""

import logging
import math
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import (
    START_EPOCH,
    assert_matches_definition,
    assert_same_table,
    get_physical_plan,
    make_raw_df,
    session_settings,
    collect_tuples,
    values,
)
from txlens.plans import queries
from txlens.plans.silver import (
    build_silver,
    deduplicate,
    clean_and_deduplicate,
    type_and_flag,
)
from txlens.schema import FLAGS, SILVER_SCHEMA, TYPED_SCHEMA, QualityRule
from txlens.sources.tables import InvalidInput, read_dataset


def parse_column_values(spark, column, raw_values, output_column=None):
    typed_df = type_and_flag(
        make_raw_df(spark, *({column: value} for value in raw_values))
    )
    return values(typed_df, output_column or column)


@pytest.mark.parametrize("query", [queries.typed_flagged, queries.silver_build])
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_definition(spark, query, data_dir)


def test_typed_output_matches_declared_schema(spark):
    assert type_and_flag(make_raw_df(spark, {})).schema == TYPED_SCHEMA


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_cast_truncates_decimals_and_rejects_invalid_strings(spark, ansi):
    cases = {
        "3.7": 3,
        ".5": 0,
        "-2.9": -2,
        "+45": 45,
        "\t45.0 ": 45,
        "-2147483648": -(2**31),
    }
    invalid_values = [
        "1e3",
        "45 min",
        "2147483648",
        "",
        ".",
        "-",
        "1.2.3",
        "4\u2028",
        "\x014",
        None,
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = parse_column_values(
            spark, "login_frequency", [*cases, *invalid_values]
        )
    assert parsed == [*cases.values(), *[None] * len(invalid_values)]


def test_double_cast_accepts_only_decimals_exponents_and_special_values(spark):
    cases = {
        " 1.5 ": 1.5,
        "1.00E+02": 100.0,
        "-.5": -0.5,
        "7.": 7.0,
        "Infinity": math.inf,
    }
    invalid_values = ["none", "None", "12,5", "€12.5", "12d", "0x1p3", "e5", "", None]
    parsed = parse_column_values(spark, "amount", [*cases, *invalid_values, "NaN"])
    assert math.isnan(parsed.pop())
    assert parsed == [*cases.values(), *[None] * len(invalid_values)]


def test_epoch_seconds_convert_to_utc_timestamps_within_supported_range(spark):
    epochs = [
        "1609459200",
        "253402300799",
        "253402300800",
        "-62135596800",
        "-62135596801",
    ]
    assert parse_column_values(spark, "timestamp", epochs) == [
        datetime(2021, 1, 1, tzinfo=timezone.utc),
        datetime(9999, 12, 31, 23, 59, 59, tzinfo=timezone.utc),
        None,
        datetime(1, 1, 1, tzinfo=timezone.utc),
        None,
    ]
    assert parse_column_values(spark, "timestamp", epochs, "timestamp_unix") == list(
        map(int, epochs)
    )


def test_only_exact_sentinel_match_sets_flag(spark):
    raw_values = ["none", "None", "none ", "abc", None]
    expected = [True, False, False, False, None]
    assert (
        parse_column_values(spark, "amount", raw_values, "dq_flag_amount") == expected
    )
    assert (
        parse_column_values(spark, "risk_score", raw_values, "dq_flag_risk_score")
        == expected
    )


def test_flagged_region_keeps_raw_value(spark):
    typed_df = type_and_flag(
        make_raw_df(spark, {"location_region": "0"}, {"location_region": "0.0"})
    )
    assert collect_tuples(typed_df, "location_region", "dq_flag_region") == [
        ("0", True),
        ("0.0", False),
    ]


def test_rules_and_fraud_types_are_configurable(spark):
    rule = QualityRule("age", "age_group", "unknown", "dq_flag_age")
    typed_df = type_and_flag(
        make_raw_df(spark, {"age_group": "unknown"}, {}), rules=[rule]
    )
    assert values(typed_df, "dq_flag_age") == [True, False]

    raw_df = make_raw_df(
        spark, {"transaction_type": "scam"}, {"transaction_type": "theft"}
    )
    deduped_df = deduplicate(type_and_flag(raw_df), fraud_types=["theft"])
    assert values(deduped_df, "transaction_type") == ["theft"]


@pytest.mark.parametrize("fraud", ["scam", "phishing"])
def test_dedup_prefers_flagged_fraud_report_over_clean_rows(spark, fraud):
    fraud_report = {
        "transaction_type": fraud,
        "amount": "none",
        "timestamp": f"{START_EPOCH}.9",
    }
    raw_df = make_raw_df(
        spark,
        {},
        {"transaction_type": None},
        {"transaction_type": "SCAM"},
        fraud_report,
    )
    assert collect_tuples(
        clean_and_deduplicate(raw_df), "transaction_type", "dq_flag_amount"
    ) == [(fraud, True)]


def test_dedup_breaks_ties_by_lowest_value_with_nan_and_null_last(spark):
    amounts = [None, "NaN", "Infinity", "9", "10"]
    assert values(
        clean_and_deduplicate(make_raw_df(spark, *({"amount": a} for a in amounts))),
        "amount",
    ) == [9]
    (retained_amount,) = values(
        clean_and_deduplicate(make_raw_df(spark, {"amount": None}, {"amount": "NaN"})),
        "amount",
    )
    assert math.isnan(retained_amount)


def test_dedup_merges_unparseable_timestamps_but_keeps_distinct_out_of_range_epochs(
    spark,
):
    timestamps = ["none", None, "1741219200000", "1741219200001"]
    deduped_df = clean_and_deduplicate(
        make_raw_df(spark, *({"timestamp": ts} for ts in timestamps))
    )
    assert values(deduped_df, "timestamp") == [None] * 3


def test_dedup_compares_addresses_exactly(spark):
    senders = ["a", "A", "a ", None, None]
    assert (
        clean_and_deduplicate(
            make_raw_df(spark, *({"sending_address": s} for s in senders))
        ).count()
        == 4
    )


versions = st.fixed_dictionaries(
    {
        "timestamp": st.sampled_from(["1", "1.5", "2", None]),
        "sending_address": st.sampled_from(["a", None]),
        "transaction_type": st.sampled_from(["sale", "scam", "phishing", None]),
        "amount": st.sampled_from(["1", "NaN", "none", "x", None]),
    }
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(versions, min_size=1, max_size=12))
def test_dedup_is_independent_of_row_order_duplicates_and_partitioning(spark, rows):
    deduped_df = clean_and_deduplicate(make_raw_df(spark, *rows))
    assert_same_table(
        clean_and_deduplicate(
            make_raw_df(spark, *reversed(rows), *rows).repartition(3)
        ),
        deduped_df,
    )
    assert_same_table(deduplicate(deduped_df), deduped_df)


def test_dedup_applies_window_group_limit_before_single_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        clean_and_deduplicate(read_dataset(spark, sample_dir, "bronze_transactions"))
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_build_silver_resolves_columns_by_name_and_overwrites_table(spark, tmp_path):
    path = str(tmp_path / "silver")
    raw_df = make_raw_df(
        spark, {}, {"sending_address": "other", "timestamp": "-62135596800"}
    )
    expected = build_silver(raw_df, path).toArrow()
    reordered_df = raw_df.select(
        lit(1).alias("extra"), *(c.upper() for c in reversed(raw_df.columns))
    )
    build_silver(reordered_df, path)
    assert spark.read.parquet(path).schema == SILVER_SCHEMA
    assert_same_table(spark.read.parquet(path), expected)


def test_build_silver_logs_row_and_flag_counts(spark, tmp_path, caplog):
    raw_df = make_raw_df(
        spark, {"amount": "none"}, {}, {"timestamp": "5", "location_region": "0"}
    )
    with caplog.at_level(logging.INFO, "txlens"):
        build_silver(raw_df, str(tmp_path / "silver"))
    assert (
        f"raw rows: 3; flags before deduplication: {dict(zip(FLAGS, [1, 0, 1]))}"
        in caplog.text
    )
    assert "duplicates removed: 1; rows saved: 2" in caplog.text


def test_invalid_input_fails_before_anything_is_written(spark, tmp_path):
    path = tmp_path / "silver"
    with pytest.raises(InvalidInput, match="no data rows"):
        build_silver(make_raw_df(spark), str(path))
    with pytest.raises(InvalidInput, match="amount, anomaly"):
        build_silver(make_raw_df(spark, {}).drop("amount", "anomaly"), str(path))
    assert not path.exists()
