"""Tests for the two Gold tables and for publishing Silver."""

import logging
import math
import random

import pytest

from tests.support import (
    assert_matches_definition,
    assert_same_table,
    timestamp_at,
    make_payment,
    get_physical_plan,
    session_settings,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.plans import gold, publish, queries
from txlens.schema import SILVER_SCHEMA
from txlens.sources.tables import read_dataset


def make_scored_row(region, score, **flags):
    return {"location_region": region, "risk_score": score, **flags}


def make_sale(receiver, seconds, amount, **overrides):
    return {**make_payment("payer", receiver, seconds, amount, "sale"), **overrides}


@pytest.mark.parametrize(
    "query",
    [
        queries.regional_risk,
        queries.top_receivers,
        queries.latest_sale_per_receiver,
        queries.flag_quarantine,
        queries.named_silver_publish,
    ],
)
def test_query_matches_sql_definition(spark, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_regions_are_ordered_by_rounded_mean(spark):
    silver_df = make_silver_df(
        spark,
        *(make_scored_row("thirds", score) for score in (1.0, 1.0, 2.0, None)),
        make_scored_row("unscored", None),
        make_scored_row("tie b", 7.00004),
        make_scored_row("tie a", 7.0),
        make_scored_row(None, 7.0),
        make_scored_row("half", 9.00005),
    )
    assert collect_tuples(gold.mean_risk_by_region(silver_df)) == [
        ("half", 9.0001),
        ("tie a", 7.0),
        ("tie b", 7.0),
        (None, 7.0),
        ("thirds", 1.3333),
        ("unscored", None),
    ]


def test_mean_rounds_half_up_regardless_of_row_order(spark):
    rng = random.Random(4)
    hundredths = [rng.randrange(10_000) for _ in range(199)]
    scores = [value / 100 for value in (*hundredths, 1_000_001 - sum(hundredths))]
    rows = [
        make_scored_row(str(n), score)
        for n in range(20)
        for score in rng.sample(scores, 200)
    ]
    means_df = gold.mean_risk_by_region(make_silver_df(spark, *rows))
    assert values(means_df, "avg_risk_score") == [50.0001] * 20


def test_mean_preserves_extreme_and_non_finite_scores(spark):
    scores = [math.nan, math.inf, 1e308, -math.inf]
    silver_df = make_silver_df(
        spark, *(make_scored_row(str(score), score) for score in scores)
    )
    means = values(gold.mean_risk_by_region(silver_df), "avg_risk_score")
    assert means == pytest.approx(scores, nan_ok=True)


def test_only_score_and_region_flags_exclude_rows_from_mean(spark):
    silver_df = make_silver_df(
        spark,
        make_scored_row("kept", 1.0, dq_flag_amount=True),
        make_scored_row("bad score", 2.0, dq_flag_risk_score=True),
        make_scored_row("bad region", 3.0, dq_flag_region=True),
        make_scored_row("unknown", 4.0, dq_flag_region=None),
    )
    assert collect_tuples(gold.mean_risk_by_region(silver_df)) == [("kept", 1.0)]


def test_selects_latest_valid_sale_rather_than_largest(spark):
    silver_df = make_silver_df(
        spark,
        make_sale("shop", None, 9999.0),
        make_sale("shop", 1, 900.0),
        make_sale("shop", 2, 4.0),
        make_sale("shop", 2, 5.0),
        make_sale("shop", 3, 800.0, transaction_type="purchase"),
        make_sale("shop", 4, 700.0, dq_flag_amount=True),
        make_sale("shop", 5, 600.0, dq_flag_amount=None),
    )
    assert collect_tuples(gold.latest_sales(silver_df)) == [
        ("shop", 5.0, timestamp_at(2))
    ]


def test_unflagged_sale_with_null_amount_supersedes_older_sales(spark):
    silver_df = make_silver_df(
        spark,
        make_sale("a", 1, 900.0),
        make_sale("a", 2, None),
        make_sale("b", 1, -1.0),
    )
    assert collect_tuples(gold.largest_latest_sales(silver_df)) == [
        ("b", -1.0, timestamp_at(1)),
        ("a", None, timestamp_at(2)),
    ]


def test_nan_ranks_first_and_ties_do_not_extend_top_three(spark):
    tied_sales = [
        make_sale(receiver, 1, 5.0, dq_flag_region=True)
        for receiver in (None, "c", "b", "a")
    ]
    silver_df = make_silver_df(spark, *tied_sales, make_sale("z", 1, math.nan))
    assert values(gold.largest_latest_sales(silver_df), "receiving_address") == [
        "z",
        "a",
        "b",
    ]
    assert gold.largest_latest_sales(silver_df, k=5).count() == 5


def test_gold_jobs_accept_views_with_only_required_columns(spark, tmp_path, caplog):
    silver_df = make_silver_df(spark, {}, {})
    risk_columns = [
        "location_region",
        "risk_score",
        "dq_flag_risk_score",
        "dq_flag_region",
    ]
    sale_columns = [*gold.SALE_COLUMNS, "transaction_type", "dq_flag_amount"]
    silver_df.select(risk_columns).createOrReplaceTempView("scores")
    silver_df.select(sale_columns).createOrReplaceTempView("sales")
    with caplog.at_level(logging.INFO, "txlens"):
        risk_df = gold.publish_regional_risk(spark, "scores", str(tmp_path / "risk"))
        top_receivers_df = gold.publish_top_receivers(
            spark, "sales", (tmp_path / "top").as_uri()
        )
    assert collect_tuples(risk_df) == [("Oceania", 41.25)]
    assert collect_tuples(top_receivers_df) == [("shop", 12.5, timestamp_at(0))]
    assert caplog.text.count("Silver rows: 2") == 2


def test_gold_plans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    history_df = read_dataset(spark, sample_dir, "silver_history")
    risk_plan = get_physical_plan(gold.mean_risk_by_region(history_df))
    top_receivers_plan = get_physical_plan(gold.largest_latest_sales(history_df))
    assert "partial_sum" in risk_plan and "partial_count" in risk_plan
    assert "Not(EqualTo(dq_flag_region,true))" in risk_plan
    assert "EqualTo(transaction_type,sale)" in top_receivers_plan
    assert "TakeOrderedAndProject" in top_receivers_plan
    assert "WindowGroupLimit" in top_receivers_plan.split("Exchange")[1]
    assert "sending_address" not in risk_plan + top_receivers_plan


def test_republishing_overwrites_all_day_partitions(spark, tmp_path):
    uri = (tmp_path / "published").as_uri()
    replacement_df = make_silver_df(
        spark, {"timestamp": timestamp_at(86_400)}, {"timestamp": None}
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        publish.publish_to_catalog(make_silver_df(spark, {}), uri, "published")
        publish.publish_to_catalog(replacement_df, uri, "published")
    assert_same_table(
        spark.newSession().table("published"), publish.with_event_day(replacement_df)
    )
    assert (tmp_path / "published" / "event_day=2025-03-07").is_dir()
    assert not (tmp_path / "published" / "event_day=2025-03-06").exists()


def test_publishing_refuses_to_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="managed table"):
        publish.publish_to_catalog(
            make_silver_df(spark, {}), str(tmp_path / "table"), "managed"
        )
    assert spark.table("managed").count() == 3


def test_quarantine_overwrites_all_three_tables_even_when_one_is_empty(spark, tmp_path):
    root = str(tmp_path / "split")
    publish.quarantine_flagged(make_silver_df(spark, {"dq_flag_amount": True}), root)
    publish.quarantine_flagged(
        make_silver_df(spark, {}, {}, {"dq_flag_region": None}), root
    )
    for destination, count in {"clean": 2, "flagged": 0, "undecided": 1}.items():
        output_df = spark.read.parquet(f"{root}/destination={destination}")
        assert (output_df.schema, output_df.count()) == (SILVER_SCHEMA, count)
