"""Tests for the fraud detection queries."""

import hashlib
import itertools
import random

import pytest

from tests.executions import executions
from tests.support import (
    assert_matches_definition,
    assert_same_table,
    timestamp_at,
    make_payment,
    run_sql,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.definitions import sql_definition
from txlens.detection import (
    attribute_rules,
    blocklist,
    bursts,
    flows,
    investigation,
    queries,
    senders,
    shared_victims,
)
from txlens.sources.tables import read_dataset

SQL_DEFINED_QUERIES = [
    queries.sender_velocity,
    queries.amount_outliers,
    queries.region_hops,
    queries.fan_in_bursts,
    queries.pass_through_payments,
    queries.round_trip_sales,
    queries.watchlist_screening,
    queries.fraud_attribute_rules,
    queries.similar_receivers,
    queries.dormant_reactivations,
    queries.blocklist_backtest,
    queries.investigation_queue,
]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, spread, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


@pytest.mark.parametrize("max_rows", [3, 50])
def test_outliers_are_unchanged_when_skewed_senders_are_split(
    spark, spread, awkward_dir, max_rows
):
    history_df = read_dataset(spark, awkward_dir, "silver_history")
    expected = run_sql(sql_definition("amount_outliers"), awkward_dir)
    assert expected.num_rows > 0
    assert_same_table(senders.outlying_amounts(history_df, max_rows), expected)


def test_sender_expires_from_burst_window_after_exactly_one_hour(spark):
    rows = []
    for receiver, last_offset in {"inside": 3_599, "outside": 3_600}.items():
        rows += [
            make_payment("first", receiver, -100, kind="scam"),
            make_payment("second", receiver, 1),
        ]
        rows += [
            make_payment("second", receiver, 2),
            make_payment("third", receiver, last_offset - 100),
        ]
    peaks_df = bursts.fan_in_peaks(make_silver_df(spark, *rows), min_senders=3)
    assert collect_tuples(peaks_df) == [("inside", timestamp_at(3_499), 3, 1)]


def test_forwarded_payment_matches_only_latest_strictly_earlier_receipt(spark):
    silver_df = make_silver_df(
        spark,
        make_payment("old", "mule", 0, 500.0),
        make_payment("b", "mule", 10, 100.0),
        make_payment("a", "mule", 10, 100.0),
        make_payment("mule", "same second", 10, 100.0),
        make_payment("mule", "older receipt", 11, 500.0),
        make_payment("mule", "too little", 11, 89.99),
        make_payment("mule", "just in", 3_610, 89.995),
        make_payment("mule", "too late", 3_611, 100.0),
    )
    forwarded_df = flows.forwarded_payments(silver_df)
    assert collect_tuples(forwarded_df, "receiving_address", "source_address") == [
        ("just in", "a")
    ]


def test_reactivation_requires_dormancy_and_new_max_amount(spark):
    cases = {"woken": (15, 10.01), "too soon": (14, 500.0), "as usual": (40, 10.0)}
    rows = [make_payment(sender, "shop", 0, 10.0) for sender in cases]
    rows += [
        make_payment(sender, "shop", day * 86_400, amount)
        for sender, (day, amount) in cases.items()
    ]
    reactivations_df = senders.find_reactivations(make_silver_df(spark, *rows))
    assert collect_tuples(reactivations_df, "sending_address", "silent_days") == [
        ("woken", 14)
    ]


def test_blocklist_blocks_only_payments_after_reaction_time(spark):
    fraud_rows = (
        make_payment("victim", "thief", seconds, 5.0, "scam")
        for seconds in (0, 0, 60, 61)
    )
    legitimate_rows = (
        make_payment("payer", receiver, seconds, 2.0)
        for receiver in ("thief", "shop")
        for seconds in (-9, 99)
    )
    outcomes_df = blocklist.backtest(
        make_silver_df(spark, *fraud_rows, *legitimate_rows), reactions=[0, 60]
    )
    assert collect_tuples(outcomes_df) == [
        (0, 2, 10, 1, 2, 0.5),
        (60, 1, 5, 1, 2, 0.25),
    ]


def test_lift_threshold_is_inclusive_and_no_fraud_yields_no_rules(spark):
    fraud_row = {"age_group": "65+", "transaction_type": "scam"}
    rules_df = attribute_rules.mine_fraud_rules(make_silver_df(spark, fraud_row, {}))
    assert collect_tuples(rules_df, "age_group", "lift") == [("65+", 2.0)] * 16
    assert (
        values(attribute_rules.mine_fraud_rules(make_silver_df(spark, {}, {})), "lift")
        == []
    )


def test_finds_all_similar_pairs_when_every_receiver_shares_a_victim(spark, spread):
    rng = random.Random(3)
    victims_by_receiver = {
        f"r{i:03}": {"exchange", *map(str, rng.sample(range(40), rng.randint(1, 14)))}
        for i in range(120)
    }
    rows = [
        make_payment(v, receiver, kind="scam")
        for receiver, victims in victims_by_receiver.items()
        for v in victims
    ]
    expected = [
        (
            a,
            b,
            len(victims_a & victims_b),
            len(victims_a & victims_b) / len(victims_a | victims_b),
        )
        for (a, victims_a), (b, victims_b) in itertools.combinations(
            victims_by_receiver.items(), 2
        )
        if min(len(victims_a), len(victims_b)) >= 3
        and 10 * len(victims_a & victims_b) >= 3 * len(victims_a | victims_b)
    ]
    assert any(similarity == 0.3 for *_, similarity in expected)
    assert (
        sorted(
            collect_tuples(
                shared_victims.find_similar_pairs(make_silver_df(spark, *rows))
            )
        )
        == expected
    )


def test_shuffle_size_is_bounded_for_payments_without_alerts(spark, spread):
    # These addresses are synthetic test data.
    addresses = [
        "0x" + hashlib.sha256(str(n).encode()).hexdigest()[:40] for n in range(40_000)
    ]
    rows = (
        make_payment(addresses[2 * n], addresses[2 * n + 1], 97 * n)
        for n in range(20_000)
    )
    silver_df = make_silver_df(spark, *rows)
    with executions(spark) as stats:
        assert collect_tuples(investigation.generate_alerts(silver_df)) == []
    assert stats.bytes_shuffled < 800 * 20_000
