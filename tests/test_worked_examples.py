"""Query tests with hand-computed results, covering boundaries, ties and null handling."""

import math
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import WATCHLIST_SCHEMA
from tests.support import (
    RAW_DEFAULTS,
    SILVER_DEFAULTS,
    START,
    START_EPOCH,
    arrow_table,
    timestamp_at,
    make_payment,
    collect_tuples,
)
from txlens.catalog import find_query
from txlens.schema import FEED_SCHEMA, RAW_SCHEMA, SILVER_SCHEMA

DAY = 86_400
SCAM = {"transaction_type": "scam"}
_TABLES = {
    "raw": ("bronze_transactions", RAW_DEFAULTS, RAW_SCHEMA),
    "history": ("silver_history", SILVER_DEFAULTS, SILVER_SCHEMA),
    "feed": ("transaction_feed", RAW_DEFAULTS, FEED_SCHEMA),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on rows built from defaults plus per-row overrides."""

    def run_query(query_name: str, watchlist=(), **tables) -> list[tuple]:
        for alias, row_overrides in tables.items():
            table_name, defaults, schema = _TABLES[alias]
            table = arrow_table(
                [defaults | overrides for overrides in row_overrides], schema
            )
            pq.write_table(table, tmp_path / f"{table_name}.parquet")
        entries = [
            {"entry_id": entry_id, **entry} for entry_id, entry in enumerate(watchlist)
        ]
        watchlist_table = pa.Table.from_pylist(entries, WATCHLIST_SCHEMA)
        pq.write_table(watchlist_table, tmp_path / "address_watchlist.parquet")
        return collect_tuples(find_query(query_name)(spark, str(tmp_path)))

    return run_query


def assert_rows(actual, *expected: tuple) -> None:
    def normalize_row(row: tuple) -> tuple:
        return tuple(
            f"{value:.9g}" if type(value) in (int, float) else value for value in row
        )

    assert Counter(map(normalize_row, actual)) == Counter(map(normalize_row, expected))


def date_at(day_offset: int) -> date:
    return START.date() + timedelta(days=day_offset)


def make_raw_row_at(offset: int, **overrides) -> dict:
    return {"timestamp": str(START_EPOCH + offset), **overrides}


def make_sale(receiver, seconds, amount, sender="payer", **overrides) -> dict:
    return make_payment(sender, receiver, seconds, amount, "sale") | overrides


def make_scored_row(score, **overrides) -> dict:
    return {"risk_score": score, **overrides}


def test_flag_counts_before_after(run):
    raw = [
        {"amount": "none"},
        SCAM,
        make_raw_row_at(1, risk_score=None),
        make_raw_row_at(1, risk_score=None),
    ]
    raw.append(make_raw_row_at(2, amount=None, location_region="0"))
    assert_rows(
        run("flag_counts_before_after", raw=raw),
        ("amount", 5, 1, 1, 3, 0, 1),
        ("risk_score", 5, 0, 2, 3, 0, 1),
        ("region", 5, 1, 0, 3, 1, 0),
        ("any", 5, 2, 2, 3, 1, 1),
    )


def test_daily_conformity(run):
    raw = [make_raw_row_at(n) for n in range(9)] + [
        make_raw_row_at(DAY - 1, amount="none", location_region="0")
    ]
    raw += [
        make_raw_row_at(DAY, risk_score="none"),
        make_raw_row_at(DAY, amount=None, **SCAM),
    ]
    raw.append({"timestamp": "soon", "risk_score": "none"})
    assert_rows(
        run("daily_conformity", raw=raw),
        (date_at(0), 10, 10, 1, 0, 1, 1, 90.0, "warning"),
        (date_at(1), 2, 1, 0, 0, 0, 0, 100.0, "ok"),
        (None, 1, 1, 0, 1, 0, 1, 0.0, "critical"),
    )


def test_conformity_cube(run):
    history = [
        {"dq_flag_amount": True, "dq_flag_region": True},
        {"dq_flag_amount": None},
    ]
    rows = run("conformity_cube", history=[*history, {"age_group": None}])
    assert len(rows) == 12
    assert_rows(
        [row for row in rows if row[0] in (3, 6, 7)],
        (3, "Oceania", None, None, 3, 1, 0, 1, 1, 66.67),
        (6, None, None, "25-34", 2, 1, 0, 1, 1, 50.0),
        (6, None, None, None, 1, 0, 0, 0, 0, 100.0),
        (7, None, None, None, 3, 1, 0, 1, 1, 66.67),
    )


def test_gold_row_funnel(run):
    raw = [
        {},
        {},
        make_raw_row_at(1),
        *({"receiving_address": address} for address in "abc"),
    ]
    raw += [make_raw_row_at(2, amount="none", risk_score="none", location_region=None)]
    raw += [make_raw_row_at(3, amount=None, risk_score=None)]
    raw += [make_raw_row_at(4, transaction_type=None, amount="none", risk_score="None")]
    regional_counts = {
        "duplicate": 1,
        "flagged": 1,
        "null_flag": 1,
        "null_score": 1,
        "used": 5,
    }
    receiver_counts = dict.fromkeys(
        ["duplicate", "not_sale", "flagged", "null_flag", "superseded"], 1
    )
    assert_rows(
        run("gold_row_funnel", raw=raw),
        *(("regional_risk", *outcome) for outcome in regional_counts.items()),
        *(
            ("top_receivers", *outcome)
            for outcome in (receiver_counts | {"outranked": 1, "used": 3}).items()
        ),
    )


def test_silent_cast_losses(run):
    raw = [{"amount": text} for text in ("none", "None", "None", "12,5", "NaN", None)]
    raw += [{"login_frequency": text} for text in ("none", "3.7")]
    raw += [{"timestamp": text} for text in ("253402300799", "253402300800")]
    assert_rows(
        run("silent_cast_losses", raw=raw),
        ("amount", "None", 2, 3),
        ("amount", "12,5", 1, 3),
        ("login_frequency", "none", 1, 1),
        ("timestamp", "253402300800", 1, 1),
    )


def test_bronze_column_profile(run):
    raw = [
        {"age_group": text, "anomaly": None}
        for text in ("a", "a", "B", "B", "", "🙂é", None)
    ]
    rows = run("bronze_column_profile", raw=raw)
    assert len(rows) == 13
    assert ("age_group", 1, 4, 0, 2, "B", 2) in rows
    assert ("anomaly", 7, 0, None, None, None, None) in rows


def test_address_spelling_variants(run):
    canonical = "0x" + "a" * 40
    consistent = "0x" + "b" * 40
    parties = [
        (canonical, canonical.upper()),
        (f" {canonical}", consistent),
        (consistent[:-1], consistent[:-1]),
        ("É\t", None),
    ]
    raw = [
        {"sending_address": sender, "receiving_address": receiver}
        for sender, receiver in parties
    ]
    assert_rows(
        run("address_spelling_variants", raw=raw),
        (canonical, True, 3, 3, f" {canonical}", 1),
        (consistent[:-1], False, 1, 2, consistent[:-1], 2),
        ("É\t", False, 1, 1, "É\t", 1),
    )


def test_duplicate_conflicts(run):
    raw = [make_raw_row_at(0, amount="NaN")] * 2 + [
        make_raw_row_at(1),
        make_raw_row_at(1, **SCAM),
        make_raw_row_at(1, **SCAM),
    ]
    raw += [
        make_raw_row_at(2, **SCAM),
        make_raw_row_at(2, transaction_type="phishing", amount=None),
        make_raw_row_at(3),
    ]
    assert_rows(
        [
            (row[2] - START_EPOCH, *row[3:])
            for row in run("duplicate_conflicts", raw=raw)
        ],
        (0, 2, 1, "", "sale", "identical"),
        (1, 3, 2, "transaction_type", "scam", "fraud_priority"),
        (2, 2, 2, "amount,dq_flag_amount,transaction_type", "scam", "tie_break"),
    )


def test_feed_lateness(run):
    events = [
        make_raw_row_at(-delay) for delay in (-1, 0, 3_600, 3_601, DAY, DAY + 1)
    ] + [{"timestamp": "x"}]
    feed = [
        {"message_id": n, "received_at": timestamp_at(0.9), **event}
        for n, event in enumerate(events)
    ]
    assert_rows(
        run("feed_lateness", feed=feed + feed[:2]), (date_at(0), 7, 2, 1, 1, 2, 2, 1, 2)
    )


def test_top_receivers_by_region(run):
    history = [
        make_sale("a", 0, 99.0),
        make_sale("a", 1, 5.0),
        make_sale("a", 1, 4.0),
        make_sale("a", None, 98.0),
    ]
    history += [
        make_sale("b", 0, 5.0),
        make_sale(None, 0, 5.0),
        make_sale("c", 0, math.nan),
        make_sale("d", 0, None),
    ]
    history += [
        make_sale("a", 2, 97.0, dq_flag_region=None),
        make_sale("a", 0, None, location_region=None),
    ]
    assert_rows(
        run("top_receivers_by_region", history=history),
        ("Oceania", 1, "c", math.nan, timestamp_at(0)),
        ("Oceania", 2, "a", 5.0, timestamp_at(1)),
        ("Oceania", 3, "b", 5.0, timestamp_at(0)),
        (None, 1, "a", None, timestamp_at(0)),
    )


def test_receiver_concentration(run):
    sales = [("b", 0.125), ("b", 0.125), ("a", 0.25), ("a", 0.01), ("c", 0.52)]
    sales += [("x", 0.009), ("x", 1e12), (None, 5.0)]
    assert_rows(
        run(
            "receiver_concentration",
            history=[make_sale(receiver, 0, amount) for receiver, amount in sales],
        ),
        ("c", 1, Decimal("0.52"), 1, 0.5),
        ("a", 2, Decimal("0.26"), 2, 0.75),
        ("b", 2, Decimal("0.26"), 3, 1.0),
    )


def test_regional_risk_trend(run):
    scores = [(0, 10.0), (0, 10.0), (6, 20.0), (7, 40.0), (7, math.nan)]
    history = [
        make_scored_row(score, timestamp=timestamp_at(day * DAY))
        for day, score in scores
    ]
    history += [{"timestamp": None}, {"dq_flag_region": None}]
    assert_rows(
        run("regional_risk_trend", history=history),
        ("Oceania", date_at(0), 2, 10.0, 10.0, None),
        ("Oceania", date_at(6), 1, 20.0, 13.3333, None),
        ("Oceania", date_at(7), 1, 40.0, 30.0, 20.0),
    )


def test_risk_segment_rollup(run):
    history = [
        make_scored_row(1.0, **SCAM),
        make_scored_row(1.0001, sending_address=None),
        {"dq_flag_region": None},
    ]
    assert_rows(
        run(
            "risk_segment_rollup",
            history=[*history, make_scored_row(math.inf, anomaly=None)],
        ),
        (0, None, None, None, 3, 1, 1, 1.0001),
        (1, "Oceania", None, None, 3, 1, 1, 1.0001),
        (2, "Oceania", "25-34", None, 3, 1, 1, 1.0001),
        (3, "Oceania", "25-34", "low_risk", 2, 1, 1, 1.0001),
        (3, "Oceania", "25-34", None, 1, 1, 0, None),
    )


def test_risk_score_quantiles(run):
    history = [
        make_scored_row(score) for score in (0.0, 0.0, 10.0, 110.0, math.nan, None)
    ]
    history += [
        make_scored_row(7.0, location_region=None),
        make_scored_row(500.0, dq_flag_risk_score=None),
    ]
    assert_rows(
        run("risk_score_quantiles", history=history),
        ("Oceania", 4, 0.0, 5.0, 80.0, 107.0, 110.0),
        (None, 1, 7.0, 7.0, 7.0, 7.0, 7.0),
    )


def test_score_threshold_curve(run):
    history = [
        make_scored_row(9.0, **SCAM),
        make_scored_row(5.0, **SCAM),
        make_scored_row(5.0, transaction_type=None),
    ]
    history += [
        make_scored_row(1.0),
        make_scored_row(math.nan),
        make_scored_row(3.0, dq_flag_risk_score=None),
    ]
    assert_rows(
        run("score_threshold_curve", history=history),
        (9.0, 1, 1, 1.0, 0.5, 0.0),
        (5.0, 3, 2, 2 / 3, 1.0, 0.5),
        (1.0, 4, 2, 0.5, 1.0, 1.0),
    )


def test_address_profile(run):
    history = [
        make_payment("a", "a", 5, 1.0) | make_scored_row(10.0),
        make_payment("a", "b", 9, 2.0, "scam"),
    ]
    history += [
        make_payment("b", "a", None, -4.0) | make_scored_row(math.nan),
        make_payment(None, "a", 1, math.nan),
    ]
    assert_rows(
        run("address_profile", history=history),
        ("a", 2, 3, 3.0, 1.0, 1, 1, 0, 25.625, timestamp_at(1), timestamp_at(9)),
        ("b", 1, 1, 0.0, 2.0, 1, 0, 1, None, timestamp_at(9), timestamp_at(9)),
    )


def test_address_daily_balance(run):
    history = [make_payment("a", "b", DAY - 1, 0.995), make_payment("a", "a", DAY, 3.0)]
    history += [
        make_payment("a", None),
        make_payment("a", "b", None),
        make_payment("a", "b", 0, 0.009),
    ]
    rows = sorted(run("address_daily_balance", history=history))
    assert rows == [
        ("a", date_at(0), 0, 1, -1),
        ("a", date_at(1), 3, 3, -1),
        ("b", date_at(0), 1, 0, 1),
    ]


def test_approx_heavy_receivers(run):
    addresses = ["hot"] * 4 + [
        "HOT",
        *map(str, range(1_995)),
        None,
        None,
        None,
        None,
        None,
    ]
    rows = run(
        "approx_heavy_receivers",
        raw=[{"receiving_address": address} for address in addresses],
    )
    assert rows == [("hot", 4, 2_000)]


def test_sender_velocity(run):
    payments = [
        (0, 1.0),
        (0, 2.0),
        (3_599, math.nan),
        (3_600, 4.0),
        (DAY, 8.0),
        (DAY + 1, -1.0),
    ]
    history = [
        make_payment("a", "b", *row)
        for row in [*payments, (9 * DAY, 16.0), (None, 1.0)]
    ]
    assert_rows(
        run("sender_velocity", history=history),
        ("a", timestamp_at(0), 2, 2, 3.0, None),
        ("a", timestamp_at(3_599), 3, 3, 3.0, 3_599),
        ("a", timestamp_at(3_600), 2, 4, 7.0, 1),
        ("a", timestamp_at(DAY), 1, 3, 12.0, DAY - 3_600),
        ("a", timestamp_at(DAY + 1), 2, 4, 12.0, 1),
        ("a", timestamp_at(9 * DAY), 1, 1, 16.0, 8 * DAY - 1),
    )


def test_amount_outliers(run):
    baseline = [1.0, 99.0, 99.0, 99.0, 99.0, 101.0, 101.0, 101.0, 105.18]
    amounts = {
        "a": [*baseline, 105.2],
        "few": [*baseline[1:], 1e6, math.nan],
        "flat": [5.0] * 9 + [1e6],
    }
    history = [
        make_payment(sender, None, None, amount)
        for sender in amounts
        for amount in amounts[sender]
    ]
    rows = run("amount_outliers", history=history)
    assert_rows(rows, ("a", None, None, 105.2, 100.0, 1.0, 0.6745 * 5.2))


def test_region_hops(run):
    events = [
        (0, "b"),
        (0, "B"),
        (0, "B"),
        (9, None),
        (3_600, "c"),
        (7_201, "d"),
        (7_202, "d"),
    ]
    history = [
        {"timestamp": timestamp_at(seconds), "location_region": region}
        for seconds, region in events
    ]
    assert_rows(
        run(
            "region_hops",
            history=[*history, {"timestamp": timestamp_at(5), "dq_flag_region": None}],
        ),
        ("payer", timestamp_at(0), "b", "B", 0),
        ("payer", timestamp_at(3_600), "c", "b", 3_600),
    )


def test_round_trip_sales(run):
    sales = [("b", "a", 0, 1.0), ("a", "b", DAY, 2.0), ("a", "b", 9 * DAY, math.nan)]
    sales += [("c", "d", 0, 1.0), ("d", "c", DAY + 1, 1.0), ("d", "c", None, 1.0)]
    sales += [("e", "f", 5, None), ("f", "e", 5, -1.0), ("g", "g", 0, 1.0)]
    history = [
        make_sale(receiver, *rest, sender=sender) for sender, receiver, *rest in sales
    ]
    rows = run("round_trip_sales", history=history)
    assert_rows(rows, ("a", "b", DAY, 2, 1, 3.0), ("e", "f", 0, 1, 1, 0.0))


def test_watchlist_screening(run):
    watchlist = [
        {
            "address": " A ",
            "listed_at": timestamp_at(10),
            "delisted_at": timestamp_at(20),
        },
        {"address": "a"},
        {
            "address": "a",
            "listed_at": timestamp_at(20),
            "delisted_at": timestamp_at(10),
        },
        {"address": None},
    ]
    history = [
        make_payment("a", None, 9, 1.0),
        make_payment("a", "A", 10, 2.0),
        make_payment("a", "b", None),
    ]
    history += [make_payment("b", "a", 19, math.nan), make_payment("b", "a", 20, 4.0)]
    assert_rows(
        run("watchlist_screening", watchlist, history=history),
        (0, 1, 2, 2.0, 2.0, timestamp_at(19)),
        (1, 2, 3, 3.0, 6.0, timestamp_at(20)),
        (2, 0, 0, 0.0, 0.0, None),
        (3, 0, 0, 0.0, 0.0, None),
    )


def test_load_drift(run):
    # The bin edges are 1 and 2. A value on an edge goes in the lower bin; NaN is binned with null.
    history = [{"amount": 1.0}, {"amount": 2.0}]
    raw = [
        make_raw_row_at(n, amount=text, anomaly=None)
        for n, text in enumerate(["2", "1.5", "NaN", None])
    ]
    rows_by_column = {
        row[0]: row for row in run("load_drift", history=history, raw=raw)
    }

    def compute_psi(*bin_shares):
        return sum((new - old) * math.log(new / old) for old, new in bin_shares)

    assert_rows(
        [rows_by_column["amount"], rows_by_column["anomaly"]],
        ("amount", 3, compute_psi((2 / 5, 1 / 7), (2 / 5, 3 / 7), (1 / 5, 3 / 7))),
        ("anomaly", 2, compute_psi((3 / 4, 1 / 6), (1 / 4, 5 / 6))),
    )


def test_silver_retention(run):
    cutoff = (datetime(2025, 3, 1, tzinfo=timezone.utc) - START).total_seconds()
    history = [
        make_sale("a", cutoff, 1.0),
        make_sale("a", cutoff - 1, 1.0),
        make_sale("a", None, 1.0),
    ]
    history += [make_sale(None, cutoff - 2, 1.0)] * 2
    history.append(make_sale(None, cutoff - 1, 1.0, dq_flag_amount=None))
    history.append(make_sale("b", cutoff - 1, 1.0, sender="Listed"))
    assert_rows(
        run("silver_retention", [{"address": " listed"}] * 2 + [{}], history=history),
        (None, "undated", 1),
        (date(2025, 3, 1), "recent", 1),
        (date(2025, 2, 28), "held", 1),
        (date(2025, 2, 28), "latest_sale", 2),
        (date(2025, 2, 28), "expired", 2),
    )


def test_investigation_queue(run):
    history = [make_sale("a", 0, 1.0, sender="b"), make_sale("b", 9, 50.0, sender="a")]
    sender_regions = [("b", "Asia"), *(("c", region) for region in "wxyz")]
    history += [
        make_payment(sender, None, 1) | {"location_region": region}
        for sender, region in sender_regions
    ]
    assert_rows(
        run("investigation_queue", history=history),
        ("b", 2, "region_hops,round_trip_sales", 2, 1),
        ("c", 3, "region_hops", 1, 2),
        ("a", 1, "round_trip_sales", 1, 3),
    )
