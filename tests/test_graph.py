"""Tests for the graph algorithms, checked against plain Python reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.executions import executions
from tests.support import (
    assert_matches_definition,
    assert_same_table,
    make_payment,
    collect_dicts,
    session_settings,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.graph import (
    attribution,
    chains,
    communities,
    components,
    queries,
    rank,
    reach,
)
from txlens.schema import FRAUD_TYPES
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import read_dataset


def history(spark, data_dir):
    return read_dataset(spark, data_dir, "silver_history")


def collect_payments(silver_df, *columns):
    """Collect (sender, receiver, *columns) tuples, excluding null addresses and self-payments."""
    rows = collect_tuples(silver_df, "sending_address", "receiving_address", *columns)
    return [row for row in rows if None not in row[:2] and row[0] != row[1]]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def find_reachable(start, adjacency):
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def modularity(edges, membership):
    volumes = Counter(membership[vertex] for edge in edges for vertex in edge)
    internal_edge_count = sum(membership[a] == membership[b] for a, b in edges)
    return internal_edge_count / len(edges) - sum(
        (v / 2 / len(edges)) ** 2 for v in volumes.values()
    )


def reference_louvain(edges):
    """Run sequential Louvain: move vertices until convergence, then aggregate and recurse."""
    adjacency = defaultdict(Counter)
    for a, b in edges:
        adjacency[a][b] += 1
        adjacency[b][a] += 1
    membership = {v: v for v in adjacency}
    volumes = {v: adjacency[v].total() for v in adjacency}
    moved = True
    while moved:
        moved = False
        for vertex, neighbors in adjacency.items():
            community_weights, degree, old_community = (
                Counter({membership[vertex]: 0}),
                neighbors.total(),
                membership[vertex],
            )
            for neighbor, weight in neighbors.items():
                community_weights[membership[neighbor]] += weight * (neighbor != vertex)
            volumes[old_community] -= degree
            membership[vertex] = max(
                community_weights,
                key=lambda c: community_weights[c] * 2 * len(edges)
                - degree * volumes[c],
            )
            volumes[membership[vertex]] += degree
            moved |= membership[vertex] != old_community
    if len(set(membership.values())) == len(membership):
        return membership
    parent_membership = reference_louvain(
        [(membership[a], membership[b]) for a, b in edges]
    )
    return {
        vertex: parent_membership[community] for vertex, community in membership.items()
    }


@pytest.fixture
def saved(monkeypatch):
    """Return a list that records every DataFrame passed to `ScratchTables.save`."""
    tables, original_save = [], ScratchTables.save
    monkeypatch.setattr(
        ScratchTables,
        "save",
        lambda self, df: tables.append(df) or original_save(self, df),
    )
    return tables


@pytest.mark.parametrize(
    "query",
    [queries.payment_triangles, queries.fraud_funds_trace, queries.forwarding_chains],
)
def test_query_matches_sql_definition(spark, any_dir, query):
    assert_matches_definition(spark, query, any_dir)


def test_fraud_rings_match_connected_components(spark, any_dir):
    rows = collect_payments(history(spark, any_dir), "transaction_type")
    edges = {(a, b) for a, b, kind in rows if kind in FRAUD_TYPES}
    adjacency = build_adjacency(edges | {(b, a) for a, b in edges})
    receivers = {b for _, b in edges}
    rings = {address: find_reachable(address, adjacency) for address in list(adjacency)}
    expected = [
        (a, min(ring), len(ring), len(ring & receivers)) for a, ring in rings.items()
    ]
    assert sorted(collect_tuples(queries.fraud_rings(spark, any_dir))) == sorted(
        expected
    )


def expected_strong_components(silver_df):
    edges = {
        (a, b)
        for a, b, kind in collect_payments(silver_df, "transaction_type")
        if kind == "sale"
    }
    successors = build_adjacency(edges)
    predecessors = build_adjacency((b, a) for a, b in edges)
    scc_by_address = {
        a: find_reachable(a, successors) & find_reachable(a, predecessors)
        for a in list(successors)
    }
    return sorted(
        (
            address,
            min(scc),
            len(scc),
            sum(len(successors[member] & scc) for member in scc),
        )
        for address, scc in scc_by_address.items()
        if len(scc) > 1
    )


def test_circular_groups_match_strongly_connected_components(spark, any_dir):
    expected = expected_strong_components(history(spark, any_dir))
    assert (
        sorted(collect_tuples(queries.circular_flow_groups(spark, any_dir))) == expected
    )


def test_cycles_joined_by_one_way_bridges_are_separate_components(spark):
    edges = [(f"{n}:{i}", f"{n}:{(i + 1) % 3}") for n in range(12) for i in range(3)]
    for n in range(11):
        edges += [(f"{n}:0", f"bridge {n}"), (f"bridge {n}", f"{n + 1}:1")]
    silver_df = make_silver_df(
        spark, *(make_payment(a, b, kind="sale") for a, b in edges)
    )
    assert sorted(
        collect_tuples(components.circular_groups(silver_df))
    ) == expected_strong_components(silver_df)


@pytest.mark.parametrize(
    ("job", "kind"), [(components.rings, "scam"), (components.circular_groups, "sale")]
)
def test_long_cycle_converges_in_few_iterations(spark, saved, job, kind):
    size = 3_000
    cycle_rows = (
        make_payment(f"{n:04}", f"{(n + 1) % size:04}", kind=kind) for n in range(size)
    )
    components_df = job(make_silver_df(spark, *cycle_rows)).drop("address")
    assert collect_tuples(components_df) == [("0000", size, size)] * size
    assert len(saved) < 50


def test_every_hop_in_long_chain_is_traced_to_origin(spark):
    chain_rows = (
        make_payment(f"mule {n}", f"mule {n + 1}", n * 60, 1_000.0 - n)
        for n in range(71)
    )
    traced_df = chains.trace_chains(make_silver_df(spark, *chain_rows))
    actual = sorted(
        collect_tuples(
            traced_df, "hops", "sending_address", "origin_address", "origin_amount"
        )
    )
    assert actual == [(n, f"mule {n}", "mule 0", 1_000) for n in range(1, 71)]


def test_hop_distances_match_breadth_first_search(spark, any_dir):
    def normalize(address):
        return address.strip(" ").encode().lower()

    entries = values(read_dataset(spark, any_dir, "address_watchlist"), "address")
    watchlist = {normalize(address) for address in entries if address is not None}
    edges = collect_tuples(
        history(spark, any_dir), "sending_address", "receiving_address"
    )
    frontier = {
        a: a
        for edge in edges
        for a in edge
        if a is not None and normalize(a) in watchlist
    }
    successors, expected = (
        build_adjacency(edge for edge in edges if None not in edge),
        {},
    )
    for hops in itertools.count():
        if not frontier:
            break
        expected |= {
            address: (address, hops, origin) for address, origin in frontier.items()
        }
        candidates = sorted(
            ((origin, b) for a, origin in frontier.items() for b in successors[a]),
            reverse=True,
        )
        frontier = {
            address: origin for origin, address in candidates if address not in expected
        }
    actual = collect_tuples(queries.watchlist_hop_distance(spark, any_dir))
    assert sorted(actual) == sorted(expected.values())


def test_late_bfs_iterations_shuffle_only_the_frontier(spark):
    def count_shuffled_rows(chain_length: int) -> int:
        fan_out_rows = [make_payment("listed", f"fan {n}") for n in range(5_000)]
        chain_rows = [
            make_payment(f"fan {-n}", f"fan {-n - 1}") for n in range(chain_length)
        ]
        watchlist_df = spark.range(1).select(lit("listed").alias("address"))
        with executions(spark) as stats:
            hops_df = reach.hops_from_watchlist(
                make_silver_df(spark, *fan_out_rows, *chain_rows), watchlist_df
            )
        assert sorted(values(hops_df, "hops")) == [
            0,
            *[1] * 5_000,
            *range(2, chain_length + 2),
        ]
        return stats.rows_shuffled

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert count_shuffled_rows(17) - count_shuffled_rows(1) < 200


def solve_exact_pagerank(silver_df):
    edges = [
        row
        for row in collect_payments(silver_df, "amount")
        if row[2] and 0 < row[2] < math.inf
    ]
    index = {
        a: n for n, a in enumerate({vertex for edge in edges for vertex in edge[:2]})
    }
    flows = np.zeros((len(index), len(index)))
    for sender, receiver, amount in edges:
        flows[index[receiver], index[sender]] += amount
    flows[:, flows.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * flows / flows.sum(axis=0)
    return dict(
        zip(
            index, np.linalg.solve(coefficients, np.full(len(index), 0.15) / len(index))
        )
    )


def test_ranks_match_exact_pagerank_solution(spark, any_dir):
    ranks = dict(collect_tuples(queries.address_flow_rank(spark, any_dir)))
    assert ranks == pytest.approx(
        solve_exact_pagerank(history(spark, any_dir)), rel=0.001
    )
    assert sum(ranks.values()) == pytest.approx(1 if ranks else 0)


def test_ranks_are_unchanged_when_skewed_senders_are_sharded(spark, awkward_dir):
    silver_df = history(spark, awkward_dir)
    ranks = dict(collect_tuples(rank.compute_flow_ranks(silver_df, edges_per_shard=5)))
    assert ranks == pytest.approx(solve_exact_pagerank(silver_df), rel=0.001)


def test_ranks_are_scale_invariant_even_when_amount_sum_overflows(spark):
    def make_graph_df(scale):
        edges = [("a", "b", 1), ("a", "b", 1), ("a", "c", 1.5), ("b", "c", 1)]
        return make_silver_df(
            spark, *(make_payment(a, b, 0, weight * scale) for a, b, weight in edges)
        )

    ranks = dict(collect_tuples(rank.compute_flow_ranks(make_graph_df(1e308))))
    assert ranks == pytest.approx(solve_exact_pagerank(make_graph_df(1.0)), rel=0.001)


def test_recovers_planted_communities_despite_shared_hub(spark):
    rng = random.Random(2)
    groups = [[f"{group}:{member}" for member in range(12)] for group in "abcde"]
    edges = [pair for group in groups for pair in itertools.combinations(group, 2)]
    edges += [(member, "exchange") for group in groups for member in group]
    edges += [
        tuple(rng.choice(group) for group in rng.sample(groups, 2)) for _ in range(15)
    ]
    communities_df = communities.trading_communities(
        make_silver_df(spark, *(make_payment(*e) for e in edges))
    )
    membership = dict(collect_tuples(communities_df, "address", "community_id"))
    assert [{membership[member] for member in group} for group in groups] == [
        {g[0]} for g in groups
    ]


def test_communities_are_independent_of_shuffle_partition_count(spark, spread):
    cycle_df = make_silver_df(
        spark, *(make_payment(str(n), str((n + 1) % 30)) for n in range(30))
    )
    memberships = []
    for num_partitions in ("1", "3"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            communities_df = communities.trading_communities(cycle_df)
            memberships.append(
                dict(collect_tuples(communities_df, "address", "community_id"))
            )
    assert memberships[0] == memberships[1] and len(set(memberships[0].values())) > 1


def test_communities_cover_all_vertices_and_report_payment_metrics(spark, any_dir):
    rows = collect_payments(history(spark, any_dir), "risk_score", "transaction_type")
    actual = collect_dicts(queries.address_communities(spark, any_dir))
    membership = {row.pop("address"): row["community_id"] for row in actual}
    assert len(actual) == len(membership)
    assert set(membership) == {vertex for row in rows for vertex in row[:2]}
    for community_id, report in {row["community_id"]: row for row in actual}.items():
        members = {
            address
            for address, assigned_id in membership.items()
            if assigned_id == community_id
        }
        member_payments = [row for row in rows if members.intersection(row[:2])]
        scores = [
            score
            for _, _, score, _ in member_payments
            if score is not None and math.isfinite(score)
        ]
        assert report == {
            "community_id": min(members),
            "community_size": len(members),
            "payments": len(member_payments),
            "avg_risk_score": (
                pytest.approx(np.mean(scores), 1e-9, 1e-4) if scores else None
            ),
            "internal_share": np.mean(
                [members.issuperset(row[:2]) for row in member_payments]
            ),
            "fraud_share": np.mean(
                [kind in FRAUD_TYPES for *_, kind in member_payments]
            ),
        }
    if len(rows) > 5_000:
        edges = [row[:2] for row in rows]
        assert (
            modularity(edges, membership)
            > modularity(edges, reference_louvain(edges)) - 0.015
        )


def test_fraud_attribution_is_fifo_pro_rata_and_chronological(spark):
    silver_df = make_silver_df(
        spark,
        make_payment("mule", "too early", 0, 500.0),
        make_payment("victim", "mule", 0, 100.0, "scam"),
        make_payment("employer", "mule", 1, 400.0),
        make_payment("mule", "mixer", 2, 400.0),
        make_payment("mixer", "shop", 3, 100.0),
    )
    assert sorted(collect_tuples(attribution.compute_fraud_holdings(silver_df))) == [
        ("mixer", 400, 100, 300, 75, 0.25),
        ("mule", 500, 100, 100, 0, 0.0),
        ("shop", 100, 25, 100, 25, 0.25),
        ("too early", 500, 0, 500, 0, 0.0),
    ]


def test_attribution_of_repeated_round_trips_takes_few_iterations(spark, saved):
    alternating_edges = itertools.cycle([("ping", "pong"), ("pong", "ping")])
    rows = [
        make_payment(*next(alternating_edges), second, 100.0)
        for second in range(1, 5_001)
    ]
    rows += [
        make_payment("victim", "ping", 0, 100.0, "scam"),
        make_payment("ping", "cashout", 9_000, 100.0),
    ]
    holdings_df = attribution.compute_fraud_holdings(make_silver_df(spark, *rows))
    assert collect_tuples(holdings_df.filter("held > 0")) == [
        ("cashout", 100, 100, 100, 100, 1.0)
    ]
    assert len(saved) < 20


def test_attribution_of_round_trips_with_commingled_funds_takes_few_iterations(
    spark, saved
):
    alternating_edges = itertools.cycle([("ping", "pong"), ("pong", "ping")])
    rows = [
        make_payment(*next(alternating_edges), second, 5_000.0 - second)
        for second in range(1, 2_000)
    ]
    rows += [
        make_payment("victim", "ping", 0, 1_000.0, "scam"),
        make_payment("employer", "ping", 0, 4_000.0),
    ]
    silver_df = make_silver_df(spark, *rows)
    assert_matches_fifo_simulation(
        attribution.compute_fraud_holdings(silver_df), silver_df
    )
    assert len(saved) < 20


def test_total_fraud_proceeds_are_conserved_when_commingled(spark):
    rng = random.Random(3)
    mules = [f"mule {n}" for n in range(8)]
    rows = [make_payment("victim", mule, 0, 1.0, "scam") for mule in mules]
    for second in range(1, 60):
        rows.append(
            make_payment(*rng.sample(mules, 2), second, rng.randrange(1, 999) / 100)
        )
    fraud_held = values(
        attribution.compute_fraud_holdings(make_silver_df(spark, *rows)), "fraud_held"
    )
    assert abs(sum(fraud_held) - len(mules)) <= Decimal("0.005") * len(mules)


def simulate_fifo_holdings(silver_df):
    """Compute holdings by replaying payments in time order with a FIFO receipt queue per address."""
    payments_by_time = defaultdict(Counter)
    for a, b, timestamp, amount, kind in collect_payments(
        silver_df, "timestamp", "amount", "transaction_type"
    ):
        if timestamp and amount and 0.01 <= amount < 1e12:
            rounded_amount = Decimal(repr(amount)).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
            payments_by_time[timestamp][a, b, kind in FRAUD_TYPES] += rounded_amount
    queues = defaultdict(deque)
    receipts = defaultdict(list)
    for timestamp in sorted(payments_by_time):
        pending_receipts = []
        for (sender, receiver, is_fraud), amount in sorted(
            payments_by_time[timestamp].items()
        ):
            unallocated, proceeds = amount, 0
            while unallocated and queues[sender]:
                balance, fraud_share = queues[sender].popleft()
                allocated = min(balance, unallocated)
                unallocated = unallocated - allocated
                proceeds = proceeds + allocated * fraud_share
                if balance > allocated:
                    queues[sender].appendleft((balance - allocated, fraud_share))
            pending_receipts.append(
                (receiver, (amount, 1 if is_fraud else proceeds / amount))
            )
        for receiver, receipt in pending_receipts:
            queues[receiver].append(receipt)
            receipts[receiver].append(receipt)

    def sum_receipts(entries):
        return sum(amount for amount, _ in entries), sum(
            amount * fraud_share for amount, fraud_share in entries
        )

    return {
        address: (*sum_receipts(received), *sum_receipts(queues[address]))
        for address, received in receipts.items()
    }


def test_holdings_are_unchanged_when_skewed_addresses_are_split(
    spark, spread, awkward_dir
):
    silver_df = history(spark, awkward_dir)
    split_holdings_df = attribution.compute_fraud_holdings(silver_df, max_rows=25)
    assert_same_table(split_holdings_df, attribution.compute_fraud_holdings(silver_df))


def test_holdings_match_fifo_simulation(spark, any_dir):
    assert_matches_fifo_simulation(
        queries.fraud_amount_attribution(spark, any_dir), history(spark, any_dir)
    )


def assert_matches_fifo_simulation(holdings_df, silver_df):
    expected = simulate_fifo_holdings(silver_df)
    actual = collect_tuples(holdings_df)
    assert sorted(address for address, *_ in actual) == sorted(expected)
    for address, received, fraud_received, held, fraud_held, _ in actual:
        expected_totals = expected[address]
        assert (received, held) == (expected_totals[0], expected_totals[2])
        for rounded, unrounded in (
            (fraud_received, expected_totals[1]),
            (fraud_held, expected_totals[3]),
        ):
            assert abs(unrounded - rounded) <= Decimal("0.00501")


def test_extra_pagerank_iterations_do_not_shuffle_a_row_per_address(spark, spread):
    cycle_rows = [make_payment(str(n), str((n + 1) % 2_000)) for n in range(2_000)]

    def count_shuffled_rows(tolerance: float) -> int:
        with executions(spark) as stats:
            ranks_df = rank.compute_flow_ranks(
                make_silver_df(spark, *cycle_rows), tolerance
            )
        assert values(ranks_df, "flow_rank") == pytest.approx([1 / 2_000] * 2_000)
        return stats.rows_shuffled

    assert count_shuffled_rows(0.1) - count_shuffled_rows(0.9) < 500
