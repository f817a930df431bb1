"""Tests for community detection on a block-partitioned graph."""

import itertools

from tests.executions import executions
from tests.support import make_payment, make_silver_df, collect_tuples
from txlens.graph import blocks, communities
from txlens.graph.network import assign_vertex_ids
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables


def test_iteration_shuffles_rows_per_block_not_per_edge(spark, spread):
    groups = [[f"{group}:{member:02}" for member in range(60)] for group in "ab"]
    edges = [pair for group in groups for pair in itertools.combinations(group, 2)]
    with executions(spark) as executed:
        communities_df = communities.trading_communities(
            make_silver_df(spark, *(make_payment(*e) for e in edges))
        )
    assert dict(collect_tuples(communities_df, "address", "community_id")) == {
        m: g[0] for g in groups for m in g
    }
    # The large shuffles come from assigning vertex IDs and partitioning the edges into blocks.
    assert (
        sum(
            row_count >= 100
            for row_count in executed.metric("Exchange", "shuffle records written")
        )
        < 20
    )


def test_handles_empty_blocks_and_weight_product_overflow(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MIN_BLOCK_EDGES", 1)
    edges = [(*pair, 10**12) for pair in ("ab", "bc", "ca", "cd", "de", "ef", "fd")]
    scratch = ScratchTables(spark, "test")
    edges_df = spark.createDataFrame(edges, [SENDER, RECEIVER, "weight"])
    network = assign_vertex_ids(edges_df, scratch, repeatable=True)
    communities_df = network.vertices.join(
        communities.find_communities(network, scratch), "id"
    )
    membership = dict(collect_tuples(communities_df, "address", "community"))
    assert (
        membership["a"]
        == membership["b"]
        == membership["c"]
        != membership["d"]
        == membership["e"]
        == membership["f"]
    )
