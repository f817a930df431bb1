"""Shared graph utilities for edge lists with `src` and `dst` columns."""

import itertools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from txlens.operators.joins import join_on
from txlens.operators.partitioned import Partitioned
from txlens.operators.reshape import stack_records
from txlens.operators.scans import with_global_row_number
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables

# Number of frontier tables in the same tier to compact into one, keeping file listing cheap.
_FRONTIERS_PER_MERGE = 16


class AddressGraph(NamedTuple):
    """A graph whose `vertices` map each `address` to an `id` and whose `edges` connect ids."""

    vertices: DataFrame
    edges: DataFrame


def assign_vertex_ids(
    pairs: DataFrame, scratch: ScratchTables, repeatable: bool = False
) -> AddressGraph:
    """Replace sender and receiver with 64-bit ids, which are a fifth of the size to shuffle.

    Hashing a single long is a bijection, so the ids are unique and randomly ordered. They depend
    on the partitioning unless `repeatable` is set, which costs two sorts. In that case the hash is
    stored in `lot`, and ids are assigned sequentially from 1 in `lot` order.
    """
    address_edges = scratch.save(
        pairs.withColumnsRenamed({SENDER: "src", RECEIVER: "dst"})
    )
    addresses = address_edges.select(
        explode(array("src", "dst")).alias("address")
    ).distinct()
    if repeatable:
        ranked = with_global_row_number(addresses, [col("address")], "lot")
        hashed = ranked.withColumn("lot", xxhash64("lot"))
        indexed = with_global_row_number(hashed, [col("lot")], "id")
    else:
        indexed = addresses.withColumn("id", xxhash64(monotonically_increasing_id()))
    vertices = scratch.save(indexed)
    edges = relabel(address_edges, vertices.select("address", "id"))
    return AddressGraph(vertices, scratch.replace(address_edges, edges))


def with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `src_label` and `dst_label` from a two-column (vertex, label) lookup table."""
    for endpoint in ("src", "dst"):
        edges = join_on(edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint])
    return edges


def relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels."""
    labelled = with_labels(edges, labels).drop("src", "dst")
    return labelled.withColumnsRenamed({"src_label": "src", "dst_label": "dst"})


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` marking the original."""
    arcs = stack_records(
        {"forward": lit(src_col == "src"), "src": col(src_col), "dst": col(dst_col)}
        for src_col, dst_col in (("src", "dst"), ("dst", "src"))
    )
    return edges.select(arcs, *edges.drop("src", "dst").columns)


def traverse_breadth_first(
    seeds: DataFrame,
    edges: DataFrame,
    key: str,
    get_candidates: Callable[[DataFrame], DataFrame],
    measure: str = "hops",
) -> DataFrame:
    """Return the seeds and all subsequent BFS frontiers, with each row's `hops` from the seeds.

    `get_candidates` reduces the edges joined with a frontier to one row per `key`. A candidate
    enters the next frontier if its `measure` is lower than in every visited row for that key.
    Edges are shuffled once, and visited rows only when they match a candidate, so the long tail
    of a search shuffles little data.
    """
    scratch = ScratchTables(seeds.sparkSession, "waves")
    frontier = scratch.save(seeds.withColumn("hops", lit(0)))
    frontiers = []
    with Partitioned(edges, key) as outgoing:
        for hop in itertools.count(1):
            frontiers.append(frontier)
            visited = scratch.together(frontiers)
            if frontier.isEmpty():
                return visited
            # Materialize the candidates so Spark has size statistics to choose a broadcast join.
            candidates = scratch.save(
                get_candidates(outgoing.join(frontier)).withColumn("hops", lit(hop))
            )
            previous = join_on(
                visited.select(key, measure), candidates.select(key), [key], "semi"
            )
            is_dominated = col("known") <= col(measure)
            improved = join_on(
                candidates, previous.toDF(key, "known"), [key], "anti", is_dominated
            )
            frontier = scratch.replace(candidates, improved)
            _compact_frontiers(frontiers, hop, scratch)


def _compact_frontiers(
    tables: list[DataFrame], num_frontiers: int, scratch: ScratchTables
) -> None:
    """Apply tiered compaction to `tables` in place, rewriting each row at most once per tier."""
    while num_frontiers % _FRONTIERS_PER_MERGE == 0:
        latest_tables = tables[-_FRONTIERS_PER_MERGE:]
        tables[-_FRONTIERS_PER_MERGE:] = [scratch.save(scratch.together(latest_tables))]
        scratch.release(*latest_tables)
        num_frontiers //= _FRONTIERS_PER_MERGE
