"""Detection of three-address transfer cycles, the smallest money layering pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from txlens.functions.numbers import is_positive
from txlens.functions.predicates import has_two_parties, has_type
from txlens.graph.network import with_labels
from txlens.operators.joins import join_on
from txlens.operators.reshape import stack_records
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables


def _collect_higher_degree_neighbours(
    edges: DataFrame, vertex_col: str, neighbour_col: str
) -> DataFrame:
    return edges.groupBy(vertex_col).agg(collect_list(neighbour_col))


def find_transfer_triangles(silver: DataFrame) -> DataFrame:
    """Return each directed 3-cycle once, minimum address first, with its smallest edge total.

    Each cycle is found from the edge opposite its highest-degree vertex, by intersecting the
    higher-degree neighbours of that edge's endpoints. With m edges, a vertex has at most
    2 * sqrt(m) such neighbours. A hub such as an exchange has almost none, so its many customers
    are never paired with each other.
    """
    scratch = ScratchTables(silver.sparkSession, "loops")
    transfers = silver.filter(has_type("transfer") & is_positive() & has_two_parties())
    aggregated = transfers.groupBy(SENDER, RECEIVER).agg(F.sum("amount"))
    totals = scratch.save(aggregated.toDF("src", "dst", "total"))
    degrees = (
        totals.select(explode(array("src", "dst")).alias("end")).groupBy("end").count()
    )
    degree_key = struct("count", monotonically_increasing_id().alias("id")).alias(
        "busyness"
    )
    vertices = scratch.save(degrees.select("end", degree_key))
    indexed_edges = with_labels(totals, vertices).select(
        col("src").alias("address"),
        "total",
        col("src_label.id").alias("src"),
        col("dst_label.id").alias("dst"),
        (col("src_label") < col("dst_label")).alias("upward"),
    )
    edges = scratch.save(indexed_edges)
    scratch.release(totals, vertices)

    payees = _collect_higher_degree_neighbours(
        edges.filter("upward"), "src", "dst"
    ).toDF("dst", "payees")
    payers = _collect_higher_degree_neighbours(
        edges.filter("not upward"), "dst", "src"
    ).toDF("src", "payers")
    with_neighbours = join_on(
        join_on(edges.select("src", "dst"), payees, ["dst"]), payers, ["src"]
    )
    triangles = with_neighbours.withColumn(
        "third", explode(array_intersect("payees", "payers"))
    )
    cycles = triangles.select(array("src", "dst", "third").alias("loop"))

    # Look up addresses and amounts only for edges in the detected cycles.
    cycle = col("loop")
    sides = stack_records(
        {"side": lit(n), "src": cycle[n], "dst": cycle[(n + 1) % 3]} for n in range(3)
    )
    cycle_edges = join_on(cycles.select(cycle, sides), edges, ["src", "dst"])
    members = [F.max(when(col("side") == side, col("address"))) for side in range(3)]
    min_rotation = least(
        *(array(*members[start:], *members[:start]) for start in range(3))
    )
    addresses = (
        min_rotation[n].alias(f"address_{letter}") for n, letter in enumerate("abc")
    )
    return (
        cycle_edges.groupBy(cycle)
        .agg(*addresses, F.min("total").alias("loop_amount"))
        .drop("loop")
    )
