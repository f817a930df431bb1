"""Connected component algorithms for detecting fraud rings and circular trading groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from txlens.functions.predicates import has_two_parties, has_type, is_fraud
from txlens.graph.network import (
    with_reverse_edges,
    assign_vertex_ids,
    relabel,
    with_labels,
)
from txlens.operators.joins import join_on
from txlens.operators.partitioned import Partitioned
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables

# Keep trimming while each pass retains at most this fraction of the edges.
_RETRIM_THRESHOLD = 0.9
_CHECKPOINT_INTERVAL = 2


def connected_components(
    edges: DataFrame, scratch: ScratchTables, level: int = 0
) -> DataFrame:
    """Return the connected component `label` for each vertex `id` in the edge list.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020). Each vertex picks its first
    neighbour in a random order as its parent, then uses its parent or grandparent as its
    representative. A star contracts in one level; a path shrinks by a constant factor per level.
    """
    if edges.isEmpty():
        return edges.select(col("src").alias("id"), col("dst").alias("label")).limit(0)

    def priority(vertex: str) -> Column:
        return xxhash64(lit(level), vertex)

    parents = (
        with_reverse_edges(edges).groupBy("src").agg(min_by("dst", priority("dst")))
    )
    paths = join_on(parents.toDF("id", "near"), parents.toDF("near", "far"), ["near"])
    representative = when(priority("near") < priority("far"), col("near")).otherwise(
        col("far")
    )
    representatives = scratch.save(paths.select("id", representative.alias("name")))

    cross_edges = relabel(edges, representatives).filter(col("src") != col("dst"))
    undirected = cross_edges.select(least("src", "dst"), greatest("src", "dst"))
    contracted = scratch.save(undirected.toDF("src", "dst").distinct())
    contracted_labels = connected_components(contracted, scratch, level + 1).toDF(
        "name", "label"
    )
    scratch.release(contracted)
    labelled = join_on(representatives, contracted_labels, ["name"], "left")
    return labelled.select("id", coalesce("label", "name").alias("label"))


def _trim_edges(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Drop edges incident to source or sink vertices, since they cannot be part of a cycle."""
    edge_count = edges.count()
    while edge_count:
        has_in_and_out = (F.min("forward") != F.max("forward")).alias("passable")
        internal_vertices = (
            with_reverse_edges(edges)
            .groupBy("src")
            .agg(has_in_and_out)
            .filter("passable")
        )
        edges = scratch.replace(
            edges, with_labels(edges, internal_vertices).select("src", "dst")
        )
        edge_count, previous_count = edges.count(), edge_count
        if edge_count > previous_count * _RETRIM_THRESHOLD:
            break
    return edges


def _propagate_neighbour_labels(state: DataFrame, arcs: Partitioned) -> DataFrame:
    """Update each vertex's labels to the minimum over itself and its changed neighbours."""
    is_self_loop = col("src") == col("dst")
    min_labels, changed = [], lit(False)
    for label_col, direction in (
        ("ancestor", col("forward")),
        ("descendant", ~col("forward")),
    ):
        min_label = F.min(when(direction | is_self_loop, col(label_col)))
        min_labels.append(min_label)
        changed |= min_label < F.min(when(is_self_loop, col(label_col)))
    messages = arcs.join(state.hint("merge")).filter(col("changed") | is_self_loop)
    return messages.groupBy("dst").agg(*min_labels, changed).toDF(*state.columns)


def _shortcut_labels(state: DataFrame) -> DataFrame:
    """Apply one round of pointer jumping to the ancestor and descendant labels."""
    result = state
    for label_col in ("ancestor", "descendant"):
        joined = join_on(
            result,
            state.select("src", label_col).toDF(label_col, "further"),
            [label_col],
        )
        changed = col("changed") | (col("further") < col(label_col))
        result = joined.withColumns(
            {label_col: col("further"), "changed": changed}
        ).drop("further")
    return result


def _compute_min_reachable_labels(
    edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return each vertex's `colour`: its minimum `ancestor` and `descendant`, including itself.

    Combines label propagation with pointer jumping. With randomly ordered ids, a label propagates
    around a cycle in a logarithmic number of iterations.
    """
    vertices = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    self_loops = vertices.select(lit(True), "id", "id")
    state = vertices.select("id", "id", "id", lit(True))
    state = next_state = state.toDF("src", "ancestor", "descendant", "changed")
    with Partitioned(with_reverse_edges(edges).union(self_loops), "src") as arcs:
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                next_state = _propagate_neighbour_labels(next_state, arcs)
            state = scratch.replace(state, next_state)
            if state.filter("changed").isEmpty():
                return state.select("src", struct("ancestor", "descendant")).toDF(
                    "id", "colour"
                )
            next_state = _shortcut_labels(state)


def strongly_connected_components(
    edges: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return the strongly connected component `label` for each vertex `id` on a cycle.

    A vertex whose minimum ancestor equals its minimum descendant is in that ancestor's component.
    Every other component has a single colour, so edges between colours are dropped and the
    remaining subgraphs are processed in parallel. Vertices not on a cycle are omitted or returned
    as singleton components.
    """
    components = edges.select(col("src").alias("id"), col("dst").alias("label")).limit(
        0
    )
    edges = edges.select("src", "dst")
    while not (edges := _trim_edges(edges, scratch)).isEmpty():
        colours = _compute_min_reachable_labels(edges, scratch)
        is_resolved = col("colour.ancestor") == col("colour.descendant")
        components = components.union(
            colours.filter(is_resolved).select("id", "colour.ancestor")
        )
        coloured = with_labels(edges, colours.filter(~is_resolved))
        same_colour_edges = coloured.filter(col("src_label") == col("dst_label"))
        edges = scratch.replace(edges, same_colour_edges.select("src", "dst"))
    return components


def rings(silver: DataFrame) -> DataFrame:
    """Group addresses into fraud rings, the connected components of fraudulent payments."""
    scratch = ScratchTables(silver.sparkSession, "rings")
    pairs = (
        silver.filter(is_fraud() & has_two_parties())
        .select(SENDER, RECEIVER)
        .distinct()
    )
    vertices, edges = assign_vertex_ids(pairs, scratch)
    receivers = edges.select(
        col("dst").alias("id"), lit(True).alias("receives")
    ).distinct()
    labelled = vertices.join(connected_components(edges, scratch), "id")
    members = scratch.save(labelled.join(receivers, "id", "left"))
    summaries = members.groupBy("label").agg(
        F.min("address").alias("ring_id"),
        count("*").alias("ring_size"),
        count("receives").alias("ring_receivers"),
    )
    return join_on(members.select("address", "label"), summaries, ["label"]).drop(
        "label"
    )


def circular_groups(silver: DataFrame) -> DataFrame:
    """Return each address on a cycle of sales, with its strongly connected component."""
    scratch = ScratchTables(silver.sparkSession, "circles")
    pairs = (
        silver.filter(has_type("sale") & has_two_parties())
        .select(SENDER, RECEIVER)
        .distinct()
    )
    vertices, edges = assign_vertex_ids(pairs, scratch)
    members = scratch.save(
        vertices.join(strongly_connected_components(edges, scratch), "id")
    )
    internal_edges = relabel(edges, members.select("id", "label")).filter(
        col("src") == col("dst")
    )
    edge_counts = internal_edges.groupBy(col("src").alias("label")).agg(
        count("*").alias("group_edges")
    )
    summaries = (
        members.groupBy("label")
        .agg(F.min("address").alias("group_id"), count("*").alias("group_size"))
        .join(edge_counts, "label")
    )
    return join_on(members.select("address", "label"), summaries, ["label"]).drop(
        "label"
    )
