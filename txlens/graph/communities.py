"""Detect communities of addresses that trade mostly among themselves.

Uses the Louvain method (Blondel et al., 2008) with synchronous moves. Modularity penalizes large
communities, so an exchange does not absorb the whole network as it would under plain label
propagation.
"""

import itertools
from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    size,
    transform,
)

from txlens.functions.hashing import hash_to_uniform
from txlens.functions.numbers import finite_or_null, mean_score
from txlens.functions.predicates import has_two_parties, is_fraud
from txlens.graph import sweeps
from txlens.graph.blocks import BlockPartitioner
from txlens.graph.network import (
    AddressGraph,
    with_reverse_edges,
    assign_vertex_ids,
    with_labels,
)
from txlens.graph.parcels import MESSAGE_SCHEMA
from txlens.operators.joins import join_on
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables, cached

cloudpickle.register_pickle_by_value(sweeps)

_MEMBERS = "src long, community long"
_ARCS = "src long, dst long, weight long"


class _ModularityEvaluation(NamedTuple):
    """A community assignment and its candidate moves, stored as one row per block.

    `merit` is the modularity, scaled and shifted to an exact integer. `restless` is the number of
    candidate vertices, whose move would increase modularity.
    """

    state: DataFrame
    merit: Decimal
    restless: int


class _LouvainLevel(NamedTuple):
    """The block-partitioned graph for one Louvain level. `total` is the sum of its arc weights."""

    blocks: BlockPartitioner
    layout: DataFrame
    routing: DataFrame
    total: int
    scratch: ScratchTables

    def announced(self, assignments: DataFrame) -> DataFrame:
        """Sum each community's volume and send its label and volume to its members' neighbours."""
        volumes = self.blocks.each(sweeps.add_volumes, assignments)
        return self.blocks.step(sweeps.announce, self.routing, volumes)

    def assessed(self, assignments: DataFrame) -> _ModularityEvaluation:
        """Evaluate modularity and find each vertex's highest-gain neighbouring community."""
        state = self.blocks.step(
            sweeps.assess,
            self.layout,
            self.announced(assignments),
            self.total,
            schema=sweeps.EVALUATION_SCHEMA,
        )
        metrics = Observation()
        candidate_count = F.sum(size("lots")).alias("restless")
        observed = state.observe(
            metrics, F.sum("merit").alias("merit"), candidate_count
        )
        return _ModularityEvaluation(self.scratch.save(observed), **metrics.get)

    def moved(
        self, state: DataFrame, seed: int, share: float, least_chance: float
    ) -> DataFrame:
        """Move a random sample of the candidate vertices and return the new assignments."""
        settings = share, least_chance, self.blocks.count

        def apply_batch_moves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in map(pa.table, batches):
                for row_index in range(len(table)):
                    yield from sweeps.apply_moves(
                        table.slice(row_index, 1), *settings
                    ).to_batches()

        draws = transform(
            "lots", lambda sampling_key: hash_to_uniform([sampling_key], seed)
        )
        return state.select(
            "block", "sender", "arrays", draws.alias("draws")
        ).mapInArrow(apply_batch_moves, MESSAGE_SCHEMA)

    def settled(self, singletons: DataFrame) -> DataFrame | None:
        """Sweep until modularity stops improving. Return the state, or None if no move improves it.

        Each sweep moves a random sample of the candidate vertices and is rolled back if their
        gains cancel out. Until a sweep succeeds, it is retried with a smaller sample.
        """
        best = initial = self.assessed(singletons)
        move_fraction = 1.0
        for seed in itertools.count():
            if not best.restless:
                break
            trial = self.assessed(
                self.moved(best.state, seed, move_fraction, 1 / best.restless)
            )
            if trial.merit > best.merit:
                self.scratch.release(best.state)
                best = trial
                continue
            self.scratch.release(trial.state)
            if best is not initial:
                break
            move_fraction /= 2
        return None if best is initial else best.state


def _sum_arc_weights(arcs: DataFrame) -> DataFrame:
    return arcs.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _run_louvain_level(
    vertices: DataFrame, arcs: DataFrame, total_weight: int, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame] | None:
    """Return the `community` of each vertex (`src`) and the arcs of the contracted graph.

    Returns None if no move improves modularity.
    """
    blocks = BlockPartitioner(arcs.sparkSession, arcs.count())
    # Blocks without vertices must still reply to other blocks, so pad each with a row of nulls.
    block_ids = arcs.sparkSession.range(blocks.count).select(
        col("id").cast("int").alias("block")
    )
    padded = blocks.dealt(vertices, "id").unionByName(
        block_ids, allowMissingColumns=True
    )
    inputs = blocks.placed(padded), blocks.dealt(arcs, "src")
    saved_layout = scratch.save(
        blocks.step(sweeps.lay_out, *inputs, blocks.count, schema=sweeps.LAYOUT_SCHEMA)
    )
    contracted = None
    with cached(blocks.placed(saved_layout)) as cached_layout:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached_layout.count()
        layout = cached_layout.drop("routes")
        routing = cached_layout.select("block", "sender", col("routes").alias("arrays"))
        level = _LouvainLevel(blocks, layout, routing, total_weight, scratch)
        state = level.settled(blocks.each(sweeps.start_alone, layout, blocks.count))
        if state is not None:
            members = blocks.step(sweeps.members, layout, state, schema=_MEMBERS)
            final_labels = level.announced(
                level.moved(state, seed=0, share=0, least_chance=0)
            )
            community_arcs = blocks.step(
                sweeps.contract, layout, final_labels, schema=_ARCS
            )
            contracted = scratch.save(members), scratch.save(
                _sum_arc_weights(community_arcs)
            )
    scratch.release(saved_layout, state)
    return contracted


def find_communities(graph: AddressGraph, scratch: ScratchTables) -> DataFrame:
    """Assign a `community` to each vertex (`id`) of an undirected graph with a `weight` per edge.

    Vertex IDs must be assigned deterministically. Once a level converges, each community is
    contracted into one vertex of a smaller graph. This repeats until no merge improves modularity.
    """
    vertices = graph.vertices.select("id", "lot")
    arcs = with_reverse_edges(graph.edges).drop("forward")
    (total_weight,) = arcs.agg(F.sum("weight")).first()
    levels = []
    while total_weight and (
        contracted := _run_louvain_level(vertices, arcs, total_weight, scratch)
    ):
        scratch.release(arcs)
        members, arcs = contracted
        levels.append(members)
        community_ids = members.select(col("community").alias("id")).distinct()
        vertices = scratch.replace(vertices, vertices.join(community_ids, "id"))
    assignments = scratch.replace(
        vertices, vertices.select("id", col("id").alias("community"))
    )
    for members in reversed(levels):
        propagated = join_on(
            members.toDF("id", "above"),
            assignments.toDF("above", "community"),
            ["above"],
        )
        assignments = scratch.replace(assignments, propagated.drop("above"))
    scratch.release(arcs, *levels)
    return assignments


def trading_communities(silver: DataFrame) -> DataFrame:
    """Return the community and community metrics for each address that trades with another.

    Edge weights are payment counts in either direction. `community_id` is the smallest member
    address. Metrics cover the payments sent or received by any member: payment count, share of
    internal payments, mean finite risk score and fraud share. Results are deterministic regardless
    of how the input is partitioned.
    """
    scratch = ScratchTables(silver.sparkSession, "communities")
    payments = silver.filter(has_two_parties())
    edges = payments.groupBy(SENDER, RECEIVER).agg(count("*").alias("weight"))
    graph = assign_vertex_ids(edges, scratch, repeatable=True)
    assignments = graph.vertices.join(find_communities(graph, scratch), "id")
    members = scratch.save(assignments.select("address", "community"))

    endpoint_communities = explode(array_distinct(array("src_label", "dst_label")))
    predicates = {
        "internal_share": col("src_label") == col("dst_label"),
        "fraud_share": is_fraud(),
    }
    metrics = (
        with_labels(
            payments.withColumnsRenamed({SENDER: "src", RECEIVER: "dst"}), members
        )
        .withColumn("community", endpoint_communities)
        .groupBy("community")
        .agg(
            count("*").alias("payments"),
            mean_score(finite_or_null("risk_score")).alias("avg_risk_score"),
            *(
                (count_if(predicate) / count("*")).alias(name)
                for name, predicate in predicates.items()
            ),
        )
    )
    sizes = members.groupBy("community").agg(
        F.min("address").alias("community_id"), count("*").alias("community_size")
    )
    return join_on(members, sizes.join(metrics, "community"), ["community"]).drop(
        "community"
    )
