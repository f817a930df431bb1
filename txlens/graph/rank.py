"""Amount-weighted PageRank over the payment graph.

Rank from dangling vertices is redistributed uniformly, like the teleport probability. Ranks are
therefore proportional to the solution of `value = 1 + incoming contributions`, which needs no
global sum per iteration. The delta in iteration k is the contribution from paths of length k.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, when

from txlens.functions.addresses import with_packed, with_unpacked
from txlens.functions.numbers import is_positive
from txlens.functions.predicates import has_two_parties
from txlens.graph import passing
from txlens.graph.blocks import BlockPartitioner
from txlens.graph.network import assign_vertex_ids
from txlens.graph.parcels import LOCAL_STATE_MARKER
from txlens.operators.joins import join_on
from txlens.operators.partitioned import MIN_SHARD_ROWS, get_hot_key_shard_counts
from txlens.schema import RECEIVER, SENDER
from txlens.sources.scratch import ScratchTables, cached
from txlens.sources.tables import empty_table

DAMPING = 0.85
RELATIVE_ERROR = 0.001
_CHECKPOINT_INTERVAL = 6

cloudpickle.register_pickle_by_value(passing)


def _build_weighted_edges(silver: DataFrame) -> DataFrame:
    # Only the ratios between amounts matter, so scale them down to prevent overflow when summing.
    weight = greatest(col("amount") * 2.0**-64, lit(math.ulp(0.0)))
    payments = with_packed(
        silver.filter(has_two_parties() & is_positive()), SENDER, RECEIVER
    )
    return payments.groupBy(SENDER, RECEIVER).agg(F.sum(weight).alias("weight"))


def _normalize_edge_weights(edges: DataFrame) -> DataFrame:
    """Compute `share`, the damped transition probability from `src` to `dst`."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("sent"))
    share = DAMPING * (col("weight") / col("sent"))
    return join_on(edges, out_weights, ["src"]).select(
        "src", "dst", share.alias("share")
    )


def _partition_edges(
    edges: DataFrame, partitioner: BlockPartitioner, hot_keys: list[int]
) -> DataFrame:
    """Partition edges into blocks by `src`, or by `dst` for senders in `hot_keys`.

    The values of those senders are therefore mirrored in every block.
    """
    # A zero-weight self-loop ensures that each hot key also appears in the block that owns it.
    hot_vertices = edges.sparkSession.range(1).select(
        explode(lit(hot_keys).cast("array<long>"))
    )
    edges = edges.union(hot_vertices.select("col", "col", lit(0.0)))
    partition_key = when(col("src").isin(hot_keys), col("dst")).otherwise(col("src"))
    messages = partitioner.each(
        passing.name_receivers,
        partitioner.dealt(edges, partition_key),
        partitioner.count,
        hot_keys,
    )
    return partitioner.each(passing.lay_out, messages)


def _convergence_tolerances(num_vertices: int, error: float) -> tuple[float, float]:
    """Return the delta tolerances `(atol, rtol)` that bound each rank's relative error by `error`.

    Deltas of at most `atol + rtol * value` leave each value underestimated by a fraction of at most
    `atol + rtol * path_length`, where `path_length` bounds the mean length of contributing paths.
    """
    path_length = 2 + math.log(max(num_vertices, 1) / (1 - DAMPING) ** 2, 1 / DAMPING)
    atol = error / (1 + error) / 2
    return atol, atol / path_length


def compute_flow_ranks(
    silver: DataFrame,
    error: float = RELATIVE_ERROR,
    edges_per_shard: int = MIN_SHARD_ROWS,
) -> DataFrame:
    """Compute the `flow_rank` of each address in the payment graph to within a relative `error`."""
    scratch = ScratchTables(silver.sparkSession, "rank")
    vertices, edges = assign_vertex_ids(_build_weighted_edges(silver), scratch)
    edges = scratch.replace(edges, _normalize_edge_weights(edges))
    tolerances = _convergence_tolerances(vertices.count(), error)
    num_edges = edges.count()
    partitioner = BlockPartitioner(silver.sparkSession, num_edges)
    hot_keys = list(get_hot_key_shard_counts(edges, "src", num_edges, edges_per_shard))
    stored_layout = scratch.replace(
        edges, _partition_edges(edges, partitioner, hot_keys)
    )

    with cached(partitioner.placed(stored_layout)) as layout:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        layout.count()

        def run_supersteps(messages: DataFrame, num_steps: int) -> DataFrame:
            for step in range(num_steps):
                if step < num_steps - 1:
                    # Only the last step is checked for convergence and needs the previous values.
                    messages = messages.filter(col("sender") != LOCAL_STATE_MARKER)
                messages = partitioner.step(
                    passing.pass_on,
                    layout,
                    messages,
                    tolerances,
                    schema=passing.SUPERSTEP_SCHEMA,
                )
            return messages

        state = scratch.save(
            run_supersteps(empty_table(silver.sparkSession, layout.schema), 1)
        )
        while not state.filter("unsettled").isEmpty():
            state = scratch.replace(state, run_supersteps(state, _CHECKPOINT_INTERVAL))
        local_state = state.filter(col("sender") == LOCAL_STATE_MARKER)
        schema = "id long, value double"
        values = partitioner.step(
            passing.own_values, layout, local_state, partitioner.count, schema=schema
        )
        values = scratch.replace(state, values)
    scratch.release(stored_layout)

    rank = col("value") / values.agg(F.sum("value")).scalar()
    address_values = with_unpacked(vertices.join(values, "id"), "address")
    return address_values.select("address", rank.alias("flow_rank"))
