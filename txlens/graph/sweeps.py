"""Per-block supersteps for community detection.

A layout holds the block's vertex `ids`, their hashes (`lots`), weighted `degrees` and arc counts
(`arcs`). Arcs are stored in vertex order, each with its weight and its destination's index (`other`)
into the neighbours received from all blocks. The `routes` column lists the vertices whose state
this block sends to each block.
"""

from collections import namedtuple
from decimal import Decimal

import numpy as np
import pyarrow as pa

from txlens.graph.parcels import (
    MESSAGE_SCHEMA,
    partition_ids_by_block,
    cut,
    concat_messages,
    pack_messages,
    unpack_messages,
)

LAYOUT_SCHEMA = f"{MESSAGE_SCHEMA}, routes array<binary>"
EVALUATION_SCHEMA = f"{MESSAGE_SCHEMA}, lots array<long>, merit decimal(38,0)"

# Moves are probabilistic, as moving all vertices at once would make neighbours oscillate. When two
# singletons target each other, the lower-degree one always moves and the other usually stays.
_CHANCE_OF_LIGHTER = 1.0
_CHANCE_OF_HEAVIER = 0.3
_CHANCE_OF_MEMBER = 0.75

_Layout = namedtuple("_Layout", "ids lots degrees arcs other weights")


def _unpack_layout(table: pa.Table) -> _Layout:
    return _Layout(*unpack_messages(table)[0])


def _sums(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = np.zeros(indices.max(initial=-1) + 1, np.int64)
    np.add.at(sums, indices, values)
    return sums


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1) != 0)


def lay_out(block: int, vertices: pa.Table, arcs: pa.Table, blocks: int) -> pa.Table:
    """Build the layout of a block's outgoing arcs, with a zero-weight self-loop on each vertex."""
    src, dst, weights = (arcs[name].to_numpy() for name in ("src", "dst", "weight"))
    ids, src_idx = np.unique(src, return_inverse=True)
    hashes = vertices.drop_null().sort_by("id")["lot"].to_numpy()
    degrees = _sums(src_idx, weights)
    non_loop_arcs = src_idx[src != dst], dst[src != dst], weights[src != dst]
    src_idx, dst, weights = concat_messages(
        [non_loop_arcs, (np.arange(len(ids)), ids, np.zeros_like(ids))]
    )
    _, dst_idx, _ = partition_ids_by_block(dst, blocks)
    # Arcs are symmetric, so a block only needs the vertices that have an arc into it.
    route_keys = np.sort(dst % blocks * len(ids) + src_idx)
    dst_blocks, routes = np.divmod(route_keys[_run_starts(route_keys)], len(ids))
    offsets = np.searchsorted(dst_blocks, np.arange(1, blocks))
    order = np.argsort(src_idx)
    layout = _Layout(
        ids, hashes, degrees, np.bincount(src_idx), dst_idx[order], weights[order]
    )
    routing = pack_messages(block, kept=[routes, offsets])
    return pack_messages(block, kept=layout).append_column("routes", routing["arrays"])


def _pack_community_volumes(
    block: int, communities: np.ndarray, degrees: np.ndarray, blocks: int
) -> pa.Table:
    """Pack this block's partial volume of each community for the block that owns the community."""
    unique_ids, inverse, offsets = partition_ids_by_block(communities, blocks)
    return pack_messages(
        block, cut(offsets, unique_ids, _sums(inverse, degrees)), [unique_ids, inverse]
    )


def start_alone(block: int, layout: pa.Table, blocks: int) -> pa.Table:
    """Initialize each vertex as a singleton community."""
    graph = _unpack_layout(layout)
    return _pack_community_volumes(block, graph.ids, graph.degrees, blocks)


def apply_moves(
    state: pa.Table, share: float, least_chance: float, blocks: int
) -> pa.Table:
    """Apply moves whose `draws` are below the move probability, and emit new partial volumes."""
    (communities, degrees, movable, targets, move_probs), _ = unpack_messages(state)
    accepted = state["draws"][0].values.to_numpy() < np.maximum(
        move_probs * share, least_chance
    )
    communities[movable[accepted]] = targets[accepted]
    return _pack_community_volumes(
        state["block"][0].as_py(), communities, degrees, blocks
    )


def add_volumes(block: int, declared: pa.Table) -> pa.Table:
    """Sum partial volumes by community and send the totals back to the contributing blocks."""
    local_state, received = unpack_messages(declared)
    communities, partial_volumes = concat_messages(received)
    _, inverse = np.unique(communities, return_inverse=True)
    offsets = np.cumsum([len(community_ids) for community_ids, _ in received])[:-1]
    return pack_messages(
        block, cut(offsets, _sums(inverse, partial_volumes)[inverse]), local_state
    )


def announce(block: int, routing: pa.Table, answers: pa.Table) -> pa.Table:
    """Send each vertex's community and community volume to the blocks that hold its neighbours."""
    (routes, offsets), _ = unpack_messages(routing)
    (communities, inverse), received = unpack_messages(answers)
    (volumes,), routed_idx = concat_messages(received), inverse[routes]
    messages = cut(offsets, communities[routed_idx], volumes[routed_idx])
    return pack_messages(block, messages, [communities[inverse]])


def _get_candidate_communities(
    graph: _Layout, announced: pa.Table
) -> tuple[np.ndarray, ...]:
    """Return current assignments, then sorted vertex, adjacent community, volume and weight arrays."""
    (assignments,), received = unpack_messages(announced)
    communities, volumes = concat_messages(received)
    src_idx = np.repeat(np.arange(len(graph.ids)), graph.arcs)
    keys = src_idx * (communities.max(initial=0) + 1) + communities[graph.other]
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[order])
    first_arcs = order[starts]
    weights = np.add.reduceat(graph.weights[order], starts)
    neighbour_idx = graph.other[first_arcs]
    return (
        assignments,
        src_idx[starts],
        communities[neighbour_idx],
        volumes[neighbour_idx],
        weights,
    )


def assess(block: int, layout: pa.Table, announced: pa.Table, total: int) -> pa.Table:
    """Find the community with the highest modularity gain for each vertex.

    Ties go to the vertex's current community, then to the highest community id.
    """
    graph = _unpack_layout(layout)
    assignments, vertex, community, volume, weight = _get_candidate_communities(
        graph, announced
    )
    is_current = community == assignments[vertex]
    degree = graph.degrees[vertex]
    volume_excl_self = volume - degree * is_current
    dtype = np.int64 if total < 1 << 31 else object
    gain = (
        weight.astype(dtype, copy=False) * total
        - degree.astype(dtype, copy=False) * volume_excl_self
    )
    current_idx = np.flatnonzero(is_current)
    max_gain = np.maximum.reduceat(gain, _run_starts(vertex))

    movable = np.flatnonzero(gain[current_idx] < max_gain)
    best_idx = np.flatnonzero(gain == max_gain[vertex])
    from_idx = current_idx[movable]
    to_idx = best_idx[np.searchsorted(vertex[best_idx], movable, "right") - 1]
    is_tied = degree[from_idx] == volume[to_idx]
    has_lower_id = community[from_idx] < community[to_idx]
    is_lighter = np.where(is_tied, has_lower_id, degree[from_idx] < volume[to_idx])
    singleton_probs = np.where(is_lighter, _CHANCE_OF_LIGHTER, _CHANCE_OF_HEAVIER)
    move_probs = np.where(
        volume_excl_self[from_idx] > 0, _CHANCE_OF_MEMBER, singleton_probs
    )

    state = pack_messages(
        block, kept=[assignments, graph.degrees, movable, community[to_idx], move_probs]
    )
    hashes = pa.array([graph.lots[movable]], pa.list_(pa.int64()))
    score = pa.array([Decimal(int(gain[current_idx].sum()))], pa.decimal128(38, 0))
    return state.append_column("lots", hashes).append_column("merit", score)


def members(block: int, layout: pa.Table, state: pa.Table) -> pa.Table:
    """Return the `community` assignment of each vertex (`src`)."""
    (communities, *_), _ = unpack_messages(state)
    return pa.table({"src": _unpack_layout(layout).ids, "community": communities})


def contract(block: int, layout: pa.Table, announced: pa.Table) -> pa.Table:
    """Map the block's arcs to communities, adding each vertex's internal weight to a self-loop."""
    graph = _unpack_layout(layout)
    assignments, vertex, community, _, weight = _get_candidate_communities(
        graph, announced
    )
    weight[community == assignments[vertex]] += graph.degrees - _sums(vertex, weight)
    return pa.table({"src": assignments[vertex], "dst": community, "weight": weight})
