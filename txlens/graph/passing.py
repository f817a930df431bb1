"""Per-block message passing for PageRank supersteps."""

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

SUPERSTEP_SCHEMA = f"{MESSAGE_SCHEMA}, unsettled boolean"


def name_receivers(
    block: int, edges: pa.Table, blocks: int, mirrored: list[int]
) -> pa.Table:
    """Send each destination id to the block that owns it, or to all blocks if it is `mirrored`."""
    # Sort so that a retried task produces identical floating-point sums.
    edges = edges.sort_by([("src", "ascending"), ("dst", "ascending")])
    src, dst, weights = (edges[name].to_numpy() for name in ("src", "dst", "share"))
    dst_ids, dst_idx, offsets = partition_ids_by_block(dst, blocks)
    mirrored_idx = np.flatnonzero(np.isin(dst_ids, np.array(mirrored, np.int64)))
    routes = [
        np.union1d(owned_idx, mirrored_idx)
        for owned_idx in np.split(np.arange(len(dst_ids)), offsets)
    ]
    local_state = [
        src,
        dst_idx,
        weights,
        np.concatenate(routes),
        np.cumsum(list(map(len, routes)))[:-1],
    ]
    return pack_messages(block, ([dst_ids[route]] for route in routes), local_state)


def lay_out(block: int, named: pa.Table) -> pa.Table:
    """Build a block's layout: vertex ids, target indices of incoming contributions, and edges."""
    local_state, received = unpack_messages(named)
    src, *outgoing = local_state or [np.zeros(0, np.int64)] * 5
    ids, inverse = np.unique(
        np.concatenate([src, *concat_messages(received)]), return_inverse=True
    )
    return pack_messages(
        block, kept=[ids, inverse[len(src) :], inverse[: len(src)], *outgoing]
    )


def pass_on(
    block: int, layout: pa.Table, passed: pa.Table, slack: tuple[float, float]
) -> pa.Table:
    """Update values from the messages in `passed` and send summed contributions to each block.

    A block is `unsettled` (not converged) while any sender's delta exceeds the tolerance
    `slack[0] + slack[1] * value`. Only senders are checked, as no other vertex affects later values.
    """
    (ids, incoming_idx, src_idx, dst_idx, weights, routes, offsets), _ = (
        unpack_messages(layout)
    )
    local_state, received = unpack_messages(passed)
    values = np.ones(len(ids))
    if received:
        values += np.bincount(
            incoming_idx, *concat_messages(received), minlength=len(ids)
        )
    deltas = values - local_state[0] if local_state else values
    is_active = bool((deltas > slack[0] + slack[1] * values)[src_idx].any())
    contributions = np.bincount(dst_idx, values[src_idx] * weights)
    messages = pack_messages(
        block, cut(offsets, contributions[routes]) if len(src_idx) else (), [values]
    )
    return messages.append_column("unsettled", pa.repeat(is_active, len(messages)))


def own_values(block: int, layout: pa.Table, passed: pa.Table, blocks: int) -> pa.Table:
    """Return the `value` of each `id` owned by this block, excluding mirrored copies."""
    ((ids, *_), _), ((values,), _) = unpack_messages(layout), unpack_messages(passed)
    return pa.table({"id": ids, "value": values}).filter(ids % blocks == block)
