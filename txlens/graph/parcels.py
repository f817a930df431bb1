"""Serialization of vertex block state and inter-block messages as Arrow table rows."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

Arrays = Sequence[np.ndarray]

MESSAGE_SCHEMA = "block int, sender int, arrays array<binary>"
# Sentinel sender id for the local state that a block carries into its next superstep.
LOCAL_STATE_MARKER = -1
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": pa.int32(), "sender": pa.int32(), "arrays": pa.list_(pa.binary())}
)


def _encode_array(values: np.ndarray) -> bytes:
    """Encode as a dtype code and raw bytes, using the smallest dtype for non-negative integers."""
    if values.dtype.kind != "f" and values.min(initial=0) >= 0:
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    return values.dtype.char.encode() + values.tobytes()


def _decode_array(cell: pa.BinaryScalar) -> np.ndarray:
    buffer = cell.as_buffer()
    values = np.frombuffer(buffer, chr(buffer[0]), offset=1)
    return values.astype(np.float64 if values.dtype.kind == "f" else np.int64)


def pack_messages(
    sender: int, sent: Iterable[Arrays] = (), kept: Arrays | None = None
) -> pa.Table:
    """Serialize the messages `sent` to blocks 0, 1, ..., followed by the local state `kept`."""
    rows = [(block, sender, arrays) for block, arrays in enumerate(sent)]
    if kept is not None:
        rows.append((sender, LOCAL_STATE_MARKER, kept))
    blocks, senders, payloads = zip(*rows)
    encoded = [list(map(_encode_array, arrays)) for arrays in payloads]
    return pa.table(
        [list(blocks), list(senders), encoded], schema=_MESSAGE_ARROW_SCHEMA
    )


def unpack_messages(messages: pa.Table) -> tuple[Arrays | None, list[Arrays]]:
    """Return a block's local state, if any, and its incoming messages ordered by sender."""
    payloads = (
        [_decode_array(cell) for cell in arrays.values] for arrays in messages["arrays"]
    )
    by_sender = dict(zip(messages["sender"].to_pylist(), payloads))
    return by_sender.pop(LOCAL_STATE_MARKER, None), [
        by_sender[sender] for sender in sorted(by_sender)
    ]


def concat_messages(received: Iterable[Arrays]) -> Arrays:
    """Concatenate the corresponding arrays from all senders."""
    return [np.concatenate(parts) for parts in zip(*received)]


def cut(offsets: np.ndarray, *arrays: np.ndarray) -> Iterable[Arrays]:
    """Split arrays at `offsets`, which omit the leading 0. Inverse of `concat_messages`."""
    return zip(*(np.split(values, offsets) for values in arrays))


def partition_ids_by_block(
    ids: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique ids sorted by (block, id), the inverse indices and the split offsets."""
    unique_ids, inverse = np.unique(ids, return_inverse=True)
    block_ids = (unique_ids % num_blocks).astype(np.min_scalar_type(num_blocks))
    order = np.argsort(block_ids, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return (
        unique_ids[order],
        inverse_order[inverse],
        np.searchsorted(block_ids[order], np.arange(1, num_blocks)),
    )
