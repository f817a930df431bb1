"""NumPy helpers for hashing and for flattened variable-length lists."""

import numpy as np

# 2^64 divided by the golden ratio: an odd increment that distributes consecutive integers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(columns: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine equal-length hash columns into one hash per row."""
    combined = columns[0] + np.uint64(seed)
    for column in columns[1:]:
        combined *= GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its list."""
    offsets = list_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
