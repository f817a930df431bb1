"""Weighted sets of word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle's hash seeds a sequence of darts: pseudorandom (height, rank) points that are the same
for every text. A dart is a hit if its height is below the shingle's weight in the text. Each dart
maps to one signature coordinate, which stores its lowest-ranked hit. Two texts agree on a
coordinate with probability equal to their weighted Jaccard similarity: the sum of the element-wise
minimum weights divided by the sum of the element-wise maximum weights.

Only about the first k log k hits are generated, so a signature of length k over n shingles costs
about k log k + n, compared with k * n for classic MinHash.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from txlens.llm.arrays import (
    GOLDEN_GAMMA,
    list_offsets,
    combine_hashes,
    mix64,
    list_parent_indices,
    list_element_positions,
)
from txlens.llm.words import Words, pad_texts

# Lookup table from 16 bits of a unit-area cell's hash to its Poisson-distributed dart count.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_DARTS_IN_CELL = np.searchsorted(_POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16))


class WeightedSets(NamedTuple):
    """Flattened weighted sets, where set `s` has `counts[s]` distinct `elements` with `weights`."""

    elements: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            list_parent_indices(self.counts), self.weights, len(self.counts)
        )


def build_shingle_sets(texts: Sequence[str], shingle_size: int) -> WeightedSets:
    """Return each text's `shingle_size`-word shingles, sorted by hash and weighted by frequency.

    Words are split on whitespace and are case-insensitive. A text with fewer than `shingle_size`
    words, including an empty text, yields one shingle.
    """
    words = Words(texts, with_punctuation=True)
    padded, _ = pad_texts(words.hashes, words.counts, shingle_size)
    hashes = combine_hashes(
        list(sliding_window_view(padded, len(padded) - shingle_size + 1))
    )
    counts = np.maximum(words.counts - shingle_size + 1, 1)
    text_starts = list_offsets(words.counts + shingle_size)[:-1] + shingle_size
    shingles = hashes[np.repeat(text_starts, counts) + list_element_positions(counts)]
    offsets = list_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        shingles[run_starts[:-1]],
        np.diff(run_starts),
        np.diff(np.searchsorted(run_starts, offsets)),
    )


def weighted_jaccard(
    sets: WeightedSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each set pair. Elements must be sorted."""
    split_points = list_offsets(sets.counts)[1:-1]
    elements = np.split(sets.elements, split_points)
    weights = np.split(sets.weights, split_points)

    def intersection_weight(a: int, b: int) -> float:
        indices = np.searchsorted(elements[b][:-1], elements[a])
        return np.minimum(weights[a], weights[b][indices]) @ (
            elements[b][indices] == elements[a]
        )

    intersections = np.array(list(map(intersection_weight, left, right)))
    totals = sets.totals()
    return intersections / (totals[left] + totals[right] - intersections)


def _spawn_seeds(
    seeds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive `counts[i]` children from seed `i`; return their parent indices, positions and seeds."""
    parents = list_parent_indices(counts)
    positions = list_element_positions(counts)
    return (
        parents,
        positions,
        mix64(seeds[parents] + positions.view(np.uint64) * GOLDEN_GAMMA),
    )


def _hits(elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray) -> tuple:
    """Return (element index, rank, hash) for the darts below each element's weight and rank limit.

    Region r of an element spans the heights 2^r - 1 to 2^(r+1) - 1, so a weight needs only a
    logarithmic number of regions. Each region is split along the rank axis into unit-area cells.
    """
    element_idx, levels, region_seeds = _spawn_seeds(
        elements, np.ceil(np.log2(1.0 + weights)).astype(np.int64)
    )
    scales = np.exp2(levels)
    cell_limits = rank_limits[element_idx] * scales
    height_limits = (weights[element_idx] + 1) / scales - 1
    region_idx, cell_positions, cell_seeds = _spawn_seeds(
        region_seeds, np.ceil(cell_limits).astype(np.int64)
    )
    cell_idx, _, dart_hashes = _spawn_seeds(
        cell_seeds, _DARTS_IN_CELL[(cell_seeds >> 48).view(np.int64)]
    )
    region_idx = region_idx[cell_idx]
    # The two 32-bit halves of a dart's hash give its rank and height offsets within its cell.
    scaled_ranks, heights = (dart_hashes.view(np.uint32).reshape(-1, 2) * 2.0**-32).T
    scaled_ranks += cell_positions[cell_idx]
    hits = np.flatnonzero(
        (scaled_ranks < cell_limits[region_idx]) & (heights < height_limits[region_idx])
    )
    return (
        element_idx[region_idx[hits]],
        scaled_ranks[hits] / scales[region_idx[hits]],
        dart_hashes[hits],
    )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return one row per set with each coordinate's lowest-ranked dart hash; zeros for empty sets.

    Weights may be any non-negative numbers. A set with an unfilled coordinate is retried with
    twice the rank limit.
    """
    set_idx = list_parent_indices(sets.counts)
    totals = sets.totals()
    signatures = np.zeros(len(totals) * num_hashes, np.uint64)
    min_ranks = np.full(len(signatures), np.inf)
    pending = totals > 0
    target_hits = num_hashes * (math.log(num_hashes) + 2)
    while pending.any():
        active = np.flatnonzero(pending[set_idx])
        rank_limits = target_hits / totals[set_idx[active]]
        element_idx, ranks, dart_hashes = _hits(
            sets.elements[active], sets.weights[active], rank_limits
        )
        slots = set_idx[active][element_idx] * num_hashes + (
            mix64(dart_hashes) % num_hashes
        ).view(np.int64)
        np.minimum.at(min_ranks, slots, ranks)
        is_min = ranks == min_ranks[slots]
        signatures[slots[is_min]] = dart_hashes[is_min]
        pending &= np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)
        target_hits *= 2
    return signatures.reshape(-1, num_hashes)
