"""Subword segmentation lattices and the forward-backward algorithm over them.

A word is encoded as a space followed by its UTF-8 bytes. Every single byte is a vocabulary piece
(byte fallback), so any word can be segmented.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd

from txlens.llm.arrays import list_offsets, list_parent_indices, list_element_positions

# This byte never occurs in valid UTF-8, so no piece can match across a word boundary.
_WORD_END = 0xFF


class PieceTrie:
    """A trie of vocabulary pieces with vectorized transition lookups."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(_WORD_END))})
        transitions, terminals = {}, {}
        for piece_id, piece in enumerate(self.pieces):
            node = -1
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions))
            terminals[node] = piece_id
        # A node's id is the position of its incoming transition in this index. The root is -1.
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [terminals.get(node, -1) for node in range(len(transitions))], np.int32
        )

    def matches(self, content: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of every match. `content` must end in `_WORD_END`."""
        starts = np.arange(len(content), dtype=np.int32)
        nodes = np.full(len(content), -1)
        matches_by_length = []
        while len(starts):
            nodes = self._steps.get_indexer(
                nodes << 8 | content[starts + len(matches_by_length)]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            piece_ids = self._piece_at[nodes]
            match_starts = starts[piece_ids >= 0]
            matches_by_length.append(
                (
                    match_starts,
                    match_starts + len(matches_by_length) + 1,
                    piece_ids[piece_ids >= 0],
                )
            )
        return [np.concatenate(column) for column in zip(*matches_by_length)]


class Lattice:
    """Segmentations of a batch of words: a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: list[bytes], trie: PieceTrie):
        terminator = bytes([_WORD_END])
        content = np.frombuffer(
            b" " + (terminator + b" ").join(words) + terminator, np.uint8
        )
        self._starts, self._ends, self._pieces = trie.matches(content)
        self._lasts = np.flatnonzero(content == _WORD_END)
        self._sizes = np.diff(self._lasts, prepend=-1)
        self._depths = list_element_positions(self._sizes)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each word's log-likelihood over all segmentations with the forward algorithm.

        `log_probs` has shape (models, pieces), and the result has shape (models, words).
        """
        forward = self._sweep(self._starts, self._ends, self._depths, log_probs)
        return forward[:, self._lasts]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute one model's frequency-weighted expected piece counts with forward-backward."""
        log_probs_2d = log_probs[None]
        word_idx = list_parent_indices(self._sizes)
        reverse_depths = self._sizes[word_idx] - 1 - self._depths
        (forward,) = self._sweep(self._starts, self._ends, self._depths, log_probs_2d)
        (backward,) = self._sweep(
            self._ends, self._starts, reverse_depths, log_probs_2d
        )
        word_idx = word_idx[self._starts]
        edge_scores = (
            forward[self._starts] + log_probs[self._pieces] + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_scores - forward[self._lasts][word_idx]) * frequencies[word_idx]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probs))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp over all paths to each node, one depth at a time for all words."""
        order = np.argsort(depths[targets] << 32 | targets)
        sources, targets, piece_ids = (
            sources[order],
            targets[order],
            self._pieces[order],
        )
        group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
        unique_targets = targets[group_starts]
        edge_offsets, node_offsets = (
            list_offsets(np.bincount(depths[n])[1:]) for n in (targets, unique_targets)
        )
        node_scores = np.zeros((len(log_probs), len(depths)))
        for (start, end), (low, high) in zip(
            pairwise(edge_offsets), pairwise(node_offsets)
        ):
            path_scores = node_scores.take(sources[start:end], axis=1) + log_probs.take(
                piece_ids[start:end], axis=1
            )
            log_sums = np.logaddexp.reduceat(
                path_scores, group_starts[low:high] - start, axis=1
            )
            node_scores[:, unique_targets[low:high]] = log_sums
        return node_scores
