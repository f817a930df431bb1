"""A convolutional text classifier in numpy, based on Kim (EMNLP 2014).

A word's embedding is the sum of three hashed rows of one embedding table: two for the word, so that
a single hash collision cannot conflate two words, and one for its stem, so that inflected forms
share parameters. Filters of several widths are applied to the full text, then globally max-pooled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from txlens.llm.arrays import list_offsets, mix64
from txlens.llm.words import Words, pad_texts
from txlens.llm.workers import row_slices

_STEM_LETTERS = 4
_BATCH_TEXTS = 32
_DENSE_RATE = 0.1
_EMBEDDING_RATE = 0.1
_EMBEDDING_NOISE = 0.02
_WEIGHT_DECAY = 1e-4
# Smoothing pseudo-count per embedding row, in texts, split by the sample's label distribution.
_PRIOR_TEXTS = 2.0
# Standard deviations subtracted from positive-class counts to suppress spurious correlations.
_UNCERTAINTY_PENALTY = 1.5
_NUM_MINHASHES = 5


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters for the network size and the number of training steps."""

    table_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600


class ConvNet:
    """A binary CNN text classifier. Row 0 of `embeddings` is padding and stays zero."""

    def __init__(self, shape: Architecture = Architecture()):
        rng = np.random.default_rng(0)
        self.shape = shape
        self.span = max(shape.widths)
        # All filters share one matrix; `reach` masks the positions beyond each filter's width.
        widths = np.repeat(shape.widths, shape.filters_per_width)
        self.reach = np.arange(self.span).repeat(shape.dimensions) < widths[:, None]
        self.embeddings = np.zeros(
            (1 + (1 << shape.table_bits), shape.dimensions), np.float32
        )
        self.filters = (rng.normal(0, 0.2, self.reach.shape) * self.reach).astype(
            np.float32
        )
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.zeros(len(widths), np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text."""
        words = Words(texts.to_pylist())
        _, windows, offsets = self._windows(self._table_rows(words), words.counts)
        pooled = np.maximum.reduceat(self.filters @ windows.T, offsets[:-1], axis=1).T
        return self._head(pooled)[1]

    def fit(self, texts: pa.Array, labels: np.ndarray) -> "ConvNet":
        """Train on boolean labels. If a class is missing, predict the smoothed positive rate."""
        self.output_bias[:] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 1))
        if labels.all() or not labels.any():
            return self
        examples = []
        for rows in row_slices(texts):
            words = Words(texts[rows].to_pylist())
            examples += np.split(
                self._table_rows(words), list_offsets(words.counts)[1:-1]
            )
        weights = 1 / _estimate_duplicate_counts(examples)
        rng = np.random.default_rng(1)
        self.embeddings[1:] = rng.normal(0, _EMBEDDING_NOISE, self.embeddings[1:].shape)
        self.embeddings[:, 0] = _log_count_ratios(
            examples, labels, weights, len(self.embeddings)
        )

        sampling_probs = (
            weights / np.where(labels, weights @ labels, weights @ ~labels) / 2
        )
        dense_params = (self.filters, self.filter_bias, self.output, self.output_bias)
        grad_sq_sums = [np.full_like(param, 1e-4) for param in dense_params]
        for batch in rng.choice(
            len(examples), (self.shape.steps, _BATCH_TEXTS), p=sampling_probs
        ):
            grads, rows, row_grads = self.gradients(
                [examples[i] for i in batch], labels[batch]
            )
            for param, grad, grad_sq_sum in zip(dense_params, grads, grad_sq_sums):
                grad += _WEIGHT_DECAY * param
                grad_sq_sum += grad**2
                param -= _DENSE_RATE * grad / np.sqrt(grad_sq_sum)
            np.subtract.at(self.embeddings, rows, _EMBEDDING_RATE * row_grads)
            self.embeddings[0] = 0
        return self

    def gradients(self, examples: list[np.ndarray], labels: np.ndarray) -> tuple:
        """Compute mean log loss gradients for the dense parameters and the embedding rows in use.

        Max pooling backpropagates the error to only one window per text and filter.
        """
        counts = np.array([len(example) for example in examples])
        rows, windows, offsets = self._windows(np.concatenate(examples), counts)
        conv_out = self.filters @ windows.T
        max_idx = np.array(
            [a + conv_out[:, a:b].argmax(axis=1) for a, b in zip(offsets, offsets[1:])]
        )
        features, probs = self._head(np.take_along_axis(conv_out.T, max_idx, axis=0))

        error = (probs - labels).astype(np.float32) / len(examples)
        pooled_grads = np.outer(error, self.output) * (features > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_idx]) * self.reach
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            error @ features,
            error.sum(keepdims=True),
        ]
        row_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            -1, 1, self.shape.dimensions
        )
        return (
            dense_grads,
            rows[(max_idx[:, :, None] + np.arange(self.span)).ravel()],
            row_grads,
        )

    def _table_rows(self, words: Words) -> np.ndarray:
        stem_hashes = mix64(words.stems(_STEM_LETTERS))
        hashes = np.column_stack([words.hashes, words.hashes << 32, stem_hashes])
        return (hashes >> (64 - self.shape.table_bits)).astype(np.int32) + 1

    def _windows(self, table_rows: np.ndarray, counts: np.ndarray) -> tuple:
        """Return the padded row indices, the embedded window at each position, and text offsets."""
        rows, _ = pad_texts(table_rows, counts, self.span)
        embedded = sum(self.embeddings.take(column, axis=0) for column in rows.T)
        dim = self.shape.dimensions
        windows = sliding_window_view(embedded.ravel(), self.span * dim)[::dim]
        return rows, np.ascontiguousarray(windows), list_offsets(counts + self.span)

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        return features, 0.5 + 0.5 * np.tanh(logits / 2)


def _estimate_duplicate_counts(examples: list[np.ndarray]) -> np.ndarray:
    """Estimate each text's near-duplicate count from a few MinHashes of its word trigrams.

    Used to downweight heavily duplicated texts, which would bias all their words toward one label.
    """
    signatures = np.zeros((len(examples), _NUM_MINHASHES), np.uint64)
    for signature, example in zip(signatures, examples):
        words = np.pad(example[:, 0], (0, 3)).astype(np.uint64)
        trigrams = words[:-2] ^ (words[1:-1] << 21) ^ (words[2:] << 42)
        signature[:] = mix64(
            mix64(trigrams) + np.arange(_NUM_MINHASHES, dtype=np.uint64)[:, None]
        ).min(axis=1)
    groups = (
        np.unique(column, return_inverse=True, return_counts=True)
        for column in signatures.T
    )
    return np.median([sizes[group_idx] for _, group_idx, sizes in groups], axis=0)


def _log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, weights: np.ndarray, table_size: int
) -> np.ndarray:
    """Compute each embedding row's log-count ratio (Wang and Manning, ACL 2012), clipped at zero.

    Initializing with these lets max pooling select a long text's informative words from step one.
    """
    doc_freqs = np.zeros((2, table_size))
    for example, label, weight in zip(examples, labels.astype(int), weights):
        doc_freqs[label, np.unique(example)] += weight
    doc_freqs[1] = np.maximum(
        doc_freqs[1] - _UNCERTAINTY_PENALTY * np.sqrt(doc_freqs[1]), 0
    )
    class_totals = np.bincount(labels, weights)[:, None]
    log_rates = np.log(doc_freqs / class_totals + _PRIOR_TEXTS / class_totals.sum())
    return np.maximum(log_rates[1] - log_rates[0], 0)
