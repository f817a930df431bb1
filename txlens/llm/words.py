"""Vectorised tokenisation of texts into case-insensitive 64-bit word hashes."""

import functools
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

from txlens.llm.arrays import (
    list_offsets,
    mix64,
    list_parent_indices,
    list_element_positions,
)

# Kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)
_CODE_BITS = 21


@functools.cache
def _word_codes(with_punctuation: bool) -> np.ndarray:
    """Build a lookup table of each character's lowercase code point plus 1, or 0 for separators."""

    def is_word_char(char: str) -> bool:
        return (
            not char.isspace()
            if with_punctuation
            else unicodedata.category(char)[0] in "LMN"
        )

    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) + 1 if is_word_char(c) else 0 for c in chars), np.uint32
    )


class Words:
    """Texts tokenised into alphanumeric runs, or non-whitespace runs if `with_punctuation` is set.

    `hashes` is a flat array of all word hashes, and `counts[t]` is the word count of text `t`.
    """

    def __init__(self, texts: Sequence[str], with_punctuation: bool = False):
        chars = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), "<u4")
        codes = _word_codes(with_punctuation)[chars]
        in_word = codes != 0
        can_merge = in_word & (
            (chars < _UNSPACED_SCRIPTS.start) | (chars >= _UNSPACED_SCRIPTS.stop)
        )
        is_boundary = ~(can_merge[:-1] & can_merge[1:])
        self._starts = np.flatnonzero(is_boundary & in_word[1:])
        self._lengths = np.flatnonzero(is_boundary & in_word[:-1]) - self._starts
        self._text_starts = list_offsets([len(text) + 1 for text in texts])
        self.counts = np.diff(np.searchsorted(self._starts, self._text_starts))

        # A word's hash is the sum of the hashes of its (position, character) pairs.
        packed = (
            list_element_positions(self._lengths).view(np.uint64) << _CODE_BITS
        ) | codes[in_word]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(packed))])
        self._first = list_offsets(self._lengths)[:-1]
        self.hashes = self._sums[self._first + self._lengths] - self._sums[self._first]

    def stems(self, prefix_length: int) -> np.ndarray:
        """Return the hash of each word's first `prefix_length` characters."""
        ends = self._first + np.minimum(self._lengths, prefix_length)
        return self._sums[ends] - self._sums[self._first]

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and exclusive end character offsets within its text."""
        starts = self._starts - np.repeat(self._text_starts[:-1], self.counts)
        return starts, starts + self._lengths


def pad_texts(
    values: np.ndarray, counts: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word values with `padding` zeros around each text, and each word's new position.

    This ensures that a window of up to `padding` + 1 positions never spans two texts.
    """
    positions = np.arange(len(values)) + (list_parent_indices(counts) + 1) * padding
    padded = np.zeros(
        (len(values) + (len(counts) + 1) * padding, *values.shape[1:]), values.dtype
    )
    padded[positions] = values
    return padded, positions
