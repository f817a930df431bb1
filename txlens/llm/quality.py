"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and one on bad texts. A text compresses better
with the dictionary of the class it resembles. The difference in compressed size, normalized by text
length, is mapped to a probability by a calibration curve fitted on held-out texts.

Back-references within a long text soon outweigh the dictionary, which would weaken the signal.
Texts are therefore compressed in equally weighted blocks of a few sentences. A repetitive block
compresses to almost nothing with either dictionary, so unlike prose it adds nothing to the margin.
"""

import math
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from txlens.llm.arrays import list_parent_indices
from txlens.llm.documents import sanitized_text
from txlens.llm.training import Sample, SampleBound, calibrate, labelled_sample
from txlens.llm.workers import sliced_udf

SAMPLE_BOUND = SampleBound(rows=4_000, text_bytes=16 << 20)
DICTIONARY_BYTES = 512 << 10
_BLOCK_BYTES = 256
_LEVEL = 3
_FOLDS = 3


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw texts if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, list(texts), k=200, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[-size:]


class _Dictionaries:
    """Compression dictionaries for good and bad texts. Each worker builds its compressors once."""

    def __init__(self, texts: np.ndarray, is_good: np.ndarray, size: int):
        self._contents = [
            _train_dictionary(texts[mask], size) for mask in (is_good, ~is_good)
        ]

    def __getstate__(self) -> dict:
        return {"_contents": self._contents}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        frame_options = {"write_content_size": False, "write_dict_id": False}
        return [
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(content), **frame_options
            )
            for content in self._contents
        ]

    def margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the fraction of each text's bytes the good dictionary saves over the bad one."""
        block_counts = [math.ceil(len(text) / _BLOCK_BYTES) or 1 for text in texts]
        blocks = [
            text[i * len(text) // num_blocks : (i + 1) * len(text) // num_blocks]
            for text, num_blocks in zip(texts, block_counts)
            for i in range(num_blocks)
        ]
        good_sizes, bad_sizes = (
            np.array([len(c.compress(b)) for b in blocks]) for c in self._compressors
        )
        savings = (bad_sizes - good_sizes) / [len(block) or 1 for block in blocks]
        return (
            np.bincount(list_parent_indices(np.array(block_counts, int)), savings)
            / block_counts
        )


class QualityModel:
    """Dictionaries trained on the full sample, with calibration fitted on out-of-fold margins."""

    def __init__(self, sample: Sample, dictionary_bytes: int = DICTIONARY_BYTES):
        texts = sample.texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_good = sample.labels == 1
        margins = np.zeros(len(texts))
        for fold in range(_FOLDS):
            is_holdout = np.arange(len(texts)) % _FOLDS == fold
            fold_dicts = _Dictionaries(
                texts[~is_holdout], is_good[~is_holdout], dictionary_bytes
            )
            margins[is_holdout] = fold_dicts.margins(texts[is_holdout])
        self._dictionaries = _Dictionaries(texts, is_good, dictionary_bytes)
        self._calibration = calibrate(margins, is_good, sample.weights)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        margins = self._dictionaries.margins(texts.cast(pa.binary()).to_pylist())
        return self._calibration.probabilities(margins)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SAMPLE_BOUND,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> QualityModel:
    """Fit a model on documents whose `labels.quality` is 1 or 0, sampled up to `sample_bound`.

    Null labels are ignored. With only one class, all texts get the same score; with no labels, 0.5.
    """
    return QualityModel(
        labelled_sample(docs, labels, "quality", sample_bound), dictionary_bytes
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of good quality, without a shuffle.

    Null and empty texts resemble neither class and get the score for a zero margin. Duplicate
    rows get equal scores, other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        spark, lambda texts: pa.array(model_bc.value.probabilities(texts)), "double"
    )
    return docs.select("doc_id", score_udf(sanitized_text()).alias("score"))
