"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    octet_length,
    xxhash64,
)

from txlens.functions.hashing import hash_to_uniform
from txlens.llm.documents import sanitized_text
from txlens.operators.ranking import first_per_key
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import InvalidInput

MAX_LABEL_VALUES = 512


class SampleBound(NamedTuple):
    """Limits on a training sample: document count and total bytes of untruncated text."""

    rows: int
    text_bytes: int


class Sample(NamedTuple):
    """Texts and their labels in a deterministic pseudo-random order.

    `weights` restore the label distribution of all labelled documents and have a mean of 1.
    """

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def _label_counts(labelled: DataFrame) -> dict:
    counts = dict(labelled.groupBy("label").count().take(MAX_LABEL_VALUES + 1))
    if len(counts) > MAX_LABEL_VALUES:
        raise InvalidInput(f"the labels take more than {MAX_LABEL_VALUES} values")
    return counts


def _limit_to_byte_budget(docs: DataFrame, budget: int) -> DataFrame:
    """Greedily select documents in `turn` order, skipping any that exceed the remaining budget."""
    selected_ids = []
    for _, doc_id, size in sorted(
        docs.select("turn", "doc_id", octet_length("text")).collect()
    ):
        if size <= budget:
            budget -= size
            selected_ids.append(doc_id)
    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    return docs.join(broadcast(ids), "doc_id")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, bound: SampleBound
) -> Sample:
    """Draw a class-balanced sample of labelled documents, as far as each class's size allows.

    Rows of `labels` with a null id, a null label or no matching document are ignored. Duplicate ids
    resolve to the maximum label and the first text in sort order. Sampling depends only on the ids,
    and only sampled texts are shuffled.
    """
    scratch = ScratchTables(docs.sparkSession, "sample")
    valid_labels = (
        labels.select("doc_id", label_col)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    labelled = scratch.save(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    )
    counts = _label_counts(labelled)
    if not counts:
        return Sample(pa.array([], pa.string()), np.array([]), np.array([]))

    class_size = map_from_arrays(lit(list(counts)), lit(list(counts.values())))[
        col("label")
    ]
    candidates = labelled.withColumn(
        "turn", hash_to_uniform(["doc_id"], seed=0) * class_size
    )
    selected = candidates.orderBy("turn", "doc_id").limit(bound.rows)
    with_text = docs.select("doc_id", sanitized_text()).join(
        broadcast(selected), "doc_id"
    )
    sampled = scratch.save(first_per_key(with_text, ["doc_id"], [col("text")]))
    bounded = _limit_to_byte_budget(sampled, bound.text_bytes).withColumn(
        "order", xxhash64("doc_id")
    )
    table = bounded.toArrow().sort_by("order")
    scratch.release(labelled, sampled)

    values = table["label"].to_numpy()
    classes, class_idx, sample_counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    priors = np.array([counts[label] for label in classes]) / sum(counts.values())
    return Sample(
        table["text"].combine_chunks(),
        values,
        (priors * len(values) / sample_counts)[class_idx],
    )


class Calibration(NamedTuple):
    """An increasing, piecewise-linear mapping from a raw margin to the probability of label 1."""

    margins: np.ndarray
    shares: np.ndarray

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        """Interpolate each margin's probability, clamping to the endpoints when out of range."""
        return np.interp(margins, self.margins, self.shares)


def calibrate(
    margins: np.ndarray, is_positive: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit isotonic regression by pooling adjacent violators. Empty input gives a constant 0.5.

    Targets are smoothed as in Platt scaling, so small samples never give a probability of 0 or 1.
    """
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    targets = np.where(is_positive, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    _, margin_idx = np.unique(margins, return_inverse=True)
    sums = np.column_stack(
        [np.bincount(margin_idx, weights * factor) for factor in (1, margins, targets)]
    )
    pools = []
    for pool in sums:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0] - 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sums, margin_sums, target_sums = np.array(pools or [(1, 0, 0.5)]).T
    return Calibration(margin_sums / weight_sums, target_sums / weight_sums)
