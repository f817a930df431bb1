"""Toxicity scoring with a convolutional network and per-language rejection thresholds.

Scores depend only on the text. The same score can mean different things in languages with many
labels and in those with few, so the rejection threshold is selected by `lang`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from txlens.llm.convnet import Architecture, ConvNet
from txlens.llm.documents import drop_documents, text_key, sanitized_text
from txlens.llm.training import SampleBound, labelled_sample
from txlens.llm.workers import sliced_udf
from txlens.operators.joins import join_on
from txlens.sources.scratch import materialize

SAMPLE_BOUND = SampleBound(rows=8_000, text_bytes=32 << 20)
DEFAULT_THRESHOLD = 0.5
_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleBound = SAMPLE_BOUND,
    shape: Architecture = Architecture(),
) -> ConvNet:
    """Fit the model on a sample, limited by `bound`, of documents whose `labels.toxic` is 1 or 0.

    Null labels are ignored. Without toxic examples, every text gets the same score below 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", bound)
    return ConvNet(shape).fit(sample.texts, sample.labels == 1)


def score_toxicity(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return `doc_id`, `text_key`, `lang` and a `score` in [0, 1] per row, without a shuffle."""
    spark = docs.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score = sliced_udf(
        spark, lambda texts: pa.array(model_bc.value.probabilities(texts)), "double"
    )
    return docs.select(
        "doc_id", text_key(), "lang", score(sanitized_text()).alias("score")
    )


def fit_language_thresholds(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the `threshold` per `lang`, in steps of 0.01, that minimises classification errors.

    Uses all labelled documents, not just the training sample. Ties go to the threshold closest to
    the default. A null `lang` is treated as a separate language.
    """
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic"))
    )
    score_bucket = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    labelled = join_on(scores, doc_labels.toDF("doc_id", "toxic"), ["doc_id"])
    histogram = labelled.groupBy("lang", score_bucket, "toxic").count()

    cutoff = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_misclassified = (col("step") >= col("cut")) != (col("toxic") == 1)
    errors = F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("errors")
    cutoff_errors = (
        histogram.withColumn("cut", cutoff).groupBy("lang", "cut").agg(errors)
    )

    distance = F.abs(col("cut") - DEFAULT_THRESHOLD * _THRESHOLD_STEPS)
    best_cutoff = min_by("cut", struct("errors", distance, "cut"))
    return cutoff_errors.groupBy("lang").agg(
        (best_cutoff / _THRESHOLD_STEPS).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Return each row's `score`, its language's `threshold` and a `rejected` flag.

    The thresholds, and the model if none is given, are fitted on `labels`. Languages without labels
    use the default threshold. Null or empty texts are scored as having no words, and long texts are
    never truncated. Duplicate rows get the same result, and empty input gives empty output.
    """
    scores = materialize(
        score_toxicity(docs, model or fit_toxicity(docs, labels)), "toxicity"
    )
    thresholds = materialize(fit_language_thresholds(scores, labels), "thresholds")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return join_on(scores, thresholds, ["lang"], "left").withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: ConvNet | None = None
) -> DataFrame:
    """Drop the rows rejected by `classify_toxicity`, preserving all columns."""
    return drop_documents(
        docs, classify_toxicity(docs, labels, model).filter("rejected")
    )
