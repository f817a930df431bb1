"""Behavioural segmentation of senders."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from txlens.functions.numbers import is_finite, is_positive
from txlens.functions.predicates import all_not_null
from txlens.models.features import apply_saved_pipeline
from txlens.schema import SENDER
from txlens.sources.tables import require_non_empty

log = logging.getLogger(__name__)

SEGMENTS = 6
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_UNBOUNDED_MAX_ITER = 2**31 - 1


def sender_features(silver: DataFrame) -> DataFrame:
    """Aggregate activity, spending, risk and session features per sender from complete rows."""
    is_complete = all_not_null(SENDER, "login_frequency", "session_duration")
    return (
        silver.filter(is_complete & is_positive() & is_finite("risk_score"))
        .groupBy(SENDER)
        .agg(
            F.log(count("*")).alias("log_rows"),
            avg(F.log("amount")).alias("avg_log_amount"),
            avg("risk_score").alias("avg_risk_score"),
            avg("login_frequency").alias("avg_logins"),
            avg("session_duration").alias("avg_session"),
        )
    )


def train_segments(
    features: DataFrame, model_path: str, segments: int = SEGMENTS, seed: int = 0
) -> None:
    """Cluster standardised `sender_features` with k-means, and save the scaler and centroids."""
    convergence_params = {"tol": _TOLERANCE, "maxIter": _UNBOUNDED_MAX_ITER}
    stages = [
        VectorAssembler(inputCols=features.drop(SENDER).columns, outputCol="measured"),
        StandardScaler(inputCol="measured", outputCol="features", withMean=True),
        KMeans(k=segments, seed=seed, predictionCol="segment", **convergence_params),
    ]
    model = Pipeline(stages=stages).fit(require_non_empty(features))
    log.info(
        "the segments settled after %d iterations", model.stages[-1].summary.numIter
    )
    model.save(model_path)


def assign_segments(features: DataFrame, model_path: str) -> DataFrame:
    """Assign each sender, including unseen ones, the `segment` of its nearest saved centroid."""
    return apply_saved_pipeline(features, model_path).select(
        *features.columns, "segment"
    )
