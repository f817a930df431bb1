"""Registry of models by name, and the batch scoring job that applies them to a new load."""

import json
import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from txlens.models import novelty, supervised
from txlens.sources import files
from txlens.sources.tables import overwrite_table

log = logging.getLogger(__name__)


class Model(NamedTuple):
    """`train` saves a model, `score` loads and applies it, and `assess` returns summary metrics."""

    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]
    assess: Callable[[DataFrame], DataFrame]


MODELS = {
    "fraud": Model(
        supervised.train_fraud_classifier,
        supervised.score_fraud,
        supervised.fraud_quality,
    ),
    "risk-score": Model(
        supervised.train_score_estimator,
        supervised.estimate_scores,
        supervised.score_error,
    ),
    "anomaly": Model(
        supervised.train_anomaly_labeller,
        supervised.label_anomalies,
        supervised.label_confusion,
    ),
    "novelty": Model(
        novelty.train_novelty, novelty.rank_by_novelty, novelty.reason_summary
    ),
}


def score_load(
    model: Model,
    load: DataFrame,
    model_path: str,
    scores_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Score a load, overwrite `scores_path`, log the metrics and optionally save them as JSON."""
    scores = overwrite_table(model.score(load, model_path), scores_path)
    metrics = [row.asDict() for row in model.assess(scores).collect()]
    log.info("scores at %s: %s", scores_path, metrics)
    if report_path:
        files.write_text(load.sparkSession, report_path, json.dumps(metrics, indent=2))
    return scores
