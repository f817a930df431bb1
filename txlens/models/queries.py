"""Model queries over a data directory. Models, scores and reports are saved to shared storage."""

from pyspark.sql import DataFrame, SparkSession

from txlens.models import novelty, segments
from txlens.models.registry import MODELS, Model, score_load
from txlens.plans.silver import clean_and_deduplicate
from txlens.sources import files
from txlens.sources.scratch import materialize, new_scratch_path
from txlens.sources.tables import read_dataset


def _read_new_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_and_deduplicate(read_dataset(spark, data_dir, "bronze_transactions"))


def _train_and_score(spark: SparkSession, data_dir: str, model: Model) -> DataFrame:
    root = new_scratch_path(spark, "model")
    model_path, scores_path, report_path = (
        files.join_path(root, name) for name in ("model", "scores", "report.json")
    )
    model.train(read_dataset(spark, data_dir, "silver_history"), model_path)
    return score_load(
        model, _read_new_load(spark, data_dir), model_path, scores_path, report_path
    )


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fraud probability of each transaction in the new load.

    Fraud reports arrive late, so the model is trained on history using only features available
    before labelling. Its evaluation metrics on the new load are saved alongside it.
    """
    return _train_and_score(spark, data_dir, MODELS["fraud"])


def risk_score_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a risk score for each transaction in the new load, to impute missing scores.

    Known scores are preserved and used to measure the error. `needs_estimate` flags the other rows.
    """
    return _train_and_score(spark, data_dir, MODELS["risk-score"])


def anomaly_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and given anomaly labels for each transaction in the new load.

    Predictions fill in missing labels, and a high-confidence mismatch suggests a mislabelled row.
    """
    return _train_and_score(spark, data_dir, MODELS["anomaly"])


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five behavioural features and a segment for each sender.

    Six k-means segments allow different limits for different types of sender. The scaler and
    centroids are saved for assigning new senders.
    """
    history = read_dataset(spark, data_dir, "silver_history")
    features = materialize(segments.sender_features(history), "senders")
    model_path = new_scratch_path(spark, "model")
    segments.train_segments(features, model_path)
    return segments.assign_segments(features, model_path)


def unlabelled_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transactions in the new load by how much they deviate from history.

    The model is unsupervised, so it can also surface new kinds of fraud. Each payment is compared
    with its sender's baseline, and `main_reason` names the largest contributor to its score.
    """
    model_path = new_scratch_path(spark, "model")
    novelty.train_novelty(read_dataset(spark, data_dir, "silver_history"), model_path)
    return novelty.rank_by_novelty(_read_new_load(spark, data_dir), model_path)
