"""Supervised models for three targets assigned upstream: fraud, risk score and anomaly label.

All are linear models over hashed categories, so each training pass is a single aggregation and
scoring needs no shuffle.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from txlens.functions.numbers import is_finite
from txlens.functions.predicates import fraud_label
from txlens.models.features import (
    BEHAVIOUR_FEATURES,
    FEATURES_WITH_SCORE,
    FEATURES_WITH_TYPE,
    apply_saved_pipeline,
    train_and_save,
)
from txlens.operators.scans import WindowAggregate, with_window_aggregates
from txlens.schema import IDENTITY

ANOMALY_LABELS = ["low_risk", "medium_risk", "high_risk"]
LOWEST_SCORE, HIGHEST_SCORE = 0.0, 100.0

_ESTIMATOR_PARAMS = {"regParam": 0.001, "tol": 1e-3}


def train_fraud_classifier(history: DataFrame, model_path: str) -> None:
    """Train on behavioural features only; type, score and anomaly label would leak the target."""
    labelled = history.withColumn("label", fraud_label().cast("double"))
    estimator = LogisticRegression(family="binomial", **_ESTIMATOR_PARAMS)
    train_and_save(labelled, BEHAVIOUR_FEATURES, estimator, model_path)


def score_fraud(load: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's actual `is_fraud` label and predicted `fraud_probability`."""
    probability = vector_to_array(col("probability"))[1].alias("fraud_probability")
    scored = apply_saved_pipeline(load, model_path)
    return scored.select(*IDENTITY, fraud_label().alias("is_fraud"), probability)


def fraud_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and the Brier score (mean squared error)."""
    error = col("fraud_probability") - col("is_fraud").cast("double")
    histogram = scored.groupBy("fraud_probability").agg(
        count_if("is_fraud").alias("fraud"),
        count_if(~col("is_fraud")).alias("honest"),
        F.sum(error * error).alias("squares"),
    )
    order = [col("fraud_probability")]
    block = floor(log("fraud_probability") * 1000)
    ranked = with_window_aggregates(
        histogram, [], order, block, honest_so_far=WindowAggregate(F.sum, col("honest"))
    )
    negatives_below = col("honest_so_far") - col("honest") / 2
    num_pos, num_neg = F.sum("fraud"), F.sum("honest")
    return ranked.withColumn("well_ranked", col("fraud") * negatives_below).agg(
        zeroifnull(num_pos + num_neg).alias("rows"),
        try_divide(num_pos, num_pos + num_neg).alias("fraud_share"),
        try_divide(F.sum("well_ranked"), num_pos.cast("double") * num_neg).alias(
            "area_under_roc"
        ),
        try_divide(F.sum("squares"), num_pos + num_neg).alias("mean_squared_error"),
    )


def train_score_estimator(history: DataFrame, model_path: str) -> None:
    """Train the risk score regressor on rows with a finite score."""
    labelled = history.filter(is_finite("risk_score")).withColumn(
        "label", _clamp_score("risk_score")
    )
    train_and_save(
        labelled, FEATURES_WITH_TYPE, LinearRegression(**_ESTIMATOR_PARAMS), model_path
    )


def estimate_scores(load: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's original score, `needs_estimate` flag and `predicted_score`."""
    return apply_saved_pipeline(load, model_path).select(
        *IDENTITY,
        "risk_score",
        (~is_finite("risk_score").eqNullSafe(True)).alias("needs_estimate"),
        _clamp_score("prediction").alias("predicted_score"),
    )


def score_error(estimated: DataFrame) -> DataFrame:
    """Return one row with the RMSE against the known scores and their standard deviation."""
    squared_error = F.pow(col("predicted_score") - col("risk_score"), 2)
    return estimated.filter(~col("needs_estimate")).agg(
        count("*").alias("rows"),
        sqrt(avg(squared_error)).alias("root_mean_squared_error"),
        stddev_pop("risk_score").alias("score_deviation"),
    )


def train_anomaly_labeller(history: DataFrame, model_path: str) -> None:
    """Train the anomaly classifier on rows whose label is in `ANOMALY_LABELS`."""
    index = array_position(lit(ANOMALY_LABELS), col("anomaly")) - 1.0
    # Declare the classes explicitly so that the model has all three even if history lacks one.
    metadata = {"ml_attr": {"type": "nominal", "vals": ANOMALY_LABELS}}
    labelled = history.filter(index >= 0).select(
        "*", index.alias("label", metadata=metadata)
    )
    estimator = LogisticRegression(family="multinomial", **_ESTIMATOR_PARAMS)
    train_and_save(labelled, FEATURES_WITH_SCORE, estimator, model_path)


def label_anomalies(load: DataFrame, model_path: str) -> DataFrame:
    """Return each transaction's `given_label` (if valid), `predicted_label` and `confidence`."""
    given_label = col("anomaly")
    return apply_saved_pipeline(load, model_path).select(
        *IDENTITY,
        when(given_label.isin(ANOMALY_LABELS), given_label).alias("given_label"),
        lit(ANOMALY_LABELS)[col("prediction").cast("int")].alias("predicted_label"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def label_confusion(labelled: DataFrame) -> DataFrame:
    """Return the confusion matrix as transaction counts per given and predicted label."""
    return labelled.groupBy("given_label", "predicted_label").agg(
        count("*").alias("rows")
    )


def _clamp_score(score_col: str) -> Column:
    return least(greatest(score_col, lit(LOWEST_SCORE)), lit(HIGHEST_SCORE))
