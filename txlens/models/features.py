"""Categorical feature encoding, so null, NaN, extreme and unseen values need no special handling.

Features are defined as SQL expressions so that they can be persisted in a saved pipeline.
"""

from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import require_non_empty


def _log_bucket(column: str, bins_per_doubling: int) -> str:
    return f"if({column} > 0 and {column} < 1e300, floor(log2({column}) * {bins_per_doubling}), null)"


# Features available before a transaction has been labelled or scored.
BEHAVIOUR_FEATURES = {
    "amount": _log_bucket("amount", 2),
    "hour": "pmod(floor(unix_seconds(timestamp) / 3600), 24)",
    "location_region": "location_region",
    "ip_prefix": "ip_prefix",
    "login_frequency": _log_bucket("login_frequency", 3),
    "session_duration": _log_bucket("session_duration", 2),
    "purchase_pattern": "purchase_pattern",
    "age_group": "age_group",
}
FEATURES_WITH_TYPE = {**BEHAVIOUR_FEATURES, "transaction_type": "transaction_type"}
FEATURES_WITH_SCORE = {
    **FEATURES_WITH_TYPE,
    "risk_score": "if(abs(risk_score) < 1e3, floor(risk_score / 2.5), null)",
}

# All categories, however rare, are hashed into this many buckets, which bounds the model size.
NUM_HASHED_FEATURES = 1 << 14


def category(name: str, expression: str) -> str:
    """Return SQL that encodes a feature as `name=value`, or just the name if the value is null."""
    return f"concat_ws('=', '{name}', cast({expression} as string))"


def category_array(features: Mapping[str, str]) -> str:
    """Return SQL for the array of a row's categories, one per feature."""
    return f"array({', '.join(category(*feature) for feature in features.items())})"


def _weighted_examples(
    labelled: DataFrame, features: Mapping[str, str], group_by_label: bool
) -> DataFrame:
    """Aggregate to one example per combination of `categories`, with the row count as `weight`.

    Classification also groups by label. For least squares, the mean label is sufficient.
    """
    feature_cols = [expr(sql).alias(name) for name, sql in features.items()]
    weight = count("*").alias("weight")
    if group_by_label:
        groups = labelled.groupBy(*feature_cols, "label").agg(weight)
    else:
        groups = labelled.groupBy(*feature_cols).agg(
            avg("label").alias("label"), weight
        )
    categories = expr(category_array({name: name for name in features})).alias(
        "categories"
    )
    return groups.select(categories, "label", "weight")


def train_and_save(
    labelled: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    model_path: str,
) -> None:
    """Fit an estimator to predict `label` from hashed categories, and save the whole pipeline.

    All rows are used but scanned only once: the estimator iterates over weighted category
    combinations, whose number plateaus as history grows. `model_path` must not already exist,
    so that a model in use is never overwritten.
    """
    is_classifier = isinstance(estimator, Classifier)
    # Materialize the examples: the estimator plans its input repeatedly and would rescan history.
    scratch = ScratchTables(labelled.sparkSession, "examples")
    examples = require_non_empty(
        scratch.save(_weighted_examples(labelled, features, is_classifier))
    )
    hashing = HashingTF(
        numFeatures=NUM_HASHED_FEATURES, inputCol="categories", outputCol="features"
    )
    model = estimator.fit(hashing.transform(examples), {estimator.weightCol: "weight"})
    scratch.release(examples)

    statement = f"SELECT *, {category_array(features)} AS categories FROM __THIS__"
    pipeline = PipelineModel([SQLTransformer(statement=statement), hashing, model])
    pipeline.save(model_path)


def apply_saved_pipeline(df: DataFrame, model_path: str) -> DataFrame:
    """Preprocess and score rows with a saved pipeline."""
    return PipelineModel.load(model_path).transform(df)
