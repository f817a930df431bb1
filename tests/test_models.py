"""Tests for the models, evaluated on a held-out batch."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array_repeat, avg, col, explode, lit

from tests.executions import executions
from tests.support import (
    assert_same_table,
    make_payment,
    make_raw_df,
    make_silver_df,
    collect_tuples,
    values,
)
from txlens.functions.numbers import finite_or_null
from txlens.functions.predicates import fraud_label
from txlens.models import novelty, queries, segments, supervised
from txlens.plans.silver import clean_and_deduplicate
from txlens.schema import IDENTITY
from txlens.sources.tables import InvalidInput, read_dataset


def history(spark, data_dir):
    return read_dataset(spark, data_dir, "silver_history")


def read_incoming_silver(spark, data_dir):
    return clean_and_deduplicate(read_dataset(spark, data_dir, "bronze_transactions"))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (~is_positive).sum()
    )


def test_fraud_classifier_beats_base_rate_on_holdout(spark, sample_dir):
    scored_df = queries.fraud_classifier(spark, sample_dir)
    scored_pdf = to_pandas(scored_df)
    base_rate = (
        history(spark, sample_dir).agg(avg(fraud_label().cast("int"))).first()[0]
    )
    auc = area_under_roc(scored_pdf.fraud_probability, scored_pdf.is_fraud)
    mse = ((scored_pdf.fraud_probability - scored_pdf.is_fraud) ** 2).mean()
    assert auc >= 0.8
    assert mse < ((base_rate - scored_pdf.is_fraud) ** 2).mean()
    metrics = supervised.fraud_quality(scored_df).first()
    assert (metrics.area_under_roc, metrics.mean_squared_error) == pytest.approx(
        (auc, mse)
    )


def test_risk_score_imputation_beats_training_mean_on_holdout(spark, sample_dir):
    scored_df = queries.risk_score_imputation(spark, sample_dir)
    labelled_pdf = to_pandas(scored_df.where(~col("needs_estimate")))
    train_mean = (
        history(spark, sample_dir).agg(avg(finite_or_null("risk_score"))).first()[0]
    )
    rmse = math.sqrt(
        ((labelled_pdf.predicted_score - labelled_pdf.risk_score) ** 2).mean()
    )
    assert rmse <= 0.7 * math.sqrt(((train_mean - labelled_pdf.risk_score) ** 2).mean())
    assert supervised.score_error(
        scored_df
    ).first().root_mean_squared_error == pytest.approx(rmse)


def test_anomaly_classifier_beats_majority_class_on_holdout(spark, sample_dir):
    predictions_df = queries.anomaly_label_model(spark, sample_dir)
    confusion_pdf = to_pandas(supervised.label_confusion(predictions_df)).dropna()
    correct_count = confusion_pdf.rows[
        confusion_pdf.given_label == confusion_pdf.predicted_label
    ].sum()
    majority_count = confusion_pdf.groupby("given_label").rows.sum().max()
    assert (correct_count - majority_count) / confusion_pdf.rows.sum() >= 0.15


@pytest.mark.parametrize(
    ("query", "column", "lowest", "highest"),
    [
        (queries.fraud_classifier, "fraud_probability", 0, 1),
        (queries.risk_score_imputation, "predicted_score", 0, 100),
        (queries.anomaly_label_model, "confidence", 1 / 3, 1),
        (queries.unlabelled_outlier_scores, "outlier_score", 0, 1_000),
    ],
)
def test_all_edge_case_rows_are_scored_within_range(
    spark, awkward_dir, query, column, lowest, highest
):
    scored_df = query(spark, awkward_dir)
    assert_same_table(
        scored_df.select(*IDENTITY),
        read_incoming_silver(spark, awkward_dir).select(*IDENTITY),
    )
    assert all(lowest <= score <= highest for score in values(scored_df, column))


def test_fraud_classifier_ignores_upstream_labels_and_scores(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path / "model")
    supervised.train_fraud_classifier(history(spark, awkward_dir), path)
    upstream_labels = {
        "transaction_type": "scam",
        "risk_score": "99",
        "anomaly": "high_risk",
    }
    batch_df = clean_and_deduplicate(
        make_raw_df(spark, {}, {"sending_address": "other", **upstream_labels})
    )
    first_prob, second_prob = values(
        supervised.score_fraud(batch_df, path), "fraud_probability"
    )
    assert first_prob == second_prob


def test_models_trained_on_constant_label_predict_that_label(spark, tmp_path):
    train_df = make_silver_df(spark, {}, {})
    batch_df = clean_and_deduplicate(make_raw_df(spark, {}))
    path = str(tmp_path)
    supervised.train_fraud_classifier(train_df, f"{path}/fraud")
    assert values(
        supervised.score_fraud(batch_df, f"{path}/fraud"), "fraud_probability"
    ) == [0.0]
    supervised.train_score_estimator(train_df, f"{path}/score")
    assert values(
        supervised.estimate_scores(batch_df, f"{path}/score"), "predicted_score"
    ) == [41.25]
    supervised.train_anomaly_labeller(train_df, f"{path}/label")
    predictions_df = supervised.label_anomalies(batch_df, f"{path}/label")
    assert collect_tuples(predictions_df, "predicted_label", "confidence") == [
        ("low_risk", 1.0)
    ]


def test_training_on_empty_input_raises(spark, empty_dir):
    with pytest.raises(InvalidInput, match="no data rows"):
        queries.fraud_classifier(spark, empty_dir)


def test_segments_are_compact_and_non_empty(spark, sample_dir):
    senders_pdf = to_pandas(queries.sender_segments(spark, sample_dir)).set_index(
        "sending_address"
    )
    segment_ids = senders_pdf.pop("segment")
    scaled_features = (senders_pdf - senders_pdf.mean()) / senders_pdf.std()
    centroids = scaled_features.groupby(segment_ids).mean()
    sq_distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.mean(sq_distances.argmin(axis=1) == segment_ids) >= 0.95
    assert (
        sq_distances[range(len(segment_ids)), segment_ids].sum()
        <= 0.55 * (scaled_features.values**2).sum()
    )


def test_saved_model_assigns_segments_to_new_senders(spark, tmp_path):
    def build_features(*rows):
        return segments.sender_features(make_silver_df(spark, *rows))

    invalid_payments = [
        make_payment("small", "x", 0, amount)
        for amount in (None, math.nan, 0.0, math.inf)
    ]
    train_df = build_features(
        *invalid_payments,
        make_payment("small", "x", 0, 1.0),
        *[make_payment("big", "x", 0, 1e6)] * 3,
    )
    assert sorted(collect_tuples(train_df)) == [
        (
            "big",
            pytest.approx(math.log(3)),
            pytest.approx(math.log(1e6)),
            41.25,
            4.0,
            17.0,
        ),
        ("small", 0.0, 0.0, 41.25, 4.0, 17.0),
    ]
    segments.train_segments(train_df, str(tmp_path / "model"), segments=2)
    all_senders_df = train_df.union(
        build_features(make_payment("newcomer", "x", 0, 2.0))
    )
    assignments_df = segments.assign_segments(all_senders_df, str(tmp_path / "model"))
    segment_by_sender = dict(
        collect_tuples(assignments_df, "sending_address", "segment")
    )
    assert (
        segment_by_sender["newcomer"]
        == segment_by_sender["small"]
        != segment_by_sender["big"]
    )


def test_unsupervised_model_ranks_fraud_as_outliers(spark, spread, sample_dir):
    ranked_pdf = to_pandas(
        queries.unlabelled_outlier_scores(spark, sample_dir)
    ).sort_values("outlier_rank")
    assert list(ranked_pdf.outlier_rank) == list(range(1, len(ranked_pdf) + 1))
    assert ranked_pdf.outlier_score.is_monotonic_decreasing
    ground_truth_pdf = to_pandas(
        read_incoming_silver(spark, sample_dir).select(
            *IDENTITY, fraud_label().alias("fraud")
        )
    )
    labelled_pdf = ranked_pdf.merge(ground_truth_pdf)
    assert area_under_roc(labelled_pdf.outlier_score, labelled_pdf.fraud) >= 0.85


def test_novelty_uses_per_sender_baseline(spark, tmp_path):
    train_rows = [
        make_payment("saver", "shop", 0, 10.0),
        make_payment("spender", "shop", 0, 9_000.0),
    ] * 50
    novelty.train_novelty(make_silver_df(spark, *train_rows), str(tmp_path))
    large_payments = (
        {"sending_address": sender, "amount": "9000"} for sender in ("saver", "spender")
    )
    ranked_df = novelty.rank_by_novelty(
        clean_and_deduplicate(make_raw_df(spark, *large_payments)), str(tmp_path)
    )
    top_outlier_df = ranked_df.where(col("outlier_rank") == 1)
    assert collect_tuples(top_outlier_df, "sending_address", "main_reason") == [
        ("saver", "amount")
    ]


@pytest.fixture
def rare_prefix_history(spark):
    """Return 100,000 legitimate payments from two IP prefixes and one sender's 40 scams from a third."""
    legitimate_df = make_silver_df(
        spark, {}, {"sending_address": "other", "ip_prefix": 10.2}
    )
    fraud_df = make_silver_df(
        spark, *[make_payment("steady", "shop", kind="scam") | {"ip_prefix": 77.7}] * 40
    )
    return (
        legitimate_df.select("*", explode(array_repeat(lit(0), 50_000)))
        .drop("col")
        .union(fraud_df)
    )


def test_rare_prefix_typical_for_sender_is_not_an_outlier(
    spark, rare_prefix_history, tmp_path
):
    novelty.train_novelty(rare_prefix_history, str(tmp_path))
    rows = [
        {"ip_prefix": p, "timestamp": str(n)}
        for n, p in enumerate(["77.7", "10.1", "5.5"])
    ]
    batch_df = clean_and_deduplicate(
        make_raw_df(spark, *({"sending_address": "steady", **row} for row in rows))
    )
    ranked_df = novelty.rank_by_novelty(batch_df, str(tmp_path)).orderBy(
        "timestamp_unix"
    )
    typical_score, atypical_score, unseen_score = values(ranked_df, "outlier_score")
    assert typical_score < 0.1 and 3 < atypical_score < unseen_score


def test_rare_fraud_only_prefix_gets_high_fraud_probability(
    spark, rare_prefix_history, tmp_path
):
    supervised.train_fraud_classifier(rare_prefix_history, str(tmp_path / "model"))
    rows = [{"ip_prefix": "5.5", "timestamp": "0"}, {"ip_prefix": "77.7"}]
    batch_df = clean_and_deduplicate(make_raw_df(spark, *rows))
    scored_df = supervised.score_fraud(batch_df, str(tmp_path / "model")).orderBy(
        "timestamp_unix"
    )
    unseen_prob, rare_prob = values(scored_df, "fraud_probability")
    assert unseen_prob < 0.1 and rare_prob > 0.5


def test_novelty_avoids_per_attribute_shuffle_rows_for_typical_payments(
    spark, spread, tmp_path
):
    novelty.train_novelty(make_silver_df(spark, {}), str(tmp_path))
    batch_df = clean_and_deduplicate(
        make_raw_df(spark, *({"receiving_address": str(n)} for n in range(1_000)))
    )
    with executions(spark) as metrics:
        ranked_df = novelty.rank_by_novelty(batch_df, str(tmp_path))
    assert ranked_df.count() == 1_000 and metrics.rows_shuffled < 6_000


def test_novelty_scores_are_independent_of_inline_category_limits(
    spark, awkward_dir, monkeypatch
):
    expected = queries.unlabelled_outlier_scores(spark, awkward_dir).toArrow()
    monkeypatch.setattr(novelty, "_OWN_AT_HAND", 12)
    monkeypatch.setattr(novelty, "_COMMON_AT_HAND", 30)
    assert_same_table(queries.unlabelled_outlier_scores(spark, awkward_dir), expected)
