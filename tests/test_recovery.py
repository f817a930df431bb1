"""Tests that job results are unchanged when executors repeatedly lose shuffle files and cached blocks."""

import pytest

from tests.support import assert_same_table
from txlens.analytics.queries import receiver_concentration
from txlens.graph.queries import fraud_funds_trace, fraud_rings
from txlens.models.queries import unlabelled_outlier_scores
from txlens.quality.queries import sentinel_rule_conformity
from txlens.sources.scratch import ScratchTables

# Together, these queries cover sample-based range partitioning, generated IDs and cached edges.
QUERIES = [
    receiver_concentration,
    sentinel_rule_conformity,
    fraud_rings,
    fraud_funds_trace,
    unlabelled_outlier_scores,
]


def simulate_executor_data_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_unchanged_by_executor_data_loss_before_each_step(
    spark, spread, awkward_dir, monkeypatch, query
):
    def save_after_data_loss(scratch, df, original_save=ScratchTables.save):
        simulate_executor_data_loss(spark)
        return original_save(scratch, df)

    expected = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr(ScratchTables, "save", save_after_data_loss)
    result_df = query(spark, awkward_dir)
    assert_same_table(result_df, expected)
    simulate_executor_data_loss(spark)
    assert_same_table(result_df, expected)
