"""Tests that multi-step operators recover from executor loss. The texts are synthetic."""

import pytest

from tests.llm.corpus import make_documents, random_text
from tests.support import assert_same_table
from tests.test_recovery import simulate_executor_data_loss
from txlens.llm.exact_dedup import drop_copies
from txlens.llm.near_dedup import drop_near_copies
from txlens.sources.scratch import ScratchTables


@pytest.mark.parametrize(
    ("drop", "first_kept"), [(drop_copies, 20), (drop_near_copies, 30)]
)
def test_dedup_recovers_from_executor_loss_before_each_step(
    spark, spread, monkeypatch, drop, first_kept
):
    def save_after_executor_loss(scratch, df, save=ScratchTables.save):
        simulate_executor_data_loss(spark)
        return save(scratch, df)

    texts = [random_text(100, n % 10) + " again" * (n // 10 % 2) for n in range(40)]
    docs = make_documents(spark, enumerate(texts)).repartition(3)
    monkeypatch.setattr(ScratchTables, "save", save_after_executor_loss)
    deduplicated_df = drop(docs)
    for _ in range(2):
        assert_same_table(deduplicated_df, docs.filter(f"doc_id >= {first_kept}"))
        simulate_executor_data_loss(spark)
