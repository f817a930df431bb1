"""Tests for the corpus pipeline. The documents, toxic term and benchmark are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    labels,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import values

QUESTION = random_text(25, 9000)
TRAINING_ROWS = [
    (n, random_text(50, n) + " zorkwit" * (n % 4 == 0), "en") for n in range(100, 400)
]
CASES = [
    (1000, random_text(200, 1000) + " you zorkwit", "de"),
    (1001, random_text(200, 1001).upper(), "en"),
    (1002, random_text(200, 1001), "en"),
    (1003, random_text(200, 1003), "en"),
    (1004, random_text(200, 1003) + " and one more line", "en"),
    (1005, f"{random_text(90, 1005)} {QUESTION} {random_text(90, 1006)}", "en"),
]


@pytest.fixture
def folder(spark, tmp_path):
    labels_df = labels(
        spark, "toxic", [(n, int(n % 4 == 0)) for n, *_ in TRAINING_ROWS]
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    docs = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_ROWS + TRAINING_ROWS + CASES)
    )
    removed_ids = {
        "toxicity": [1000, *range(100, 400, 4)],
        "exact_dedup": [1, None, 5, 5, 1001],
        "near_dedup": [2, 1003],
        "decontamination": [1005],
        "bpe": [],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == list(removed_ids)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / name))
        output_df = spark.read.parquet(str(folder / name))
        assert name == "bpe" or output_df.dtypes == docs.dtypes
        assert Counter(values(docs, "doc_id")) == Counter(
            values(output_df, "doc_id") + removed_ids[name]
        )
        docs = output_df
    assert docs.columns == ["doc_id", "token_ids", "decoded", "n_tokens"]
    assert row_multiset(docs.filter("doc_id = 4"), "decoded") == {
        ("?!</w> 1</w> 2</w> 3</w>",): 1
    }


def test_empty_corpus_produces_no_tokens(spark, folder):
    make_documents(spark, []).write.parquet(str(folder / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(folder))
    assert result.isEmpty() and "token_ids" in result.columns
