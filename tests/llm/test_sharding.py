"""Tests for shard balance, row numbering and rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, repeat, when

from tests.executions import executions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATORS,
    row_multiset,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support import collect_dicts, collect_tuples, values
from txlens.llm import queries
from txlens.llm.sharding import SlotMap
from txlens.sources.tables import InvalidInput


def make_skewed_corpus(spark, num_rows: int):
    """Build a corpus where a third of the rows share one text and the rest vary in length."""
    length = when(col("id") % 3 == 0, 100).otherwise(pmod(F.hash("id"), 400))
    return (
        spark.range(num_rows)
        .select("id", repeat(lit("é"), length))
        .toDF("doc_id", "text")
    )


def shard_imbalance(
    slot_map: SlotMap, slotted_df, version: int, num_shards: int
) -> float:
    sizes = dict(
        collect_tuples(
            slot_map.assign(slotted_df, version).groupBy("shard").sum("size")
        )
    )
    assert sorted(sizes) == list(range(num_shards))
    return max(sizes.values()) / min(sizes.values()) - 1


def assert_contiguous_positions(shard_positions: list[tuple]) -> None:
    by_shard = defaultdict(list)
    for shard, position in sorted(shard_positions):
        by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions))) for positions in by_shard.values()
    )


def test_sample_splits_into_forty_balanced_shards_without_python_udfs(
    spark, sample_dir
):
    with executions(spark) as executed:
        rows = collect_dicts(queries.shard_assignment(spark, sample_dir))
    assert not executed.steps_like(PYTHON_OPERATORS)
    texts = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (n, len(text.encode()) + 16, zlib.crc32(text.encode())) for n, text in texts
    ]
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        expected
    )
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    assert_contiguous_positions([(row["shard"], row["slot"]) for row in rows])
    sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(40)
    ]
    assert max(sizes) < 1.06 * min(sizes)


def test_rebalance_moves_near_minimal_data_and_preserves_old_versions(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path))
    slotted_df = slot_map.with_slots(make_skewed_corpus(spark, 60_000))
    assert slot_map.rebalance(slotted_df, 10) == 1
    initial_map = sorted(collect_tuples(slot_map.read(1)))
    total_bytes = sum(values(slot_map.read(1), "bytes"))
    for version, (num_shards, min_fraction) in enumerate(
        [(10, 0), (11, 1 / 11), (8, 3 / 11)], start=2
    ):
        assert slot_map.rebalance(slotted_df, num_shards) == version
        assert shard_imbalance(slot_map, slotted_df, version, num_shards) < 0.01
        moved_bytes = sum(values(slot_map.moves(version - 1, version), "bytes"))
        assert moved_bytes / total_bytes == pytest.approx(min_fraction, abs=0.005)
    assert sorted(collect_tuples(slot_map.read(1))) == initial_map


def test_rebalance_corrects_skew_and_skips_incomplete_version(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path))
    slotted_df = slot_map.with_slots(make_skewed_corpus(spark, 60_000))
    hot_shard_df = slot_map.assign(
        slotted_df, slot_map.rebalance(slotted_df, 4)
    ).filter("shard = 0")
    skewed_df = slotted_df.unionByName(hot_shard_df.drop("shard"))
    (tmp_path / "version=2").mkdir()
    assert shard_imbalance(slot_map, skewed_df, 1, 4) > 0.9
    assert (
        shard_imbalance(slot_map, skewed_df, slot_map.rebalance(skewed_df, 4), 4) < 0.01
    )
    assert slot_map.versions() == [1, 3]
    with pytest.raises(InvalidInput):
        SlotMap(spark, str(tmp_path), slots=64).read(1)


def test_edge_case_rows_are_all_numbered_and_written(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path / "map"), slots=64)
    slotted_df = slot_map.with_slots(make_edge_case_documents(spark))
    version = slot_map.rebalance(slotted_df, 3)
    numbered_df = slot_map.number(slotted_df, version)
    assert_contiguous_positions(collect_tuples(numbered_df, "shard", "position"))
    assert set(values(numbered_df.filter("text IS NULL"), "size")) == {16}
    slot_map.write(slotted_df, version, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text", "lang") == Counter(EDGE_CASE_ROWS)
    assert row_multiset(written_df, "doc_id", "shard", "score") == row_multiset(
        numbered_df, "doc_id", "shard", "score"
    )


def test_empty_corpus_distributes_slots_evenly(spark, tmp_path):
    slot_map = SlotMap(spark, str(tmp_path), slots=64)
    slotted_df = slot_map.with_slots(make_skewed_corpus(spark, 0))
    assert slot_map.number(slotted_df, slot_map.rebalance(slotted_df, 4)).isEmpty()
    assert set(row_multiset(slot_map.read(1), "shard").values()) == {16}
