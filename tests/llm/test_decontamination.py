"""Test benchmark overlap detection against brute-force alignment. All texts are synthetic."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    random_words,
)
from tests.support import get_physical_plan, collect_dicts, collect_tuples
from txlens.llm import queries
from txlens.llm.decontamination import SEED_MASKS, drop_contaminated, find_contamination


def make_benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def equal_words(doc_words: list[str], item_words: list[str]) -> set[int]:
    matched_positions = set()
    words_by_position = dict(enumerate(doc_words))
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            i + offset
            for i, word in enumerate(item_words)
            if words_by_position.get(i + offset) == word
        ]
        for start in matches:
            window = [
                position for position in matches if start <= position < start + 13
            ]
            if len(window) >= min(max(len(item_words), 8), 10):
                matched_positions.update(window)
    return matched_positions


def test_seed_masks_tolerate_any_three_substitutions():
    placements = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(13 - len(mask) + 1)
    ]
    for substituted in itertools.combinations(range(13), 3):
        assert any(positions.isdisjoint(substituted) for positions in placements)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_overlaps_match_brute_force_regardless_of_block_size(spark, block_bytes):
    rng = random.Random(0)
    items = [
        random_words(count, 500 + count) for count in (7, 8, 9, 10, 12, 13, 20, 40)
    ] + [["la"] * 15]
    texts = []
    for seed in range(300):
        words = random_words(rng.choice([0, 1, 20]), seed)
        for item in rng.sample(items, 2):
            noise_rate = rng.choice([0, 0.1, 0.3])
            words += [
                w if rng.random() >= noise_rate else "x"
                for w in item[rng.choice([0, 0, 3]) :]
            ]
        texts.append(words)
    expected = {
        (doc_id, item_id): len(matches)
        for (doc_id, words), (item_id, item) in itertools.product(
            enumerate(texts), enumerate(items)
        )
        if (matches := equal_words(words, item))
    }
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    rows = collect_dicts(find_contamination(docs, benchmark_df, block_bytes))
    actual = {
        (r["doc_id"], o["item_id"]): o["equal_words"]
        for r in rows
        for o in r["overlaps"]
    }
    assert actual == expected and 100 < len(expected) < 500


def test_span_locates_passage_ignoring_case_and_punctuation(spark):
    item = random_words(20, 1)
    passage = ", ".join(
        word.upper() if i % 5 != 2 else "🙂x" for i, word in enumerate(item)
    )
    prefix = random_text(30_000, 2) + " é ("
    docs = make_documents(spark, [(1, "short"), (2, f"{prefix}{passage}) end")])
    result_df = find_contamination(
        docs, make_benchmark(spark, [(7, " ".join(item))] * 2)
    )
    overlap = {
        "item_id": 7,
        "start": len(prefix),
        "end": len(prefix + passage),
        "equal_words": 16,
    }
    assert sorted(collect_tuples(result_df)) == [(1, False, []), (2, True, [overlap])]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_filter_preserves_uncontaminated_rows_and_all_columns(spark, block_bytes):
    benchmark_df = make_benchmark(
        spark, [(None, random_text(60, 2)), (1, None), (2, ""), (3, random_text(60, 3))]
    )
    docs = make_edge_case_documents(spark)
    filtered_df = drop_contaminated(docs, benchmark_df, block_bytes)
    assert filtered_df.columns == docs.columns
    clean_rows = [
        row
        for row in EDGE_CASE_ROWS
        if row[1] not in (random_text(60, 2), random_text(60, 3))
    ]
    assert row_multiset(filtered_df, "doc_id", "text", "lang") == Counter(clean_rows)


def test_handles_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_contamination(
        docs.limit(0), make_benchmark(spark, [(1, random_text(20, 1))])
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result_df = queries.benchmark_overlaps(spark, sample_dir)
    assert dict(
        collect_tuples(result_df, "doc_id", "contaminated")
    ) == expected and any(expected.values())
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("EvalPython") == 1
    )
