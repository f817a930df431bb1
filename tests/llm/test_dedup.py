"""Test exact and near deduplication against SQL and brute-force references on synthetic texts."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import left, length, lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    PYTHON_OPERATORS,
    row_multiset,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_stored_rows,
    random_words,
)
from tests.executions import executions
from tests.support import assert_same_table, run_sql, collect_tuples
from txlens.definitions import sql_definition
from txlens.llm import darts, queries
from txlens.llm.exact_dedup import split_into_chunks, drop_copies, find_exact_duplicates
from txlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_copies,
    find_near_duplicates,
)
from txlens.sources.tables import read_dataset


def run_exact_duplicates_sql(docs):
    docs_table = docs.select("doc_id", "text").toArrow()
    return run_sql(sql_definition("exact_copies"), documents=docs_table)


def test_exact_duplicates_match_sql_without_python_operators(spark, sample_dir):
    expected = run_exact_duplicates_sql(read_dataset(spark, sample_dir, "documents"))
    with executions(spark) as tracker:
        assert_same_table(queries.exact_copies(spark, sample_dir), expected)
    assert not tracker.steps_like(PYTHON_OPERATORS)


def test_exact_dedup_lowercases_only_ascii_and_keeps_largest_id(spark):
    texts = ["Éclair A.", "éclair a.", "ÉCLAIR a.", "Éclair a. ", "K", "k", None, ""]
    result_df = find_exact_duplicates(make_documents(spark, enumerate(texts)))
    assert sorted(
        collect_tuples(result_df, "doc_id", "keep_id", "group_size", "kept")
    ) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    digests = dict(collect_tuples(result_df, "doc_id", "text_sha256"))
    assert digests[0] == hashlib.sha256("Éclair a.".encode()).hexdigest()


@pytest.mark.parametrize("fingerprint", [xxhash64, lambda chunk: length(chunk) % 3])
def test_edge_case_rows_match_sql_despite_fingerprint_collisions(
    spark, spread, fingerprint
):
    docs = make_edge_case_documents(spark).withColumn("text", left("text", lit(30_000)))
    expected = run_exact_duplicates_sql(docs)
    assert_same_table(
        find_exact_duplicates(docs, fingerprint).select(expected.column_names), expected
    )


def test_chunks_are_lossless_bounded_and_stable_under_insertion(spark):
    texts = [
        random_text(20_000, 1),
        "A start. " + random_text(20_000, 1),
        "x" * 100_000,
        "🙂\n" * 9000,
        "",
    ]
    chunks_by_doc = defaultdict(list)
    for doc_id, _, chunk in sorted(
        collect_tuples(
            split_into_chunks(make_documents(spark, enumerate(texts)).drop("lang"))
        )
    ):
        chunks_by_doc[doc_id].append(chunk)
    assert ["".join(chunks) for chunks in chunks_by_doc.values()] == texts
    assert (
        max(len(chunk) for chunks in chunks_by_doc.values() for chunk in chunks)
        <= 64 * 256
    )
    assert (
        len(chunks_by_doc[0]) > 100
        and len(set(chunks_by_doc[1]) - set(chunks_by_doc[0])) <= 2
    )


def test_signature_match_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    for size, scale in ((1, 0.3), (5, 900.0), (3000, 1.0)):
        weights = rng.exponential(scale, (2, size))
        elements = np.tile(rng.integers(0, 2**63, size).astype(np.uint64), 2)
        signature_a, signature_b = darts.compute_signatures(
            darts.WeightedSets(elements, weights.ravel(), [size] * 2), 4000
        )
        similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
        assert (signature_a == signature_b).mean() == pytest.approx(
            similarity, abs=0.03
        )


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_canonical_ids(rows) -> dict:
    shingle_counts = {doc_id: shingles(text) for doc_id, text in rows}
    shingle_hashes = {
        doc_id: set(map(hash, counts)) for doc_id, counts in shingle_counts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_counts}
    for a, b in itertools.combinations(shingle_counts, 2):
        if clusters[a] is clusters[b] or shingle_hashes[a].isdisjoint(
            shingle_hashes[b]
        ):
            continue
        intersection_size = sum(
            min(shingle_counts[a][s], shingle_counts[b][s])
            for s in shingle_counts[a].keys() & shingle_counts[b].keys()
        )
        if 5 * intersection_size >= 4 * (
            shingle_counts[a].total() + shingle_counts[b].total() - intersection_size
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: max(members) for doc_id, members in clusters.items()}


def make_near_duplicate_texts() -> list[str]:
    """Generate edit chains, texts near the similarity threshold, and texts repeating a passage."""
    rng, texts = random.Random(0), []
    for seed in range(6):
        versions = [random_words(120, seed)]
        for _ in range(40):
            version = list(rng.choice(versions))
            for _ in range(rng.randint(0, 3)):
                version[rng.randrange(len(version))] = rng.choice(["the", "of"])
            versions.append(version[: len(version) - rng.choice([0, 0, 6])])
        texts += versions[1:]
    texts += [random_words(60, 77) + random_words(i % 30, 100 + i) for i in range(120)]
    texts += [random_words(7, 88) * repeats for repeats in range(1, 30, 2)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(bands=8, band_coordinates=1)]
)
def test_clusters_match_brute_force_pairwise_comparison(spark, spread, likeness):
    rows = list(enumerate(make_near_duplicate_texts()))
    result_df = find_near_duplicates(make_documents(spark, rows), likeness)
    assert dict(
        collect_tuples(result_df, "doc_id", "keep_id")
    ) == brute_force_canonical_ids(rows)


def test_similarity_threshold_is_inclusive_and_counts_repeated_shingles(spark):
    words_a = random_words(104, 1)
    words_b = random_words(104, 2)
    phrase = random_words(10, 3)
    texts = [words_a, words_a[:84], words_b, words_b[:83], phrase * 2, phrase * 9]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(map(" ".join, texts)))
    )
    assert dict(collect_tuples(result_df, "doc_id", "keep_id")) == {
        0: 1,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
        5: 5,
    }


def test_large_groups_do_not_cause_join_explosion(spark):
    near_duplicates = [random_words(100, 1) + [f"own{i}"] for i in range(2000)]
    non_duplicates = [
        random_words(70, 2) + random_words(30, 10 + i) for i in range(2000)
    ]
    docs = make_documents(
        spark, enumerate(map(" ".join, near_duplicates + non_duplicates))
    )
    with executions(spark) as tracker:
        assert row_multiset(find_near_duplicates(docs), "group_size") == {
            (2000,): 2000,
            (1,): 2000,
        }
    assert max(tracker.metric("Join", "number of output rows")) < 200 * 4000


def test_sample_near_duplicates_match_brute_force(spark, sample_dir):
    canonical_ids = brute_force_canonical_ids(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    cluster_sizes = Counter(canonical_ids.values())
    expected = [
        (doc_id, keep_id, cluster_sizes[keep_id], doc_id == keep_id)
        for doc_id, keep_id in canonical_ids.items()
    ]
    assert row_multiset(queries.near_copies(spark, sample_dir)) == Counter(expected)


@pytest.mark.parametrize(
    ("drop", "blank_ids"), [(drop_copies, [2, 3]), (drop_near_copies, [3])]
)
def test_dedup_keeps_one_row_per_group_with_all_columns(spark, drop, blank_ids):
    docs = make_edge_case_documents(spark)
    deduped_df = drop(docs.union(docs))
    assert deduped_df.columns == docs.columns
    dropped_rows = [(5, random_text(60, 1), "en"), (None, None, None)]
    dropped_rows += [row for row in EDGE_CASE_ROWS[:3] if row[0] not in blank_ids]
    assert row_multiset(deduped_df, "doc_id", "text", "lang") == Counter(
        r for r in EDGE_CASE_ROWS if r not in dropped_rows
    )
    assert drop(docs.limit(0)).isEmpty()
