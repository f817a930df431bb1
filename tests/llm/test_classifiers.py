"""Tests for the toxicity, quality and language classifiers, using synthetic texts and languages."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    labels,
    make_edge_case_documents,
    random_text,
    read_stored_rows,
    table,
    random_words,
)
from tests.support import get_physical_plan, collect_dicts, collect_tuples, values
from txlens.llm import queries
from txlens.llm.convnet import Architecture, ConvNet
from txlens.llm.language import fit_languages, identify_languages
from txlens.llm.lattice import Lattice, PieceTrie
from txlens.llm.pretokens import tokenizer_file
from txlens.llm.quality import QualityModel, fit_quality, score_quality
from txlens.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    classify_toxicity,
    fit_language_thresholds,
)
from txlens.llm.training import Sample, SampleBound, calibrate, labelled_sample

EDGE_CASE_ID_COUNTS = Counter((doc_id,) for doc_id, *_ in EDGE_CASE_ROWS)
SMALL_NETWORK = Architecture(table_bits=16, steps=300)


def random_text_with_phrase(phrase: str, num_words: int, seed: int) -> str:
    words = random_words(num_words, seed)
    words.insert(random.Random(seed).randrange(num_words), phrase)
    return " ".join(words)


@pytest.fixture(scope="module")
def insult_model(spark):
    texts = [
        random_text_with_phrase("zorkwit", 40, i) if i % 4 == 0 else random_text(40, i)
        for i in range(400)
    ]
    labels_df = labels(spark, "toxic", [(i, int(i % 4 == 0)) for i in range(400)])
    return fit_toxicity(
        make_documents(spark, enumerate(texts)), labels_df, shape=SMALL_NETWORK
    )


def test_sample_is_balanced_and_bounded_without_truncating_texts(spark):
    docs = make_documents(
        spark, [(i, f"{i:03} " * (5000 if i == 0 else 25)) for i in range(300)]
    )
    labels_df = labels(spark, "toxic", [(i, int(i < 10)) for i in range(1000)])
    sample = labelled_sample(
        docs, labels_df, "toxic", SampleBound(rows=50, text_bytes=10_000)
    )
    assert Counter(sample.labels) == {1: 9, 0: 40}
    assert {len(text) for text in sample.texts.to_pylist()} == {100}
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(10 / 300)
    repartitioned_sample = labelled_sample(
        docs.repartition(5), labels_df, "toxic", SampleBound(50, 10_000)
    )
    assert repartitioned_sample.texts.equals(sample.texts)


def test_sample_ignores_null_labels_and_deduplicates_ids(spark):
    labels_df = labels(
        spark, "toxic", [(1, 0), (2, None), (None, 1), (5, 0), (5, 1), (404, 1)]
    )
    sample = labelled_sample(
        make_edge_case_documents(spark), labels_df, "toxic", SampleBound(50, 10_000)
    )
    expected = {"": 0, min(random_text(60, 1), random_text(60, 2)): 1}
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == sorted(
        expected.items()
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.random(20_000)
    curve = calibrate(margins, rng.random(20_000) < margins**2, np.ones(20_000))
    assert curve.probabilities([0.2, 0.5, 0.9]) == pytest.approx(
        [0.04, 0.25, 0.81], abs=0.04
    )


def test_detects_single_insult_at_end_of_long_text(spark, insult_model):
    docs = make_documents(
        spark,
        [(1, random_text(50_000, 999)), (2, random_text(50_000, 999) + " ZORKWIT!")],
    )
    classified_df = classify_toxicity(docs, labels(spark, "toxic", []), insult_model)
    assert row_multiset(classified_df, "doc_id", "threshold", "rejected") == {
        (1, 0.5, False): 1,
        (2, 0.5, True): 1,
    }


def test_wider_conv_filters_learn_word_order():
    is_positive = np.arange(800) % 2 == 0
    phrases = np.where(is_positive, "zork wit", "wit zork")
    texts = pa.array(
        [f"{'la ' * (i % 7)}{phrase} {i}" for i, phrase in enumerate(phrases)]
    )
    model = ConvNet(SMALL_NETWORK).fit(texts[:600], is_positive[:600])
    assert (
        (model.probabilities(texts[600:]) >= 0.5) == is_positive[600:]
    ).mean() > 0.95


def test_score_is_independent_of_other_rows_in_batch(insult_model):
    texts = pa.array(["", "zorkwit", random_text(30, 1), "a b", ""])
    single_row_scores = [
        insult_model.probabilities(texts[i : i + 1])[0] for i in range(len(texts))
    ]
    assert insult_model.probabilities(texts) == pytest.approx(
        single_row_scores, abs=1e-6
    )


def test_selects_optimal_threshold_closest_to_default_per_language(spark):
    cases = [
        ("easy", 0.1, 0),
        ("easy", 0.9, 1),
        ("shy", 0.05, 0),
        ("shy", 0.305, 1),
        ("shy", 0.4, 1),
        (None, 0.705, 0),
        (None, 0.95, 1),
        ("unlabelled", 0.2, None),
    ]
    score_rows = [(i, lang, score) for i, (lang, score, _) in enumerate(cases)]
    scores_df = table(
        spark, score_rows, doc_id=pa.int64(), lang=pa.string(), score=pa.float64()
    )
    labels_df = labels(spark, "toxic", [(i, case[2]) for i, case in enumerate(cases)])
    assert dict(collect_tuples(fit_language_thresholds(scores_df, labels_df))) == {
        "easy": 0.5,
        "shy": 0.3,
        None: 0.71,
    }


def test_drops_only_toxic_rows_when_ids_are_duplicated(spark, insult_model):
    clean_df = make_edge_case_documents(spark)
    toxic_df = clean_df.filter("doc_id = 5 OR doc_id IS NULL").withColumn(
        "text", lit("you zorkwit")
    )
    filtered_df = drop_toxic(
        clean_df.union(toxic_df), labels(spark, "toxic", [(None, 1)]), insult_model
    )
    assert filtered_df.columns == clean_df.columns
    assert row_multiset(filtered_df, "doc_id", "text", "lang") == Counter(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize(
    "marked", [[], [(5, 0), (1, 0)], [(5, 1), (6, 0), (2, None), (1, 1)]]
)
def test_scores_edge_case_rows_regardless_of_labels(spark, marked):
    docs = make_edge_case_documents(spark)
    toxicity_labels_df = labels(spark, "toxic", marked)
    toxicity_model = fit_toxicity(
        docs, toxicity_labels_df, shape=Architecture(table_bits=10, steps=5)
    )
    quality_model = fit_quality(docs, labels(spark, "quality", marked))
    for scores_df in (
        classify_toxicity(docs, toxicity_labels_df, toxicity_model),
        score_quality(docs, quality_model),
    ):
        rows = collect_tuples(scores_df, "doc_id", "score")
        assert Counter(row[:1] for row in rows) == EDGE_CASE_ID_COUNTS
        assert all(0 <= score <= 1 for _, score in rows)


def test_empty_input_returns_no_scores(spark):
    docs = make_documents(spark, [])
    assert classify_toxicity(docs, labels(spark, "toxic", [])).isEmpty()
    assert score_quality(
        docs, fit_quality(docs, labels(spark, "quality", []))
    ).isEmpty()
    model = fit_languages(docs, tokenizer_file(queries.PIECE_VOCABULARY))
    assert identify_languages(docs, model).isEmpty()
    assert set(
        values(identify_languages(make_edge_case_documents(spark), model), "lang_pred")
    ) == {"und"}


def test_compression_model_separates_held_out_texts_by_quality(spark):
    texts = [
        random_text(200, i) if i % 2 else " $$ ".join(random_words(200, i)).upper()
        for i in range(300)
    ]
    docs = make_documents(spark, enumerate(texts))
    model = fit_quality(
        docs, labels(spark, "quality", [(i, i % 2) for i in range(200)])
    )
    scores_df = score_quality(docs.filter("doc_id >= 200"), model)
    assert all(
        abs(score - doc_id % 2) < 0.3 for doc_id, score in collect_tuples(scores_df)
    )
    assert "Exchange" not in get_physical_plan(scores_df)


def test_repeated_in_vocabulary_word_scores_as_low_quality():
    vocabulary = random_words(300, 0)

    def make_varied_text(seed: int) -> str:
        return " ".join(random.Random(seed).choices(vocabulary, k=200))

    def make_repetitive_text(word_index: int) -> str:
        return " ".join([vocabulary[word_index]] * 200)

    training_texts = pa.array(
        [make_varied_text(i) if i % 2 else make_repetitive_text(i) for i in range(200)]
    )
    model = QualityModel(Sample(training_texts, np.arange(200) % 2, np.ones(200)))
    assert (
        model.probabilities(pa.array(map(make_varied_text, range(200, 300)))).min()
        > 0.7
    )
    assert (
        model.probabilities(pa.array(map(make_repetitive_text, range(200, 300)))).max()
        < 0.3
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_auc_and_accuracy_exceed_minimums(
    spark, sample_dir, query, label, threshold
):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", label))
    rows = collect_dicts(query(spark, sample_dir))
    assert len(rows) == len(read_stored_rows(sample_dir, "documents", "doc_id"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= threshold)
    held_out = [row for row in rows if row["held_out"] and row["doc_id"] in true_labels]
    neg_scores, pos_scores = (
        [r["score"] for r in held_out if true_labels[r["doc_id"]] == target]
        for target in (0, 1)
    )
    assert (
        np.mean(
            [(pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores]
        )
        > 0.85
    )
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.92
    )


def segmentations(content: bytes, pieces: list[bytes]):
    if not content:
        yield []
    for piece_id, piece in enumerate(pieces):
        if content.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in segmentations(content[len(piece) :], pieces)
            )


def test_lattice_sums_over_all_segmentations():
    trie = PieceTrie(
        piece.encode() for piece in (" a", "ab", "aba", "ba", "é", " abé", "bbbb")
    )
    log_probs = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), size=2)
    )
    words = [
        "".join(chars).encode()
        for n in range(5)
        for chars in itertools.product("abé", repeat=n)
    ]
    log_likelihoods = np.zeros((2, len(words)))
    expected_counts = np.zeros(len(trie.pieces))
    for i, word in enumerate(words):
        paths = list(segmentations(b" " + word, trie.pieces))
        path_probs = np.exp([log_probs[:, path].sum(axis=1) for path in paths])
        log_likelihoods[:, i] = np.log(path_probs.sum(axis=0))
        for path, posterior in zip(paths, path_probs[:, 0] / path_probs[:, 0].sum()):
            np.add.at(expected_counts, path, posterior * i)
    lattice = Lattice(words, trie)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(log_likelihoods)
    assert lattice.expected_counts(
        log_probs[0], np.arange(len(words))
    ) == pytest.approx(expected_counts)


def test_identifies_language_of_edge_case_rows_and_mixed_language_text(spark):
    alphabets = {"plain": "bdfgklmnprst", "spiky": "jqvwxz", "spiky twin": "jqvwxz"}
    training_rows = [
        (random_text(300, 7, consonants), lang)
        for lang, consonants in alphabets.items()
    ]
    training_df = make_documents(
        spark, [(i, *row) for i, row in enumerate([*training_rows, ("abc", None)])]
    )
    model = fit_languages(training_df, tokenizer_file(queries.PIECE_VOCABULARY))
    assert model.languages == list(alphabets)

    predictions = collect_tuples(
        identify_languages(make_edge_case_documents(spark), model)
    )
    assert Counter(row[:1] for row in predictions) == EDGE_CASE_ID_COUNTS
    assert {row[0] for row in predictions if row[1:] == ("und", 0)} == {
        1,
        2,
        3,
        4,
        None,
    }
    assert {lang for doc_id, lang, _ in predictions if doc_id in (5, 6, 2**62)} == {
        "plain"
    }
    assert all(0 <= score <= 1 for *_, score in predictions)

    mixed_df = make_documents(
        spark,
        [(1, random_text(3000, 8) + " " + random_text(9000, 9, "jqvwxz"), "plain")],
    )
    ((_, lang, score),) = collect_tuples(identify_languages(mixed_df, model))
    assert lang == "spiky" and math.isclose(score, 0.5)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    true_langs = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    assert all(
        r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows
    )
    assert (
        np.mean(
            [r["lang_pred"] == true_langs[r["doc_id"]] for r in rows if r["held_out"]]
        )
        > 0.97
    )
