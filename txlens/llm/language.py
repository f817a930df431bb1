"""Language identification using unigram models over a fixed, public subword vocabulary.

Each language has a probability for every piece, learned by expectation-maximization (Kudo, ACL
2018). A text's likelihood is summed over all its segmentations, so the result is not biased by a
single tokenization tuned for other languages. Pieces never span whitespace, so the sum factorizes
over words, and each distinct word in a batch is scored only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from txlens.llm.documents import sanitized_text
from txlens.llm.lattice import Lattice, PieceTrie
from txlens.llm.training import Sample, SampleBound, labelled_sample
from txlens.llm.workers import slice_by_size, sliced_udf

UNDETERMINED = "und"
SAMPLE_BOUND = SampleBound(rows=2_000, text_bytes=8 << 20)
_EM_STEPS = 3
# Probability mass spread uniformly within each language, so that no piece has zero probability.
_SMOOTHING = 0.01
_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10


def read_pieces(model_path: str) -> list[bytes]:
    """Load a SentencePiece model's normal pieces, replacing the word-start marker with a space."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    exclusion_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        i for i in range(len(model)) if not any(check(i) for check in exclusion_checks)
    ]
    return [
        model.id_to_piece(piece_id).replace("▁", " ").encode()
        for piece_id in normal_ids
    ]


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the lowercased words of all texts and the index of each word's source text."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    return words, pc.list_parent_indices(word_lists).to_numpy()


class LanguageModel:
    """A unigram model for each language in a sample, with a uniform prior over languages."""

    def __init__(self, sample: Sample, pieces: list[bytes]):
        self.trie = PieceTrie(pieces)
        self.languages = sorted(set(sample.labels))
        self.log_probabilities = np.array(
            [
                self._learn(sample.texts.filter(sample.labels == lang))
                for lang in self.languages
            ]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per language and one column per text."""
        words, text_idx = _words(texts)
        lattices = self._lattices(words.dictionary)
        word_scores = np.hstack(
            [lattice.log_likelihoods(self.log_probabilities) for _, lattice in lattices]
        )
        word_idx = words.indices.to_numpy()
        return np.array(
            [np.bincount(text_idx, row[word_idx], len(texts)) for row in word_scores]
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language as `lang_pred` and its posterior as `score`."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            log_likelihoods = self.log_likelihoods(texts.filter(has_letters))
            predictions[has_letters] = np.array(self.languages, object)[
                log_likelihoods.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        fields = [pa.array(predictions, pa.string()), scores]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
        for batch in slice_by_size(
            pc.binary_length(words).to_numpy() + 2, _LATTICE_BYTES
        ):
            yield batch, Lattice(
                words[batch].to_numpy(zero_copy_only=False).tolist(), self.trie
            )

    def _learn(self, texts: pa.Array) -> np.ndarray:
        words, _ = _words(texts)
        frequencies = np.bincount(words.indices.to_numpy())
        lattices = list(self._lattices(words.dictionary))
        uniform = np.full(len(self.trie.pieces), 1 / len(self.trie.pieces))
        log_probs = np.log(uniform)
        for _ in range(_EM_STEPS):
            counts = sum(
                lattice.expected_counts(log_probs, frequencies[batch])
                for batch, lattice in lattices
            )
            log_probs = np.log(
                (1 - _SMOOTHING) * counts / counts.sum() + _SMOOTHING * uniform
            )
        return log_probs


def fit_languages(
    docs: DataFrame, vocabulary_path: str, sample_bound: SampleBound = SAMPLE_BOUND
) -> LanguageModel:
    """Fit a model on a sample of the documents that have both a `doc_id` and a `lang`.

    `sample_bound` caps the sample size and is split evenly across languages, so it should scale
    with the number of languages.
    """
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", sample_bound)
    return LanguageModel(sample, read_pieces(vocabulary_path))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` per row, scoring the full text without a shuffle.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties resolve to the first language in sort order. Duplicate rows get the same result,
    other columns (including `lang`) are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    identify_udf = sliced_udf(
        spark, lambda texts: broadcast_model.value.identify(texts), schema, _SLICE_BYTES
    )
    return docs.select("doc_id", identify_udf(sanitized_text()).alias("found")).select(
        "doc_id", "found.*"
    )
