"""Tests for token counts, encoding and decoding against `tokenizers`. The texts are synthetic."""

import hashlib
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    make_documents,
    make_edge_case_documents,
    random_text,
    read_stored_rows,
    table,
)
from tests.support import get_physical_plan, collect_tuples
from txlens.llm import bpe, queries, token_counts
from txlens.llm.pretokens import tokenizer_file
from txlens.llm.token_counts import (
    TokenCountTable,
    count_tokens,
    build_token_count_table,
)
from txlens.sources.tables import InvalidInput

EDGE_CASE_FRAGMENTS = [
    *"ab AZ 09'.!\n\t\r\x00\x1c\x85\xa0᠎ 　Σσİẞǅ²½漢́ͅ🙂",
    *("'s", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "</w>", "가"),
]


class TokenizerPair:
    """The reference tokenizer and this package's codec, loaded from the same file."""

    def __init__(self, name: str):
        self.path = tokenizer_file(name)
        self.library = Tokenizer.from_file(self.path)
        self.codec = bpe.Codec(Path(self.path).read_text(encoding="utf-8"))

    def expected(self, text: str | None) -> tuple[bytes, str, int]:
        ids = self.library.encode(text or "", add_special_tokens=False).ids
        decoded = self.library.decode(ids, skip_special_tokens=False)
        return struct.pack(f"<{len(ids)}I", *ids), decoded, len(ids)

    def assert_agree(self, texts: list[str]) -> None:
        for text, result in zip(
            texts, self.codec.round_trip(pa.array(texts)).to_pylist()
        ):
            assert tuple(result.values()) == self.expected(text)[:2], ascii(text)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request) -> TokenizerPair:
    return TokenizerPair(request.param)


@given(st.lists(st.integers(0, 2), max_size=40))
def test_merge_symbols_matches_naive_leftmost_lowest_rank_search(symbols):
    rules = [(0, 0), (1, 2), (3, 0), (0, 1), (3, 3), (4, 4), (2, 6)]
    expected = list(symbols)
    while set(pairs := list(zip(expected, expected[1:]))) & set(rules):
        rank, index = min(
            (rules.index(p), n) for n, p in enumerate(pairs) if p in rules
        )
        expected[index : index + 2] = [3 + rank]
    ranks = [
        {b: rank for rank, (a, b) in enumerate(rules) if a == left}
        for left in range(10)
    ]
    assert bpe.merge_symbols(symbols, ranks, list(range(3, 10))) == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_edge_case_texts_match_reference(pair, texts):
    pair.assert_agree(texts)


def test_all_basic_multilingual_plane_characters_match_reference(pair):
    characters = (chr(code) for code in range(0x10000) if not 0xD800 <= code < 0xE000)
    pair.assert_agree([f"a{c}1{c}{c}. {c}" for c in characters])


def test_edge_case_rows_are_counted_encoded_and_decoded(spark, pair):
    docs = make_edge_case_documents(spark)
    expected = [(doc_id, *pair.expected(text)) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert row_multiset(bpe.encode_and_decode(docs, pair.path)) == Counter(expected)
    decoded_df = bpe.decode(bpe.encode(docs, pair.path), pair.path)
    assert row_multiset(decoded_df) == Counter(
        (doc_id, decoded) for doc_id, _, decoded, _ in expected
    )
    sizes = [len((text or "").encode()) for _, text, _ in EDGE_CASE_ROWS]
    counts = Counter((row[0], size, row[3]) for row, size in zip(expected, sizes))
    assert row_multiset(count_tokens(docs, pair.path)) == counts


def test_decoding_unknown_truncated_and_null_ids_matches_reference(spark, pair):
    ids = [72, 4_000_000_000, 127, 73]
    rows = [(1, struct.pack("<4I", *ids)), (2, None)]
    decoded_df = bpe.decode(
        table(spark, rows, doc_id=pa.int64(), token_ids=pa.binary()), pair.path
    )
    assert dict(collect_tuples(decoded_df)) == {
        1: pair.library.decode(ids, False),
        2: "",
    }


def test_empty_corpus_produces_no_tokens(spark):
    docs = make_documents(spark, [])
    path = tokenizer_file(queries.TOKENIZER)
    assert (
        count_tokens(docs, path).isEmpty()
        and bpe.encode_and_decode(docs, path).isEmpty()
    )


def test_rejects_unsupported_tokenizer_config(pair):
    unsupported_config = pair.library.to_str().replace(
        '"add_prefix_space":false', '"add_prefix_space":true'
    )
    with pytest.raises(InvalidInput):
        bpe.Codec(unsupported_config)


def test_count_table_lookup_requires_exact_pretoken_match():
    present = ["a", "a\x00", "é" * 7, "x" * 15, *(f"w{n}" for n in range(200))]
    lengths = range(1, len(present) + 1)
    absent = ["a\x00\x00", "b", "x" * 16, "x" * 300, "w200"]
    actual = TokenCountTable(pa.array(present), lengths).lookup(
        pa.array(present + absent)
    )
    assert actual.tolist() == [*lengths, 0, 0, 0, 0, 0]


def test_count_table_includes_frequent_pretokens_from_all_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(token_counts, "_MERGE_FAN_IN", 2)
    texts = [random_text(50, n) + " zorkwit" * 5 for n in range(40)] + ["quexil " * 100]
    docs = make_documents(spark, enumerate(texts)).repartition(6)
    count_table = build_token_count_table(
        docs, tokenizer_file(queries.TOKENIZER), entries=3
    )
    assert count_table.lookup(pa.array([".", "zorkwit", "quexil"])).all()
    assert not count_table.lookup(pa.array(random_text(6, 0).split())).any()


def test_queries_match_reference_without_shuffle(spark, sample_dir):
    pair = TokenizerPair(queries.TOKENIZER)
    counts = []
    digests = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        packed, decoded, count = pair.expected(text)
        counts.append((doc_id, len(text.encode()), count, count > 2048))
        hashes = (
            hashlib.sha256(content).hexdigest()
            for content in (packed, decoded.encode())
        )
        digests.append((doc_id, count, *hashes))
    for query, expected in (
        (queries.token_counts, counts),
        (queries.token_digests, digests),
    ):
        result = query(spark, sample_dir)
        assert row_multiset(result) == Counter(expected)
        assert (
            "Exchange" not in get_physical_plan(result)
            and get_physical_plan(result).count("EvalPython") == 1
        )
