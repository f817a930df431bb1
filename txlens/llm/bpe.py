"""Map-side byte-pair encoding (BPE) and decoding.

`token_ids` packs the ids into one binary value as little-endian unsigned 32-bit integers, the
layout that training data loaders memory-map. Read it with `numpy.frombuffer(value, "<u4")`.
"""

import functools
import json
import struct
import sys
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from txlens.llm.arrays import list_offsets
from txlens.llm.documents import sanitized_text
from txlens.llm.pretokens import BYTE_SYMBOLS, Pretokenizer, from_symbols
from txlens.llm.workers import sliced_udf
from txlens.sources.tables import InvalidInput

CACHE_ENTRIES = 1 << 19
_MAX_CACHED_CHARS = 64
_SLICE_BYTES = 2 << 20
_ID_BYTES = 4
_NO_MERGE = sys.maxsize


def merge_symbols(
    symbols: list[int], ranks: list[dict[int, int]], merged_ids: list[int]
) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merges remain, in O(n log n).

    `ranks[a][b]` is a pair's rank and `merged_ids[rank]` is its merged token id. Leaf `i` of a
    segment tree stores the rank of the pair starting at `i`, with `i` in the low bits. Internal
    nodes store the minimum of their children, so the root gives the next merge. Each merge updates
    up to three leaves.
    """
    count = len(symbols)
    index_bits = count.bit_length()
    num_leaves = 1 << index_bits
    tree = [_NO_MERGE] * (2 * num_leaves)
    next_index = list(range(1, count + 1))
    prev_index = list(range(-1, count))

    def update(index: int, rank: int | None) -> None:
        node = num_leaves + index
        min_value = _NO_MERGE if rank is None else rank << index_bits | index
        while node and tree[node] != min_value:
            tree[node] = min_value
            if tree[node ^ 1] < min_value:
                min_value = tree[node ^ 1]
            node >>= 1

    for index in range(count - 1):
        update(index, ranks[symbols[index]].get(symbols[index + 1]))
    symbols = list(symbols)
    while tree[1] != _NO_MERGE:
        rank, left = divmod(tree[1], num_leaves)
        right = next_index[left]
        before = prev_index[left]
        after = next_index[right]
        symbols[left], symbols[right] = merged_ids[rank], None
        next_index[left], prev_index[after] = after, left
        update(right, None)
        update(
            left, ranks[symbols[left]].get(symbols[after]) if after < count else None
        )
        if before >= 0:
            update(before, ranks[symbols[before]].get(symbols[left]))
    return [symbol for symbol in symbols if symbol is not None]


class Codec:
    """Encodes and decodes arrays of text using a byte-level `tokenizer.json`."""

    def __init__(self, definition: str):
        self._splitter = Pretokenizer(definition)
        spec = json.loads(definition)
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        unsupported_options = [
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder_type not in (None, "ByteLevel")
        ):
            raise InvalidInput(
                "the tokenizer must be plain BPE, with a byte-level decoder or none"
            )
        vocab = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = [vocab[symbol] for symbol in BYTE_SYMBOLS]
        self._last_byte_ids = [vocab[symbol + word_suffix] for symbol in BYTE_SYMBOLS]
        self._merged = [vocab[left + right] for left, right in model["merges"]]
        self._ranks = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(model["merges"]):
            self._ranks[vocab[left]][vocab[right]] = rank

        id_to_token = {
            token_id: token
            for token, token_id in (vocab | self._splitter.special_ids).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )
        self._restores_bytes = decoder_type == "ByteLevel"
        self._cached_ids = functools.lru_cache(CACHE_ENTRIES)(self._ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, caching the results for repeated pre-tokens."""
        unique_pretokens, indices, offsets = self._splitter.split(texts)
        encoded_pretokens = [
            (
                self._cached_ids(pretoken)
                if len(pretoken) <= _MAX_CACHED_CHARS
                else self._ids(pretoken)
            )
            for pretoken in unique_pretokens.to_numpy(False)
        ]
        ids_by_text = pa.LargeListArray.from_arrays(
            offsets, pa.array(encoded_pretokens, pa.binary()).take(indices)
        )
        return pc.binary_join(ids_by_text, b"")

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to text, skipping out-of-vocabulary ids."""
        id_arrays = [
            np.frombuffer(ids, "<u4", len(ids) // _ID_BYTES)
            for ids in packed_ids.to_pylist()
        ]
        tokens = self._tokens.take(
            np.minimum(np.concatenate(id_arrays), len(self._tokens) - 1)
        )
        offsets = list_offsets([len(ids) for ids in id_arrays])
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                list_offsets(tokens.is_valid())[offsets],
            )
        tokens_by_text = pa.LargeListArray.from_arrays(offsets, tokens)
        if not self._restores_bytes:
            return pc.binary_join(tokens_by_text, " ")
        return pa.array(
            map(from_symbols, pc.binary_join(tokens_by_text, "").to_pylist()),
            pa.string(),
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and then decode each text, returning a struct of `token_ids` and `decoded`."""
        packed_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [packed_ids, self.decode(packed_ids)], ["token_ids", "decoded"]
        )

    def _ids(self, pretoken: str) -> bytes:
        if pretoken in self._splitter.special_ids:
            return struct.pack("<I", self._splitter.special_ids[pretoken])
        *leading_bytes, last_byte = pretoken.encode()
        symbols = [
            *map(self._byte_ids.__getitem__, leading_bytes),
            self._last_byte_ids[last_byte],
        ]
        ids = merge_symbols(symbols, self._ranks, self._merged)
        return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> Codec:
    return Codec(definition)


def _codec_udf(
    df: DataFrame, tokenizer_path: str, method: Callable, return_type: str
) -> Callable[..., Column]:
    spark = df.sparkSession
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def apply_codec(values: pa.Array) -> pa.Array:
        return method(_get_cached_codec(definition.value), values)

    return sliced_udf(spark, apply_codec, return_type, _SLICE_BYTES)


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "n_tokens", (octet_length("token_ids") / _ID_BYTES).cast("long")
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row into `doc_id`, `token_ids` and `n_tokens`, matching the tokenizers library.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty
    text produces no ids, nothing is truncated, and duplicate rows are encoded identically. Other
    columns are ignored, and empty input produces empty output.
    """
    encode_udf = _codec_udf(docs, tokenizer_path, Codec.encode, "binary")
    return _with_token_count(
        docs.select("doc_id", encode_udf(sanitized_text()).alias("token_ids"))
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's `doc_id` and `decoded` text, keeping special tokens. Null ids decode to "".

    As in the tokenizers library, tokens are joined with spaces if the tokenizer has no decoder.
    """
    decode_udf = _codec_udf(encoded, tokenizer_path, Codec.decode, "string")
    return encoded.select(
        "doc_id", decode_udf(coalesce("token_ids", lit(b""))).alias("decoded")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the columns of both `encode` and `decode` in a single Python UDF pass."""
    round_trip_udf = _codec_udf(
        docs, tokenizer_path, Codec.round_trip, "token_ids binary, decoded string"
    )
    results = docs.select("doc_id", round_trip_udf(sanitized_text()).alias("result"))
    return _with_token_count(results.select("doc_id", "result.*"))
