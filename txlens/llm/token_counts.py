"""Exact map-side token counts using a two-tier lookup.

A text's token count is the sum over its pre-tokens. The token counts of the corpus's frequent
pre-tokens are broadcast in a compact hash table. Other pre-tokens are encoded on demand and cached
per worker. Both tiers are only optimizations and never affect the result.
"""

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from txlens.llm.arrays import list_offsets, mix64
from txlens.llm.documents import sanitized_text
from txlens.llm.pretokens import Pretokenizer, to_symbols
from txlens.llm.workers import row_slices, share_package, sliced_udf
from txlens.sources.scratch import ScratchTables

TABLE_ENTRIES = 1 << 15
CACHE_ENTRIES = 1 << 19
_KEY_BYTES = 16
_MAX_CACHED_CHARS = 64
_SLICE_BYTES = 2 << 20
_MERGE_FAN_IN = 64
_COUNTS_SCHEMA = pa.schema([("pretoken", pa.string()), ("count", pa.int64())])
_SUMMARY_SCHEMA = "summary array<struct<pretoken: string, count: bigint>>"


class TokenCountTable:
    """An open-addressing hash table mapping pre-tokens under 16 bytes to their token counts.

    Keys hold the full pre-token and its byte length, so there are no false positives. The load
    factor is about 0.5.
    """

    def __init__(self, pretokens: pa.Array, lengths: Iterable[int]):
        num_slots = 2 * len(pretokens) + 1
        self._keys = np.zeros((num_slots, 2), np.uint64)
        self._lengths = np.zeros(num_slots, np.uint8)
        keys = self._packed(pretokens)
        for key, slot, length in zip(keys, self._home(keys).tolist(), lengths):
            while self._lengths[slot]:
                slot = (slot + 1) % num_slots
            self._keys[slot], self._lengths[slot] = key, length

    def lookup(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = self._packed(pretokens)
        result = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = (self._keys[slots] == keys[pending]).all(axis=1)
            result[pending[is_hit]] = lengths[is_hit]
            keep_probing = ~is_hit & (lengths > 0)
            pending = pending[keep_probing]
            slots = (slots[keep_probing] + 1) % len(self._lengths)
        return result

    @staticmethod
    def _packed(pretokens: pa.Array) -> np.ndarray:
        padded = np.array(pretokens.cast(pa.binary()).to_numpy(False), f"S{_KEY_BYTES}")
        keys = padded.view(np.uint8).reshape(-1, _KEY_BYTES)
        keys[:, -1] = np.minimum(pc.binary_length(pretokens).to_numpy(), _KEY_BYTES)
        return keys.view(np.uint64)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(mix64(keys[:, 0]) ^ keys[:, 1]) % len(self._lengths)).astype(
            np.int64
        )


class _TokenCounter:
    """A broadcastable tokenizer. Each worker parses the definition once and keeps its own cache."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @functools.cached_property
    def splitter(self) -> Pretokenizer:
        return Pretokenizer(self._definition)

    def length(self, pretoken: str) -> int:
        if pretoken in self.splitter.special_ids:
            return 1
        return len(self.splitter.library.model.tokenize(to_symbols(pretoken)))

    @functools.cached_property
    def _cached_length(self) -> Callable[[str], int]:
        return functools.lru_cache(CACHE_ENTRIES)(self.length)

    def count(self, texts: pa.Array, table: TokenCountTable) -> pa.Array:
        pretokens = self.splitter.split(texts)
        lengths = table.lookup(pretokens.distinct)
        is_miss = lengths == 0
        lengths[is_miss] = [
            (
                self._cached_length(word)
                if len(word) <= _MAX_CACHED_CHARS
                else self.length(word)
            )
            for word in pretokens.distinct.filter(is_miss).to_numpy(False)
        ]
        return pa.array(
            np.diff(list_offsets(lengths[pretokens.indices])[pretokens.bounds])
        )

    def tallies(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row_slice in row_slices(batch["text"], max_bytes=_SLICE_BYTES):
                distinct, indices, _ = self.splitter.split(batch["text"][row_slice])
                counts = pa.table(
                    [distinct, np.bincount(indices)], schema=_COUNTS_SCHEMA
                )
                yield counts.filter(pc.less(pc.binary_length(distinct), _KEY_BYTES))


def _most_frequent(partial_counts: Iterable[pa.Table], entries: int) -> pa.Table:
    """Sum counts in bounded memory, evicting the rarest pre-tokens whenever the buffer fills."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("pretoken", use_threads=False)
        totals = groups.aggregate([("count", "sum")]).rename_columns(
            _COUNTS_SCHEMA.names
        )
        return totals.sort_by([("count", "descending")]).slice(0, entries)

    buffer = [_COUNTS_SCHEMA.empty_table()]
    for counts in partial_counts:
        buffer.append(counts)
        if sum(map(len, buffer)) > 8 * entries:
            buffer = [merge_top_k(buffer)]
    return merge_top_k(buffer)


def _as_summary(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    entries = pa.StructArray.from_arrays(
        [c.combine_chunks() for c in counts], fields=_COUNTS_SCHEMA
    )
    yield pa.record_batch(
        {"summary": pa.ListArray.from_arrays([0, len(counts)], entries)}
    )


def _from_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield from (
            pa.table(row.values.flatten(), schema=_COUNTS_SCHEMA)
            for row in batch["summary"]
        )


def build_token_count_table(
    docs: DataFrame, tokenizer_path: str, entries: int = TABLE_ENTRIES
) -> TokenCountTable:
    """Build a lookup table of the top `entries` short pre-tokens by approximate corpus frequency.

    No shuffle is needed. Each task writes one bounded-size summary to shared scratch storage.
    Summaries are then merged about 64 per task until one is left to collect.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    share_package(spark)
    counter_bc = spark.sparkContext.broadcast(_TokenCounter(tokenizer_path))

    def build_summaries(df: DataFrame, extract_counts: Callable) -> DataFrame:
        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _as_summary(_most_frequent(extract_counts(batches), entries))

        return df.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)

    scratch = ScratchTables(spark, "pretokens")
    summaries = scratch.save(
        build_summaries(texts, lambda batches: counter_bc.value.tallies(batches))
    )
    while (num_summaries := summaries.count()) > 1:
        coalesced = summaries.coalesce(math.ceil(num_summaries / _MERGE_FAN_IN))
        summaries = scratch.replace(
            summaries, build_summaries(coalesced, _from_summaries)
        )
    merged = _most_frequent(_from_summaries(summaries.toArrow().to_batches()), entries)
    scratch.release(summaries)
    pretokens = merged["pretoken"].combine_chunks()
    return TokenCountTable(
        pretokens, map(_TokenCounter(tokenizer_path).length, pretokens.to_pylist())
    )


def count_tokens(
    docs: DataFrame, tokenizer_path: str, table: TokenCountTable | None = None
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` per row. Counts match the tokenizers library.

    No special tokens are added, and any that appear in a text count as one token each. Null and
    empty texts have 0 bytes and 0 tokens. Texts are never truncated, duplicate rows get equal
    counts, other columns are ignored, and empty input returns an empty result. Passing a `table`
    built from similar texts saves one pass over `docs`.
    """
    spark = docs.sparkSession
    table_bc = spark.sparkContext.broadcast(
        table or build_token_count_table(docs, tokenizer_path)
    )
    counter_bc = spark.sparkContext.broadcast(_TokenCounter(tokenizer_path))
    count_udf = sliced_udf(
        spark,
        lambda texts: counter_bc.value.count(texts, table_bc.value),
        "long",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", sanitized_text()).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_udf("text").alias("n_tokens"),
    )
