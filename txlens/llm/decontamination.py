"""Benchmark contamination detection that tolerates word substitutions.

A document overlaps a benchmark item if a window of 13 consecutive words matches the item in at
least 10 positions. Items of 8 or 9 words must match in full, and shorter items are ignored because
they are too likely to match by chance. Case and punctuation are ignored.

A spaced seed hashes the words at the 1s of a mask and skips those at its 0s. For any three
substitutions in a 13-word window, at least one mask can avoid them all, so joining both sides on
seeds has no false negatives. Each candidate hit is then verified word by word.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from txlens.llm.arrays import (
    list_offsets,
    combine_hashes,
    list_parent_indices,
    list_element_positions,
)
from txlens.llm.documents import DOCUMENT_KEY, text_key, sanitized_text
from txlens.llm.words import Words, pad_texts
from txlens.llm.workers import row_slices, slice_by_size, sliced_udf
from txlens.operators.joins import join_on
from txlens.operators.scans import WindowAggregate, scan_by_range
from txlens.sources.scratch import ScratchTables

SEED_MASKS = ("101111", "1110011", "110100011")
WINDOW_WORDS = 13
MIN_EQUAL_WORDS = 10
MIN_ITEM_WORDS = 8
BLOCK_BYTES = 8 << 20

_FILTER_BITS_PER_SEED = 4
_HIT_BATCH_SIZE = 1 << 16
_OVERLAP_FIELDS = ("item_id", "start", "end", "equal_words")
_OVERLAPS_TYPE = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _OVERLAP_FIELDS)}>>"
)


def _seeds(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the spaced seed hashes at `positions` of the padded words, one row per mask."""
    shifted = sliding_window_view(words, len(words) - WINDOW_WORDS + 1)
    words_by_mask = [
        [shifted[i] for i, bit in enumerate(mask) if bit == "1"] for mask in SEED_MASKS
    ]
    return np.array(
        [
            combine_hashes(hashes, seed)[positions]
            for seed, hashes in enumerate(words_by_mask)
        ]
    )


class SeedIndex:
    """An index of the word hashes and sorted spaced seeds of one block of benchmark items."""

    def __init__(self, items: pa.Table):
        self._item_ids, texts = (
            items[name].combine_chunks() for name in ("item_id", "text")
        )
        hashes = [np.zeros(0, np.uint64)]
        counts = [np.zeros(0, np.int64)]
        for rows in row_slices(texts):
            words = Words(texts[rows].to_pylist())
            hashes.append(words.hashes)
            counts.append(words.counts)
        counts = np.concatenate(counts)
        self._words, positions = pad_texts(np.concatenate(hashes), counts, WINDOW_WORDS)
        self._item_at, _ = pad_texts(
            list_parent_indices(counts).astype(np.int32), counts, WINDOW_WORDS
        )
        self._needed = np.clip(counts, MIN_ITEM_WORDS, MIN_EQUAL_WORDS)

        seeds = _seeds(self._words, positions).ravel()
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._positions = np.tile(positions.astype(np.int32), len(SEED_MASKS))[order]
        # Almost all document seeds are absent from the index; prefilter them with a single lookup.
        filter_bits = max(len(seeds).bit_length() + _FILTER_BITS_PER_SEED, 20)
        self._filter_shift = 64 - filter_bits
        self._filter = np.zeros(1 << filter_bits, bool)
        self._filter[seeds >> self._filter_shift] = True

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Return a list per text, with one `_OVERLAP_FIELDS` struct per overlapping item."""
        words = Words(texts.to_pylist())
        padded, positions = pad_texts(words.hashes, words.counts, WINDOW_WORDS)
        verified = (
            self._verified(padded, *hits) for hits in self._hits(padded, positions)
        )
        matches = functools.reduce(np.union1d, verified, np.zeros(0, np.int64))
        item_idx = matches // len(padded)
        word_idx = np.searchsorted(positions, matches % len(padded))

        text_idx = list_parent_indices(words.counts)[word_idx]
        pair_keys = text_idx * len(self._item_ids) + item_idx
        _, first_idx, match_counts = np.unique(
            pair_keys, return_index=True, return_counts=True
        )
        starts, ends = words.spans()
        span = starts[word_idx[first_idx]], ends[word_idx[first_idx + match_counts - 1]]
        fields = [self._item_ids.take(item_idx[first_idx]), *span, match_counts]
        offsets = list_offsets(np.bincount(text_idx[first_idx], minlength=len(texts)))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, _OVERLAP_FIELDS)
        )

    def _hits(self, padded: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Join on seeds and yield (text positions, item positions) in size-limited batches."""
        seeds = _seeds(padded, positions)
        mask_idx, word_idx = np.nonzero(
            self._filter[(seeds >> self._filter_shift).view(np.int64)]
        )
        low, high = (
            np.searchsorted(self._seeds, seeds[mask_idx, word_idx], s)
            for s in ("left", "right")
        )
        for batch in slice_by_size(high - low, _HIT_BATCH_SIZE):
            hit_counts = high[batch] - low[batch]
            seed_idx = np.repeat(low[batch], hit_counts) + list_element_positions(
                hit_counts
            )
            yield np.repeat(positions[word_idx[batch]], hit_counts), self._positions[
                seed_idx
            ]

    def _verified(
        self, padded: np.ndarray, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Return the matching words of all windows around the hits that meet the match threshold.

        Each match is encoded as its item index times `len(padded)`, plus its position in `padded`.
        """
        offsets = np.arange(1 - WINDOW_WORDS, WINDOW_WORDS)
        context_pos = text_pos[:, None] + offsets
        item_idx = self._item_at[item_pos].astype(np.int64)
        is_match = (padded[context_pos] == self._words[item_pos[:, None] + offsets]) & (
            padded[context_pos] != 0
        )
        match_counts = sliding_window_view(is_match, WINDOW_WORDS, axis=1).sum(axis=2)
        meets_threshold = np.pad(
            match_counts >= self._needed[item_idx, None], [(0,), (WINDOW_WORDS - 1,)]
        )
        in_overlap = sliding_window_view(meets_threshold, WINDOW_WORDS, axis=1).any(
            axis=2
        )
        return (item_idx[:, None] * len(padded) + context_pos)[is_match & in_overlap]


def _split_into_blocks(
    benchmark: DataFrame, block_bytes: int, scratch: ScratchTables
) -> list[DataFrame]:
    """Split the distinct items into blocks that exceed `block_bytes` by at most one item."""
    items = benchmark.select(col("item_id").cast("long"), sanitized_text()).distinct()
    item_bytes = octet_length("text") + 8 * WINDOW_WORDS
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items]
    order_by = [col("item_id"), col("text")]
    with_offsets = scan_by_range(
        items, [], order_by, earlier=WindowAggregate(F.sum, item_bytes, "before_row")
    )
    block_col = floor(coalesce("earlier", lit(0)) / block_bytes)
    with_blocks = scratch.save(with_offsets.withColumn("block", block_col))
    block_ids = with_blocks.select("block").distinct().collect()
    return [with_blocks.filter(col("block") == block_id) for (block_id,) in block_ids]


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int
) -> DataFrame:
    """Pack each row of `docs` into a `row` struct and add its `overlaps`.

    Each block's seed index is broadcast for a map-side join with the documents. A multi-block
    benchmark takes one scan per block, and only the matches are materialized and joined back.
    """
    spark = docs.sparkSession
    scratch = ScratchTables(spark, "overlaps")

    def find_overlaps(index) -> Column:
        overlaps_udf = sliced_udf(
            spark, lambda texts: index.value.overlaps(texts), _OVERLAPS_TYPE
        )
        # Mark as nondeterministic so the optimizer does not duplicate the UDF call for each use.
        return overlaps_udf.asNondeterministic()(sanitized_text()).alias("overlaps")

    *earlier_blocks, last_block = _split_into_blocks(benchmark, block_bytes, scratch)
    match_dfs = []
    for block in earlier_blocks:
        index = spark.sparkContext.broadcast(SeedIndex(block.toArrow()))
        block_overlaps = docs.select("doc_id", text_key(), find_overlaps(index))
        match_dfs.append(
            scratch.save(block_overlaps.select(*DOCUMENT_KEY, explode("overlaps")))
        )
        index.destroy()

    last_overlaps = find_overlaps(
        spark.sparkContext.broadcast(SeedIndex(last_block.toArrow()))
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", text_key(), last_overlaps)
    if not match_dfs:
        return rows
    earlier_overlaps = (
        scratch.together(match_dfs)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set("col").alias("more"))
    )
    all_overlaps = coalesce(concat("overlaps", "more"), "overlaps")
    return join_on(rows, earlier_overlaps, DOCUMENT_KEY, "left").withColumn(
        "overlaps", all_overlaps
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `overlaps` for every row of `docs`.

    `benchmark` must have `item_id` and `text` columns. Each overlap holds the item id, the character
    span from the first to the last matching word (0-based, `end` exclusive), and the number of
    matching words, `equal_words`.

    Null and empty texts on either side never match, and long texts are not truncated. Duplicate
    items count once, duplicate rows get the same result, and other columns are ignored. An empty
    benchmark flags no documents.
    """
    rows = _with_overlaps(docs.select("doc_id", "text"), benchmark, block_bytes)
    overlaps = sort_array(array_distinct("overlaps")).alias("overlaps")
    return rows.select("doc_id", (size("overlaps") > 0).alias("contaminated"), overlaps)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all columns."""
    rows = _with_overlaps(docs, benchmark, block_bytes)
    return rows.filter(size("overlaps") == 0).select("row.*")
