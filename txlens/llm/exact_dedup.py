"""Exact deduplication by content-defined chunking, using only DataFrame functions.

Texts are duplicates if they are identical after ASCII lowercasing. Each text is split at
content-defined boundaries, every distinct chunk gets an id, and a text's recipe is its ordered list
of chunk ids. Equal recipes imply equal texts, so only recipes are grouped and joined.

Chunk contents are shuffled once, after map-side deduplication, to detect fingerprint collisions.
Whole documents are never shuffled, regardless of length.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from txlens.llm.documents import (
    DOCUMENT_KEY,
    select_canonical_documents,
    keep_distinct_documents,
    text_key,
)
from txlens.operators.joins import join_on
from txlens.sources.scratch import ScratchTables

# Match through the next period or newline, up to 256 characters. The matches cover the whole text.
_SENTENCE_PATTERN = r"(?s)[^.\n]{0,255}+.?"
_MEAN_SENTENCES = 16
_MAX_SENTENCES = 64


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_into_chunks(texts: DataFrame) -> DataFrame:
    """Explode `text` into one row per `chunk` with a 0-based `position`; at least one per text.

    A chunk starts at a sentence whose hash is a multiple of 16, so an edit does not shift boundaries
    elsewhere in the text. Long segments without such a sentence are split every 64 sentences.
    """

    def mark_boundary(sentence: Column, index: Column) -> Column:
        return when(
            (index == 0) | (xxhash64(sentence) % _MEAN_SENTENCES == 0), index + 1
        )

    def split_segment(start: Column, end: Column) -> Column:
        def build_chunk(chunk_start: Column) -> Column:
            length = least(end - chunk_start, lit(_MAX_SENTENCES))
            return concat_ws("", F.slice("sentences", chunk_start, length))

        return transform(sequence(start, end - 1, lit(_MAX_SENTENCES)), build_chunk)

    with_sentences = texts.withColumn(
        "sentences", regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)
    )
    with_starts = with_sentences.withColumn(
        "starts", array_compact(transform("sentences", mark_boundary))
    )
    ends = array_append(F.slice("starts", 2, size("starts")), size("sentences") + 1)
    with_chunks = with_starts.withColumn(
        "chunks", flatten(zip_with("starts", ends, split_segment))
    )
    # An inner explode would add a filter that recomputes the chunks.
    exploded_chunks = posexplode_outer("chunks").alias("position", "chunk")
    return with_chunks.select(*texts.drop("text").columns, exploded_chunks)


def build_chunk_recipes(
    docs: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return each document's chunk id list (`recipe`), `text_sha256`, and row count (`copies`).

    A chunk id is the chunk's fingerprint plus its rank among the distinct chunks with that
    fingerprint, so a hash collision costs a join but never merges two different texts.
    """
    scratch = ScratchTables(docs.sparkSession, "recipes")
    normalized_text = _lowercase_ascii(coalesce("text", lit(""))).alias("text")
    texts = docs.select("doc_id", text_key(), normalized_text).withColumn(
        "text_sha256", sha2("text", 256)
    )
    chunks = split_into_chunks(texts).withColumn(
        "fingerprint", fingerprint(col("chunk"))
    )

    distinct_chunks = chunks.groupBy("fingerprint").agg(
        collect_set("chunk").alias("rivals")
    )
    collisions = distinct_chunks.filter(size("rivals") > 1).withColumn(
        "rivals", sort_array("rivals")
    )
    rank = coalesce(array_position("rivals", col("chunk")), lit(1)).cast("int")
    chunk_ref = struct(
        "position", struct("fingerprint", rank.alias("rank")).alias("identifier")
    )
    with_collisions = join_on(chunks, scratch.save(collisions), ["fingerprint"], "left")
    chunk_refs = with_collisions.select(
        *DOCUMENT_KEY, "text_sha256", chunk_ref.alias("step")
    )
    return scratch.save(
        chunk_refs.groupBy(*DOCUMENT_KEY, "text_sha256").agg(
            sort_array(collect_set("step"))["identifier"].alias("recipe"),
            count_if(col("step.position") == 0).alias("copies"),
        )
    )


def find_exact_duplicates(
    docs: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Group duplicate texts and return `keep_id`, `group_size`, `kept` and `text_sha256` per row.

    Each group keeps the row with the largest `doc_id`. Null ids rank lowest, and only one of several
    identical rows is kept. Null and empty texts form one group. The digest is computed on the
    lowercased text. Other columns are ignored, and empty input produces empty output.
    """
    return select_canonical_documents(build_chunk_recipes(docs, fingerprint), "recipe")


def drop_copies(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all columns."""
    return keep_distinct_documents(docs, find_exact_duplicates(docs).filter("kept"))
