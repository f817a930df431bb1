"""Document keys, and helpers for filtering and deduplicating rows by key.

A document's key is its `doc_id` plus a digest of its text, so filtering one document never affects
a different text with the same id or a null id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
)

from txlens.operators.joins import join_on
from txlens.operators.ranking import first_per_key

DOCUMENT_KEY = ["doc_id", "text_key"]


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_key() -> Column:
    """Return the first 128 bits of the text's SHA-256 digest."""
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    return substring(digest, 1, 16).alias("text_key")


def in_fold(fold: int, folds: int) -> Column:
    """Test if the CRC-32 of the `doc_id` string modulo `folds` is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def select_canonical_documents(docs: DataFrame, group_col: str) -> DataFrame:
    """Expand each document into `copies` rows and flag one canonical row per group.

    Adds `keep_id` (the group's largest `doc_id`), `group_size` (its row count), and `kept`, which
    is true for exactly one row per group. Ties are broken by `text_key`, and null ids rank lowest.
    """
    doc_key = struct(*DOCUMENT_KEY)
    groups = docs.groupBy(group_col).agg(
        F.max(doc_key).alias("keeper"), F.sum("copies").alias("group_size")
    )
    copy_number = explode(sequence(lit(1), "copies")).alias("copy")
    rows = join_on(docs, groups, [group_col]).select("*", copy_number)
    return rows.select(
        *docs.drop(group_col, "copies").columns,
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((doc_key == col("keeper")) & (col("copy") == 1)).alias("kept"),
    )


def _pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid column name collisions, and add the document key."""
    return docs.select(struct("*").alias("row"), "doc_id", text_key())


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose document key is not in `keys_to_drop`."""
    remaining = join_on(
        _pack_with_key(docs), keys_to_drop.select(DOCUMENT_KEY), DOCUMENT_KEY, "anti"
    )
    return remaining.select("row.*")


def keep_distinct_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of `docs` for each document key in `keys_to_keep`.

    Duplicates are ordered by their non-text columns as JSON, and the first is kept. They are
    dropped before the only shuffle of the texts, which the join reuses.
    """
    doc_key = struct(*DOCUMENT_KEY).alias("document")
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = first_per_key(
        _pack_with_key(docs).select("row", doc_key), ["document"], [tiebreaker]
    )
    return deduplicated.join(keys_to_keep.select(doc_key), "document", "semi").select(
        "row.*"
    )
