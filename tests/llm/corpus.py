"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import collect_tuples

DOCUMENT_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("lang", pa.string())]
)
PYTHON_OPERATORS = ("Python", "Pandas", "Arrow", "ExistingRDD")

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_key score label id size count kept keep_id overlaps shard position chunk toxic "
    "sketch document n_tokens token_ids digest part line result found a.b"
).split()


def random_words(
    num_words: int, seed: int, consonants: str = "bdfgklmnprst"
) -> list[str]:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int, consonants: str = "bdfgklmnprst") -> str:
    """Generate random text with seven words per sentence."""
    words = random_words(num_words, seed, consonants)
    return " ".join(word + "." * (i % 7 == 6) for i, word in enumerate(words))


EDGE_CASE_ROWS = [
    (1, None, "en"),
    (2, "", None),
    (3, " \n\t ", "en"),
    (4, "?! 123", "de"),
    (5, random_text(60, 1), "en"),
    (5, random_text(60, 1), "en"),
    (5, random_text(60, 2), "de"),
    (6, random_text(60, 1).upper(), "de"),
    (None, random_text(60, 3), "en"),
    (None, None, None),
    (-7, "Ünïcödé ΟΔΟΣ İstanbul 漢字かな 🙂 \x00 é <|endoftext|>", "de"),
    (2**62, random_text(60_000, 4), "en"),
    (9, "x" * 20_000, "en"),
]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENT_SCHEMA))


def table(spark: SparkSession, rows, **column_types: pa.DataType) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )


def labels(spark: SparkSession, label_column: str, rows) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), **{label_column: pa.int32()})


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, preserving duplicate counts and ignoring order."""
    return Counter(collect_tuples(rows, *columns))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
