"""Preprocess raw documents into token ids for language model training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last only filters rows, so
extra columns pass through regardless of their names. Null and empty texts are treated as equal,
the second stage deduplicates identical rows, and empty input produces empty output. The operators
are implemented in `txlens.llm`.
"""

from pyspark.sql import DataFrame, SparkSession

from txlens.llm.bpe import encode_and_decode
from txlens.llm.decontamination import drop_contaminated
from txlens.llm.exact_dedup import drop_copies
from txlens.llm.near_dedup import drop_near_copies
from txlens.llm.pretokens import tokenizer_file
from txlens.llm.queries import TOKENIZER, training_labels
from txlens.llm.toxicity import drop_toxic
from txlens.sources.scratch import ScratchTables
from txlens.sources.tables import read_dataset


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the largest id in each cluster."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids, token count and decoded text for each document."""
    return encode_and_decode(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet for the next stage."""
    scratch = ScratchTables(spark, "corpus")
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.replace(docs, stage(spark, docs, sf_dir))
    return docs
