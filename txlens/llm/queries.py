"""Text queries over a directory with `documents`, `labels`, `benchmark` and `conversations`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from txlens.llm.bpe import encode_and_decode
from txlens.llm.chat import format_chats
from txlens.llm.decontamination import find_contamination
from txlens.llm.documents import in_fold
from txlens.llm.exact_dedup import find_exact_duplicates
from txlens.llm.language import fit_languages, identify_languages
from txlens.llm.near_dedup import find_near_duplicates
from txlens.llm.pretokens import tokenizer_file
from txlens.llm.quality import fit_quality, score_quality
from txlens.llm.sharding import SlotMap
from txlens.llm.token_counts import count_tokens
from txlens.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from txlens.sources.scratch import materialize, new_scratch_path
from txlens.sources.tables import read_dataset

TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
SHARDS = 40


def _is_holdout() -> Column:
    return in_fold(0, folds=5)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. One fifth of the ids is held out for evaluation."""
    return read_dataset(spark, data_dir, "labels").filter(~_is_holdout())


def _predictions(scores: DataFrame, threshold: float, *extra_columns: str) -> DataFrame:
    is_holdout = _is_holdout().alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_holdout, "score", predicted, *extra_columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity. `predicted` uses a 0.5 threshold, `rejected` a per-language one."""
    docs = read_dataset(spark, data_dir, "documents")
    scores = classify_toxicity(docs, training_labels(spark, data_dir))
    return _predictions(scores, DEFAULT_THRESHOLD, "threshold", "rejected")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 2,048-token context length."""
    counts = count_tokens(
        read_dataset(spark, data_dir, "documents"), tokenizer_file(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched passages and their positions."""
    docs, benchmark = (
        read_dataset(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_dataset(spark, data_dir, "documents"))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. `predicted` is 1 at 0.3 or above."""
    docs = read_dataset(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir))
    return _predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its near-duplicate cluster, identified by the canonical document."""
    clusters = find_near_duplicates(read_dataset(spark, data_dir, "documents"))
    renamed = clusters.withColumnsRenamed(
        {"keep_id": "class_id", "group_size": "class_size"}
    )
    return renamed.select("doc_id", "class_id", "class_size", "kept")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by bytes. `slot` is the position within a shard."""
    slot_map = SlotMap(spark, new_scratch_path(spark, "slot-map"))
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    slotted = slot_map.with_slots(read_dataset(spark, data_dir, "documents"))
    records = materialize(
        slotted.select("doc_id", "size", checksum, "virtual_slot"), "records"
    )
    return slot_map.number(records, slot_map.rebalance(records, SHARDS)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = read_dataset(spark, data_dir, "documents")
    is_holdout = in_fold(2, folds=4)
    model = fit_languages(docs.filter(~is_holdout), tokenizer_file(PIECE_VOCABULARY))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for comparing tokenizations."""
    docs = read_dataset(spark, data_dir, "documents")
    return encode_and_decode(docs, tokenizer_file(TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping duplicates and prefixes of other conversations."""
    return format_chats(read_dataset(spark, data_dir, "conversations"))
