"""Queries that run each training-data operator with default settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    mixing,
    quality,
    sharding,
    simhash,
    warc,
)
from skyledger.llm.chat import format_conversations
from skyledger.llm.filter_audit import audit_filters
from skyledger.llm.resampling import resample
from skyledger.llm.tables import in_fold, read_corpus
from skyledger.llm.winnowing import fingerprint_documents
from skyledger.session import new_scratch_path


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled corpus of the same expected size, weighting each source by the square root of its byte size."""
    return mixing.mix_sources(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% ``held_out`` fold."""
    documents = read_corpus(spark, data_dir, "documents").select(
        "doc_id", in_fold(0).alias("held_out"), "text", "lang"
    )
    model = language_id.train_language_model(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents.drop("lang"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.assess_quality(read_corpus(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back through the index, and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    index = warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(index, archive_dir).selectExpr(
        "page_id",
        "CAST(length(payload) AS BIGINT) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation with the default chat template, including its turn spans and loss mask."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matched items, their positions and similarity."""
    documents, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "CAST(size(leaks) AS BIGINT) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "leaks",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in documents with lower IDs, and return line counts and a digest of the remaining text."""
    deduplicated = line_dedup.deduplicate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on all but the 20% ``held_out`` fold."""
    documents = read_corpus(spark, data_dir, "documents")
    scores = lm_scoring.score_texts(
        documents, lm_scoring.train_scorer(documents.filter(~in_fold(1)))
    )
    return scores.select("doc_id", in_fold(1).alias("held_out"), *scores.columns[1:])


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards, then read back each document's shard assignment and size."""
    shards = sharding.write_shards(
        read_corpus(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return shards.rows.selectExpr(
        "doc_id",
        "shard",
        "substr(bin(shard), 2) AS hash_prefix",
        "CAST(coalesce(octet_length(text), 0) AS BIGINT) AS n_bytes",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprint: the selected word 5-gram hashes and their positions."""
    return fingerprint_documents(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "marks"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank those selected for the 10% sample."""
    return resample(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five common filters remove per language at each step of every filter ordering."""
    return audit_filters(
        *(read_corpus(spark, data_dir, name) for name in ("documents", "labels"))
    )
