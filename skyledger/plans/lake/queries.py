"""Queries over the raw documents in a data directory. Unreadable documents are quarantined in a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.quarantine import split_rejected
from skyledger.plans.lake import documents, drift, inventory
from skyledger.plans.news.entries import TEXT_COLUMNS
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_repartitioned


def lake_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files with their record counts, whether they are readable, and whether they were overwritten."""
    return inventory.file_inventory(
        read_repartitioned(spark, data_dir, "lake_files"),
        new_scratch_path(spark, "documents"),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records collected per day for each feed and news category."""
    return inventory.ingest_counts(read_repartitioned(spark, data_dir, "lake_files"))


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the structure of all documents to detect schema drift: added fields, removed fields and type changes."""
    return drift.schema_drift(read_repartitioned(spark, data_dir, "lake_files"))


def neo_file_exact_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse asteroid documents without precision loss and return each record's diameter midpoints in four units."""
    return documents.extract_exact_decimals(_read_accepted_rows(spark, data_dir, "neo"))


def news_file_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten news documents to one row per item, in document order, applying defaults only to missing fields."""
    text_exprs = (f"{field} AS {column}" for column, field in TEXT_COLUMNS.items())
    return _read_accepted_rows(spark, data_dir, "news").selectExpr(
        "file_id", "pos", "category", *text_exprs, "published_at"
    )


def _read_accepted_rows(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    parsed = documents.parse_documents(
        read_repartitioned(spark, data_dir, "lake_files"), dataset
    )
    return documents.document_rows(
        split_rejected(parsed, new_scratch_path(spark, "documents")).accepted
    )
