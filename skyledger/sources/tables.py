"""Batch and streaming readers that load input tables from a data directory using their declared schemas.

Table ``name`` is stored at ``<data_dir>/<name>.parquet``, which may be a single file or a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from skyledger.operators.frames import repartition_if_small
from skyledger.operators.sentiment import SentimentScorer
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import configure

# Process a backlog in micro-batches of about this size, so a failure replays one batch rather than the whole backlog.
DEFAULT_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table."""
    return (
        configure(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small, so expensive parsing uses all cores even for a single file."""
    return repartition_if_small(read_table(spark, data_dir, name))


def read_scorer(spark: SparkSession, data_dir: str) -> SentimentScorer:
    """Build a sentiment scorer from the lexicon in ``data_dir``."""
    return SentimentScorer(read_table(spark, data_dir, "sentiment_lexicon"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read one input table as a file stream."""
    # The file source requires a plain path to be a directory, whereas a glob can match a directory or a file.
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def build_file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Build a stream reader with at least one file per micro-batch. Unlike Spark's default, it includes old files."""
    return configure(spark).readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
