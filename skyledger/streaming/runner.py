"""Run a streaming query until all available input has been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def process_available_batches(
    stream: DataFrame, checkpoint: str, write_batch: Callable[[DataFrame], object]
) -> None:
    """Pass each available micro-batch to ``write_batch``, which must be idempotent."""
    _run_until_complete(
        stream.writeStream.foreachBatch(lambda batch, _: write_batch(batch)), checkpoint
    )


def append_available_to_parquet(
    stream: DataFrame, checkpoint: str, path: str
) -> DataFrame:
    """Append all available rows exactly once to the Parquet table at ``path`` and return the table."""
    _run_until_complete(
        stream.writeStream.format("parquet").option("path", path), checkpoint
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def _run_until_complete(writer: DataStreamWriter, checkpoint: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
