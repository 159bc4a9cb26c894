"""Scheduled incremental loads of pending raw documents into the star schemas.

``files`` is either a stream of ``lake_files`` rows, tracked by a checkpoint, or the path to a directory of raw files.
A file stream reads each path only once, so directory loads use the star schema's file ledger instead, which also picks
up overwritten files. Large files are read in parallel in blocks of ``block_bytes``, which does not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import repartition_if_small
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import Star, StarSchema
from skyledger.plans.lake.documents import (
    document_faults,
    document_rows,
    to_weather_snapshots,
    parse_outlines,
)
from skyledger.plans.lake.outlines import outline_documents, outline_files
from skyledger.plans.neo.records import SCHEDULED_RULES
from skyledger.plans.neo.star import NEO_STAR, load_records
from skyledger.plans.news.star import NEWS_STAR, load_items
from skyledger.plans.weather.feeds import FULL_PRECISION_RULES
from skyledger.plans.weather.star import WEATHER_STAR, load_snapshots
from skyledger.session import cached, run_concurrently
from skyledger.sources.json_dumps import BLOCK_BYTES
from skyledger.sources.ledger import get_star_ledger
from skyledger.streaming.runner import process_available_batches


def load_neo_documents(
    files: DataFrame | str, warehouse: str, block_bytes: int = BLOCK_BYTES
) -> Star:
    """Load asteroid documents. Missing values stay null, and approaches without a timestamp are skipped."""

    def load_batch(documents: DataFrame) -> Star:
        return load_records(document_rows(documents), warehouse, SCHEDULED_RULES)

    return _load_pending_files(files, warehouse, NEO_STAR, load_batch, block_bytes)


def load_news_documents(
    files: DataFrame | str,
    scorer: SentimentScorer,
    warehouse: str,
    block_bytes: int = BLOCK_BYTES,
) -> Star:
    """Score and load news documents, regardless of file name or category."""

    def load_batch(documents: DataFrame) -> Star:
        return load_items(document_rows(documents), scorer, warehouse)

    return _load_pending_files(files, warehouse, NEWS_STAR, load_batch, block_bytes)


def load_weather_documents(
    files: DataFrame | str, warehouse: str, block_bytes: int = BLOCK_BYTES
) -> Star:
    """Load weather documents at full precision, deduplicating identical readings from overlapping documents."""

    def load_batch(documents: DataFrame) -> Star:
        return load_snapshots(
            to_weather_snapshots(documents), warehouse, FULL_PRECISION_RULES
        )

    return _load_pending_files(files, warehouse, WEATHER_STAR, load_batch, block_bytes)


def load_all_documents(
    spark: SparkSession,
    files: DataFrame | str,
    scorer: SentimentScorer,
    warehouse: str,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Run the asteroid, news and weather loads concurrently."""
    loaders = (
        load_neo_documents,
        partial(load_news_documents, scorer=scorer),
        load_weather_documents,
    )
    run_concurrently(
        spark,
        (
            partial(load, files, warehouse=warehouse, block_bytes=block_bytes)
            for load in loaders
        ),
    )


def _load_pending_files(
    files: DataFrame | str,
    warehouse: str,
    schema: StarSchema,
    load_batch: Callable[[DataFrame], Star],
    block_bytes: int,
) -> Star:
    def load_outlines(outlines: DataFrame) -> None:
        with cached(parse_outlines(outlines, schema.name)) as documents:
            load_batch(documents).set_aside(document_faults(documents))

    spark = SparkSession.active() if isinstance(files, str) else files.sparkSession
    checkpoint = f"{warehouse}/{schema.name}/checkpoint"
    if isinstance(files, str):
        for batch in get_star_ledger(spark, warehouse, schema.name).waiting(
            [f"{files}/dataset={schema.name}"]
        ):
            for outlines in outline_files(batch, block_bytes):
                load_outlines(outlines)
    else:
        dataset_files = files.filter(f"dataset = '{schema.name}'")
        process_available_batches(
            dataset_files,
            checkpoint,
            lambda batch: load_outlines(outline_documents(repartition_if_small(batch))),
        )
    return Star(spark, warehouse, schema)
