"""Import full-history dumps: files of any size that each contain one asteroid list or one news bundle."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import repartition_if_small
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import Star
from skyledger.plans.lake.documents import (
    document_faults,
    document_rows,
    parse_outlines,
)
from skyledger.plans.lake.outlines import outline_pieces
from skyledger.plans.neo.star import load_records
from skyledger.plans.news.star import load_items
from skyledger.session import materialize
from skyledger.sources.folders import glob
from skyledger.sources.json_dumps import BLOCK_BYTES, TEXT_COMPRESSION, read_dump_chunks
from skyledger.sources.listing import list_files

log = logging.getLogger(__name__)


def import_neo_dumps(
    spark: SparkSession, path: str, warehouse: str, block_bytes: int = BLOCK_BYTES
) -> Star:
    """Load the asteroid lists at ``path`` into the warehouse, applying the import rules."""
    return _import_file(
        spark,
        path,
        "neo",
        block_bytes,
        lambda records: load_records(records, warehouse),
    )


def import_news_dumps(
    spark: SparkSession,
    path: str,
    scorer: SentimentScorer,
    warehouse: str,
    block_bytes: int = BLOCK_BYTES,
) -> Star:
    """Score and load the news bundles at ``path``. A duplicated story keeps the links from its last occurrence."""
    return _import_file(
        spark,
        path,
        "news",
        block_bytes,
        lambda items: load_items(items, scorer, warehouse),
    )


def _import_file(
    spark: SparkSession,
    path: str,
    dataset: str,
    block_bytes: int,
    load: Callable[[DataFrame], Star],
) -> Star:
    """Load the dumps at ``path``. Unreadable or empty files are logged and skipped, and their paths are quarantined."""
    if not (matches := glob(spark, path)):
        raise FileNotFoundError(f"nothing matches {path}")
    chunks = read_dump_chunks(list_files(spark, matches), block_bytes).withColumn(
        "dataset", F.lit(dataset)
    )
    documents = materialize(
        parse_outlines(outline_pieces(chunks), dataset),
        "parsed-pieces",
        TEXT_COMPRESSION,
    )
    for file_path, reason in (
        documents.filter("reason IS NOT NULL")
        .select("payload", "reason")
        .toLocalIterator()
    ):
        log.warning("nothing of %s was loaded as %s: %s", file_path, dataset, reason)
    star = load(document_rows(repartition_if_small(documents)))
    star.set_aside(document_faults(documents))
    return star
