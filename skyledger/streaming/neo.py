"""Streaming jobs for asteroid records and documents. Each stores its output table and checkpoint in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.classifier import Classifier
from skyledger.plans.lake.documents import document_rows, parse_documents
from skyledger.plans.threat.features import extract_record_features
from skyledger.plans.threat.model import with_threat_label
from skyledger.sources.stored import MergeTable
from skyledger.streaming.runner import (
    process_available_batches,
    append_available_to_parquet,
)

_SIGHTING = "STRUCT<fetched_at TIMESTAMP, record_id BIGINT, flag BOOLEAN>"
_FLAG_HISTORY = {
    "name": "STRING",
    "earliest": _SIGHTING,
    "latest": _SIGHTING,
    "last_hazardous_at": "TIMESTAMP",
    "last_harmless_at": "TIMESTAMP",
}
_FLAG_RULES = {
    "earliest": "min(earliest)",
    "latest": "max(latest)",
    "last_hazardous_at": "max(last_hazardous_at)",
    "last_harmless_at": "max(last_harmless_at)",
}


def hazard_changes(records: DataFrame, folder: str) -> DataFrame:
    """Return the asteroids that have been reported as both hazardous and non-hazardous.

    The stream is stateless. Each micro-batch is aggregated to one small row per asteroid and upserted into a history
    table, and the result is a filtered view of that table.
    """
    history_table = MergeTable(
        records.sparkSession,
        f"{folder}/flag_histories",
        _FLAG_HISTORY,
        ["name"],
        _FLAG_RULES,
    )
    sighting_expr = (
        "struct(fetched_at, record_id, is_potentially_hazardous_asteroid AS flag)"
    )
    sightings = records.filter(
        "name IS NOT NULL AND is_potentially_hazardous_asteroid IS NOT NULL"
    ).selectExpr(
        "name",
        f"{sighting_expr} AS earliest",
        f"{sighting_expr} AS latest",
        "IF(is_potentially_hazardous_asteroid, fetched_at, NULL) AS last_hazardous_at",
        "IF(is_potentially_hazardous_asteroid, NULL, fetched_at) AS last_harmless_at",
    )
    process_available_batches(sightings, f"{folder}/checkpoint", history_table.upsert)
    changed = history_table.read().filter(
        "last_hazardous_at IS NOT NULL AND last_harmless_at IS NOT NULL"
    )
    return changed.selectExpr(
        "name",
        "earliest.flag AS first_flag",
        "latest.flag AS current_flag",
        "latest.record_id",
        "last_hazardous_at",
        "last_harmless_at",
    )


def score_documents(files: DataFrame, model_dir: str, folder: str) -> DataFrame:
    """Score each record in incoming asteroid documents with the saved classifier and append its threat label."""
    classifier = Classifier.load(files.sparkSession, model_dir)
    features = extract_record_features(
        document_rows(parse_documents(files, "neo")), "file_id", "pos", "name"
    )
    return append_available_to_parquet(
        with_threat_label(features, classifier),
        f"{folder}/checkpoint",
        f"{folder}/scores",
    )
