"""Store rejected records in an insert-only quarantine table, or in a partition beside a job's accepted records."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import ARRIVAL_TYPE, surrogate_key
from skyledger.sources.folders import new_version
from skyledger.sources.stored import InsertOnlyTable

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = {
    "reject_id": "BINARY",
    "arrival": ARRIVAL_TYPE,
    "reason": "STRING",
    "payload": "STRING",
}


class ValidationResult(NamedTuple):
    """The written accepted and rejected records. Each input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def open_quarantine(spark: SparkSession, base_dir: str) -> InsertOnlyTable:
    """Return the quarantine table under ``base_dir``."""
    fetch_hour_expr = "unix_seconds(arrival.fetched_at) DIV 3600"
    return InsertOnlyTable(
        spark,
        f"{base_dir}/quarantine",
        QUARANTINE_COLUMNS,
        ["reject_id"],
        locality=fetch_hour_expr,
    )


def set_aside(rejected_df: DataFrame, quarantine: InsertOnlyTable) -> None:
    """Quarantine rejected records, deduplicated on ``arrival``, ``reason`` and ``payload`` (the input as text)."""
    reject_id_expr = surrogate_key(
        f"CAST(arrival AS {ARRIVAL_TYPE})", "reason", "payload"
    )
    quarantine.upsert(rejected_df.selectExpr("*", f"{reject_id_expr} AS reject_id"))


def split_rejected(validated_df: DataFrame, output_dir: str) -> ValidationResult:
    """In one pass, write rows with a null ``reason`` to ``verdict=accepted`` and the others to ``verdict=rejected``."""
    spark = validated_df.sparkSession
    labelled_df = validated_df.selectExpr(
        "*", "IF(reason IS NULL, 'accepted', 'rejected') AS verdict"
    )
    counts = Observation()
    observed_df = labelled_df.observe(
        counts, F.expr("count(*) AS checked"), F.expr("count(reason) AS rejected")
    )
    with new_version(spark, output_dir) as path:
        observed_df.write.parquet(path, partitionBy="verdict")
    log.info(
        "set %(rejected)d of %(checked)d rows aside in %(path)s/verdict=rejected",
        {**counts.get, "path": path},
    )
    written_df = spark.read.schema(labelled_df.schema).parquet(path)
    return ValidationResult(
        accepted=written_df.filter("verdict = 'accepted'").drop("verdict", "reason"),
        rejected=written_df.filter("verdict = 'rejected'").drop("verdict"),
    )
