"""Triage quarantined data: report which files still need attention and which were fixed by a later version.

Quarantine tables are append-only, so they cannot distinguish open errors from resolved ones on their own. Only file
names and reject reasons are read here, never document bodies or rejected payloads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.arrival import last_per_key
from skyledger.operators.frames import to_select_exprs
from skyledger.operators.joins import join_lookup
from skyledger.operators.star import Star
from skyledger.plans.lake.outlines import FILE_REJECT_REASONS
from skyledger.plans.warehouse.refresh import STARS
from skyledger.session import materialize
from skyledger.sources.ledger import get_star_ledger
from skyledger.sources.raw_files import DOCUMENT_COLUMNS

_FILE_VERSION_KEY = ["dataset", "file_id", "fetched_at"]
_FILE_NAME_KEY = ["dataset", "name"]


def triage_faults(
    spark: SparkSession, warehouse: str, files: DataFrame | None = None
) -> DataFrame:
    """Return one row per loaded file and ``reason``, with ``refused`` counting the rejected files, sections or entries.

    ``files`` holds the loaded rows of ``lake_files``, for which ``name`` combines the collector and the file name.
    If it is omitted, the stars' raw file ledgers are used and ``name`` is the path. The latest version with that name,
    ``current_file_id``, determines the ``state``:

    * ``open``: this file is the latest version;
    * ``recurring``: the latest version is newer but is unreadable or has the same error, and is itself listed as open;
    * ``mended``: the latest version is newer, readable and free of this error.

    Rows of ``files`` that no loader handles are also listed, as ``unknown_dataset``. Recovered entries are excluded.
    """
    versions = (
        _read_ledger_file_versions(spark, warehouse)
        if files is None
        else _get_table_file_versions(files)
    )
    unknown_files = versions.filter(f"dataset NOT IN {tuple(STARS)}").selectExpr(
        "*", "'unknown_dataset' reason", "1L refused"
    )
    errors = materialize(
        _count_rejects(spark, warehouse)
        .join(versions, _FILE_VERSION_KEY)
        .unionByName(unknown_files),
        "file-faults",
    )
    reasons = errors.groupBy(*_FILE_VERSION_KEY).agg(
        F.collect_set("reason").alias("current_reasons")
    )
    latest = last_per_key(versions, _FILE_NAME_KEY, "struct(fetched_at, file_id)")
    current = (
        latest.join(
            errors.select(*_FILE_NAME_KEY).distinct(), _FILE_NAME_KEY, "left_semi"
        )
        .join(reasons, _FILE_VERSION_KEY, "left")
        .selectExpr(*_FILE_NAME_KEY, "file_id AS current_file_id", "current_reasons")
    )
    state = f"""CASE
        WHEN file_id = current_file_id THEN 'open'
        WHEN exists(current_reasons, current -> current = reason OR current IN {FILE_REJECT_REASONS}) THEN 'recurring'
        ELSE 'mended'
    END"""
    joined = join_lookup(
        errors, materialize(current, "current-writes"), _FILE_NAME_KEY, "file_id"
    )
    return joined.selectExpr(
        *_FILE_NAME_KEY,
        "file_id",
        "reason",
        "refused",
        "current_file_id",
        f"{state} AS state",
    )


def _count_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    columns = "arrival.origin_id AS file_id", "arrival.fetched_at", "reason"
    quarantines = (
        Star(spark, warehouse, schema)
        .open_rejects()
        .selectExpr(f"'{name}' AS dataset", *columns)
        for name, schema in STARS.items()
    )
    return (
        reduce(DataFrame.union, quarantines)
        .groupBy(*_FILE_VERSION_KEY, "reason")
        .agg(F.count("*").alias("refused"))
    )


def _get_table_file_versions(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        *_FILE_VERSION_KEY, "concat_ws('/', collector_id, file_name) AS name"
    )


def _read_ledger_file_versions(spark: SparkSession, warehouse: str) -> DataFrame:
    versions = reduce(
        DataFrame.union,
        (get_star_ledger(spark, warehouse, name).loaded.read() for name in STARS),
    )
    return versions.selectExpr(
        *to_select_exprs({name: DOCUMENT_COLUMNS[name] for name in _FILE_VERSION_KEY}),
        "path AS name",
    ).distinct()
