"""Count the records in raw documents from their array lengths, without parsing the records themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import extract_elements, is_json_array
from skyledger.operators.frames import with_columns_no_pushdown
from skyledger.operators.quarantine import split_rejected
from skyledger.plans.lake.outlines import header_row_count, outline_documents


def with_sections(files: DataFrame) -> DataFrame:
    """Outline ``files``, with ``sections`` holding the name (``section``) and count (``records``) of each array section."""
    record_count = f"greatest(size({extract_elements('list.text')}) - {header_row_count('list.name')}, 0)"
    array_sections = f"filter(texts, list -> {is_json_array('list.text')})"
    sections = f"transform({array_sections}, list -> named_struct('section', list.name, 'records', {record_count}))"
    outlines = outline_documents(files).withColumnRenamed("sections", "texts")
    return with_columns_no_pushdown(outlines, sections=sections).drop("texts")


def file_inventory(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Return each file's record count, whether it is readable, and whether it is the latest version of that file.

    Unreadable files are quarantined with their contents in ``quarantine_dir``.
    """
    file_counts = with_sections(files).selectExpr(
        "file_id",
        "dataset",
        "reason IS NULL AS readable",
        "aggregate(sections, 0L, (total, section) -> total + section.records) AS records",
        "reason",
        "payload",
    )
    split = split_rejected(file_counts, quarantine_dir)
    inventory = split.accepted.unionByName(split.rejected.drop("reason")).drop(
        "payload"
    )
    latest = files.groupBy("collector_id", "file_name").agg(
        F.expr("max(struct(fetched_at, file_id)) AS latest")
    )
    current = latest.selectExpr("latest.file_id", "true AS is_current")
    return inventory.join(current, "file_id", "left").fillna({"is_current": False})


def ingest_counts(files: DataFrame) -> DataFrame:
    """Count files, records and empty files per dataset, section and fetch date."""
    sections = with_sections(files).selectExpr(
        "dataset", "to_date(fetched_at) AS fetch_date", "inline(sections)"
    )
    return sections.groupBy("dataset", "section", "fetch_date").agg(
        F.expr("count(*) AS files"),
        F.expr("sum(records) AS records"),
        F.expr("count_if(records = 0) AS empty_files"),
    )
