"""Reconcile raw files against the star schemas, verifying that all their data was either stored or quarantined.

The files are re-read and compared with the stored tables, so the result does not rely on counts reported by a load.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import empty_frame, repartition_if_small
from skyledger.operators.quarantine import open_quarantine, set_aside
from skyledger.operators.star import FACT_ID, Star
from skyledger.plans.lake.documents import (
    SECTION_REJECT_REASONS,
    document_rows,
    to_weather_snapshots,
    file_faults,
    parse_outlines,
)
from skyledger.plans.lake.outlines import (
    FILE_REJECT_REASONS,
    outline_documents,
    outline_files,
)
from skyledger.plans.neo.records import SCHEDULED_RULES, stage_records
from skyledger.plans.neo.star import unnest_approaches
from skyledger.plans.news.entries import stage_items
from skyledger.plans.warehouse.refresh import STARS, IntegrityError
from skyledger.plans.weather.feeds import FULL_PRECISION_RULES, entry_verdicts
from skyledger.plans.weather.star import stage_snapshots
from skyledger.session import cached, materialize, run_concurrently
from skyledger.sources.folders import list_committed_versions, write_version
from skyledger.sources.listing import split_into_batches, list_files
from skyledger.sources.raw_files import DOCUMENT_COLUMNS
from skyledger.sources.stored import checksum

log = logging.getLogger(__name__)

AUDIT_METRICS = ("bad_sections", "entries", "accepted", "rejected", "new_facts")

_COUNT_COLUMNS = (*AUDIT_METRICS, "files_set_aside", "sections_set_aside", "lost_facts")
_FILE_KEY = ("file_id", "fetched_at")
_FILE_STATUS_COLUMNS = {
    "file_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "dataset": "STRING",
    "status": "STRING",
}
_SOURCE_FILE_TYPE = "STRUCT<fetched_at TIMESTAMP, file_id BIGINT>"
_ARRIVAL_FILE_KEY = ("arrival.origin_id AS file_id", "arrival.fetched_at")
_IS_BALANCED = """
    accepted + rejected = entries AND sections_set_aside = bad_sections AND lost_facts = 0
    AND (files_set_aside > 0) = (status != 'loaded')
"""
_MAX_ERRORS_SHOWN = 5

_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


def reconcile(
    spark: SparkSession,
    files: DataFrame | str,
    warehouse: str,
    sole_source: bool = False,
) -> DataFrame:
    """Reconcile ``files`` (rows of ``lake_files`` or a directory) after their scheduled loads and store the report.

    A file's ``status`` is ``loaded`` or its reject reason. ``bad_sections`` counts missing feeds and non-array
    sections. Its ``entries`` are either ``accepted`` by the loader's rules, or ``rejected`` and found in quarantine.
    ``new_facts`` counts the stored facts that first appear in it. Files read from a directory also have a ``path``.

    Files of an unknown dataset are never loaded and go to ``<warehouse>/lake/quarantine``. The report is written as a
    new version of ``<warehouse>/lake/account`` unless it matches the latest one. Raises :class:`IntegrityError` if any
    data is neither stored nor quarantined, or if ``sole_source`` is set and a stored fact is in none of the files.
    """
    listing = list_files(spark, [files]) if isinstance(files, str) else None

    def read_outlines(condition: str) -> Iterable[DataFrame]:
        if listing is None:
            return [outline_documents(repartition_if_small(files.filter(condition)))]
        matching_files = listing.withColumn(
            "dataset", F.expr(DOCUMENT_COLUMNS["dataset"])
        ).filter(condition)
        return (
            outline_df
            for batch in split_into_batches(matching_files)
            for outline_df in outline_files(batch)
        )

    stars = {name: Star(spark, warehouse, schema) for name, schema in STARS.items()}
    audits = [
        partial(_audit_star, star, read_outlines(f"dataset = '{name}'"))
        for name, star in stars.items()
    ]
    audits.append(
        partial(
            _audit_unknown_datasets,
            spark,
            read_outlines(f"dataset NOT IN {tuple(STARS)}"),
            warehouse,
        )
    )
    totals = _union(run_concurrently(spark, audits))
    _verify_totals(totals, sole_source)

    report = totals.filter("status IS NOT NULL").select(
        "file_id", "dataset", "status", *AUDIT_METRICS
    )
    if listing is not None:
        report = report.join(
            listing.selectExpr(f"{DOCUMENT_COLUMNS['file_id']} AS file_id", "path"),
            "file_id",
        )
    report_dir = f"{warehouse}/lake/account"
    for path in list_committed_versions(spark, report_dir)[-1:]:
        if checksum(previous_report := spark.read.parquet(path)) == checksum(report):
            return previous_report
    return write_version(report, report_dir)


def _audit_star(star: Star, outlines: Iterable[DataFrame]) -> DataFrame:
    """Compute a star's per-file totals. Stored facts with no source file count as ``new_facts`` of a null ``file_id``."""
    schema = star.schema
    count_dfs = [_select_quarantine_counts(star.quarantine.read())]
    lineage_dfs = [
        star.facts.read().selectExpr(
            FACT_ID, "true AS is_stored", f"CAST(NULL AS {_SOURCE_FILE_TYPE}) AS giver"
        )
    ]
    for outline_df in outlines:
        with cached(parse_outlines(outline_df, schema.name)) as documents:
            accepted, facts = _STAGING_FUNCTIONS[schema.name](documents)
            bad_sections = f"size(filter(faults, fault -> fault.reason IN {SECTION_REJECT_REASONS})) AS bad_sections"
            statuses = _select_file_statuses(documents, bad_sections, "entries")
            file_counts = _union(
                [
                    statuses,
                    accepted.groupBy(*_FILE_KEY).agg(F.count("*").alias("accepted")),
                ]
            )
            source_file = "struct(fetched_at, file_id) AS giver"
            lineage = schema.with_ids(facts).selectExpr(
                f"{schema.fact_id} AS {FACT_ID}", source_file
            )
            count_dfs.append(materialize(file_counts, "file-tallies"))
            lineage_dfs.append(materialize(lineage, "file-facts"))
    aggregations = F.min("giver").alias("giver"), F.expr(
        "count(is_stored) > 0 AS is_stored"
    )
    earliest_sources = _union(lineage_dfs).groupBy(FACT_ID).agg(*aggregations)
    facts = earliest_sources.selectExpr(
        "giver.*", "int(is_stored) AS new_facts", "int(NOT is_stored) AS lost_facts"
    )
    return _sum_counts_by_file(star.spark, [*count_dfs, facts])


def _audit_unknown_datasets(
    spark: SparkSession, outlines: Iterable[DataFrame], warehouse: str
) -> DataFrame:
    quarantine = open_quarantine(spark, f"{warehouse}/lake")
    count_dfs = []
    for outline_df in outlines:
        set_aside(file_faults(outline_df), quarantine)
        count_dfs.append(_select_file_statuses(outline_df))
    return _sum_counts_by_file(
        spark, [*count_dfs, _select_quarantine_counts(quarantine.read())]
    )


def _select_file_statuses(documents: DataFrame, *count_exprs: str) -> DataFrame:
    return documents.selectExpr(
        *_FILE_KEY, "dataset", "coalesce(reason, 'loaded') AS status", *count_exprs
    )


def _select_quarantine_counts(rejects: DataFrame) -> DataFrame:
    return rejects.selectExpr(
        *_ARRIVAL_FILE_KEY,
        f"int(reason IN {FILE_REJECT_REASONS}) AS files_set_aside",
        f"int(reason IN {SECTION_REJECT_REASONS}) AS sections_set_aside",
        f"int(reason NOT IN {FILE_REJECT_REASONS + SECTION_REJECT_REASONS}) AS rejected",
    )


def _sum_counts_by_file(spark: SparkSession, count_dfs: list[DataFrame]) -> DataFrame:
    """Sum the counts per file across DataFrames that each have a subset of the columns."""
    combined = _union(
        [
            empty_frame(
                spark,
                {**_FILE_STATUS_COLUMNS, **dict.fromkeys(_COUNT_COLUMNS, "BIGINT")},
            ),
            *count_dfs,
        ]
    )
    labels = (F.max(name).alias(name) for name in ("dataset", "status"))
    sums = (F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS)
    return materialize(combined.groupBy(*_FILE_KEY).agg(*labels, *sums), "file-totals")


def _verify_totals(totals: DataFrame, sole_source: bool) -> None:
    if mismatches := totals.filter(f"status IS NOT NULL AND NOT ({_IS_BALANCED})").take(
        _MAX_ERRORS_SHOWN
    ):
        raise IntegrityError(
            f"not all of these files is stored or quarantined: {[row.asDict() for row in mismatches]}"
        )
    (n_unmatched,) = totals.filter("file_id IS NULL").agg(F.sum("new_facts")).first()
    if n_unmatched and sole_source:
        raise IntegrityError(f"{n_unmatched} stored facts come from none of the files")
    if n_unmatched:
        log.info(
            "%d stored facts come from other sources, or from files that have since been rewritten",
            n_unmatched,
        )


def _stage_neo(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    staged = stage_records(document_rows(documents), SCHEDULED_RULES)
    accepted = staged.filter("reason IS NULL").selectExpr("*", *_ARRIVAL_FILE_KEY)
    return accepted, unnest_approaches(accepted)


def _stage_news(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    accepted = (
        stage_items(document_rows(documents))
        .filter("reason IS NULL")
        .selectExpr("*", *_ARRIVAL_FILE_KEY)
    )
    return accepted, accepted


def _stage_weather(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    snapshots = to_weather_snapshots(documents)
    entries, facts = (
        validated.filter("reason IS NULL").withColumnRenamed("snapshot_id", "file_id")
        for validated in (
            entry_verdicts(snapshots),
            stage_snapshots(snapshots, FULL_PRECISION_RULES),
        )
    )
    return entries, facts


# Each dataset's function takes parsed documents and returns (accepted entries, facts), both with the source file key.
_STAGING_FUNCTIONS: dict[str, Callable[[DataFrame], tuple[DataFrame, DataFrame]]] = {
    "neo": _stage_neo,
    "news": _stage_news,
    "weather": _stage_weather,
}
