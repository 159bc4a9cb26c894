"""Asteroid collectors. A snapshot has one line per catalogue page, containing the matching records in full."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from skyledger.functions.documents import variant_to_string
from skyledger.functions.json_text import quote_long_numbers
from skyledger.functions.numbers import to_decimal, whole
from skyledger.functions.times import observation_day
from skyledger.operators.joins import join_lookup
from skyledger.plans.collect.responses import (
    FILTERED_ELEMENTS_TYPE,
    PAGES_PER_FILE,
    get_first_valid_responses,
    filter_elements,
    explode_filtered_elements,
)
from skyledger.schemas import NEO_RECORD_SCHEMA
from skyledger.session import materialize
from skyledger.sources.landing import SnapshotKind

log = logging.getLogger(__name__)

# A daily run scans DAILY_PAGES, in shards, for records last observed OBSERVATION_LAG_DAYS before the run.
DAILY_PAGES = range(2000)
PAGES_PER_SHARD = 1000
OBSERVATION_LAG_DAYS = 2

_RUN = {"run_date": "DATE", "run_id": "BIGINT"}
_PAGE = {
    "page_no": "INT",
    "response_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "records": FILTERED_ELEMENTS_TYPE,
}
DAILY = SnapshotKind("neo_daily", {**_RUN, "shard": "INT"}, _PAGE)
BACKFILL = SnapshotKind("neo_backfill", _RUN, {"total_pages": "BIGINT", **_PAGE})


def collect_daily(
    responses: DataFrame,
    landing: str,
    pages: range = DAILY_PAGES,
    lag_days: int = OBSERVATION_LAG_DAYS,
) -> int:
    """Land the records last observed ``lag_days`` before their run, as one snapshot per run and shard of pages.

    If ``pages`` covers only part of a shard, the shard's other existing pages are preserved. Returns the number of
    records landed from ``pages``.
    """
    last_observed = (
        "try_variant_get(kept.value, '$.orbital_data.last_observation_date', 'STRING')"
    )
    in_range = f"page_no >= {pages.start} AND page_no < {pages.stop}"
    lines = _build_page_lines(
        responses.filter(in_range),
        keep=f"{last_observed} = {observation_day('run_at', lag_days)}",
    )
    lines = lines.selectExpr(
        "*", f"CAST(page_no DIV {PAGES_PER_SHARD} + 1 AS INT) AS shard"
    )
    if pages.start % PAGES_PER_SHARD or pages.stop % PAGES_PER_SHARD:
        lines = materialize(lines, "scanned-pages")
        (min_run_date,) = lines.selectExpr("min(run_date)").first()
        out_of_range_lines = DAILY.read(
            responses.sparkSession, landing, min_run_date
        ).filter(f"NOT ({in_range})")
        preserved_lines = out_of_range_lines.join(
            lines, list(DAILY.name_columns), "left_semi"
        )
        lines = lines.unionByName(preserved_lines, allowMissingColumns=True)
    return _write_to_landing(lines, DAILY, landing, counted=in_range)


def collect_backfill(responses: DataFrame, landing: str) -> int:
    """Land all records with orbital data, up to the page count reported by page 0, as one snapshot per run.

    Returns the number of records landed.
    """
    has_orbit = "try_variant_get(kept.value, '$.orbital_data', 'STRUCT<>') IS NOT NULL"
    lines = _build_page_lines(responses.filter("page_no >= 0"), keep=has_orbit)
    with_totals = join_lookup(
        lines,
        page_totals(responses),
        ["run_id"],
        "page_no",
        "inner",
        key_source=responses,
    )
    return _write_to_landing(
        with_totals.filter("page_no < total_pages"), BACKFILL, landing
    )


def page_totals(responses: DataFrame) -> DataFrame:
    """Return each run's ``total_pages`` as reported by page 0, or null if it is missing or not an integer."""
    first_pages = get_first_valid_responses(
        responses.filter("page_no = 0"),
        ["run_id"],
        "STRUCT<page STRUCT<total_pages VARIANT>>",
        total=variant_to_string("reply.page.total_pages"),
    )
    return first_pages.selectExpr(
        "run_id", f"{whole(to_decimal('total'), 'BIGINT')} AS total_pages"
    )


def landed_records(lines: DataFrame, schema: str = NEO_RECORD_SCHEMA) -> DataFrame:
    """Explode asteroid snapshot ``lines`` into one row per record, with the fields of ``schema``."""
    return explode_filtered_elements(lines, "records", schema)


def _build_page_lines(responses: DataFrame, keep: str) -> DataFrame:
    return get_first_valid_responses(
        responses.selectExpr(
            "* EXCEPT (body)", f"{quote_long_numbers('body')} AS body"
        ),
        ["run_id", "page_no"],
        "STRUCT<near_earth_objects ARRAY<VARIANT>>",
        run_date="to_date(run_at)",
        records=filter_elements("reply.near_earth_objects", keep),
    )


def _write_to_landing(
    lines: DataFrame, kind: SnapshotKind, landing: str, counted: str = "true"
) -> int:
    count_expr = f"IF({counted}, array_size(records), 0)"
    record_count = kind.write(
        lines, landing, f"page_no DIV {PAGES_PER_FILE}", landed=count_expr
    )["landed"]
    log.info(
        "landed %d asteroid records in %s/%s", record_count, landing, kind.sub_folder
    )
    return record_count
