"""Warehouse-wide jobs and reports over the tables in a data directory. Jobs write to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.neo.records import with_record_arrival
from skyledger.plans.neo.star import asteroid_facts, load_records
from skyledger.plans.news.entries import with_entry_arrival
from skyledger.plans.news.star import load_items, news_facts
from skyledger.plans.warehouse import (
    audits,
    landed,
    recovery,
    refresh,
    repair,
    reports,
    upkeep,
)
from skyledger.plans.weather.star import load_snapshots
from skyledger.schemas import RESPONSE_LOGS, STAR_INPUTS, STORED_NEWS_TABLES
from skyledger.session import materialize, new_scratch_path
from skyledger.sources.tables import read_scorer, read_repartitioned, read_table

# Filters for three successive weather loads: before, on and after the cutoff date.
WEATHER_LOAD_FILTERS = tuple(
    f"to_date(fetched_at) {op} DATE '2024-12-31'" for op in "<=>"
)


def warehouse_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and verify all 18 warehouse tables in one run, and return their row counts."""
    inputs = (
        read_repartitioned(spark, data_dir, name) for name in STAR_INPUTS.values()
    )
    return refresh.refresh(
        *inputs, read_scorer(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


def collect_and_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the three sources into a landing zone, then load the star schemas from the landed files."""
    logs = (read_repartitioned(spark, data_dir, name) for name in RESPONSE_LOGS)
    landing = new_scratch_path(spark, "landing")
    warehouse = new_scratch_path(spark, "warehouse")
    landed.collect_all(*logs, landing)
    load_metrics = landed.load_landed(
        spark, read_scorer(spark, data_dir), landing, warehouse
    )
    return load_metrics.selectExpr(
        "star", "loaded AS landed", "rejected", "facts", "first_time", "last_time"
    )


def neo_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the asteroid records, recover repairable ones from quarantine, and return all stored facts."""
    warehouse = new_scratch_path(spark, "warehouse")
    star = load_records(
        with_record_arrival(read_repartitioned(spark, data_dir, "neo_records")),
        warehouse,
    )
    recovery.recover_records(spark, warehouse)
    return asteroid_facts(star)


def news_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the news entries, recover repairable ones from quarantine, and return all stored facts."""
    warehouse = new_scratch_path(spark, "warehouse")
    scorer = read_scorer(spark, data_dir)
    star = load_items(
        with_entry_arrival(read_repartitioned(spark, data_dir, "news_items")),
        scorer,
        warehouse,
    )
    recovery.recover_items(spark, scorer, warehouse)
    return news_facts(star)


def weather_star_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weather star incrementally, compact it and replay the last load; report row and file count changes."""
    snapshots = read_repartitioned(spark, data_dir, "weather_snapshots")
    warehouse = new_scratch_path(spark, "warehouse")
    for load_filter in WEATHER_LOAD_FILTERS:
        star = load_snapshots(snapshots.filter(load_filter), warehouse)
    tables = star.tables()
    files_before = upkeep.storage(star).selectExpr(
        "table_name", "live_files AS live_files_before"
    )
    upkeep.compact(star)
    row_diff = materialize(
        upkeep.compare_tables(tables, star.tables()), "compared-tables"
    )
    files_after = upkeep.storage(star).selectExpr(
        "table_name", "live_files AS live_files_after", "expirable_files"
    )
    reload_counts = load_snapshots(
        snapshots.filter(WEATHER_LOAD_FILTERS[-1]), warehouse
    ).row_counts()
    row_stats = row_diff.join(reload_counts, "table_name").selectExpr(
        *row_diff.columns, "row_count - rows_after AS rows_added"
    )
    return row_stats.join(files_before, "table_name").join(files_after, "table_name")


def warehouse_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose story or source id has no matching dimension row."""
    return audits.find_orphan_facts(
        *(read_table(spark, data_dir, name) for name in STORED_NEWS_TABLES)
    )


def warehouse_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids and natural keys in the stored news warehouse."""
    return audits.find_duplicates(
        *(read_table(spark, data_dir, name) for name in STORED_NEWS_TABLES)
    )


def news_warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored news warehouse without duplicates, orphans or stale scores, and return the action per fact."""
    stored_tables = (read_table(spark, data_dir, name) for name in STORED_NEWS_TABLES)
    return repair.repair_warehouse(
        *stored_tables,
        read_scorer(spark, data_dir),
        new_scratch_path(spark, "news-warehouse"),
    )


def news_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored news sentiment scores with scores from the current lexicon, per category and month."""
    facts, details = (
        read_table(spark, data_dir, name)
        for name in ("stored_news_facts", "stored_news_details")
    )
    return audits.compute_score_drift(facts, details, read_scorer(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each star's time dimension: the observed minutes with their calendar fields."""
    return reports.build_time_dimensions(
        *(read_table(spark, data_dir, name) for name in STAR_INPUTS.values())
    )


def daily_space_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize news sentiment, solar wind and asteroid approaches by day."""
    inputs = (read_table(spark, data_dir, name) for name in STAR_INPUTS.values())
    return reports.build_daily_briefing(*inputs, read_scorer(spark, data_dir))
