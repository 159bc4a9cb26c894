"""Jobs on a data directory's response logs. Collector jobs write to a new scratch path and return the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.documents import list_length
from skyledger.functions.times import publication_time
from skyledger.plans.collect import health, neo, news, weather
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_repartitioned, read_table

_RECORD_SUMMARY_SCHEMA = "name STRING, close_approach_data ARRAY<STRUCT<>>, orbital_data STRUCT<last_observation_date STRING>"
_APPROACH_COUNT = f"{list_length('close_approach_data')} AS approaches"


def neo_daily_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the catalogue pages in two shards and land the records last observed two days before the run."""
    landing = new_scratch_path(spark, "landing")
    neo.collect_daily(read_repartitioned(spark, data_dir, "neo_pages"), landing)
    records = neo.landed_records(neo.DAILY.read(spark, landing), _RECORD_SUMMARY_SCHEMA)
    return records.selectExpr(
        "run_id", "page_no", "pos", "shard", "run_date", "name", _APPROACH_COUNT
    )


def neo_backfill_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page count from page 0, scan every page and land all records with orbital data."""
    landing = new_scratch_path(spark, "landing")
    neo.collect_backfill(read_repartitioned(spark, data_dir, "neo_pages"), landing)
    records = neo.landed_records(
        neo.BACKFILL.read(spark, landing), _RECORD_SUMMARY_SCHEMA
    )
    return records.selectExpr(
        "run_id",
        "page_no",
        "pos",
        "total_pages",
        "name",
        "orbital_data.last_observation_date",
        _APPROACH_COUNT,
    )


def news_backfill_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each category's pagination links from the first page to the last and land every item."""
    landing = new_scratch_path(spark, "landing")
    news.collect_backfill(read_table(spark, data_dir, "news_pages"), landing)
    return news.landed_items(news.BACKFILL.read(spark, landing)).selectExpr(
        "run_id",
        "category",
        "hop",
        "pos",
        "snapshot_label",
        "title",
        "url",
        "news_site",
        "published_at",
    )


def news_recent_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the pagination links and land the items published no earlier than 12 hours before the run."""
    landing = new_scratch_path(spark, "landing")
    news.collect_recent(read_table(spark, data_dir, "news_pages"), landing)
    published_ts = f"{publication_time('published_at')} AS published_ts"
    return news.landed_items(news.RECENT.read(spark, landing)).selectExpr(
        "run_id",
        "category",
        "hop",
        "pos",
        "cutoff",
        published_ts,
        "title",
        "url",
        "news_site",
    )


def weather_snapshot_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine a run's four feeds into one daily snapshot. A later run on the same day overwrites it."""
    landing = new_scratch_path(spark, "landing")
    weather.collect_snapshots(read_table(spark, data_dir, "weather_responses"), landing)
    return weather.summarize_feeds(
        weather.landed_snapshots(weather.DAILY.read(spark, landing))
    )


def neo_crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the expected catalogue pages are missing from each asteroid run."""
    return health.crawl_completeness(read_table(spark, data_dir, "neo_pages"))


def news_chain_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pagination completed, hit a broken link, looped or never started, per news run and category."""
    return health.chain_health(read_table(spark, data_dir, "news_pages"))


def weather_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weather run was landed for each station and day, and which feeds failed in incomplete runs."""
    return health.weather_run_outcomes(read_table(spark, data_dir, "weather_responses"))
