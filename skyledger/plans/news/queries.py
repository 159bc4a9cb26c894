"""News jobs and reports over the tables in a data folder. Jobs write to a new scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.quarantine import split_rejected
from skyledger.operators.star import Dimension, Star
from skyledger.plans.news import numbered_warehouse, reports, star
from skyledger.plans.news.entries import (
    accepted_entries,
    with_entry_arrival,
    with_verdict,
)
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_scorer, read_repartitioned, read_table

# Start dates of the daily incremental batches. Entries fetched before the first date form the initial backfill.
DAILY_LOAD_DATES = ("2024-12-31", "2025-01-01", "2025-01-02")


def news_star_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load scored news entries into an empty star schema and return the facts with their dimension attributes."""
    items = with_entry_arrival(read_repartitioned(spark, data_dir, "news_items"))
    return star.news_facts(
        star.load_items(
            items, read_scorer(spark, data_dir), new_scratch_path(spark, "warehouse")
        )
    )


def news_star_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and three daily loads, then return the story dimension's change feed."""
    return _load_daily(spark, data_dir).changes(star.STORY)


def news_load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and three daily loads, then return the load journal, which tracks warehouse growth."""
    return _load_daily(spark, data_dir).journal.read().drop("finished_at")


def news_star_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a backfill and three daily loads, then return a snapshot of the facts as of the backfill."""
    return star.news_facts(_load_daily(spark, data_dir), as_of=0)


def news_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected news entries to separate tables and return the rejected entries with their reasons."""
    items = read_table(spark, data_dir, "news_items").distinct()
    rejected = split_rejected(
        with_verdict(items), new_scratch_path(spark, "news-quarantine")
    ).rejected
    return rejected.selectExpr(
        "entry_id", "category", "news_site", "published_at", "reason"
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the category dimension: categories with at least one valid entry."""
    return _load_dimension(
        accepted_entries(read_table(spark, data_dir, "news_items")), star.CATEGORY
    )


def dim_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the source dimension: news sites deduplicated by exact name."""
    return _load_dimension(
        accepted_entries(read_table(spark, data_dir, "news_items")), star.SOURCE
    )


def dim_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the sentiment dimension: the distinct scores of valid entries."""
    entries = accepted_entries(read_repartitioned(spark, data_dir, "news_items"))
    return _load_dimension(
        read_scorer(spark, data_dir).with_sentiment(entries, "summary", "score"),
        star.SENTIMENT,
    )


def dim_news_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the story dimension: one row per title and summary, with the latest URLs by arrival order."""
    return _load_dimension(
        accepted_entries(read_table(spark, data_dir, "news_items")), star.STORY
    )


def news_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each summary and return the scores ordered by publication time."""
    return reports.sentiment_trend(
        read_repartitioned(spark, data_dir, "news_items"), read_scorer(spark, data_dir)
    )


def news_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per category, with a seven-day moving average."""
    return reports.daily_sentiment(
        read_repartitioned(spark, data_dir, "news_items"), read_scorer(spark, data_dir)
    )


def news_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly sentiment by word contribution."""
    return reports.weekly_word_contributions(
        read_repartitioned(spark, data_dir, "news_items"), read_scorer(spark, data_dir)
    )


def news_source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sources by volume, sentiment, and how often their stories arrive after the collection window."""
    return reports.source_scorecard(
        read_repartitioned(spark, data_dir, "news_items"), read_scorer(spark, data_dir)
    )


def news_source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites stored as multiple sources because their names differ in case or whitespace."""
    return reports.source_aliases(read_table(spark, data_dir, "news_items"))


def news_syndicated_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stories published by multiple sources and identify the first publisher."""
    return reports.syndicated_stories(read_table(spark, data_dir, "news_items"))


def news_dimension_growth_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily growth of the story and source dimensions."""
    return reports.dimension_growth(read_table(spark, data_dir, "news_items"))


def news_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert collected stories into the story dimension: preserve ids, update URLs and insert new stories."""
    return numbered_warehouse.merge_stories(
        read_table(spark, data_dir, "news_items"),
        read_table(spark, data_dir, "stored_news_details"),
        new_scratch_path(spark, "numbered-warehouse"),
    )


def news_source_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry's source id in the stored source dimension, registering new sources."""
    return numbered_warehouse.with_source_ids(
        read_table(spark, data_dir, "news_items"),
        read_table(spark, data_dir, "stored_sources"),
        new_scratch_path(spark, "numbered-warehouse"),
    )


def news_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only new facts to the news fact table, leaving existing scores unchanged."""
    return numbered_warehouse.append_facts(
        read_table(spark, data_dir, "news_items"),
        read_scorer(spark, data_dir),
        read_table(spark, data_dir, "stored_news_facts"),
        read_table(spark, data_dir, "stored_news_details"),
        read_table(spark, data_dir, "stored_sources"),
        new_scratch_path(spark, "numbered-warehouse"),
    )


def _load_daily(spark: SparkSession, data_dir: str) -> Star:
    items = with_entry_arrival(read_repartitioned(spark, data_dir, "news_items"))
    scorer = read_scorer(spark, data_dir)
    warehouse = new_scratch_path(spark, "warehouse")
    batch_index_expr = " + ".join(
        f"int(fetched_at >= TIMESTAMP '{day}')" for day in DAILY_LOAD_DATES
    )
    for batch_index in range(len(DAILY_LOAD_DATES) + 1):
        news_star = star.load_items(
            items.filter(f"{batch_index_expr} = {batch_index}"), scorer, warehouse
        )
    return news_star


def _load_dimension(entries: DataFrame, dimension: Dimension) -> DataFrame:
    stored = dimension.upsert(
        entries, new_scratch_path(entries.sparkSession, "dimension")
    )
    return stored.selectExpr(*dimension.key, *dimension.last_wins)
