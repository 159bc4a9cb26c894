"""Queries that run a streaming job on an input table in a fresh scratch directory and return its final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.lake.reconciliation import reconcile
from skyledger.plans.lake.triage import triage_faults
from skyledger.plans.neo.star import asteroid_facts
from skyledger.plans.news.star import news_facts
from skyledger.plans.threat.model import train
from skyledger.plans.weather.star import read_weather_facts
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_scorer, read_table, stream_table
from skyledger.streaming import neo, news, star_loads, weather


def neo_scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw asteroid documents into the star schema and return its facts."""
    files = stream_table(spark, data_dir, "lake_files")
    return asteroid_facts(
        star_loads.load_neo_documents(files, new_scratch_path(spark, "warehouse"))
    )


def news_scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw news documents, with sentiment scores, into the star schema and return its facts."""
    files = stream_table(spark, data_dir, "lake_files")
    scorer = read_scorer(spark, data_dir)
    return news_facts(
        star_loads.load_news_documents(
            files, scorer, new_scratch_path(spark, "warehouse")
        )
    )


def weather_scheduled_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw weather documents into the star schema at full precision and return its facts."""
    files = stream_table(spark, data_dir, "lake_files")
    star = star_loads.load_weather_documents(
        files, new_scratch_path(spark, "warehouse")
    )
    return read_weather_facts(star).withColumnRenamed("station_id", "collector_id")


def lake_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw documents and report the loaded and quarantined record counts for each."""
    warehouse = new_scratch_path(spark, "warehouse")
    scorer = read_scorer(spark, data_dir)
    star_loads.load_all_documents(
        spark, stream_table(spark, data_dir, "lake_files"), scorer, warehouse
    )
    return reconcile(
        spark, read_table(spark, data_dir, "lake_files"), warehouse, sole_source=True
    )


def lake_fault_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw documents and classify quarantined errors as open, recurring or resolved by a file rewrite."""
    warehouse = new_scratch_path(spark, "warehouse")
    scorer = read_scorer(spark, data_dir)
    star_loads.load_all_documents(
        spark, stream_table(spark, data_dir, "lake_files"), scorer, warehouse
    )
    return triage_faults(spark, warehouse, read_table(spark, data_dir, "lake_files"))


def weather_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings across overlapping one-day snapshots."""
    snapshots = stream_table(spark, data_dir, "weather_snapshots")
    return weather.deduplicate_readings(snapshots, new_scratch_path(spark, "readings"))


def weather_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station and series."""
    return weather.latest_readings(
        stream_table(spark, data_dir, "weather_snapshots"),
        new_scratch_path(spark, "board"),
    )


def proton_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return radiation alerts, at most one per station and hour."""
    return weather.radiation_alerts(
        stream_table(spark, data_dir, "weather_snapshots"),
        new_scratch_path(spark, "alerts"),
    )


def news_stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news sentiment over 24-hour windows that slide by the 12-hour collection interval."""
    items = stream_table(spark, data_dir, "news_items")
    return news.sentiment_windows(
        items, read_scorer(spark, data_dir), new_scratch_path(spark, "sentiment")
    )


def neo_stream_hazard_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asteroids whose hazard flag has changed."""
    return neo.hazard_changes(
        stream_table(spark, data_dir, "neo_records"),
        new_scratch_path(spark, "hazard-changes"),
    )


def threat_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the threat classifier, then use it to score asteroid records as their documents arrive."""
    model_dir = new_scratch_path(spark, "threat-model")
    train(read_table(spark, data_dir, "neo_records"), model_dir)
    files = stream_table(spark, data_dir, "lake_files")
    return neo.score_documents(
        files, model_dir, new_scratch_path(spark, "threat-scores")
    )
