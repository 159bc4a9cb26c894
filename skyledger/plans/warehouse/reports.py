"""Reports that span asteroids, news and weather."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import to_select_exprs
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import TIME
from skyledger.plans.neo.catalogue import close_approaches
from skyledger.plans.neo.records import accepted_records
from skyledger.plans.news.entries import accepted_entries
from skyledger.plans.news.reports import scored_facts
from skyledger.plans.weather.reports import extract_feed_minutes
from skyledger.plans.weather.series import get_latest_minute_readings


def build_time_dimensions(
    records: DataFrame, items: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the distinct minutes observed in each star, with their calendar fields."""
    minutes = [
        accepted_records(records).selectExpr(
            "'neo' AS star", "explode(approach_times) AS minute_ts"
        ),
        accepted_entries(items).selectExpr("'news'", "minute_ts"),
        extract_feed_minutes(snapshots).selectExpr("'weather'", "time_tag"),
    ]
    return (
        reduce(DataFrame.union, minutes)
        .distinct()
        .selectExpr("*", *to_select_exprs(TIME.derived))
    )


def build_daily_briefing(
    records: DataFrame, items: DataFrame, snapshots: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Summarize news sentiment, solar wind and close approaches for each day with news or weather data.

    Each source is aggregated to one row per day before joining, so join fan-out cannot inflate the counts.
    """
    news = (
        scored_facts(items, scorer)
        .groupBy(F.expr("to_date(minute_ts) AS day"))
        .agg(F.expr("count(*) AS news_facts"), F.expr("avg(score) AS mean_score"))
    )
    weather = (
        get_latest_minute_readings(snapshots)
        .filter("has_number")
        .groupBy(F.expr("to_date(time_tag) AS day"))
        .agg(
            F.expr("count(DISTINCT station_id) AS stations"),
            F.expr("max(speed) AS max_speed"),
            F.expr("min(bz_gsm) AS min_bz"),
        )
    )
    approaches = (
        close_approaches(records)
        .groupBy(F.expr("to_date(approach_time) AS day"))
        .agg(
            F.expr("count(*) AS approaches"),
            F.expr("count_if(hazardous) AS hazardous_approaches"),
            F.expr("min(miss_km) AS closest_km"),
        )
    )
    daily_summary = news.join(weather, "day", "full").join(approaches, "day", "left")
    return daily_summary.fillna(
        0, ["news_facts", "stations", "approaches", "hazardous_approaches"]
    )
