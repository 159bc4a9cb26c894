"""The news star schema. Its grain is one fact per story, source, category and publication minute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import (
    EPOCH_MINUTE,
    TIME,
    Dimension,
    Period,
    Star,
    StarSchema,
)
from skyledger.plans.news.entries import stage_items
from skyledger.session import cached

CATEGORY = Dimension("dim_category", "category_id", {"category_name": "STRING"})
SENTIMENT = Dimension("dim_sentiment", "sentiment_id", {"score": "DOUBLE"})
SOURCE = Dimension("dim_source", "source_id", {"source_name": "STRING"})
STORY = Dimension(
    "dim_news_detail",
    "news_id",
    {"title": "STRING", "summary": "STRING"},
    large=True,
    tracked=True,
    last_wins={"url": "STRING", "img_url": "STRING"},
)
# Sentiment is excluded from the fact key, so existing facts keep their scores when the lexicon changes.
NEWS_STAR = StarSchema(
    name="news",
    fact_table="fact_news",
    dimensions=(TIME, CATEGORY, SENTIMENT, SOURCE, STORY),
    period=Period("published_quarter", "DATE", "trunc(minute_ts, 'QUARTER')"),
    locality=EPOCH_MINUTE,
    outside_key=(SENTIMENT.id_column,),
)


def load_items(items: DataFrame, scorer: SentimentScorer, warehouse: str) -> Star:
    """Score news items, load them into the star schema and quarantine rejects. Requires an ``arrival`` column."""
    star = Star(items.sparkSession, warehouse, NEWS_STAR)
    with cached(
        NEWS_STAR.with_ids(
            scorer.with_sentiment(stage_items(items), "summary", "score")
        )
    ) as staged:
        star.load(
            staged.filter("reason IS NULL"), rejects=staged.filter("reason IS NOT NULL")
        )
    return star


def news_facts(star: Star, as_of: int | None = None) -> DataFrame:
    """Return denormalized facts without surrogate keys, either current or as of the load ``as_of``."""
    return star.view(as_of).selectExpr(
        "title",
        "summary",
        "source_name",
        "category_name",
        "minute_ts AS published_minute",
        "url",
        "img_url",
        "score",
    )
