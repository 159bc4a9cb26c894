"""Validate news entries. Only the publication time can cause a rejection; null text defaults to an empty string."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.documents import field_names
from skyledger.functions.keys import arrival, surrogate_key
from skyledger.functions.times import publication_time
from skyledger.operators.frames import with_columns_no_pushdown
from skyledger.operators.sentiment import SentimentScorer
from skyledger.schemas import NEWS_ITEM_SCHEMA

# Maps each warehouse text column to its source field in a news item.
TEXT_COLUMNS = {
    "title": "title",
    "summary": "summary",
    "url": "url",
    "img_url": "image_url",
    "source_name": "news_site",
}

# Possible rejection reasons.
REASONS = ("invalid", "missing")

# A story is identified by its exact title and summary. This surrogate key avoids shuffling the full text.
STORY_KEY = surrogate_key("coalesce(title, '')", "coalesce(summary, '')")


def with_entry_arrival(items: DataFrame) -> DataFrame:
    """Add the ``arrival`` column to ``news_items`` rows so they match items read from documents."""
    return items.selectExpr("*", f"{arrival('entry_id')} AS arrival")


def with_verdict(items: DataFrame) -> DataFrame:
    """Add the parsed ``published_ts`` and a rejection ``reason``, which is null for valid entries."""
    reason_expr = "CASE WHEN published_ts IS NOT NULL THEN NULL WHEN published_at != '' THEN 'invalid' ELSE 'missing' END"
    return with_columns_no_pushdown(
        items, published_ts=publication_time("published_at")
    ).selectExpr("*", f"{reason_expr} AS reason")


def stage_items(items: DataFrame) -> DataFrame:
    """Return one staging row per item with its ``arrival`` and warehouse columns.

    Rejected rows also have a ``reason`` and the original item serialized as JSON in ``payload``.
    """
    return with_verdict(items).selectExpr(
        "arrival",
        "reason",
        f"IF(reason IS NULL, NULL, to_json(struct(category, {', '.join(field_names(NEWS_ITEM_SCHEMA))}))) AS payload",
        *(
            f"coalesce({field}, '') AS {column}"
            for column, field in TEXT_COLUMNS.items()
        ),
        "category AS category_name",
        "published_ts",
        "date_trunc('MINUTE', published_ts) AS minute_ts",
    )


def accepted_entries(items: DataFrame) -> DataFrame:
    """Return the staged ``news_items`` rows that pass validation, with their ``entry_id``. Does not deduplicate."""
    staged = stage_items(with_entry_arrival(items)).filter("published_ts IS NOT NULL")
    return staged.selectExpr(
        "arrival.origin_id AS entry_id", "* EXCEPT (reason, payload)"
    )


def scored_entries(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Return distinct valid entries with their sentiment. Scores before deduplicating to avoid shuffling text."""
    scored = scorer.with_sentiment(accepted_entries(items), "summary", "sentiment")
    return scored.selectExpr(
        "entry_id", "published_ts", "category_name AS category", "sentiment"
    ).distinct()
