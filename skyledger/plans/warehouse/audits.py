"""Audit a news warehouse export for orphaned foreign keys, duplicate keys and stale scores."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.audit import orphans, find_duplicate_keys
from skyledger.operators.joins import join_lookup
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import FACT_ID
from skyledger.session import run_concurrently

FACT_KEY = ("news_id", "source_id", "published_minute", "category_name")


def find_orphan_facts(
    facts: DataFrame, details: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return one row per distinct fact and foreign key that has no matching dimension row."""
    fact_keys = facts.select(FACT_ID, "news_id", "source_id").distinct()
    dimensions = {"news_id": details, "source_id": sources}
    checks = (
        partial(orphans, fact_keys, FACT_ID, dimension, foreign_key)
        for foreign_key, dimension in dimensions.items()
    )
    return reduce(DataFrame.union, run_concurrently(facts.sparkSession, checks))


def find_duplicates(
    facts: DataFrame, details: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return one row per duplicated fact id or natural key, with the uniqueness ``rule`` it violates."""
    duplicates_by_rule = {
        "fact_id": find_duplicate_keys(facts, [FACT_ID], FACT_ID),
        "fact_key": find_duplicate_keys(
            facts.select(FACT_ID, *FACT_KEY).distinct(), FACT_KEY, FACT_ID
        ),
        "story_key": find_duplicate_keys(details, ["title", "summary"], "news_id"),
        "source_key": find_duplicate_keys(sources, ["source_name"], "source_id"),
    }
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{rule}' AS rule", "*")
            for rule, df in duplicates_by_rule.items()
        ),
    )


def compute_score_drift(
    facts: DataFrame, details: DataFrame, scorer: SentimentScorer
) -> DataFrame:
    """Compute the drift between stored and recomputed sentiment scores per category and month.

    Stored facts are never rescored, so a lexicon update appears as a step change in trends. This measures its size.
    Facts with no score or no matching story are excluded.
    """
    rescored = scorer.with_sentiment(details, "summary", "current").select(
        "news_id", "current"
    )
    stored = facts.filter("score IS NOT NULL").selectExpr(
        FACT_ID,
        "news_id",
        "category_name",
        "trunc(published_minute, 'MONTH') AS month",
        "score",
    )
    joined = join_lookup(
        stored.distinct(), rescored, ["news_id"], FACT_ID, "inner", key_source=stored
    )
    return joined.groupBy("category_name", "month").agg(
        F.expr("count(*) AS facts"),
        F.expr("avg(score) AS stored_mean"),
        F.expr("avg(current) AS current_mean"),
        F.expr("avg(abs(current - score)) AS mean_change"),
        F.expr("count_if(current * score < 0) AS sign_changes"),
    )
