"""Sentiment, source and story reports. Each takes ``news_items`` rows as input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.sequences import with_blockwise_windows, with_balanced_blocks
from skyledger.plans.news.entries import STORY_KEY, accepted_entries, scored_entries

# Collection runs every 12 hours with a 12-hour lookback.
COLLECTION_WINDOW_MINUTES = 720


def scored_facts(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Aggregate entries to the fact grain with ``score`` and ``first_fetched``. ``story_key`` replaces the text."""
    scored = scorer.with_sentiment(accepted_entries(items), "summary", "score")
    return scored.groupBy(
        F.expr(f"{STORY_KEY} AS story_key"), "source_name", "category_name", "minute_ts"
    ).agg(
        F.expr("first(score) AS score"),
        F.expr("min(arrival.fetched_at) AS first_fetched"),
    )


def sentiment_trend(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Return each entry's sentiment, ordered by publication time."""
    return scored_entries(items, scorer).orderBy("published_ts", "entry_id")


def daily_sentiment(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compute fact counts and mean scores per category, daily and over a trailing window of seven calendar days."""
    daily_totals = (
        scored_facts(items, scorer)
        .groupBy(
            F.expr("category_name AS category"), F.expr("to_date(minute_ts) AS day")
        )
        .agg(
            F.expr("count(*) AS facts"),
            F.expr("count_if(score > 0) AS positive"),
            F.expr("count_if(score < 0) AS negative"),
            F.expr("sum(score) AS total"),
        )
    )
    # The window input is pre-aggregated to one row per category and day, so large categories do not cause skew.
    window_7d = "(PARTITION BY category ORDER BY unix_date(day) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return daily_totals.selectExpr(
        "* EXCEPT (total)",
        "total / facts AS mean_score",
        f"sum(facts) OVER {window_7d} AS facts_7d",
        f"sum(total) OVER {window_7d} / sum(facts) OVER {window_7d} AS mean_score_7d",
    )


def weekly_word_contributions(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compute each lexicon word's weekly contribution. Contributions sum to the week's total entry sentiment."""
    entries = (
        scorer.with_scored_words(accepted_entries(items), "summary")
        .selectExpr(
            "entry_id", "trunc(published_ts, 'WEEK') AS week_start", "scored_words"
        )
        .dropDuplicates(["entry_id"])
    )
    entries_with_counts = entries.selectExpr(
        "*", "array_size(scored_words) AS in_entry"
    )
    occurrences = entries_with_counts.selectExpr(
        "* EXCEPT (scored_words)", "inline(scored_words)"
    )
    per_entry = occurrences.groupBy("entry_id", "week_start", "word").agg(
        F.expr("count(*) AS occurrences"),
        F.expr("count_if(negated) AS negated"),
        F.expr("sum(value / in_entry) AS contribution"),
    )
    return per_entry.groupBy("week_start", "word").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("sum(negated) AS negated"),
        F.expr("count(*) AS entries"),
        F.expr("sum(contribution) AS contribution"),
    )


def source_scorecard(items: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Compute volume, sentiment and collection delay per source.

    The median is exact. Facts are ranked in blocks to avoid sending all rows of a large source to a single task.
    """
    sort_columns = ["delay", "story_key", "category_name", "minute_ts"]
    delay_expr = "(unix_micros(first_fetched) - unix_micros(minute_ts)) / 60E6 AS delay"
    facts = with_balanced_blocks(
        scored_facts(items, scorer).selectExpr("*", delay_expr),
        ["source_name", *sort_columns],
    )
    ranked = with_blockwise_windows(
        facts,
        ["source_name"],
        sort_columns,
        "block",
        running={"place": "1L"},
        totals={"places": ("sum", "1L")},
    )
    source_stats = ranked.groupBy("source_name").agg(
        F.expr("count(*) AS facts"),
        F.expr("count(DISTINCT story_key) AS stories"),
        F.expr("avg(score) AS mean_score"),
        F.expr(
            "avg(IF(2 * place BETWEEN places AND places + 2, delay, NULL)) AS median_delay_minutes"
        ),
        F.expr(f"count_if(delay > {COLLECTION_WINDOW_MINUTES}) AS late_facts"),
    )
    share = F.col("facts") / facts.selectExpr("count(*)").scalar()
    return source_stats.withColumn("share", share).selectExpr(
        "source_name",
        "facts",
        "share",
        "stories",
        "mean_score",
        "median_delay_minutes",
        "late_facts",
    )


def source_aliases(items: DataFrame) -> DataFrame:
    """Find source names that differ only in case or whitespace, with the most common variant and its share."""
    name_counts = (
        accepted_entries(items)
        .groupBy("source_name")
        .agg(F.expr("count(DISTINCT entry_id) AS uses"))
    )
    normalized_name_expr = (
        r"lower(trim(regexp_replace(source_name, r'\s+', ' '))) AS site"
    )
    sites = name_counts.groupBy(F.expr(normalized_name_expr)).agg(
        F.expr("count(*) AS spellings"),
        F.expr("min_by(source_name, struct(-uses, source_name)) AS usual_name"),
        F.expr("sum(uses) AS entries"),
        F.expr("max(uses) / sum(uses) AS usual_share"),
    )
    return sites.filter("spellings > 1")


def syndicated_stories(items: DataFrame) -> DataFrame:
    """Return stories published by at least two sources, with the source that published first."""
    per_source = (
        accepted_entries(items)
        .groupBy("title", "summary", "source_name")
        .agg(
            F.expr("count(DISTINCT entry_id) AS entries"),
            F.expr("min(published_ts) AS first_published"),
            F.expr("max(published_ts) AS last_published"),
        )
    )
    stories = per_source.groupBy("title", "summary").agg(
        F.expr("count(*) AS sources"),
        F.expr("sum(entries) AS entries"),
        F.expr("min(struct(first_published, source_name)).source_name AS first_source"),
        F.expr("min(first_published) AS first_published"),
        F.expr("max(last_published) AS last_published"),
    )
    return stories.filter("sources > 1")


def dimension_growth(items: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct stories per fetch date, plus cumulative distinct story and source counts.

    Only one HyperLogLog sketch per day and dimension is shuffled; cumulative counts come from sketch unions.
    The standard error is below 1% at the default precision.
    """
    daily_sketches = (
        accepted_entries(items)
        .groupBy(F.expr("to_date(arrival.fetched_at) AS fetch_date"))
        .agg(
            F.expr("count(*) AS delivered"),
            F.expr(
                f"hll_sketch_agg(xxhash64(title, summary), {lg_config_k}) AS story_sketch"
            ),
            F.expr(
                f"hll_sketch_agg(xxhash64(source_name), {lg_config_k}) AS source_sketch"
            ),
        )
    )
    cumulative_window = (
        "(ORDER BY fetch_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    return daily_sketches.selectExpr(
        "fetch_date",
        "delivered",
        "hll_sketch_estimate(story_sketch) AS stories",
        f"hll_sketch_estimate(hll_union_agg(story_sketch) OVER {cumulative_window}) AS stories_to_date",
        f"hll_sketch_estimate(hll_union_agg(source_sketch) OVER {cumulative_window}) AS sources_to_date",
    )
