"""Load collected news into a warehouse that has its own numeric ids, such as a relational database export.

If a natural key maps to several ids, the smallest id is canonical. Null text is treated as an empty string.
Each step writes a new version of its table to ``folder`` and leaves the input tables unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.arrival import first_per_key, last_per_key
from skyledger.operators.identifiers import assign_new_ids
from skyledger.operators.joins import join_lookup
from skyledger.operators.sentiment import SentimentScorer
from skyledger.plans.news.entries import STORY_KEY, accepted_entries
from skyledger.session import materialize, run_concurrently
from skyledger.sources.folders import list_committed_versions, write_version

_FACT_KEY = ["story_key", "source_name", "category_name", "published_minute"]


def merge_stories(
    items: DataFrame,
    stored_details: DataFrame,
    folder: str,
    stored_facts: DataFrame | None = None,
) -> DataFrame:
    """Upsert the story dimension: update the URLs of existing stories and insert new stories.

    Returns the merged dimension with each row's previous id (``stored_id``) and merge ``action``.
    """
    stored = stored_details.selectExpr("news_id", "title", "summary", "url", "img_url")
    entries = accepted_entries(items).selectExpr(
        f"{STORY_KEY} AS story_key", "title", "summary", "url", "img_url", "arrival"
    )
    stories = materialize(
        last_per_key(entries, ["story_key"]).join(
            _build_story_id_lookup(stored), "story_key", "left"
        ),
        "stories",
    )
    url_updates = stories.filter("news_id IS NOT NULL").selectExpr(
        "news_id", "url AS new_url", "img_url AS new_img_url"
    )
    existing = stored.join(url_updates, "news_id", "left").selectExpr(
        "news_id",
        "news_id AS stored_id",
        "title",
        "summary",
        "coalesce(new_url, url) AS url",
        "coalesce(new_img_url, img_url) AS img_url",
        "IF(new_url IS NULL, 'kept', 'matched') AS action",
    )
    used_ids = _get_used_ids("news_id", stored, stored_facts)
    new_stories = assign_new_ids(
        stories.filter("news_id IS NULL").drop("news_id"),
        "story_key",
        used_ids,
        "news_id",
    )
    inserted = new_stories.selectExpr(
        "news_id", "title", "summary", "url", "img_url", "'inserted' AS action"
    )
    return write_version(
        existing.unionByName(inserted, allowMissingColumns=True),
        f"{folder}/dim_news_detail",
    )


def register_sources(
    items: DataFrame,
    stored_sources: DataFrame,
    folder: str,
    stored_facts: DataFrame | None = None,
) -> DataFrame:
    """Insert new sources and return the updated dimension. ``stored_id`` is null for inserted rows."""
    stored = stored_sources.selectExpr(
        "source_id", "source_id AS stored_id", "source_name"
    )
    source_names = accepted_entries(items).select("source_name").distinct()
    new_sources = source_names.join(
        _build_source_id_lookup(stored), "source_name", "left_anti"
    )
    inserted = assign_new_ids(
        new_sources,
        "source_name",
        _get_used_ids("source_id", stored, stored_facts),
        "source_id",
    )
    return write_version(
        stored.unionByName(inserted, allowMissingColumns=True), f"{folder}/dim_source"
    )


def with_source_ids(
    items: DataFrame, stored_sources: DataFrame, folder: str
) -> DataFrame:
    """Register new sources, then look up the source id for each distinct valid entry."""
    source_ids = _build_source_id_lookup(
        register_sources(items, stored_sources, folder)
    )
    entries = accepted_entries(items).select("entry_id", "source_name").distinct()
    joined = join_lookup(entries, source_ids, ["source_name"], "entry_id")
    return joined.selectExpr("entry_id", "source_name", "stored_id", "source_id")


def append_facts(
    items: DataFrame,
    scorer: SentimentScorer,
    stored_facts: DataFrame,
    stored_details: DataFrame,
    stored_sources: DataFrame,
    folder: str,
) -> DataFrame:
    """Update the story and source dimensions, then append the facts whose natural key is new.

    The input tables seed the first batch; later batches build on the latest versions in ``folder``.
    Returns the inserted facts, each with the ``entry_id`` of its first occurrence. Only new facts are scored.
    """
    stored_facts = _read_latest_version(stored_facts, f"{folder}/fact_news")
    stored_details = _read_latest_version(stored_details, f"{folder}/dim_news_detail")
    stored_sources = _read_latest_version(stored_sources, f"{folder}/dim_source")
    candidates = accepted_entries(items).selectExpr(
        f"{STORY_KEY} AS story_key",
        "source_name",
        "category_name",
        "minute_ts AS published_minute",
        "entry_id",
        "title",
        "summary",
        "arrival",
    )
    stored_keys = _get_stored_fact_keys(stored_facts, stored_details, stored_sources)
    new_entries = first_per_key(candidates, _FACT_KEY).join(
        stored_keys, _FACT_KEY, "left_anti"
    )
    new_facts, details, sources = run_concurrently(
        items.sparkSession,
        [
            partial(
                materialize,
                scorer.with_sentiment(new_entries, "summary", "score").drop("summary"),
                "new-facts",
            ),
            partial(merge_stories, items, stored_details, folder, stored_facts),
            partial(register_sources, items, stored_sources, folder, stored_facts),
        ],
    )
    joined = join_lookup(
        new_facts, _build_story_id_lookup(details), ["story_key"], "entry_id"
    )
    joined = join_lookup(
        joined,
        _build_source_id_lookup(sources),
        ["source_name"],
        "entry_id",
        key_source=new_facts,
    )
    facts_with_ids = assign_new_ids(joined, "entry_id", stored_facts, "fact_sheet_id")
    write_version(
        stored_facts.unionByName(facts_with_ids.selectExpr(*stored_facts.columns)),
        f"{folder}/fact_news",
    )
    return new_facts.selectExpr(
        "entry_id", "title", "source_name", "category_name", "published_minute", "score"
    )


def _read_latest_version(initial_df: DataFrame, folder: str) -> DataFrame:
    versions = list_committed_versions(initial_df.sparkSession, folder)
    return (
        initial_df.sparkSession.read.schema(initial_df.schema).parquet(versions[-1])
        if versions
        else initial_df
    )


def _get_stored_fact_keys(
    facts: DataFrame, details: DataFrame, sources: DataFrame
) -> DataFrame:
    fact_keys = (
        facts.selectExpr("news_id", "source_id", "category_name", "published_minute")
        .dropna()
        .distinct()
    )
    row_id = ", ".join(fact_keys.columns)
    stories = details.selectExpr("news_id", f"{STORY_KEY} AS story_key")
    source_names = sources.selectExpr(
        "source_id", "coalesce(source_name, '') AS source_name"
    )
    resolved = join_lookup(
        fact_keys, stories, ["news_id"], row_id, "inner", key_source=facts
    )
    resolved = join_lookup(
        resolved, source_names, ["source_id"], row_id, "inner", key_source=facts
    )
    return resolved.selectExpr(*_FACT_KEY).distinct()


def _get_used_ids(
    id_column: str, dimension: DataFrame, facts: DataFrame | None
) -> DataFrame:
    """Return the ids in use, including orphaned foreign keys: reusing one would link its facts to the wrong row."""
    ids = dimension.select(id_column)
    return ids if facts is None else ids.union(facts.select(id_column))


def _build_story_id_lookup(details: DataFrame) -> DataFrame:
    return details.groupBy(F.expr(f"{STORY_KEY} AS story_key")).agg(
        F.expr("min(news_id) AS news_id")
    )


def _build_source_id_lookup(sources: DataFrame) -> DataFrame:
    return sources.groupBy(F.expr("coalesce(source_name, '') AS source_name")).agg(
        F.expr("min(source_id) AS source_id"), F.expr("min(stored_id) AS stored_id")
    )
