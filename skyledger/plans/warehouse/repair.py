"""Build a repaired copy of an exported news warehouse, leaving the original export unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import surrogate_key
from skyledger.operators.joins import join_lookup
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import FACT_ID
from skyledger.plans.news.entries import STORY_KEY
from skyledger.plans.warehouse import audits
from skyledger.plans.warehouse.refresh import IntegrityError
from skyledger.session import materialize, run_concurrently
from skyledger.sources.folders import new_version


def repair_warehouse(
    facts: DataFrame,
    details: DataFrame,
    sources: DataFrame,
    scorer: SentimentScorer,
    folder: str,
) -> DataFrame:
    """Deduplicate rows by keeping the smallest id, quarantine orphaned facts, and rescore all stories.

    Once both audits pass, the three tables and ``quarantine`` are committed as one new version in ``folder``, in the
    data directory layout. Returns each fact's ``action`` (kept, merged or quarantined), surviving fact id ``kept_id``,
    surviving dimension ids, ``stored_score`` and new ``score``. Null strings in a natural key are treated as empty.
    """
    stories = _with_survivor_ids(
        scorer.with_sentiment(details, "summary", "new_score"), "news_id", STORY_KEY
    )
    sites = _with_survivor_ids(
        sources, "source_id", surrogate_key("coalesce(source_name, '')")
    )
    fact_actions = _assign_repair_actions(facts, stories, sites)
    tables = {
        "stored_news_facts": fact_actions.filter("action = 'kept'").select(
            facts.columns
        ),
        "stored_news_details": stories.filter("news_id = survivor").select(
            details.columns
        ),
        "stored_sources": sites.filter("source_id = survivor").select(sources.columns),
        "quarantine": fact_actions.filter("reason IS NOT NULL").select(
            "stored.*", "reason"
        ),
    }
    spark = facts.sparkSession
    with new_version(spark, folder) as path:

        def write_and_read_back(name: str) -> DataFrame:
            tables[name].write.parquet(f"{path}/{name}.parquet")
            return spark.read.schema(tables[name].schema).parquet(
                f"{path}/{name}.parquet"
            )

        *repaired, _ = run_concurrently(
            spark, (partial(write_and_read_back, name) for name in tables)
        )
        if not (
            audits.find_orphan_facts(*repaired).isEmpty()
            and audits.find_duplicates(*repaired).isEmpty()
        ):
            raise IntegrityError(
                f"the tables in {path} still hold an orphan or a repeated key"
            )
    return fact_actions.selectExpr(
        FACT_ID,
        "action",
        "kept_id",
        "news_id",
        "source_id",
        "stored.score AS stored_score",
        "score",
    )


def _with_survivor_ids(rows: DataFrame, id_column: str, natural_key: str) -> DataFrame:
    """Deduplicate by id, add the smallest id per natural key as ``survivor``, and materialize the result."""
    keyed = materialize(
        rows.dropDuplicates([id_column]).selectExpr(
            "*", f"{natural_key} AS natural_key"
        ),
        "keyed-rows",
    )
    survivor_ids = keyed.groupBy("natural_key").agg(F.min(id_column).alias("survivor"))
    return materialize(
        join_lookup(keyed, survivor_ids, ["natural_key"], id_column), "surviving-ids"
    )


def _assign_repair_actions(
    facts: DataFrame, stories: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each distinct fact with its remapped ids, new score, ``action``, and the original row in ``stored``."""
    joined = facts.selectExpr("*", "struct(*) AS stored")
    for join_key, id_mapping in (
        ("news_id", stories.selectExpr("news_id", "survivor AS story", "new_score")),
        ("source_id", sites.selectExpr("source_id", "survivor AS site")),
    ):
        joined = join_lookup(joined, id_mapping, [join_key], FACT_ID, key_source=facts)
    reason = """CASE
        WHEN news_id IS NOT NULL AND story IS NULL THEN 'unknown_story'
        WHEN source_id IS NOT NULL AND site IS NULL THEN 'unknown_source'
    END"""
    remapped = joined.withColumn("reason", F.expr(reason)).selectExpr(
        "* EXCEPT (news_id, source_id, score)",
        "IF(reason IS NULL, story, NULL) AS news_id",
        "IF(reason IS NULL, site, NULL) AS source_id",
        "IF(reason IS NULL, coalesce(new_score, score), NULL) AS score",
    )
    return _with_survivor_ids(
        remapped, FACT_ID, surrogate_key("reason", *audits.FACT_KEY)
    ).selectExpr(
        "*",
        f"IF(reason IS NULL, IF({FACT_ID} = survivor, 'kept', 'merged'), 'quarantined') AS action",
        "IF(reason IS NULL, survivor, NULL) AS kept_id",
    )
