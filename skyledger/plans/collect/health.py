"""Collector health reports. Collectors land partial results, so an incomplete run would otherwise go unnoticed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.chains import traverse_chains
from skyledger.operators.joins import join_lookup
from skyledger.plans.collect.neo import page_totals
from skyledger.plans.collect.news import CHAIN_KEY, page_links
from skyledger.plans.collect.responses import with_validity_flag
from skyledger.plans.weather.feeds import FEED_NAMES, FEEDS


def crawl_completeness(responses: DataFrame) -> DataFrame:
    """Count the requested, received and missing pages and the failed responses for each asteroid run.

    ``total_pages`` and ``missing_pages`` are null if the run's page count is unknown.
    """
    flagged = with_validity_flag(responses, "STRUCT<>")
    pages = flagged.groupBy("run_id", "page_no").agg(
        F.expr("bool_or(good) AS received"), F.expr("count_if(NOT good) AS failures")
    )
    with_totals = join_lookup(
        pages, page_totals(responses), ["run_id"], "page_no", key_source=responses
    )
    is_expected = "page_no >= 0 AND page_no < total_pages"
    return with_totals.groupBy("run_id", "total_pages").agg(
        F.expr("count(*) AS pages_asked"),
        F.expr("count_if(received) AS pages_received"),
        F.expr(f"total_pages - count_if(received AND {is_expected}) AS missing_pages"),
        F.expr("sum(failures) AS failed_responses"),
    )


def chain_health(responses: DataFrame) -> DataFrame:
    """Count the reachable and unreachable valid pages per news run and category, and report why pagination stopped.

    ``ending`` is ``complete``, ``broken`` (a link without a valid response), ``loop`` or ``no_start``.
    """
    links = page_links(responses)
    chain_ends = (
        traverse_chains(links, CHAIN_KEY)
        .groupBy(*CHAIN_KEY)
        .agg(F.expr("count(*) AS reached"), F.expr("max_by(next_node, hop) AS node"))
        .join(
            links.selectExpr(*CHAIN_KEY, "node", "true AS is_known"),
            [*CHAIN_KEY, "node"],
            "left",
        )
    )
    ending_expr = "CASE WHEN node IS NULL THEN 'complete' WHEN is_known THEN 'loop' ELSE 'broken' END"
    partial_counts = (
        chain_ends.selectExpr(
            *CHAIN_KEY, "reached", "0 AS good", f"{ending_expr} AS ending"
        )
        .union(links.selectExpr(*CHAIN_KEY, "0", "1", "NULL"))
        .union(responses.selectExpr(*CHAIN_KEY, "0", "0", "NULL"))
    )
    return partial_counts.groupBy(*CHAIN_KEY).agg(
        F.expr("sum(reached) AS pages_reached"),
        F.expr("sum(good) - sum(reached) AS pages_unreached"),
        F.expr("coalesce(max(ending), 'no_start') AS ending"),
    )


def weather_run_outcomes(responses: DataFrame) -> DataFrame:
    """Report total runs, complete runs, the landed run and failure counts per feed for each station and day."""
    flagged = with_validity_flag(
        responses.filter(f"feed IN ({FEED_NAMES})"), "ARRAY<STRUCT<>>"
    )
    runs = flagged.groupBy("station_id", "run_at").agg(
        *(
            F.expr(f"bool_or(good AND feed = '{feed.name}') AS {feed.name}")
            for feed in FEEDS
        )
    )
    is_complete = " AND ".join(feed.name for feed in FEEDS)
    return runs.groupBy("station_id", F.expr("to_date(run_at) AS snapshot_date")).agg(
        F.expr("count(*) AS runs"),
        F.expr(f"count_if({is_complete}) AS complete_runs"),
        F.expr(f"max(run_at) FILTER (WHERE {is_complete}) AS landed_run_at"),
        *(
            F.expr(f"count_if(NOT {feed.name}) AS runs_without_{feed.name}")
            for feed in FEEDS
        ),
    )
