"""Collect data directly from the three web services.

Each function builds requests from a table of runs, fetches them in parallel, passes the responses to the matching
collector, and returns a one-row summary of the requests and the landed records. URLs are templates in which
``{name}`` is a placeholder for a request column, so hosts and API keys are supplied by the caller, never hardcoded.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import hour_label, lookback_cutoff
from skyledger.plans.collect import neo, news, weather
from skyledger.sources.web import WebService

# The categories that the news service offers.
NEWS_CATEGORIES = ("articles", "blogs", "reports")


def collect_asteroids(
    service: WebService, url: str, runs: DataFrame, landing: str, backfill: bool = False
) -> DataFrame:
    """Fetch the catalogue pages in parallel for each ``run_id`` and ``run_at``. ``url`` contains ``{page_no}``.

    A backfill uses the page count reported by page 0. A daily run requests its entire fixed range, because the
    catalogue can grow during the run; pages that do not exist count as ``given_up``.
    """

    def fetch_pages(df: DataFrame, first_page: int, last_page: int | str) -> DataFrame:
        # The runs table is tiny, so without repartitioning Spark would process all pages in a single task.
        repartitioned = df.repartition(service.connections)
        pages = repartitioned.selectExpr(
            *runs.columns,
            f"explode(sequence({first_page}, CAST({last_page} AS INT))) AS page_no",
        )
        return service.fetch(pages.withColumn("url", _render_template(url)), dict)

    if not backfill:
        responses = fetch_pages(runs, neo.DAILY_PAGES[0], neo.DAILY_PAGES[-1])
        return _summarize_responses(
            "neo", responses, neo.collect_daily(responses, landing)
        )
    first_pages = fetch_pages(runs, 0, 0)
    multi_page_runs = runs.join(neo.page_totals(first_pages), "run_id").filter(
        "total_pages > 1"
    )
    responses = first_pages.unionByName(
        fetch_pages(multi_page_runs, 1, "total_pages - 1")
    )
    return _summarize_responses(
        "neo", responses, neo.collect_backfill(responses, landing)
    )


def collect_news(
    service: WebService, url: str, runs: DataFrame, landing: str, backfill: bool = False
) -> DataFrame:
    """Paginate from ``url`` for each ``run_id``, ``run_at`` and ``category``, fetching categories in parallel.

    ``url`` may contain ``{since}``, which passes the start of the lookback window to the service.
    """
    cutoff = lookback_cutoff("run_at", news.LOOKBACK_HOURS)
    with_since = runs.selectExpr(
        "*", f"concat({hour_label(cutoff)}, date_format({cutoff}, ':mm')) AS since"
    )
    responses = service.fetch(
        with_since.withColumn("url", _render_template(url)), dict, follow_next=True
    )
    pages = responses.selectExpr(
        "* EXCEPT (url, hop)", "url AS page_url", "hop = 0 AS is_first"
    )
    collector = news.collect_backfill if backfill else news.collect_recent
    return _summarize_responses(
        "news", responses, sum(collector(pages, landing).values())
    )


def collect_weather(
    service: WebService, urls: Mapping[str, str], runs: DataFrame, landing: str
) -> DataFrame:
    """Fetch the four feeds in parallel for each ``station_id`` and ``run_at``. ``urls`` maps feed names to URLs."""
    feed_urls = (
        F.struct(F.lit(feed).alias("feed"), _render_template(url).alias("url"))
        for feed, url in urls.items()
    )
    responses = service.fetch(runs.select("*", F.inline(F.array(*feed_urls))), list)
    return _summarize_responses(
        "weather",
        responses,
        sum(weather.collect_snapshots(responses, landing).values()),
    )


def _summarize_responses(
    service_name: str, responses: DataFrame, landed: int
) -> DataFrame:
    return responses.selectExpr(
        f"'{service_name}' AS service",
        "count_if(attempt = 0) AS requests",
        "count_if(is_good) AS received",
        "count_if(attempt = 0) - count_if(is_good) AS given_up",
        "count_if(attempt > 0) AS retries",
        "count_if(http_status = 429) AS throttled",
        f"{landed}L AS landed",
        "count_if(link_refused) AS refused_links",
    )


def _render_template(template: str) -> Column:
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts += (
            [F.lit(text), F.col(column).cast("string")] if column else [F.lit(text)]
        )
    return F.concat(*parts)
