"""News collectors. A run's snapshot has one line per category and page, containing the matching items in full."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import parse_with_schema, variant_to_string
from skyledger.functions.times import hour_label, lookback_cutoff, publication_time
from skyledger.operators.chains import traverse_chains
from skyledger.plans.collect.responses import (
    FILTERED_ELEMENTS_TYPE,
    PAGES_PER_FILE,
    RESPONSE_ORDER,
    get_first_valid_responses,
    filter_elements,
    explode_filtered_elements,
)
from skyledger.schemas import NEWS_ITEM_SCHEMA
from skyledger.session import cached, materialize
from skyledger.sources.landing import SnapshotKind

log = logging.getLogger(__name__)

# The lookback window matches the interval between runs.
LOOKBACK_HOURS = 12

CHAIN_KEY = ("run_id", "category")
_RUN = {"snapshot_label": "STRING", "run_id": "BIGINT"}
_PAGE = {
    "category": "STRING",
    "hop": "INT",
    "response_id": "BIGINT",
    "fetched_at": "TIMESTAMP",
    "items": FILTERED_ELEMENTS_TYPE,
}
BACKFILL = SnapshotKind("news_backfill", _RUN, _PAGE)
RECENT = SnapshotKind("news_recent", _RUN, {"cutoff": "TIMESTAMP", **_PAGE})


def collect_backfill(responses: DataFrame, landing: str) -> dict[str, int]:
    """Land every item reachable through a run's pagination links. Returns the number of items landed per category."""
    return _write_to_landing(reached_pages(responses), "true", BACKFILL, landing)


def collect_recent(
    responses: DataFrame, landing: str, lookback_hours: int = LOOKBACK_HOURS
) -> dict[str, int]:
    """Land the items published no earlier than ``lookback_hours`` before their run. Returns counts per category."""
    pages = reached_pages(responses).selectExpr(
        "*", f"{lookback_cutoff('run_at', lookback_hours)} AS cutoff"
    )
    published_at = publication_time(
        "try_variant_get(kept.value, '$.published_at', 'STRING')"
    )
    return _write_to_landing(pages, f"{published_at} >= cutoff", RECENT, landing)


def page_links(responses: DataFrame) -> DataFrame:
    """Materialize each page's first valid response and its ``next`` link, without the response body.

    Responses fetched directly from a service already have the link in ``next_url``, resolved against the request URL.
    """
    request_key = [*CHAIN_KEY, "page_url"]
    next_link = (
        "next_url"
        if "next_url" in responses.columns
        else variant_to_string("reply.next")
    )
    links = get_first_valid_responses(
        responses, request_key, "STRUCT<next VARIANT>", next=next_link
    ).selectExpr(
        *CHAIN_KEY,
        "response_id",
        "page_url AS node",
        "nullif(next, '') AS next_node",
        f"IF(is_first, {RESPONSE_ORDER}, NULL) AS start_order",
    )
    return materialize(links, "news-links")


def reached_pages(responses: DataFrame) -> DataFrame:
    """Return the responses reachable by following ``next`` from each category's first page, with their ``hop``."""
    reachable = traverse_chains(page_links(responses), CHAIN_KEY).selectExpr(
        *CHAIN_KEY, "response_id", "hop"
    )
    return responses.filter("http_status = 200").join(
        reachable, [*CHAIN_KEY, "response_id"]
    )


def landed_items(lines: DataFrame) -> DataFrame:
    """Explode news snapshot ``lines`` into one row per item, with the item's fields."""
    return explode_filtered_elements(lines, "items", NEWS_ITEM_SCHEMA)


def _write_to_landing(
    pages: DataFrame, keep: str, kind: SnapshotKind, landing: str
) -> dict[str, int]:
    results = parse_with_schema("body", "STRUCT<results ARRAY<VARIANT>>") + ".results"
    labelled = pages.selectExpr(
        "* EXCEPT (body)",
        f"{hour_label('run_at')} AS snapshot_label",
        f"{filter_elements(results, keep)} AS items",
    )
    with cached(labelled) as lines:
        kind.write(lines, landing, f"hop DIV {PAGES_PER_FILE}")
        item_counts = dict(
            lines.groupBy("category").agg(F.expr("sum(array_size(items))")).collect()
        )
    log.info("landed news items in %s/%s: %s", landing, kind.sub_folder, item_counts)
    return item_counts
