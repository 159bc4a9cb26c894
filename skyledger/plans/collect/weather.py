"""Weather collector. A snapshot is one line with the four feeds from the latest complete run per station and day."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.documents import decode
from skyledger.operators.arrival import last_per_key
from skyledger.operators.frames import named_struct
from skyledger.plans.collect.responses import get_first_valid_responses
from skyledger.plans.weather.feeds import FEED_NAMES, FEEDS
from skyledger.schemas import WEATHER_FEEDS_SCHEMA, WEATHER_FEEDS_JSON_SCHEMA
from skyledger.sources.landing import SnapshotKind

log = logging.getLogger(__name__)

DAILY = SnapshotKind(
    "weather",
    {"snapshot_date": "DATE", "station_id": "BIGINT"},
    {
        "snapshot_id": "BIGINT",
        "run_at": "TIMESTAMP",
        "fetched_at": "TIMESTAMP",
        "feeds": "VARIANT",
    },
)


def collect_snapshots(responses: DataFrame, landing: str) -> dict[str, int]:
    """Land the latest run per station and day in which all four feeds succeeded. Returns the entry count per feed.

    An existing snapshot is overwritten unless it comes from a later run.
    """
    feed_responses = responses.filter(f"feed IN ({FEED_NAMES})")
    valid = get_first_valid_responses(
        feed_responses,
        ["station_id", "run_at", "feed"],
        "ARRAY<VARIANT>",
        entries="reply",
    )
    feeds_struct = named_struct(
        {
            feed.name: f"first(entries) FILTER (WHERE feed = '{feed.name}')"
            for feed in FEEDS
        }
    )
    runs = valid.groupBy("station_id", "run_at").agg(
        F.expr("count(*) AS answered"),
        F.expr("max(response_id) AS snapshot_id"),
        F.expr("max(fetched_at) AS fetched_at"),
        F.expr(f"{feeds_struct} AS feeds"),
    )
    complete_runs = runs.filter(f"answered = {len(FEEDS)}").selectExpr(
        "*", "to_date(run_at) AS snapshot_date"
    )
    latest_runs = last_per_key(complete_runs, list(DAILY.name_columns), "run_at")
    if DAILY.publications(responses.sparkSession, landing):
        latest_runs = _drop_superseded_runs(latest_runs, responses, landing)
    totals = DAILY.write(
        latest_runs,
        landing,
        **{feed.name: feed.entry_count(f"feeds.{feed.name}") for feed in FEEDS},
    )
    entry_counts = {feed.name: totals[feed.name] for feed in FEEDS}
    log.info(
        "landed %d weather snapshots in %s/%s: %s",
        totals["lines"],
        landing,
        DAILY.sub_folder,
        entry_counts,
    )
    return entry_counts


def landed_snapshots(lines: DataFrame) -> DataFrame:
    """Convert landed ``lines`` to ``weather_snapshots`` rows, keeping ``snapshot_date`` and ``run_at``."""
    feeds = f"CAST({decode('feeds', WEATHER_FEEDS_JSON_SCHEMA)} AS STRUCT<{WEATHER_FEEDS_SCHEMA}>)"
    return lines.selectExpr("* EXCEPT (feeds)", f"inline(array({feeds}))")


def summarize_feeds(snapshots: DataFrame) -> DataFrame:
    """Return the entry count and the raw time tags of the first and last entries for each landed snapshot and feed."""
    with_headers = snapshots.selectExpr(
        "*", *(column for feed in FEEDS for column in feed.header_columns())
    )
    feed_summaries = (
        named_struct(
            {
                "feed": f"'{feed.name}'",
                "run_at": "run_at",
                "entries": f"CAST({feed.entry_count()} AS BIGINT)",
                "first_tag": feed.text(
                    f"try_element_at({feed.entries()}, 1)", "time_tag"
                ),
                "last_tag": feed.text(
                    f"try_element_at({feed.entries()}, -1)", "time_tag"
                ),
            }
        )
        for feed in FEEDS
    )
    return with_headers.selectExpr(
        "station_id", "snapshot_date", f"inline(array({', '.join(feed_summaries)}))"
    )


def _drop_superseded_runs(
    runs: DataFrame, responses: DataFrame, landing: str
) -> DataFrame:
    (min_run_date,) = responses.selectExpr("to_date(min(run_at))").first()
    existing = DAILY.read(runs.sparkSession, landing, min_run_date).selectExpr(
        *DAILY.name_columns, "run_at AS landed_run"
    )
    return runs.join(existing, list(DAILY.name_columns), "left").filter(
        "landed_run IS NULL OR landed_run <= run_at"
    )
