"""Incrementally load the star schemas from the landing zone, processing each new, late or replaced snapshot once.

Each star tracks loaded snapshots in a ledger and discovers new ones from the collectors' manifests. A batch is
recorded in the ledger only after its facts are written, and loads are idempotent, so an interrupted run can be retried.
Fact counts come from the stars' journals, so a run with no new data neither lists nor scans a fact table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import TIME, Star, StarSchema
from skyledger.plans.collect import neo, news, weather
from skyledger.plans.neo import records
from skyledger.plans.neo.star import NEO_STAR, load_records
from skyledger.plans.news import entries
from skyledger.plans.news.star import NEWS_STAR, load_items
from skyledger.plans.weather.feeds import entry_verdicts
from skyledger.plans.weather.star import WEATHER_STAR, load_snapshots
from skyledger.session import cached, run_concurrently
from skyledger.sources.landing import SNAPSHOT_NAME_EXPR, SnapshotKind
from skyledger.sources.ledger import get_star_ledger


@dataclass(frozen=True)
class _StarLoadSpec:
    """Steps to load a star: parse snapshot lines into rows, tag rejected rows with a ``reason``, and load the rows."""

    schema: StarSchema
    kinds: Sequence[SnapshotKind]
    unpack: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    load: Callable[..., Star]


def collect_all(
    neo_pages: DataFrame,
    news_pages: DataFrame,
    weather_responses: DataFrame,
    landing: str,
) -> None:
    """Run the three regular collectors concurrently."""
    collectors = [
        lambda: neo.collect_daily(neo_pages, landing),
        lambda: news.collect_recent(news_pages, landing),
        lambda: weather.collect_snapshots(weather_responses, landing),
    ]
    run_concurrently(neo_pages.sparkSession, collectors)


def load_landed(
    spark: SparkSession, scorer: SentimentScorer, landing: str, warehouse: str
) -> DataFrame:
    """Load the snapshots written or replaced since the last load, regardless of their dates.

    Returns one row per star with the number of records, items or feed entries ``loaded``, how many were ``rejected``,
    the number of snapshots ``replaced``, ``facts_added``, and the total ``facts`` with their first and last minute.
    """
    score_and_load = partial(load_items, scorer=scorer)
    load_specs = (
        _StarLoadSpec(
            NEO_STAR,
            (neo.DAILY, neo.BACKFILL),
            neo.landed_records,
            records.with_verdict,
            load_records,
        ),
        _StarLoadSpec(
            NEWS_STAR,
            (news.RECENT, news.BACKFILL),
            news.landed_items,
            entries.with_verdict,
            score_and_load,
        ),
        _StarLoadSpec(
            WEATHER_STAR,
            (weather.DAILY,),
            weather.landed_snapshots,
            entry_verdicts,
            load_snapshots,
        ),
    )
    load_tasks = (
        partial(_load_pending_snapshots, spark, spec, landing, warehouse)
        for spec in load_specs
    )
    return reduce(DataFrame.union, run_concurrently(spark, load_tasks))


def _load_pending_snapshots(
    spark: SparkSession, route: _StarLoadSpec, landing: str, warehouse: str
) -> DataFrame:
    star = Star(spark, warehouse, route.schema)
    ledger = get_star_ledger(spark, warehouse, route.schema.name)
    initial_fact_count = star.journal.last().facts
    totals = Counter()
    for kind in route.kinds:
        for batch in ledger.waiting_snapshots(kind, landing):
            batch_names, loaded_names = (
                df.selectExpr(SNAPSHOT_NAME_EXPR)
                for df in (batch, ledger.loaded.read())
            )
            totals["replaced"] += loaded_names.intersect(batch_names).count()
            with cached(route.unpack(kind.read_folders(batch))) as input_df:
                route.load(input_df, warehouse=warehouse)
                counts = route.judge(input_df).selectExpr(
                    "count(*) AS loaded", "count(reason) AS rejected"
                )
                totals.update(counts.first().asDict())
    if not star.facts.exists():
        route.load(
            route.unpack(route.kinds[0].read_paths(spark, [])), warehouse=warehouse
        )
    fact_count = star.journal.last().facts
    totals.update(facts_added=fact_count - initial_fact_count, facts=fact_count)
    return (
        star.dimensions[TIME.table]
        .read()
        .selectExpr(
            f"'{route.schema.name}' AS star",
            *(
                f"{totals[name]}L AS {name}"
                for name in ("loaded", "rejected", "replaced", "facts_added", "facts")
            ),
            "min(minute_ts) AS first_time",
            "max(minute_ts) AS last_time",
        )
    )
