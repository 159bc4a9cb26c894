"""Load all three star schemas in one run. Every step is idempotent, so an interrupted run can be retried."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import Star
from skyledger.plans.neo.records import with_record_arrival
from skyledger.plans.neo.star import NEO_STAR, load_records
from skyledger.plans.news.entries import with_entry_arrival
from skyledger.plans.news.star import NEWS_STAR, load_items
from skyledger.plans.weather.star import WEATHER_STAR, load_snapshots
from skyledger.session import run_concurrently

STARS = {schema.name: schema for schema in (NEO_STAR, NEWS_STAR, WEATHER_STAR)}


class IntegrityError(RuntimeError):
    """Raised when a stored star has a duplicate id or natural key, or a fact with no matching dimension row."""


def refresh(
    records: DataFrame,
    items: DataFrame,
    snapshots: DataFrame,
    scorer: SentimentScorer,
    warehouse: str,
) -> DataFrame:
    """Load and verify the three star schemas concurrently, and return the row counts of the 18 tables."""
    stars = run_concurrently(
        records.sparkSession,
        [
            lambda: verify(load_records(with_record_arrival(records), warehouse)),
            lambda: verify(load_items(with_entry_arrival(items), scorer, warehouse)),
            lambda: verify(load_snapshots(snapshots, warehouse)),
        ],
    )
    return reduce(DataFrame.union, (star.row_counts() for star in stars))


def verify(star: Star) -> Star:
    """Check id and natural key uniqueness and referential integrity; return ``star`` or raise ``IntegrityError``."""
    violations = star.faults().collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{row.star}.{row.table_name}: {row.cases} x {row.fault}"
                for row in violations
            )
        )
    return star
