"""Recover asteroid records and news items that were quarantined only because of formatting errors.

The default repairs normalize formats and never guess a value: dates without a time, invalid calendar dates and commas
that could be thousands separators remain rejected. Pass a custom ``mend`` function for feed-specific repairs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import with_decimal_point, without_placeholder
from skyledger.functions.times import as_approach_time, as_publication_time
from skyledger.operators.frames import named_struct
from skyledger.operators.recovery import reprocess_quarantined
from skyledger.operators.sentiment import SentimentScorer
from skyledger.operators.star import Star
from skyledger.plans.neo import records
from skyledger.plans.neo.star import NEO_STAR, load_records
from skyledger.plans.news import entries
from skyledger.plans.news.star import NEWS_STAR, load_items
from skyledger.schemas import (
    NEO_RECORD_SCHEMA,
    NEWS_ITEM_SCHEMA,
    ORBITAL_NUMERIC_FIELDS,
)

RepairFunction = Callable[[DataFrame], DataFrame]


def mend_items(items: DataFrame) -> DataFrame:
    """Normalize publication times that have an offset or no time zone to UTC."""
    return items.withColumn("published_at", F.expr(as_publication_time("published_at")))


def mend_records(refused: DataFrame) -> DataFrame:
    """Normalize decimal commas and approach times with a numeric month, and replace placeholders with null."""
    diameters = {
        unit: named_struct(
            {
                bound.rpartition(".")[2]: _normalize_numeric_text(bound)
                for bound in bounds
            }
        )
        for unit, bounds in records.DIAMETER_BOUNDS.items()
    }
    orbit = {
        name: f"orbital_data.{name}"
        for name in refused.schema["orbital_data"].dataType.names
    }
    orbit.update(
        {
            name: _normalize_numeric_text(orbit[name])
            for name in ("data_arc_in_days", *ORBITAL_NUMERIC_FIELDS)
        }
    )
    orbit["orbit_determination_date"] = without_placeholder(
        orbit["orbit_determination_date"]
    )
    approach_expr = f"struct({as_approach_time('a.close_approach_date_full')} AS close_approach_date_full, a.miss_distance)"
    repair_exprs = {
        "absolute_magnitude_h": _normalize_numeric_text("absolute_magnitude_h"),
        "estimated_diameter": named_struct(diameters),
        "close_approach_data": f"transform(close_approach_data, a -> {approach_expr})",
        "orbital_data": named_struct(orbit),
    }
    return refused.withColumns(
        {name: F.expr(expr) for name, expr in repair_exprs.items()}
    )


def recover_items(
    spark: SparkSession,
    scorer: SentimentScorer,
    warehouse: str,
    mend: RepairFunction = mend_items,
) -> DataFrame:
    """Score and load quarantined news items that are valid after ``mend``, and return each processed item's outcome."""
    star = Star(spark, warehouse, NEWS_STAR)
    load = partial(load_items, scorer=scorer, warehouse=warehouse)
    schema = f"category STRING, {NEWS_ITEM_SCHEMA}"
    return reprocess_quarantined(
        star,
        entries.REASONS,
        schema,
        lambda items: entries.with_verdict(mend(items)),
        load,
    )


def recover_records(
    spark: SparkSession,
    warehouse: str,
    rules: records.RecordRules = records.IMPORT_RULES,
    mend: RepairFunction = mend_records,
) -> DataFrame:
    """Load quarantined asteroid records that are valid after ``mend``, and return each processed record's outcome.

    Pass the same ``rules`` used to load the star, because they determine how missing values are handled.
    """
    star = Star(spark, warehouse, NEO_STAR)
    load = partial(load_records, warehouse=warehouse, rules=rules)
    return reprocess_quarantined(
        star,
        records.REJECT_REASONS,
        NEO_RECORD_SCHEMA,
        lambda df: records.with_verdict(mend(df), rules),
        load,
    )


def _normalize_numeric_text(text: str) -> str:
    return without_placeholder(with_decimal_point(text))
