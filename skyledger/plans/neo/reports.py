"""Reports on close approaches and catalogue composition. Each takes ``neo_records`` rows as input."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import surrogate_key
from skyledger.functions.numbers import to_double
from skyledger.functions.times import decade, timestamp_literal
from skyledger.operators.frames import with_columns_no_pushdown
from skyledger.plans.neo.catalogue import (
    HAZARDOUS,
    close_approaches,
    current_approach_lists,
    current_records,
    diameter_midpoint,
)
from skyledger.plans.neo.records import CLASS_FIELDS, accepted_records
from skyledger.plans.neo.star import DETAIL, DIAMETER, unnest_approaches
from skyledger.session import materialize

# Minimum diameters, in metres, for the medium and large size bands.
MEDIUM_METERS = 140
LARGE_METERS = 1000


def approaches_by_class_quarter(records: DataFrame) -> DataFrame:
    """Count star schema facts, approaches, asteroids and hazardous asteroids per orbit class, year and quarter."""
    version_key = surrogate_key(
        "asteroid_name", "magnitude", *DIAMETER.key, *DETAIL.key
    )
    projected = accepted_records(records).selectExpr(
        "asteroid_name AS name",
        "is_potentially_hazardous AS hazardous",
        f"{version_key} AS version",
        "class_range",
        "type_name",
        "arrival",
        "approach_times",
    )
    versions = materialize(projected, "asteroid-versions")
    type_names = versions.groupBy("class_range").agg(
        F.expr("max_by(type_name, arrival) AS type_name")
    )
    approach_stats = (
        unnest_approaches(versions)
        .groupBy("class_range", "name", "minute_ts")
        .agg(
            F.expr("count(DISTINCT version) AS facts"),
            F.expr("bool_or(hazardous) AS hazardous"),
        )
    )
    asteroid_stats = approach_stats.groupBy(
        "class_range",
        F.expr("year(minute_ts) AS year"),
        F.expr("quarter(minute_ts) AS quarter"),
        "name",
    ).agg(
        F.expr("sum(facts) AS facts"),
        F.expr("count(name, minute_ts) AS approaches"),
        F.expr("bool_or(hazardous) AS hazardous"),
    )
    report = asteroid_stats.groupBy("class_range", "year", "quarter").agg(
        F.expr("sum(facts) AS facts"),
        F.expr("sum(approaches) AS approaches"),
        F.expr("count(name) AS asteroids"),
        F.expr("count(name) FILTER (WHERE hazardous) AS hazardous_asteroids"),
    )
    return report.join(type_names, "class_range", "left").selectExpr(
        "class_range",
        "year",
        "quarter",
        "type_name",
        "facts",
        "approaches",
        "asteroids",
        "hazardous_asteroids",
    )


def closest_approaches_per_year(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` closest approaches per year. Spark applies the rank limit per task before the shuffle."""
    ranked = _approaches_with_miss_distance(records).selectExpr(
        "year(approach_time) AS year",
        "row_number() OVER (PARTITION BY year(approach_time) ORDER BY miss_km, approach_time, name) AS place",
        "name",
        "approach_time",
        "miss_km",
        "hazardous",
    )
    return ranked.filter(f"place <= {top_n}")


def hazard_watchlist(records: DataFrame, as_of: datetime) -> DataFrame:
    """Return the next and closest approach at or after ``as_of`` for each hazardous or Sentry asteroid that has one."""
    watchlist = current_approach_lists(records).filter("hazardous OR sentry")
    upcoming_expr = f"filter(approaches, entry -> entry.approach_time >= {timestamp_literal(as_of)})"
    return (
        with_columns_no_pushdown(watchlist, ahead=upcoming_expr)
        .filter("array_size(ahead) > 0")
        .selectExpr(
            "name",
            "hazardous",
            "sentry",
            "ahead[0].approach_time AS next_time",
            "ahead[0].miss_km AS next_miss_km",
            "CAST(array_size(ahead) AS BIGINT) AS upcoming",
            "array_min(ahead.miss_km) AS closest_km",
        )
    )


def miss_distance_quantiles(records: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate miss distance quantiles per decade and hazard flag. Relative rank error is at most ``1 / accuracy``."""
    grouped = _approaches_with_miss_distance(records).groupBy(
        F.expr(f"{decade('approach_time')} AS decade"), "hazardous"
    )
    return grouped.agg(
        F.expr("count(*) AS approaches"),
        F.expr("min(miss_km) AS closest_km"),
        F.expr(
            f"percentile_approx(miss_km, array(0.05, 0.5, 0.95), {accuracy}) AS quantiles"
        ),
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p05_km",
        "quantiles[1] AS p50_km",
        "quantiles[2] AS p95_km",
    )


def size_hazard_profile(records: DataFrame) -> DataFrame:
    """Aggregate the current catalogue by orbit class and size band, with subtotals for each and a grand total."""
    current = current_records(
        records,
        class_range=f"coalesce({CLASS_FIELDS['class_range']}, '')",
        meters=diameter_midpoint("meters"),
        is_hazardous=HAZARDOUS,
        magnitude=to_double("absolute_magnitude_h"),
    )
    size_band_expr = f"""
        CASE WHEN meters IS NULL THEN 'unknown'
             WHEN meters < {MEDIUM_METERS} THEN 'small'
             WHEN meters < {LARGE_METERS} THEN 'medium'
             ELSE 'large'
        END
    """
    cube = current.selectExpr("*", f"{size_band_expr} AS size_band").cube(
        "class_range", "size_band"
    )
    return cube.agg(
        F.expr("array('cell', 'class', 'band', 'total')[grouping_id()] AS level"),
        F.expr("count(*) AS asteroids"),
        F.expr("count_if(is_hazardous) AS hazardous"),
        F.expr("avg(magnitude) AS mean_magnitude"),
    ).selectExpr(
        "level",
        "class_range",
        "size_band",
        "asteroids",
        "hazardous",
        "hazardous / asteroids AS hazard_share",
        "mean_magnitude",
    )


def _approaches_with_miss_distance(records: DataFrame) -> DataFrame:
    return close_approaches(records).filter("miss_km IS NOT NULL")
