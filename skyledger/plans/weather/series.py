"""Merge overlapping snapshots into one time series per station and quantity, and compute reports on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import minutes_between
from skyledger.operators.joins import apply_bloom_filter
from skyledger.plans.weather.feeds import SERIES, clean_readings, get_feeds_for_series

SERIES_KEY = ("station_id", "series")

_ARRIVAL_ORDER = "struct(fetched_at, snapshot_id, pos)"


def get_latest_minute_readings(
    snapshots: DataFrame, series: Sequence[str] = SERIES
) -> DataFrame:
    """Return one row per station and minute with the latest non-null value of each series, by arrival order.

    ``has_number`` indicates whether any series is non-null, without the cost of computing the latest values.
    """
    readings_df = clean_readings(snapshots, get_feeds_for_series(series)).selectExpr(
        "*",
        f"{_ARRIVAL_ORDER} AS arrival",
        f"coalesce({', '.join(series)}) IS NOT NULL AS has_number",
    )
    latest_exprs = (
        F.expr(f"max_by({name}, arrival) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in series
    )
    return readings_df.groupBy("station_id", "time_tag").agg(
        *latest_exprs, F.expr("bool_or(has_number) AS has_number")
    )


def unpivot_series(
    wide_df: DataFrame, id_columns: Sequence[str], series: Sequence[str] = SERIES
) -> DataFrame:
    """Unpivot the ``series`` columns to ``series`` and ``value``, dropping null values."""
    stack_args = ", ".join(f"'{name}', {name}" for name in series)
    return wide_df.selectExpr(
        *id_columns, f"stack({len(series)}, {stack_args}) AS (series, value)"
    ).filter("value IS NOT NULL")


def build_long_series(
    snapshots: DataFrame, series: Sequence[str] = SERIES
) -> DataFrame:
    """Return the latest ``value`` per ``station_id``, ``series`` and ``time_tag``. Gaps are not filled."""
    points_df = unpivot_series(
        get_latest_minute_readings(snapshots, series),
        ["station_id", "time_tag"],
        series,
    )
    return points_df.selectExpr(*SERIES_KEY, "time_tag", "value")


def compute_hourly_summary(points_df: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, first and last value per station, series and clock hour."""
    return points_df.groupBy(
        *SERIES_KEY, F.expr("date_trunc('HOUR', time_tag) AS hour_start")
    ).agg(
        F.expr("count(*) AS points"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
        F.expr("avg(value) AS mean_value"),
        F.expr("min_by(value, time_tag) AS first_value"),
        F.expr("max_by(value, time_tag) AS last_value"),
    )


def estimate_daily_quantiles(points_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate daily quantiles per series across all stations. Relative rank error is at most ``1 / accuracy``."""
    daily_df = points_df.groupBy("series", F.expr("to_date(time_tag) AS day")).agg(
        F.expr("count(*) AS points"),
        F.expr(
            f"percentile_approx(value, array(0.01, 0.5, 0.95, 0.99), {accuracy}) AS quantiles"
        ),
    )
    names = ("p01", "p50", "p95", "p99")
    return daily_df.selectExpr(
        "* EXCEPT (quantiles)",
        *(f"quantiles[{i}] AS {name}" for i, name in enumerate(names)),
    )


def find_reading_revisions(snapshots: DataFrame) -> DataFrame:
    """Find data points whose value differs across a station's snapshots, and when the first revision arrived."""
    point_key = [*SERIES_KEY, "time_tag"]
    last_value_exprs = (
        F.expr(f"max_by({name}, pos) FILTER (WHERE {name} IS NOT NULL) AS {name}")
        for name in SERIES
    )
    per_snapshot_df = (
        clean_readings(snapshots, get_feeds_for_series(SERIES))
        .groupBy("station_id", "time_tag", "fetched_at", "snapshot_id")
        .agg(*last_value_exprs)
    )
    # Revisions are rare, so find the revised keys with a cheap aggregation first and sort only their values.
    range_exprs = (
        F.expr(f"nullif(max({name}) - min({name}), 0) AS {name}") for name in SERIES
    )
    revised_df = unpivot_series(
        per_snapshot_df.groupBy("station_id", "time_tag").agg(*range_exprs),
        ["station_id", "time_tag"],
    )
    points_df = unpivot_series(
        per_snapshot_df,
        ["station_id", "time_tag", "struct(fetched_at, snapshot_id) AS arrival"],
    )
    versions_df = (
        apply_bloom_filter(points_df, revised_df, point_key)
        .groupBy(*point_key, "value")
        .agg(
            F.expr("count(*) AS snapshots"),
            F.expr("min(arrival) AS since"),
            F.expr("max(arrival) AS until"),
        )
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {', '.join(point_key)} ORDER BY since) AS version",
        )
    )
    summary_df = versions_df.groupBy(*point_key).agg(
        F.expr("sum(snapshots) AS snapshots"),
        F.expr("count(*) AS versions"),
        F.expr("min_by(value, version) AS first_value"),
        F.expr("max_by(value, until) AS last_value"),
        F.expr("min(since.fetched_at) FILTER (WHERE version > 1) AS revised_at"),
    )
    return summary_df.filter("versions > 1")


def compute_lag_correlation(
    snapshots: DataFrame,
    leading_series: str = "bz_gsm",
    lagging_series: str = "hp",
    max_lag_minutes: int = 30,
) -> DataFrame:
    """Compute the Pearson correlation of ``leading_series`` with later ``lagging_series`` values per station and lag.

    Pairs are built with a window over daily partitions, each overlapping the start of the next day, and are
    partially aggregated within the partition. Each minute is therefore shuffled once rather than once per lag.
    """
    max_lag_seconds = max_lag_minutes * 60
    day_block_expr = "floor(unix_seconds(time_tag) / 86400)"
    blocks_expr = f"sequence(floor((unix_seconds(time_tag) - {max_lag_seconds}) / 86400), {day_block_expr})"
    lookahead_expr = f"""
        collect_list(IF({lagging_series} IS NULL, NULL, struct(time_tag AS later, {lagging_series} AS y))) OVER (
            PARTITION BY station_id, block ORDER BY unix_seconds(time_tag)
            RANGE BETWEEN CURRENT ROW AND {max_lag_seconds} FOLLOWING)
    """
    pairs_df = (
        get_latest_minute_readings(
            snapshots, list(dict.fromkeys([leading_series, lagging_series]))
        )
        .selectExpr("*", f"explode({blocks_expr}) AS block")
        .selectExpr(
            "station_id",
            "time_tag",
            "block",
            f"{leading_series} AS x",
            f"{lookahead_expr} AS ahead",
        )
        .filter(f"x IS NOT NULL AND block = {day_block_expr}")
        .selectExpr("station_id", "time_tag", "x", "inline(ahead)")
    )
    is_defined = "count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)"
    lag_expr = f"CAST({minutes_between('time_tag', 'later')} AS INT) AS lag_minutes"
    return pairs_df.groupBy("station_id", F.expr(lag_expr)).agg(
        F.expr("count(*) AS pairs"),
        F.expr(
            f"IF({is_defined}, try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y))), NULL) AS correlation"
        ),
    )
