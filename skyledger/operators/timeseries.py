"""Scaling, windowing, constant-run detection and cadence analysis for multiple minute-level time series.

``points_df`` has the ``keys`` columns, ``time_tag`` and ``value``, with one row per series and minute. Series are
processed in daily blocks, so they can be arbitrarily long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import minutes_between
from skyledger.operators.sequences import with_blockwise_windows

_DAY = "to_date(time_tag)"


def scaled(value_expr: str) -> str:
    """Build an expression that min-max scales by ``min_value`` and ``max_value``. A constant series scales to 0."""
    return f"coalesce(try_divide({value_expr} - min_value, max_value - min_value), 0D)"


def inverse_scale(value_expr: str) -> str:
    """Build an expression that inverts :func:`scaled`."""
    return f"(min_value + {value_expr} * (max_value - min_value))"


def minmax_scale(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each series' ``min_value`` and ``max_value``, and the point's ``scaled`` value in [0, 1]."""
    bounds_aggs = {"min_value": ("min", "value"), "max_value": ("max", "value")}
    bounds_df = with_blockwise_windows(
        points_df, keys, ["time_tag"], _DAY, totals=bounds_aggs
    )
    return bounds_df.selectExpr("*", f"{scaled('value')} AS scaled")


def with_series_position(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, the one-based row number in time order, and the series ``length``."""
    return with_blockwise_windows(
        points_df,
        keys,
        ["time_tag"],
        _DAY,
        running={"place": "1L"},
        totals={"length": ("sum", "1L")},
    )


def split_into_shards(
    points_df: DataFrame, keys: Sequence[str], window: int, shard_windows: int
) -> DataFrame:
    """Split each series into shards holding the ``times`` and scaled ``values`` of up to ``shard_windows`` windows.

    Window k covers points k to k + ``window`` - 1, and the window ending at the last point of a series is excluded.
    Consecutive shards overlap by ``window`` points, so the same rule applies per shard. A short series has one shard.
    """
    daily_df = points_df.groupBy(*keys, F.expr(f"{_DAY} AS day")).agg(
        F.expr("sort_array(collect_list(struct(time_tag, value))) AS points")
    )
    offsets_df = with_blockwise_windows(
        daily_df,
        keys,
        ["day"],
        "trunc(day, 'MONTH')",
        running={"stop": "array_size(points)"},
        totals={
            "length": ("sum", "array_size(points)"),
            "min_value": ("min", "array_min(points.value)"),
            "max_value": ("max", "array_max(points.value)"),
        },
    )
    # Each day covers offsets [start, stop) of its series and contributes a slice to every shard it overlaps.
    last_shard = f"greatest(length - {window} - 1, 0) DIV {shard_windows}"
    min_shard = f"greatest(start - {window}, 0) DIV {shard_windows}"
    max_shard = f"(stop - 1) DIV {shard_windows}"
    in_shard = f"start + index - shard * {shard_windows} BETWEEN 0 AND {shard_windows + window - 1}"
    return (
        offsets_df.selectExpr("*", "stop - array_size(points) AS start")
        .selectExpr(
            "*",
            f"explode(sequence({min_shard}, least({max_shard}, {last_shard}))) AS shard",
        )
        .selectExpr("*", f"filter(points, (point, index) -> {in_shard}) AS piece")
        .groupBy(*keys, "length", "min_value", "max_value", "shard")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(day, piece))).piece) AS points"
            )
        )
        .selectExpr(
            "* EXCEPT (points)",
            f"{last_shard} AS last_shard",
            "points.time_tag AS times",
            f"transform(points, point -> {scaled('point.value')}) AS values",
            "element_at(points, -1).value AS last_value",
        )
    )


def build_training_windows(
    points_df: DataFrame,
    keys: Sequence[str],
    window: int = 10,
    shard_windows: int = 4096,
) -> DataFrame:
    """Return one row per sliding window of scaled values, with its ``inputs``, ``target`` and ``target_time``."""
    windows_expr = f"""
        transform(slice(times, {window}, greatest(array_size(times) - {window}, 0)), (moment, start) -> named_struct(
            'window_no', CAST(shard * {shard_windows} + start AS INT),
            'target_time', moment,
            'inputs', slice(values, start + 1, {window - 1}),
            'target', values[start + {window - 1}]))
    """
    return split_into_shards(points_df, keys, window, shard_windows).selectExpr(
        *keys, f"inline({windows_expr})"
    )


def find_constant_runs(
    points_df: DataFrame, keys: Sequence[str], min_points: int
) -> DataFrame:
    """Find maximal runs of consecutive points with the same ``value``, of length at least ``max(min_points, 2)``."""
    lag_columns = {"before": "value", "before_time": "time_tag"}
    lagged_df = with_blockwise_windows(
        points_df,
        keys,
        ["time_tag"],
        _DAY,
        previous=lag_columns,
        running={"place": "1L"},
    )
    # Gaps and islands: ``place - repeat`` is constant within a run. Only the few repeated values need a second pass.
    repeats_df = with_blockwise_windows(
        lagged_df.filter("value = before"),
        keys,
        ["time_tag"],
        _DAY,
        running={"repeat": "1L"},
    )
    runs_df = repeats_df.groupBy(*keys, F.expr("place - repeat AS run"), "value").agg(
        F.expr("min(before_time) AS start_time"),
        F.expr("max(time_tag) AS end_time"),
        F.expr("count(*) + 1 AS points"),
    )
    return runs_df.filter(f"points >= {min_points}").drop("run")


def compute_cadence(points_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest and most frequent sampling intervals per series. The latest determines forecast timestamps."""
    lagged_df = with_blockwise_windows(
        points_df, keys, ["time_tag"], _DAY, previous={"earlier": "time_tag"}
    )
    gaps_df = lagged_df.groupBy(
        *keys, F.expr(f"{minutes_between('earlier', 'time_tag')} AS gap")
    ).agg(F.expr("count(*) AS uses"), F.expr("max(time_tag) AS last_used"))
    summary_df = gaps_df.groupBy(*keys).agg(
        F.expr("sum(uses) AS points"),
        F.expr("max(last_used) AS last_time"),
        F.expr("max_by(gap, last_used) AS last_gap_minutes"),
        F.expr(
            "min_by(gap, struct(-uses, gap)) FILTER (WHERE gap IS NOT NULL) AS usual_gap_minutes"
        ),
    )
    return summary_df.selectExpr(
        "*", "timestampadd(MINUTE, last_gap_minutes, last_time) AS next_time"
    )
