"""Chart data, feed health and radiation storm reports. Each takes ``weather_snapshots`` rows as input."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_double
from skyledger.functions.times import minutes_between
from skyledger.operators.sequences import with_blockwise_windows
from skyledger.plans.weather.alignment import align_on_minute
from skyledger.plans.weather.feeds import (
    FEEDS,
    MAG,
    MAGNETOMETERS,
    PLASMA,
    PROTONS,
    SNAPSHOT_COLUMNS,
    Feed,
    clean_readings,
    explode_feed_entries,
)
from skyledger.plans.weather.series import unpivot_series

# The series plotted in each of the three standard charts.
CHARTS = {
    "magnetic_field": MAG.only("bx_gsm", "by_gsm", "bz_gsm"),
    "plasma": PLASMA.only("density", "speed"),
    "magnetometer": MAGNETOMETERS,
}

# A radiation storm is active while the flux in this band is at or above the threshold, in particle flux units.
STORM_BAND = ">=10 MeV"
STORM_FLUX_THRESHOLD = 10.0

# The field that must be non-null for a sensor to count as present.
_SENSOR_PRESENCE_FIELDS = {
    "mag": "bx_gsm",
    "plasma": "density",
    "magnetometer": "he",
    "proton": "flux",
}

_DAY_EXPR = "to_date(time_tag)"


def build_chart_series(
    snapshots: DataFrame, charts: Mapping[str, Feed] = CHARTS
) -> DataFrame:
    """Return each chart's distinct data points, using only entries in which all of its series are non-null."""

    def build_chart_points(chart: str, feed: Feed) -> DataFrame:
        is_complete = " AND ".join(f"{name} IS NOT NULL" for name in feed.fields)
        # A filter would be pushed down and parse every reading twice; mask with nulls, which the unpivot drops.
        masked_exprs = (
            f"IF({is_complete}, {name}, NULL) AS {name}" for name in feed.fields
        )
        readings_df = clean_readings(snapshots, [feed]).selectExpr(
            "station_id", "time_tag", *masked_exprs
        )
        return unpivot_series(
            readings_df, ["station_id", f"'{chart}' AS chart", "time_tag"], feed.fields
        )

    points_df = reduce(
        DataFrame.union,
        (build_chart_points(chart, feed) for chart, feed in charts.items()),
    )
    return points_df.selectExpr(
        "station_id", "chart", "series", "time_tag", "value"
    ).distinct()


def proton_band_series(snapshots: DataFrame, min_rows: int = 3) -> DataFrame:
    """Return the flux time series for each energy band with at least ``min_rows`` aligned rows in its snapshot."""
    aligned_df = align_on_minute(
        snapshots, [feed.only(*PROTONS.fields) for feed in FEEDS]
    )
    # Each window partition is bounded by one input row, regardless of how many snapshots a station has.
    band_window = "PARTITION BY snapshot_id, energy ORDER BY time_tag, flux"
    numbered_df = aligned_df.filter(
        "energy IS NOT NULL AND flux IS NOT NULL"
    ).selectExpr(
        "snapshot_id",
        "energy",
        f"row_number() OVER ({band_window}) AS seq",
        "station_id",
        "time_tag",
        "flux",
        f"count(*) OVER ({band_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS band_rows",
    )
    return numbered_df.filter(f"band_rows >= {min_rows}")


def compute_sensor_coverage(snapshots: DataFrame) -> DataFrame:
    """Count the minutes per station and day with any entry, with data from each sensor, and with all four."""
    presence_fields = list(_SENSOR_PRESENCE_FIELDS.values())
    presence_df = (
        clean_readings(snapshots, [feed.only(*presence_fields) for feed in FEEDS])
        .groupBy("station_id", "time_tag")
        .agg(
            *(
                F.expr(f"bool_or({field} IS NOT NULL) AS {sensor}")
                for sensor, field in _SENSOR_PRESENCE_FIELDS.items()
            )
        )
    )
    return presence_df.groupBy("station_id", F.expr(f"{_DAY_EXPR} AS day")).agg(
        F.expr("count(*) AS minutes"),
        *(
            F.expr(f"count_if({sensor}) AS {sensor}_minutes")
            for sensor in _SENSOR_PRESENCE_FIELDS
        ),
        F.expr(
            f"count_if({' AND '.join(_SENSOR_PRESENCE_FIELDS)}) AS complete_minutes"
        ),
    )


def extract_feed_minutes(snapshots: DataFrame) -> DataFrame:
    """Return ``station_id``, ``feed`` and ``time_tag`` for every entry with a valid time tag, including duplicates."""
    return clean_readings(snapshots, [feed.only() for feed in FEEDS]).selectExpr(
        "station_id", "feed", "time_tag"
    )


def find_feed_gaps(snapshots: DataFrame) -> DataFrame:
    """Find consecutive timestamps per station and feed that are further apart than the feed's sampling interval."""
    minutes_df = extract_feed_minutes(snapshots).distinct()
    lagged_df = with_blockwise_windows(
        minutes_df,
        ["station_id", "feed"],
        ["time_tag"],
        _DAY_EXPR,
        previous={"last_before": "time_tag"},
    )
    return lagged_df.selectExpr(
        "station_id",
        "feed",
        "last_before",
        "time_tag AS first_after",
        f"{minutes_between('last_before', 'time_tag')} AS gap_minutes",
    ).filter(f"gap_minutes > IF(feed = '{PROTONS.name}', 5, 1)")


def extract_storm_band_readings(snapshots: DataFrame) -> DataFrame:
    """Return every unrounded storm band ``flux`` with its minute and arrival order columns, including duplicates."""
    entries_df = explode_feed_entries(snapshots, PROTONS).filter(
        f"energy = '{STORM_BAND}' AND time_tag IS NOT NULL"
    )
    readings_df = entries_df.selectExpr(
        *SNAPSHOT_COLUMNS, "pos", "time_tag", f"{to_double('flux')} AS flux"
    )
    return readings_df.filter("flux IS NOT NULL")


def find_storm_episodes(
    snapshots: DataFrame,
    min_flux: float = STORM_FLUX_THRESHOLD,
    max_gap_minutes: int = 30,
) -> DataFrame:
    """Find each station's maximal runs of readings at or above ``min_flux`` and at most ``max_gap_minutes`` apart."""
    latest_df = (
        extract_storm_band_readings(snapshots)
        .groupBy("station_id", "time_tag")
        .agg(F.expr("max_by(flux, struct(fetched_at, snapshot_id, pos)) AS flux"))
    )
    is_high_flux = f"flux >= {min_flux}D"
    high_flux_df = with_blockwise_windows(
        latest_df,
        ["station_id"],
        ["time_tag"],
        _DAY_EXPR,
        previous={"last_high": f"IF({is_high_flux}, time_tag, NULL)"},
    ).filter(is_high_flux)
    episode_start_flag = (
        f"IF({minutes_between('last_high', 'time_tag')} <= {max_gap_minutes}, 0L, 1L)"
    )
    sessionized_df = with_blockwise_windows(
        high_flux_df,
        ["station_id"],
        ["time_tag"],
        _DAY_EXPR,
        running={"episode": episode_start_flag},
    )
    episodes_df = sessionized_df.groupBy("station_id", "episode").agg(
        F.expr("min(time_tag) AS start_time"),
        F.expr("max(time_tag) AS end_time"),
        F.expr("count(*) AS readings"),
        F.expr("max(flux) AS peak_flux"),
        F.expr("min(struct(-flux AS rank, time_tag)).time_tag AS peak_time"),
    )
    return episodes_df.drop("episode")
