"""Streaming jobs for ``weather_snapshots``. Each stores its output table and checkpoint in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.keys import ARRIVAL_TYPE, arrival, surrogate_key
from skyledger.plans.weather.feeds import (
    FEEDS,
    SERIES,
    clean_readings,
    get_feeds_for_series,
)
from skyledger.plans.weather.reports import (
    STORM_FLUX_THRESHOLD,
    extract_storm_band_readings,
)
from skyledger.plans.weather.series import SERIES_KEY, unpivot_series
from skyledger.session import cached
from skyledger.sources.stored import InsertOnlyTable, MergeTable
from skyledger.streaming.runner import process_available_batches

# A snapshot covers the last 24 hours. Much older entries are corrections, which the star schema loads handle.
MAX_AGE_HOURS = 26

_READING = {
    "station_id": "BIGINT",
    "feed": "STRING",
    "time_tag": "TIMESTAMP",
    **{name: "DOUBLE" for feed in FEEDS for name in feed.fields},
}


def deduplicate_readings(snapshots: DataFrame, folder: str) -> DataFrame:
    """Append each distinct reading once, however late its snapshot arrives, and return all stored readings.

    The stream is stateless: each micro-batch is deduplicated against only the date partitions that it covers.
    """
    columns = {"reading_id": "BINARY", **_READING, "reading_date": "DATE"}
    key = ["reading_id", "feed"]
    table = InsertOnlyTable(
        snapshots.sparkSession,
        f"{folder}/readings",
        columns,
        key,
        partition="reading_date",
    )

    def append_batch(batch: DataFrame) -> None:
        reading_id = f"{surrogate_key(*_READING)} AS reading_id"
        keyed = _get_recent_readings(batch).selectExpr(
            *_READING, reading_id, "to_date(time_tag) AS reading_date"
        )
        with cached(keyed) as readings:
            table.upsert(readings)

    process_available_batches(snapshots, f"{folder}/checkpoint", append_batch)
    return table.read().selectExpr(*_READING)


def latest_readings(snapshots: DataFrame, folder: str) -> DataFrame:
    """Maintain the latest reading for each station and series. Late data never overwrites a newer reading."""
    reading_type = f"STRUCT<time_tag TIMESTAMP, arrival {ARRIVAL_TYPE}, value DOUBLE>"
    columns = {"station_id": "BIGINT", "series": "STRING", "newest": reading_type}
    latest_table = MergeTable(
        snapshots.sparkSession,
        f"{folder}/board",
        columns,
        SERIES_KEY,
        {"newest": "max(newest)"},
    )
    readings = clean_readings(snapshots, get_feeds_for_series(SERIES))
    points = unpivot_series(
        readings,
        ["station_id", "time_tag", f"{arrival('snapshot_id', 'pos')} AS arrival"],
    )
    candidates = points.selectExpr(
        *SERIES_KEY, "struct(time_tag, arrival, value) AS newest"
    )
    process_available_batches(candidates, f"{folder}/checkpoint", latest_table.upsert)
    return latest_table.read().selectExpr(
        *SERIES_KEY,
        "newest.time_tag",
        "newest.value",
        "newest.arrival.origin_id AS snapshot_id",
    )


def radiation_alerts(
    snapshots: DataFrame, folder: str, min_flux: float = STORM_FLUX_THRESHOLD
) -> DataFrame:
    """Maintain one alert for each station and hour in which the storm band flux reached ``min_flux``.

    Each hour's high-flux minutes are stored as a bitmask, so overlapping snapshots never double-count a minute.
    """
    alerts_table = MergeTable(
        snapshots.sparkSession,
        f"{folder}/alerts",
        columns={
            "station_id": "BIGINT",
            "hour_start": "TIMESTAMP",
            "minute_bits": "BIGINT",
            "first_time": "TIMESTAMP",
            "peak_flux": "DOUBLE",
            "first_seen": "TIMESTAMP",
        },
        key=["station_id", "hour_start"],
        rules={
            "minute_bits": "bit_or(minute_bits)",
            "first_time": "min(first_time)",
            "peak_flux": "max(peak_flux)",
            "first_seen": "min(first_seen)",
        },
    )
    high_flux_readings = (
        extract_storm_band_readings(snapshots)
        .filter(f"flux >= {min_flux}D")
        .selectExpr(
            "station_id",
            "date_trunc('HOUR', time_tag) AS hour_start",
            "shiftleft(1L, minute(time_tag)) AS minute_bits",
            "time_tag AS first_time",
            "flux AS peak_flux",
            "fetched_at AS first_seen",
        )
    )
    process_available_batches(
        high_flux_readings, f"{folder}/checkpoint", alerts_table.upsert
    )
    high_minutes = "CAST(bit_count(minute_bits) AS BIGINT) AS high_minutes"
    return alerts_table.read().selectExpr(
        "station_id",
        "hour_start",
        high_minutes,
        "first_time",
        "peak_flux",
        "first_seen",
    )


def _get_recent_readings(snapshots: DataFrame) -> DataFrame:
    return clean_readings(snapshots).filter(
        f"time_tag >= fetched_at - INTERVAL {MAX_AGE_HOURS} HOURS"
    )
