"""Weather star schema, with one fact row per station, minute and combination of sensor readings."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from skyledger.operators.star import TIME, Dimension, Period, Star, StarSchema
from skyledger.plans.weather.alignment import align_with_rejects
from skyledger.plans.weather.feeds import (
    FEEDS,
    ROUNDED_RULES,
    SNAPSHOT_COLUMNS,
    ReadingRules,
    clean_readings,
    get_feeds_for_series,
)
from skyledger.session import cached

# A sensor is absent when its first field is null; the fact row then has a null foreign key for it.
_sensor_dimension = partial(Dimension, optional=True, large=True)
MAG_SENSOR = _sensor_dimension(
    "dim_mag", "mag_id", dict.fromkeys(("bx_gsm", "by_gsm", "bz_gsm"), "DOUBLE")
)
PLASMA_SENSOR = _sensor_dimension(
    "dim_plasma",
    "plasma_id",
    {"density": "DOUBLE", "speed": "DOUBLE", "temperature": "BIGINT"},
)
MAGNETOMETER_SENSOR = _sensor_dimension(
    "dim_magnetometer",
    "magnetometer_id",
    dict.fromkeys(("he", "hp", "hn", "total"), "DOUBLE"),
)
PROTON_SENSOR = _sensor_dimension(
    "dim_proton", "proton_id", {"flux": "DOUBLE", "energy": "DOUBLE"}
)
SENSORS = (MAG_SENSOR, PLASMA_SENSOR, MAGNETOMETER_SENSOR, PROTON_SENSOR)
WEATHER_STAR = StarSchema(
    name="weather",
    fact_table="fact_weather",
    dimensions=(TIME, *SENSORS),
    period=Period("reading_date", "DATE", "to_date(minute_ts)"),
    locality="station_id",
    own_columns={"station_id": "BIGINT"},
)

_STORED_READING_COLUMNS = [name for sensor in SENSORS for name in sensor.key]

# Temperatures are stored as integers, rounded half away from zero.
_ROUNDED_TEMPERATURE_EXPR = "CAST(round(temperature) AS BIGINT) AS temperature"


def stage_snapshots(
    snapshots: DataFrame, rules: ReadingRules = ROUNDED_RULES
) -> DataFrame:
    """Return aligned rows with the star schema's reading columns, plus rejected entries with their ``reason``."""
    aligned_df = align_with_rejects(
        snapshots, [feed.only(*_STORED_READING_COLUMNS) for feed in FEEDS], rules
    )
    storage_exprs = _to_storage_exprs(_STORED_READING_COLUMNS)
    return aligned_df.selectExpr(
        *SNAPSHOT_COLUMNS,
        "time_tag AS minute_ts",
        *storage_exprs,
        "arrival",
        "reason",
        "payload",
    )


def upsert_sensor_dimension(
    snapshots: DataFrame, dimension: Dimension, output_dir: str
) -> DataFrame:
    """Upsert a single sensor dimension into ``output_dir`` and return it. Only that sensor's feed is read."""
    readings_df = clean_readings(snapshots, get_feeds_for_series(list(dimension.key)))
    return dimension.upsert(
        readings_df.selectExpr(*_to_storage_exprs(dimension.key)), output_dir
    )


def load_snapshots(
    snapshots: DataFrame, warehouse: str, rules: ReadingRules = ROUNDED_RULES
) -> Star:
    """Load weather snapshots into the star schema, quarantining entries without a valid time tag."""
    star = Star(snapshots.sparkSession, warehouse, WEATHER_STAR)
    with cached(WEATHER_STAR.with_ids(stage_snapshots(snapshots, rules))) as staged_df:
        star.load(
            staged_df.filter("reason IS NULL"),
            rejects=staged_df.filter("reason IS NOT NULL"),
        )
    return star


def read_weather_facts(star: Star) -> DataFrame:
    """Return the stored facts with their dimension values, excluding surrogate keys."""
    return star.view().selectExpr(
        "station_id", "minute_ts AS time_tag", *_STORED_READING_COLUMNS
    )


def _to_storage_exprs(columns: Iterable[str]) -> list[str]:
    return [
        _ROUNDED_TEMPERATURE_EXPR if name == "temperature" else name for name in columns
    ]
