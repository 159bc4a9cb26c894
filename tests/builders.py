"""Builders for small test inputs. All names, URLs and text are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.schemas import TABLE_SCHEMAS

START = datetime(2025, 1, 1, tzinfo=timezone.utc)

MAG_HEADER = ["time_tag", "bx_gsm", "by_gsm", "bz_gsm", "lon_gsm", "lat_gsm", "bt"]
PLASMA_HEADER = ["time_tag", "density", "speed", "temperature"]

LEXICON = [
    {"word": "good", "polarity": 0.7, "intensity": 1.0, "is_modifier": False},
    {"word": "bad", "polarity": -0.9, "intensity": 1.0, "is_modifier": False},
    {"word": "very", "polarity": 0.2, "intensity": 1.3, "is_modifier": True},
]


def hours(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after the start of 2025."""
    return START + timedelta(hours=offset)


def tag(minute: int) -> str:
    """Return the ``time_tag`` string for a minute offset from the start of 2025."""
    return f"{START + timedelta(minutes=minute):%Y-%m-%d %H:%M}:00.000"


def make_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def add_input_file(data_dir: Path, name: str, rows: Sequence[dict]) -> None:
    """Append ``rows`` to an input table as a Parquet file with the latest modification time."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"delivery-{file_index}.parquet"
    pq.write_table(_to_arrow_table(name, rows), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)


def bounds(low: str | None, high: str | None) -> dict:
    """Build the estimated diameter range for one unit of measurement."""
    return {"estimated_diameter_min": low, "estimated_diameter_max": high}


def make_approach(time: str | None, kilometers: str | None = "9000000.5") -> dict:
    """Build a close approach record."""
    return {
        "close_approach_date_full": time,
        "miss_distance": {"kilometers": kilometers},
    }


def orbit_class(
    class_type: str | None = "APO",
    description: str | None = "Crosses",
    class_range: str | None = "a > 1",
) -> dict:
    """Build an orbit class record."""
    return {
        "orbit_class_type": class_type,
        "orbit_class_description": description,
        "orbit_class_range": class_range,
    }


def make_orbit(**overrides: Any) -> dict:
    """Build valid orbital data, last observed two days before the start of 2025."""
    return {
        "last_observation_date": "2024-12-30",
        "orbit_determination_date": "2024-12-16 06:00:00",
        "data_arc_in_days": "400",
        "minimum_orbit_intersection": ".02",
        "epoch_osculation": "2460200.5",
        "eccentricity": ".5",
        "semi_major_axis": "1.6",
        "inclination": "10",
        "ascending_node_longitude": "80",
        "orbital_period": "739.2",
        "perihelion_distance": ".8",
        "perihelion_argument": "120",
        "mean_anomaly": "45",
        "mean_motion": ".487",
        "orbit_class": orbit_class(),
        **overrides,
    }


def asteroid(name: str | None = "Sample", **overrides: Any) -> dict:
    """Build a valid asteroid payload in the catalogue API format."""
    return {
        "name": name,
        "absolute_magnitude_h": "19.5",
        "is_potentially_hazardous_asteroid": True,
        "is_sentry_object": False,
        "estimated_diameter": {
            "kilometers": bounds("0.2", "0.6"),
            "meters": bounds("200", "600"),
            "miles": bounds("0.124", "0.372"),
            "feet": bounds("656", "1968"),
        },
        "close_approach_data": [
            make_approach("1900-Jun-01 00:15"),
            make_approach("2031-Nov-15 10:30", "4000000"),
        ],
        "orbital_data": make_orbit(),
        **overrides,
    }


def record(
    record_id: int, name: str | None = "Sample", hour: float = 0, **overrides: Any
) -> dict:
    """Build a ``neo_records`` row."""
    return {
        "record_id": record_id,
        "fetched_at": hours(hour),
        **asteroid(name, **overrides),
    }


def make_story(title: str | None = "Launch", **overrides: Any) -> dict:
    """Build a valid news item payload in the news API format."""
    return {
        "title": title,
        "url": "https://example.org/1",
        "image_url": "https://example.org/1.png",
        "news_site": "Site A",
        "summary": "A good flight.",
        "published_at": "2024-12-31T14:00:05Z",
        **overrides,
    }


def entry(
    entry_id: int, title: str | None = "Launch", hour: float = 0, **overrides: Any
) -> dict:
    """Build a ``news_items`` row."""
    return {
        "entry_id": entry_id,
        "fetched_at": hours(hour),
        "category": "articles",
        **make_story(title, **overrides),
    }


def proton(minute: int, flux: str | None, energy: str | None = ">=10 MeV") -> dict:
    """Build a proton flux reading."""
    return {"time_tag": tag(minute), "flux": flux, "energy": energy}


def feeds(minutes: Sequence[int], value: str = "1.5") -> dict:
    """Build all four weather feeds for the given minutes, with every reading set to ``value``."""
    return {
        "mag": [MAG_HEADER, *([tag(minute), *[value] * 6] for minute in minutes)],
        "plasma": [PLASMA_HEADER, *([tag(minute), *[value] * 3] for minute in minutes)],
        "magnetometers": [
            {
                "time_tag": tag(minute),
                **dict.fromkeys(("he", "hp", "hn", "total"), value),
            }
            for minute in minutes
        ],
        "protons": [proton(minute, value) for minute in minutes],
    }


def make_snapshot(
    snapshot_id: int, station_id: int = 1, hour: float = 12, **feed_data: Any
) -> dict:
    """Build a ``weather_snapshots`` row. Omitted feeds are null."""
    return {
        "snapshot_id": snapshot_id,
        "station_id": station_id,
        "fetched_at": hours(hour),
        **feed_data,
    }


def to_response_body(content: Any) -> str | None:
    """Serialize ``content`` as indented JSON with the API's magnetometer key casing. Strings and None pass through."""
    if content is None or isinstance(content, str):
        return content
    text = json.dumps(content, indent=2)
    for name in ("he", "hp", "hn"):
        text = text.replace(f'"{name}":', f'"{name.title()}":')
    return text


def make_lake_file(
    file_id: int, dataset: str, content: Any, hour: float = 0, **overrides: Any
) -> dict:
    """Build a ``lake_files`` row."""
    metadata = {
        "file_id": file_id,
        "collector_id": 1,
        "dataset": dataset,
        "file_name": f"{dataset}-{file_id}.json",
    }
    return {
        **metadata,
        "fetched_at": hours(hour),
        "body": to_response_body(content),
        **overrides,
    }


def response(
    response_id: int, content: Any, hour: float = 0, **request_fields: Any
) -> dict:
    """Build a response log row. Defaults to HTTP 200 in a run at the start of 2025."""
    response_fields = {
        "fetched_at": hours(hour),
        "http_status": 200,
        "body": to_response_body(content),
    }
    return {
        "response_id": response_id,
        "run_at": START,
        **response_fields,
        **request_fields,
    }


def make_catalogue_page(total_pages: Any, *asteroids: Any) -> dict:
    """Build the response body for a catalogue page."""
    return {"page": {"total_pages": total_pages}, "near_earth_objects": list(asteroids)}


def make_news_page(
    response_id: int, url: str, next_url: str | None, *items: Any, **overrides: Any
) -> dict:
    """Build a ``news_pages`` row. The URL ``first`` marks the start of a pagination chain."""
    request_fields = {
        "run_id": 1,
        "category": "articles",
        "page_url": url,
        "is_first": url == "first",
        **overrides,
    }
    return response(
        response_id, {"next": next_url, "results": list(items)}, **request_fields
    )


def make_weather_run(
    first_id: int, station_id: int, hour: float, bodies: dict
) -> list[dict]:
    """Build the ``weather_responses`` rows for one run from a mapping of feed name to response body."""
    return [
        response(
            first_id + index,
            body,
            hour,
            station_id=station_id,
            run_at=hours(hour),
            feed=feed,
        )
        for index, (feed, body) in enumerate(bodies.items())
    ]


def _to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )
