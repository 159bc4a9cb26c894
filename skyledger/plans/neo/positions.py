"""Compute asteroid positions from the orbital elements of their current catalogue records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import to_double
from skyledger.functions.times import determination_time, julian_date, timestamp_literal
from skyledger.operators.frames import with_columns_no_pushdown
from skyledger.operators.orbits import (
    EARTH_MU,
    SUN_MU,
    mean_from_true_anomaly,
    with_ellipse,
    with_position,
)
from skyledger.plans.neo.catalogue import current_records

_ELEMENTS = (
    "semi_major_axis",
    "eccentricity",
    "inclination",
    "ascending_node_longitude",
    "perihelion_argument",
    "mean_anomaly",
    "epoch_osculation",
)

# Mean orbital elements of the Earth-Moon barycentre at epoch J2000, in catalogue units. The semi-major axis is chosen
# to give a period of one sidereal year using only the Sun's mass, so the position does not drift from year to year.
_EARTH_ELEMENTS = {
    "semi_major_axis": 0.99999903,
    "eccentricity": 0.01671123,
    "inclination": 0.0,
    "ascending_node_longitude": 0.0,
    "perihelion_argument": 102.93768193,
    "mean_anomaly": -2.47311027,
    "epoch_osculation": 2451545.0,
}


def solar_positions(records: DataFrame, at: datetime) -> DataFrame:
    """Return each asteroid's heliocentric position in km at ``at``, or null for open or incomplete orbits."""
    orbits = with_ellipse(_current_elements(records), SUN_MU)
    return _with_position_at(orbits, timestamp_literal(at)).selectExpr(
        "name", "record_id", "x_km", "y_km", "z_km"
    )


def daily_ephemeris(records: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the heliocentric position and distance at the start of each day, skipping asteroids with no position."""
    return _with_daily_positions(
        _current_elements(records), start_date, end_date
    ).selectExpr(
        "name",
        "day",
        "x_km",
        "y_km",
        "z_km",
        "sqrt(x_km * x_km + y_km * y_km + z_km * z_km) AS sun_km",
    )


def nearest_to_earth(
    records: DataFrame, start_date: date, end_date: date, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` asteroids closest to the Earth on each day.

    All orbits are modelled as unperturbed ellipses, so the Earth's position is accurate to about 100,000 km in this
    century. This is sufficient for selecting observation targets, but not for assessing impact risk.
    """
    element_exprs = (f"{value}D AS {name}" for name, value in _EARTH_ELEMENTS.items())
    earth_elements = records.sparkSession.range(1).selectExpr(*element_exprs)
    earth_positions = _with_daily_positions(
        earth_elements, start_date, end_date
    ).selectExpr("day", "x_km AS earth_x", "y_km AS earth_y")
    # Broadcast the Earth positions: they have one row per day regardless of catalogue size.
    joined = daily_ephemeris(records, start_date, end_date).join(
        F.broadcast(earth_positions), "day"
    )
    distances = joined.selectExpr(
        "day", "name", "hypot(hypot(x_km - earth_x, y_km - earth_y), z_km) AS earth_km"
    )
    rank_expr = "row_number() OVER (PARTITION BY day ORDER BY earth_km, name) AS place"
    return distances.selectExpr("day", rank_expr, "name", "earth_km").filter(
        f"place <= {top_n}"
    )


def earth_centred_positions(records: DataFrame, at: datetime) -> DataFrame:
    """Return positions using the legacy report convention. For comparison only; they are not physically meaningful.

    The elements are treated as a geocentric orbit and the mean anomaly as a true anomaly. Elapsed time is measured
    from the orbit determination date instead of the epoch.
    """
    elements = _current_elements(
        records, determined="orbital_data.orbit_determination_date"
    )
    elapsed_expr = f"unix_seconds({timestamp_literal(at)}) - unix_seconds({determination_time('determined')})"
    orbits = with_ellipse(
        elements.selectExpr("*", f"{elapsed_expr} AS elapsed_seconds"), EARTH_MU
    )
    positions = with_position(
        orbits, mean_from_true_anomaly("radians(mean_anomaly)"), "elapsed_seconds"
    )
    return positions.selectExpr("name", "elapsed_seconds", "x_km", "y_km", "z_km")


def _current_elements(records: DataFrame, **fields: str) -> DataFrame:
    raw_elements_expr = (
        f"array({', '.join(f'orbital_data.{name}' for name in _ELEMENTS)})"
    )
    current = current_records(records, texts=raw_elements_expr, **fields)
    parsed = with_columns_no_pushdown(
        current, numbers=f"transform(texts, text -> {to_double('text')})"
    )
    element_exprs = (
        f"numbers[{index}] AS {name}" for index, name in enumerate(_ELEMENTS)
    )
    return parsed.selectExpr("* EXCEPT (texts, numbers)", *element_exprs)


def _with_daily_positions(
    elements: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    orbits = with_ellipse(elements, SUN_MU)
    valid_orbits = orbits.filter(
        "ellipse IS NOT NULL AND mean_anomaly IS NOT NULL AND epoch_osculation IS NOT NULL"
    )
    daily_orbits = valid_orbits.selectExpr(
        "*",
        f"explode(sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)) AS day",
    )
    return _with_position_at(daily_orbits, "CAST(day AS TIMESTAMP)")


def _with_position_at(orbits: DataFrame, timestamp_expr: str) -> DataFrame:
    return with_position(
        orbits,
        "radians(mean_anomaly)",
        f"(({julian_date(timestamp_expr)} - epoch_osculation) * 86400D)",
    )
