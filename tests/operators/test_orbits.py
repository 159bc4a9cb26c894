"""Tests for elliptical orbit positions against a bisection solver and known values."""

import math
from datetime import date

import numpy as np
import pytest

from skyledger.operators.orbits import (
    AU_KM,
    SUN_MU,
    mean_from_true_anomaly,
    with_ellipse,
    with_position,
)
from skyledger.plans.neo.positions import nearest_to_earth
from tests.builders import make_df, make_orbit, record, table
from tests.comparison import rows


def compute_positions(spark, cases, start="anomaly", elapsed="0D"):
    """Compute x and y in AU for each (eccentricity, anomaly) pair, with zero inclination and a 1 AU semi-major axis."""
    orbits_df = make_df(spark, "eccentricity DOUBLE, anomaly DOUBLE", cases).selectExpr(
        "*",
        "1D AS semi_major_axis",
        "0D AS inclination",
        "0D AS ascending_node_longitude",
        "0D AS perihelion_argument",
    )
    positions_df = with_position(with_ellipse(orbits_df, SUN_MU), start, elapsed)
    return rows(
        positions_df.selectExpr(
            "eccentricity", "anomaly", f"x_km / {AU_KM}", f"y_km / {AU_KM}"
        )
    )


def solve_kepler_by_bisection(eccentricity, mean_anomaly):
    low, high = mean_anomaly - 1, mean_anomaly + 1
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if mid - eccentricity * math.sin(mid) < mean_anomaly
            else (low, mid)
        )
    return low


def test_keplers_equation_is_solved_for_all_eccentricities(spark):
    anomalies = [
        0.0,
        1e-9,
        1e-4,
        -1e-3,
        math.pi,
        -math.pi,
        100.0,
        *np.linspace(-7, 7, 57).tolist(),
    ]
    cases = [
        (e, anomaly)
        for e in (0.0, 0.1, 0.5, 0.9, 0.99, 0.999999)
        for anomaly in anomalies
    ]
    for e, anomaly, x, y in compute_positions(spark, cases):
        eccentric_anomaly = solve_kepler_by_bisection(e, anomaly)
        assert (x, y) == pytest.approx(
            (
                math.cos(eccentric_anomaly) - e,
                math.sqrt(1 - e * e) * math.sin(eccentric_anomaly),
            ),
            abs=1e-12,
        )


def test_known_position_repeats_after_one_period(spark):
    for elapsed in ("0D", "2 * pi() / ellipse.radians_per_second"):
        assert compute_positions(spark, [(0.5, 1.0)], elapsed=elapsed)[0][
            2:
        ] == pytest.approx((-0.427967, 0.863776), abs=1e-6)


def test_true_anomaly_equals_angle_from_focus(spark):
    cases = [(0.7, angle) for angle in (-3.0, 0.0, 1.0, 3.0)]
    for _, angle, x, y in compute_positions(
        spark, cases, start=mean_from_true_anomaly("anomaly")
    ):
        assert math.atan2(y, x) == pytest.approx(angle)


def test_open_and_incomplete_orbits_have_null_position(spark):
    positions = compute_positions(
        spark, [(1.0, 1.0), (-1.0, 1.0), (None, 1.0), (0.5, None)]
    )
    assert {row[2:] for row in positions} == {(None, None)}


def test_earth_position_matches_known_value_on_equinox_day(spark):
    # Nine hours before the March equinox of 2025, the Earth was 0.9958 AU from the Sun at J2000 longitude 179.28.
    circular_elements = dict.fromkeys(
        (
            "eccentricity",
            "inclination",
            "ascending_node_longitude",
            "perihelion_argument",
        ),
        "0",
    )
    reference_orbit = make_orbit(
        **circular_elements,
        semi_major_axis="0.9958",
        mean_anomaly="179.28",
        epoch_osculation="2460754.5",
    )
    day = date(2025, 3, 20)
    nearest_df = nearest_to_earth(
        table(spark, "neo_records", [record(1, orbital_data=reference_orbit)]), day, day
    )
    assert nearest_df.first().earth_km < 40_000
