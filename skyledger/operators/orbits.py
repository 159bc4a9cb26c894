"""Two-body propagation of elliptic orbits using Spark SQL codegen, with no runtime loops or Python UDFs.

Intermediate values are aliased so that Spark computes them once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.frames import to_select_exprs

# The astronomical unit in km, and the gravitational parameters of the Sun and the Earth in km^3/s^2.
AU_KM = 149597870.7
SUN_MU = 1.32712442099e11
EARTH_MU = 398600.4418

# The closed-form estimate is accurate to four digits, and each Newton step doubles that.
_NEWTON_STEPS = 3


def with_ellipse(orbits_df: DataFrame, mu: float) -> DataFrame:
    """Add an ``ellipse`` struct of time-invariant orbit parameters. It is null for open orbits.

    Reads ``semi_major_axis`` (AU), ``eccentricity``, and ``inclination``, ``ascending_node_longitude`` and
    ``perihelion_argument`` (degrees). ``p`` and ``q`` are the unit vectors along the major and minor axes.
    """
    node = "radians(ascending_node_longitude)"
    arg_perihelion = "radians(perihelion_argument)"
    inclination = "radians(inclination)"
    semi_major_km = f"(semi_major_axis * {AU_KM}D)"
    ellipse_expr = f"""
        named_struct(
            'e', eccentricity,
            'major_km', {semi_major_km},
            'minor_km', {semi_major_km} * sqrt((1 - eccentricity) * (1 + eccentricity)),
            'radians_per_second', sqrt({mu}D / {semi_major_km}) / {semi_major_km},
            'px', cos({node}) * cos({arg_perihelion}) - sin({node}) * sin({arg_perihelion}) * cos({inclination}),
            'py', sin({node}) * cos({arg_perihelion}) + cos({node}) * sin({arg_perihelion}) * cos({inclination}),
            'pz', sin({arg_perihelion}) * sin({inclination}),
            'qx', -cos({node}) * sin({arg_perihelion}) - sin({node}) * cos({arg_perihelion}) * cos({inclination}),
            'qy', -sin({node}) * sin({arg_perihelion}) + cos({node}) * cos({arg_perihelion}) * cos({inclination}),
            'qz', cos({arg_perihelion}) * sin({inclination}))
    """
    is_ellipse = f"eccentricity >= 0 AND eccentricity < 1 AND semi_major_axis > 0 AND isnotnull({node} + {arg_perihelion} + {inclination})"
    return orbits_df.selectExpr(
        "*", f"IF({is_ellipse}, {ellipse_expr}, NULL) AS ellipse"
    )


def mean_from_true_anomaly(true_anomaly: str) -> str:
    """Return a SQL expression that converts a true anomaly on ``ellipse`` to a mean anomaly, in radians."""
    half_angle = f"{true_anomaly} / 2"
    eccentric_anomaly = f"2 * atan2(sqrt(1 - ellipse.e) * sin({half_angle}), sqrt(1 + ellipse.e) * cos({half_angle}))"
    return f"({eccentric_anomaly} - ellipse.e * sin({eccentric_anomaly}))"


def with_position(
    orbits_df: DataFrame, initial_mean_anomaly: str, elapsed_seconds: str
) -> DataFrame:
    """Add ``x_km``, ``y_km`` and ``z_km`` by propagating ``ellipse`` from ``initial_mean_anomaly`` (radians).

    Kepler's equation is solved from the cubic estimate in F. L. Markley, "Kepler Equation Solver" (1995), whose
    notation is used here.
    """
    solver_exprs = {
        "k_e": "ellipse.e",
        "k_angle": f"{initial_mean_anomaly} + ellipse.radians_per_second * {elapsed_seconds}",
        "k_m": "atan2(sin(k_angle), cos(k_angle))",
        "k_alpha": "(3 * pi() * pi() + 1.6D * pi() * (pi() - abs(k_m)) / (1 + k_e)) / (pi() * pi() - 6)",
        "k_d": "3 * (1 - k_e) + k_alpha * k_e",
        "k_q": "2 * k_alpha * k_d * (1 - k_e) - k_m * k_m",
        "k_r": "3 * k_alpha * k_d * (k_d - 1 + k_e) * k_m + k_m * k_m * k_m",
        "k_w": "pow(abs(k_r) + sqrt(k_q * k_q * k_q + k_r * k_r), 2D / 3)",
        "k_0": "(2 * k_r * k_w / (k_w * k_w + k_w * k_q + k_q * k_q) + k_m) / k_d",
    }
    for step in range(_NEWTON_STEPS):
        estimate = f"k_{step}"
        solver_exprs[f"k_{step + 1}"] = (
            f"{estimate} - ({estimate} - k_e * sin({estimate}) - k_m) / (1 - k_e * cos({estimate}))"
        )
    solver_exprs["k_along"] = f"ellipse.major_km * (cos(k_{_NEWTON_STEPS}) - k_e)"
    solver_exprs["k_across"] = f"ellipse.minor_km * sin(k_{_NEWTON_STEPS})"
    position_exprs = {
        f"{axis}_km": f"k_along * ellipse.p{axis} + k_across * ellipse.q{axis}"
        for axis in "xyz"
    }
    return orbits_df.selectExpr("*", *to_select_exprs(solver_exprs)).selectExpr(
        *orbits_df.columns, *to_select_exprs(position_exprs)
    )
