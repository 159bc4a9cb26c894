"""DuckDB SQL that computes the threat features from the input tables."""

from skyledger.functions.duckdb_sql import number
from skyledger.plans.neo.duckdb_sql import CURRENT_RECORDS


def _number_or_zero(expr: str) -> str:
    return number(f"coalesce({expr}, '0')")


THREAT_FEATURES = f"""
    SELECT name, {number("orbital_data.eccentricity")} AS eccentricity,
        {number("orbital_data.semi_major_axis")} AS semi_major_axis,
        {number("orbital_data.inclination")} AS inclination,
        {_number_or_zero("orbital_data.perihelion_distance")} * {_number_or_zero("orbital_data.mean_motion")} AS velocity,
        {_number_or_zero("close_approach_data[1].miss_distance.kilometers")} AS distance_from_earth,
        flagged::INT AS threat_level,
        eccentricity + semi_major_axis + inclination + velocity + distance_from_earth IS NOT NULL AS complete
    FROM ({CURRENT_RECORDS})
"""
