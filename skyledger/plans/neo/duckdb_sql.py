"""DuckDB reference SQL for the expected results of the asteroid queries over the input tables."""

from skyledger.functions.duckdb_sql import (
    approach_time,
    to_decimal,
    determination_time,
    junk,
    number,
    to_utc,
)
from skyledger.schemas import ORBITAL_NUMERIC_FIELDS

_UNITS = {
    "kilometer": "kilometers",
    "meter": "meters",
    "miles": "miles",
    "feet": "feet",
}
_BOUNDS = {
    column: [
        f"estimated_diameter.{unit}.estimated_diameter_{suffix}"
        for suffix in ("min", "max")
    ]
    for column, unit in _UNITS.items()
}
_ALL_BOUNDS = [bound for pair in _BOUNDS.values() for bound in pair]
_ARC = "orbital_data.data_arc_in_days"
_DETERMINATION_DATE = "orbital_data.orbit_determination_date"
_CLASS = "orbital_data.orbit_class.orbit_class"
_DETAIL_COLUMNS = ", ".join(
    (
        "is_potentially_hazardous",
        "is_sentry_object",
        "arc_in_days",
        *ORBITAL_NUMERIC_FIELDS,
        "orbit_determination_date",
    )
)


def validated_records(records_sql: str, scheduled: bool = False) -> str:
    """Build SQL for each record's warehouse values and reject ``reason``. The input needs an ``arrival`` column."""

    def with_default(expression: str, default: str = "0") -> str:
        return expression if scheduled else f"coalesce({expression}, {default})"

    def class_field_expr(field: str) -> str:
        has_class = (
            f"coalesce({_CLASS}_type, {_CLASS}_description, {_CLASS}_range) IS NOT NULL"
        )
        return f"CASE WHEN {has_class} THEN coalesce({_CLASS}_{field}, '') END"

    approach_filter = "IF a.close_approach_date_full <> ''" if scheduled else ""
    invalid_bound_checks = [
        f"{number(bound)} IS NULL" if scheduled else junk(bound)
        for bound in _ALL_BOUNDS
    ]
    midpoints = (
        f"(({with_default(to_decimal(low))} + {with_default(to_decimal(high))}) * 0.5)::DECIMAL(38,18) AS {column}"
        for column, (low, high) in _BOUNDS.items()
    )
    return f"""
        SELECT arrival, name AS asteroid_name,
            [{approach_time("a.close_approach_date_full")} FOR a IN coalesce(close_approach_data, []) {approach_filter}] AS times,
            (len(times) - list_count(times))::INT AS bad_approaches,
            CASE WHEN bad_approaches > 0 THEN 'approach_time'
                WHEN {junk("absolute_magnitude_h")} THEN 'magnitude'
                WHEN {" OR ".join(invalid_bound_checks)} THEN 'diameter'
                WHEN {junk(_ARC)} OR {to_decimal(_ARC)} IS DISTINCT FROM try_cast({to_decimal(_ARC)} AS INT) THEN 'arc'
                WHEN {" OR ".join(junk(f"orbital_data.{name}") for name in ORBITAL_NUMERIC_FIELDS)} THEN 'orbital_number'
                WHEN {_DETERMINATION_DATE} IS NOT NULL AND {determination_time(_DETERMINATION_DATE)} IS NULL THEN 'determination_time'
            END AS reason,
            {class_field_expr("range")} AS class_range, {class_field_expr("type")} AS class_type,
            {class_field_expr("description")} AS description,
            {with_default(to_decimal("absolute_magnitude_h"))} AS magnitude, {", ".join(midpoints)},
            {with_default("is_potentially_hazardous_asteroid", "false")} AS is_potentially_hazardous,
            {with_default("is_sentry_object", "false")} AS is_sentry_object,
            {with_default(f"try_cast({to_decimal(_ARC)} AS INT)")} AS arc_in_days,
            {", ".join(f"{with_default(to_decimal(f'orbital_data.{name}'))} AS {name}" for name in ORBITAL_NUMERIC_FIELDS)},
            {determination_time(_DETERMINATION_DATE)} AS orbit_determination_date
        FROM ({records_sql})
    """


def star_facts(validated_sql: str) -> str:
    """Build SQL for the fact rows derived from the accepted records in ``validated_sql``."""
    return f"""
        SELECT DISTINCT * FROM (
            SELECT asteroid_name, unnest(if(len(times) = 0, [NULL], times)) AS approach_time, class_range, type_name,
                magnitude, {", ".join(_UNITS)}, {_DETAIL_COLUMNS}
            FROM (SELECT *, arg_max(class_type, arrival) OVER (PARTITION BY class_range) AS type_name
                  FROM ({validated_sql}) WHERE reason IS NULL))
    """


_RECORDS = (
    f"SELECT DISTINCT * REPLACE ({to_utc('fetched_at')} AS fetched_at) FROM neo_records"
)
_VALIDATED_RECORDS = validated_records(
    f"SELECT *, {{fetched: fetched_at, id: record_id}} AS arrival FROM ({_RECORDS})"
)
CURRENT_RECORDS = f"""
    SELECT *, coalesce(is_potentially_hazardous_asteroid, false) AS flagged FROM ({_RECORDS}) WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, record_id DESC) = 1
"""

ACCEPTED_RECORDS = f"SELECT * FROM ({_VALIDATED_RECORDS}) WHERE reason IS NULL"

NEO_STAR_IMPORT = star_facts(_VALIDATED_RECORDS)

NEO_QUARANTINE = f"""
    SELECT arrival.id AS record_id, asteroid_name AS name, reason, bad_approaches FROM ({_VALIDATED_RECORDS})
    WHERE reason IS NOT NULL
"""

DIM_MAGNITUDE = f"SELECT DISTINCT magnitude FROM ({ACCEPTED_RECORDS})"
DIM_DIAMETER = f"SELECT DISTINCT {', '.join(_UNITS)} FROM ({ACCEPTED_RECORDS})"
DIM_ASTEROID_DETAIL = f"SELECT DISTINCT {_DETAIL_COLUMNS} FROM ({ACCEPTED_RECORDS})"

ORBIT_TYPES_WITHOUT_IDS = f"""
    SELECT class_range, arg_max(class_type, arrival) AS type_name, arg_min(description, arrival) AS description,
        min(arrival).id AS first_record_id, max(arrival).id AS last_record_id
    FROM ({ACCEPTED_RECORDS}) WHERE class_range IS NOT NULL GROUP BY class_range
"""

NEO_CURRENT_CATALOGUE = f"""
    SELECT name, record_id, first_seen, fetched_at AS last_seen, records, flagged AS hazardous,
        {number("absolute_magnitude_h")} AS magnitude,
        ({" + ".join(map(number, _BOUNDS["kilometer"]))}) / 2 AS diameter_km, {_CLASS}_type AS class_type
    FROM ({CURRENT_RECORDS})
    JOIN (SELECT name, min(fetched_at) AS first_seen, count(*) AS records FROM ({_RECORDS}) GROUP BY name) USING (name)
"""

NEO_CLOSE_APPROACHES = f"""
    WITH latest AS ({CURRENT_RECORDS}),
    listed AS (
        SELECT name, {approach_time("a.close_approach_date_full")} AS approach_time,
            min({number("a.miss_distance.kilometers")}) AS miss_km
        FROM (SELECT name, unnest(close_approach_data) AS a FROM latest) WHERE approach_time IS NOT NULL GROUP BY ALL)
    SELECT name, approach_time, record_id, miss_km, flagged AS hazardous FROM latest LEFT JOIN listed USING (name)
"""

NEO_CATALOGUE_PAGE = f"""
    SELECT row_number() OVER (ORDER BY name) - 1 AS ordinal, name, record_id,
        {number("absolute_magnitude_h")} AS magnitude
    FROM ({CURRENT_RECORDS}) QUALIFY ordinal BETWEEN 10 AND 19
"""

NEO_ORBIT_HISTORY = f"""
    WITH compared AS (
        SELECT *, row({_DETAIL_COLUMNS}) IS DISTINCT FROM lag(row({_DETAIL_COLUMNS})) OVER arrivals AS is_new FROM ({ACCEPTED_RECORDS})
        WHERE asteroid_name IS NOT NULL WINDOW arrivals AS (PARTITION BY asteroid_name ORDER BY arrival)),
    numbered AS (
        SELECT *, sum(is_new::INT) OVER (PARTITION BY asteroid_name ORDER BY arrival)::INT AS version FROM compared)
    SELECT asteroid_name AS name, version, min(arrival).id AS record_id, min(arrival).fetched AS valid_from,
        lead(min(arrival).fetched) OVER (PARTITION BY asteroid_name ORDER BY version) AS valid_to, count(*) AS records,
        bool_or(is_potentially_hazardous) AS hazardous, min(eccentricity)::VARCHAR::DOUBLE AS eccentricity
    FROM numbered GROUP BY asteroid_name, version
"""

APPROACHES_BY_CLASS_QUARTER = f"""
    SELECT class_range, year(approach_time)::INT AS year, quarter(approach_time)::INT AS quarter, type_name,
        count(*) AS facts,
        count(DISTINCT (asteroid_name, approach_time))
            FILTER (asteroid_name IS NOT NULL AND approach_time IS NOT NULL) AS approaches,
        count(DISTINCT asteroid_name) AS asteroids,
        count(DISTINCT asteroid_name) FILTER (is_potentially_hazardous) AS hazardous_asteroids
    FROM ({NEO_STAR_IMPORT}) GROUP BY ALL
"""

CLOSEST_APPROACHES_PER_YEAR = f"""
    SELECT year(approach_time)::INT AS year,
        row_number() OVER (PARTITION BY year(approach_time) ORDER BY miss_km, approach_time, name)::INT AS place,
        name, approach_time, miss_km, hazardous
    FROM ({NEO_CLOSE_APPROACHES}) WHERE miss_km IS NOT NULL QUALIFY place <= 10
"""

UPCOMING_HAZARD_WATCHLIST = f"""
    SELECT name, hazardous, coalesce(is_sentry_object, false) AS sentry, min(approach_time) AS next_time,
        first(miss_km ORDER BY approach_time) AS next_miss_km, count(*) AS upcoming, min(miss_km) AS closest_km
    FROM ({NEO_CLOSE_APPROACHES}) JOIN ({CURRENT_RECORDS}) USING (name)
    WHERE approach_time >= TIMESTAMP '2025-01-01' AND (hazardous OR is_sentry_object) GROUP BY ALL
"""

NEO_SIZE_HAZARD_PROFILE = f"""
    WITH sized AS (
        SELECT coalesce({_CLASS}_range, '') AS class_range, ({" + ".join(map(number, _BOUNDS["meter"]))}) / 2 AS size,
            CASE WHEN size < 140 THEN 'small' WHEN size < 1000 THEN 'medium' WHEN size >= 1000 THEN 'large'
                ELSE 'unknown' END AS size_band,
            flagged, {number("absolute_magnitude_h")} AS magnitude
        FROM ({CURRENT_RECORDS}))
    SELECT ['cell', 'class', 'band', 'total'][grouping(class_range, size_band) + 1] AS level, class_range, size_band,
        count(*) AS asteroids, count(*) FILTER (flagged) AS hazardous,
        count(*) FILTER (flagged) / count(*) AS hazard_share, avg(magnitude) AS mean_magnitude
    FROM sized GROUP BY CUBE (class_range, size_band) HAVING count(*) > 0
"""

_ELEMENTS = f"""
    SELECT name, record_id, {number("orbital_data.semi_major_axis")} AS axis,
        {number("orbital_data.eccentricity")} AS shape, radians({number("orbital_data.inclination")}) AS tilt,
        radians({number("orbital_data.ascending_node_longitude")}) AS node,
        radians({number("orbital_data.perihelion_argument")}) AS argument,
        axis > 0 AND shape >= 0 AND shape < 1 AND tilt + node + argument IS NOT NULL AS closed,
        if(closed, axis * 149597870.7, NULL) AS a, if(closed, shape, NULL) AS e,
        radians({number("orbital_data.mean_anomaly")}) AS anomaly, {number("orbital_data.epoch_osculation")} AS epoch,
        date_diff('second', {determination_time(_DETERMINATION_DATE)}, TIMESTAMP '2025-01-01') AS elapsed_seconds
    FROM ({CURRENT_RECORDS})
"""


def _positions_sql(orbits_sql: str, mean_anomaly: str) -> str:
    """Build SQL that solves Kepler's equation by Newton's method from pi, then applies the three orbital rotations."""
    return f"""
        WITH timed AS (SELECT *, {mean_anomaly} AS angle, angle - 2 * pi() * floor(angle / (2 * pi())) AS m
            FROM ({orbits_sql})),
        solved AS (
            SELECT *, list_reduce([pi() FOR step IN range(40)],
                lambda guess, unused: guess - (guess - e * sin(guess) - m) / (1 - e * cos(guess))) AS eccentric
            FROM timed),
        flat AS (SELECT *, a * (cos(eccentric) - e) AS x0, a * sqrt(1 - e * e) * sin(eccentric) AS y0 FROM solved),
        turned AS (
            SELECT *, x0 * cos(argument) - y0 * sin(argument) AS x1, x0 * sin(argument) + y0 * cos(argument) AS y1
            FROM flat)
        SELECT *, x1 * cos(node) - y1 * cos(tilt) * sin(node) AS x_km,
            x1 * sin(node) + y1 * cos(tilt) * cos(node) AS y_km, y1 * sin(tilt) AS z_km
        FROM turned
    """


_SOLAR_ANOMALY = (
    "anomaly + sqrt(1.32712442099e11 / a ** 3) * (2460676.5 + days - epoch) * 86400"
)
_START_ANOMALY = "2 * atan(sqrt((1 - e) / (1 + e)) * tan(anomaly / 2))"

NEO_POSITIONS = f"""
    SELECT name, record_id, x_km, y_km, z_km
    FROM ({_positions_sql(f"SELECT *, 0 AS days FROM ({_ELEMENTS})", _SOLAR_ANOMALY)})
"""

NEO_DAILY_EPHEMERIS = f"""
    SELECT name, DATE '2025-01-01' + days::INT AS day, x_km, y_km, z_km, a * (1 - e * cos(eccentric)) AS sun_km
    FROM ({_positions_sql(f"SELECT *, unnest(range(31)) AS days FROM ({_ELEMENTS})", _SOLAR_ANOMALY)}) WHERE x_km IS NOT NULL
"""

NEO_POSITIONS_EARTH_CENTRED = f"""
    SELECT name, elapsed_seconds, x_km, y_km, z_km
    FROM ({_positions_sql(_ELEMENTS, f"{_START_ANOMALY} - e * sin({_START_ANOMALY}) + sqrt(398600.4418 / a ** 3) * elapsed_seconds")})
"""

_EARTH_ELEMENTS = """
    SELECT 0.99999903::DOUBLE * 149597870.7 AS a, 0.01671123::DOUBLE AS e, 0 AS tilt, 0 AS node,
        radians(102.93768193) AS argument, radians(-2.47311027) AS anomaly, 2451545 AS epoch, unnest(range(31)) AS days
"""

NEO_NEAREST_TO_EARTH = f"""
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY earth_km, name)::INT AS place, name, earth_km FROM (
        SELECT day, name,
            sqrt((body.x_km - earth.x_km) ** 2 + (body.y_km - earth.y_km) ** 2 + body.z_km ** 2) AS earth_km
        FROM ({NEO_DAILY_EPHEMERIS}) AS body
        JOIN ({_positions_sql(_EARTH_ELEMENTS, _SOLAR_ANOMALY)}) AS earth ON earth.days = body.day - DATE '2025-01-01')
    QUALIFY place <= 10
"""
