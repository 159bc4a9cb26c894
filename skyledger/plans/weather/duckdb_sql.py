"""DuckDB SQL reference implementations of the weather queries over the input tables."""

from skyledger.functions.duckdb_sql import (
    junk,
    number,
    reading,
    parse_time_tag_minute,
    to_utc,
)

_FEED_FIELDS = {
    "mag": ["bx_gsm", "by_gsm", "bz_gsm", "lon_gsm", "lat_gsm", "bt"],
    "plasma": ["density", "speed", "temperature"],
    "magnetometers": ["he", "hp", "hn", "total"],
    "protons": ["flux", "energy"],
}
_MATRIX_FEEDS = ("mag", "plasma")
_SERIES = _FEED_FIELDS["mag"] + _FEED_FIELDS["plasma"] + _FEED_FIELDS["magnetometers"]
_NUMERIC_FIELDS = [*_SERIES, "flux"]

READING_COLUMNS = ", ".join([*_NUMERIC_FIELDS, "energy"])


def _parse_energy_band(label: str) -> str:
    return f"try_cast(regexp_extract({label}, '^>=(1|5|10|30|50|60|100|500) MeV$', 1) AS DOUBLE)"


def raw_entries_sql(snapshots_sql: str) -> str:
    """Build SQL that unnests ``snapshots_sql`` into one row per feed entry, with fields as raw strings."""

    def build_feed_sql(feed: str) -> str:
        fields = ["time_tag", *_FEED_FIELDS[feed]]
        if feed in _MATRIX_FEEDS:
            array_expr = f"{feed}[2:]"
            field_exprs = [
                f"entry[list_position(header, '{name}')] AS {name}" for name in fields
            ]
        else:
            array_expr = feed
            field_exprs = [f"entry.{name} AS {name}" for name in fields]
        return f"""
            SELECT snapshot_id, '{feed}' AS feed, (place - 1)::INT AS pos, station_id, fetched_at, {", ".join(field_exprs)}
            FROM (SELECT snapshot_id, station_id, fetched_at, {feed}[1] AS header, unnest({array_expr}) AS entry,
                      generate_subscripts({array_expr}, 1) AS place FROM snapshots)
        """

    return f"WITH snapshots AS ({snapshots_sql}) " + " UNION ALL BY NAME ".join(
        map(build_feed_sql, _FEED_FIELDS)
    )


def readings(snapshots_sql: str, full_precision: bool = False) -> str:
    """Build SQL for the parsed entries of ``snapshots_sql`` that have a valid time tag."""
    parse_value = number if full_precision else reading
    energy_expr = (
        _parse_energy_band("energy")
        if full_precision
        else "try_cast(regexp_extract(energy, '[0-9]+') AS DOUBLE)"
    )
    return f"""
        SELECT snapshot_id, feed, pos, station_id, fetched_at, {parse_time_tag_minute("texts.time_tag")} AS time_tag,
            {", ".join(f"{parse_value(name)} AS {name}" for name in _NUMERIC_FIELDS)}, {energy_expr} AS energy
        FROM ({raw_entries_sql(snapshots_sql)}) AS texts WHERE {parse_time_tag_minute("texts.time_tag")} IS NOT NULL
    """


def aligned_feeds_sql(readings_sql: str) -> str:
    """Build a full outer join of the four feeds in ``readings_sql`` on snapshot and minute."""
    join_key = "snapshot_id, station_id, time_tag"
    first_feed, *other_feeds = (
        f"(SELECT {join_key}, {', '.join(fields)} FROM typed WHERE feed = '{feed}')"
        for feed, fields in _FEED_FIELDS.items()
    )
    joins = " ".join(
        f"FULL JOIN {subquery} USING ({join_key})" for subquery in other_feeds
    )
    return f"WITH typed AS MATERIALIZED ({readings_sql}) SELECT * FROM {first_feed} {joins}"


def star_facts(readings_sql: str, key_columns: str = "station_id") -> str:
    """Build SQL for the fact rows derived from ``readings_sql``, deduplicated per ``key_columns``."""
    sensors = [
        _FEED_FIELDS["mag"][:3],
        _FEED_FIELDS["plasma"],
        _FEED_FIELDS["magnetometers"],
        _FEED_FIELDS["protons"],
    ]
    value_exprs = (
        f"CASE WHEN {sensor[0]} IS NOT NULL THEN {name} END AS {name}"
        for sensor in sensors
        for name in sensor
    )
    return f"""
        SELECT DISTINCT {key_columns}, time_tag, {", ".join(value_exprs)}
        FROM (SELECT * REPLACE (round(temperature)::BIGINT AS temperature) FROM ({aligned_feeds_sql(readings_sql)}))
    """


_SNAPSHOTS = (
    f"SELECT * REPLACE ({to_utc('fetched_at')} AS fetched_at) FROM weather_snapshots"
)

READINGS = readings(_SNAPSHOTS)

SERIES_NUMBERS = f"""
    SELECT station_id, series, time_tag, value, fetched_at, snapshot_id, pos
    FROM ({READINGS}) UNPIVOT (value FOR series IN ({", ".join(_SERIES)}))
"""

STORM_BAND_NUMBERS = f"""
    SELECT * FROM (
        SELECT station_id, {parse_time_tag_minute("time_tag")} AS time_tag, {number("flux")} AS flux, fetched_at, snapshot_id, pos
        FROM ({raw_entries_sql(_SNAPSHOTS)}) WHERE energy = '>=10 MeV')
    WHERE time_tag IS NOT NULL AND flux IS NOT NULL
"""

WEATHER_CLEAN_READINGS = f"SELECT * EXCLUDE (fetched_at) FROM ({READINGS})"

WEATHER_ALIGN = aligned_feeds_sql(READINGS)

WEATHER_STAR_IMPORT = star_facts(READINGS)

DIM_MAG = f"SELECT DISTINCT bx_gsm, by_gsm, bz_gsm FROM ({WEATHER_STAR_IMPORT}) WHERE bx_gsm IS NOT NULL"
DIM_PLASMA = f"SELECT DISTINCT density, speed, temperature FROM ({WEATHER_STAR_IMPORT}) WHERE density IS NOT NULL"
DIM_MAGNETOMETER = f"SELECT DISTINCT he, hp, hn, total FROM ({WEATHER_STAR_IMPORT}) WHERE he IS NOT NULL"
DIM_PROTON = (
    f"SELECT DISTINCT flux, energy FROM ({WEATHER_STAR_IMPORT}) WHERE flux IS NOT NULL"
)

WEATHER_QUARANTINE = f"""
    WITH texts AS (SELECT *, {parse_time_tag_minute("time_tag")} IS NULL AS is_dropped FROM ({raw_entries_sql(_SNAPSHOTS)}))
    SELECT snapshot_id, feed, pos, 'time_tag' AS field, 'dropped' AS action, time_tag AS raw_text
    FROM texts WHERE is_dropped
    UNION ALL
    SELECT snapshot_id, feed, pos, field, 'blanked', raw_text
    FROM texts UNPIVOT (raw_text FOR field IN ({", ".join(_NUMERIC_FIELDS)})) WHERE NOT is_dropped AND {junk("raw_text")}
"""

WEATHER_POSITIONAL_ALIGN = f"""
    WITH pairs AS (
        SELECT snapshot_id, unnest(range(size))::INT AS pos, unnest(mag[2:size + 1]) AS m,
            unnest(plasma[2:size + 1]) AS p, unnest(magnetometers[:size]) AS g, unnest(protons[:size]) AS f
        FROM (SELECT *, least(coalesce(len(mag), 0) - 1, coalesce(len(plasma), 0) - 1,
                              coalesce(len(magnetometers), 0), coalesce(len(protons), 0)) AS size
                              FROM weather_snapshots)
        WHERE size > 0)
    SELECT snapshot_id, pos, {parse_time_tag_minute("m[1]")} AS time_tag,
        coalesce({" AND ".join(f"time_tag = {parse_time_tag_minute(tag)}" for tag in ("p[1]", "g.time_tag", "f.time_tag"))}, false)
            AS same_minute,
        {", ".join(f"{number(f'm[{index}]')} AS {name}" for index, name in zip((2, 3, 4), _FEED_FIELDS["mag"]))},
        {", ".join(f"{number(f'p[{index}]')} AS {name}" for index, name in zip((2, 3, 4), _FEED_FIELDS["plasma"]))},
        {", ".join(f"{number(f'g.{name}')} AS {name}" for name in _FEED_FIELDS["magnetometers"])},
        {number("f.flux")} AS flux, {_parse_energy_band("f.energy")} AS energy
    FROM pairs
"""

WEATHER_LONG_SERIES = f"""
    SELECT station_id, series, time_tag, arg_max(value, (fetched_at, snapshot_id, pos)) AS value
    FROM ({SERIES_NUMBERS}) GROUP BY ALL
"""

WEATHER_HOURLY_SUMMARY = f"""
    SELECT station_id, series, date_trunc('hour', time_tag) AS hour_start, count(*) AS points, min(value) AS min_value,
        max(value) AS max_value, avg(value) AS mean_value, arg_min(value, time_tag) AS first_value,
        arg_max(value, time_tag) AS last_value
    FROM ({WEATHER_LONG_SERIES}) GROUP BY ALL
"""

WEATHER_READING_REVISIONS = f"""
    WITH given AS (
        SELECT station_id, series, time_tag, fetched_at, snapshot_id, arg_max(value, pos) AS value
        FROM ({SERIES_NUMBERS}) GROUP BY ALL),
    compared AS (
        SELECT *, arg_min(value, (fetched_at, snapshot_id)) OVER (PARTITION BY station_id, series, time_tag) AS original
        FROM given)
    SELECT station_id, series, time_tag, count(*) AS snapshots, count(DISTINCT value) AS versions,
        min(original) AS first_value, arg_max(value, (fetched_at, snapshot_id)) AS last_value,
        min(fetched_at) FILTER (value <> original) AS revised_at
    FROM compared GROUP BY ALL HAVING versions > 1
"""

SOLAR_WIND_LAG_CORRELATION = f"""
    WITH points AS MATERIALIZED ({WEATHER_LONG_SERIES}),
    wind AS (SELECT *, unnest(range(31))::INT AS lag_minutes FROM points WHERE series = 'bz_gsm')
    SELECT wind.station_id, lag_minutes, count(*) AS pairs,
        CASE WHEN count(*) > 2 AND count(DISTINCT wind.value) > 1 AND count(DISTINCT field.value) > 1
            THEN corr(wind.value, field.value) END AS correlation
    FROM wind JOIN points AS field ON field.station_id = wind.station_id AND field.series = 'hp'
        AND field.time_tag = wind.time_tag + to_minutes(lag_minutes)
    GROUP BY ALL
"""

WEATHER_CHART_SERIES = " UNION ".join(
    f"""
    SELECT station_id, '{chart}' AS chart, series, time_tag, value
    FROM (FROM ({READINGS}) WHERE {" + ".join(fields)} IS NOT NULL) UNPIVOT (value FOR series IN ({", ".join(fields)}))
    """
    for chart, fields in {
        "magnetic_field": _FEED_FIELDS["mag"][:3],
        "plasma": _FEED_FIELDS["plasma"][:2],
        "magnetometer": _FEED_FIELDS["magnetometers"],
    }.items()
)

PROTON_BAND_SERIES = f"""
    SELECT snapshot_id, energy,
        row_number() OVER (PARTITION BY snapshot_id, energy ORDER BY time_tag, flux)::INT AS seq,
        station_id, time_tag, flux, count(*) OVER (PARTITION BY snapshot_id, energy) AS band_rows
    FROM ({WEATHER_ALIGN}) WHERE energy IS NOT NULL AND flux IS NOT NULL QUALIFY band_rows > 2
"""

WEATHER_SENSOR_COVERAGE = f"""
    SELECT station_id, time_tag::DATE AS day, count(*) AS minutes, count(m) AS mag_minutes, count(p) AS plasma_minutes,
        count(g) AS magnetometer_minutes, count(f) AS proton_minutes, count(m + p + g + f) AS complete_minutes
    FROM (SELECT station_id, time_tag, max(bx_gsm) AS m, max(density) AS p, max(he) AS g, max(flux) AS f
          FROM ({READINGS}) GROUP BY ALL)
    GROUP BY ALL
"""

WEATHER_STUCK_SENSORS = f"""
    SELECT station_id, series, value, min(time_tag) AS start_time, max(time_tag) AS end_time, count(*) AS points
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id, series ORDER BY time_tag)
              - row_number() OVER (PARTITION BY station_id, series, value ORDER BY time_tag) AS run
          FROM ({WEATHER_LONG_SERIES}))
    GROUP BY station_id, series, value, run HAVING points >= 30
"""

WEATHER_FEED_GAPS = f"""
    SELECT station_id, feed, lag(time_tag) OVER (PARTITION BY station_id, feed ORDER BY time_tag) AS last_before,
        time_tag AS first_after, date_diff('minute', last_before, time_tag) AS gap_minutes
    FROM (SELECT DISTINCT station_id, feed, time_tag FROM ({READINGS})) QUALIFY gap_minutes > if(feed = 'protons', 5, 1)
"""

PROTON_STORM_EPISODES = f"""
    WITH latest AS (
        SELECT station_id, time_tag, arg_max(flux, (fetched_at, snapshot_id, pos)) AS flux
        FROM ({STORM_BAND_NUMBERS}) GROUP BY ALL),
    marked AS (
        SELECT *, flux < 10 OR time_tag > lag(time_tag) OVER (PARTITION BY station_id ORDER BY time_tag)
            + INTERVAL 30 MINUTES AS is_break
        FROM latest),
    runs AS (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY station_id ORDER BY time_tag) AS run FROM marked)
    SELECT station_id, min(time_tag) AS start_time, max(time_tag) AS end_time, count(*) AS readings,
        max(flux) AS peak_flux, first(time_tag ORDER BY flux DESC, time_tag) AS peak_time
    FROM runs WHERE flux >= 10 GROUP BY station_id, run
"""
