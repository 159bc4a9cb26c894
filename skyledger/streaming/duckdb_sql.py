"""DuckDB SQL equivalents of the streaming jobs' final tables, computed over the full input."""

from skyledger.functions.duckdb_sql import parse_publication_time, to_utc
from skyledger.plans.lake.duckdb_sql import (
    DOCUMENT_ITEMS,
    DOCUMENT_RECORDS,
    DOCUMENT_SNAPSHOTS,
    FILE_AND_SECTION_ERRORS,
    FILE_CONTENTS,
)
from skyledger.plans.neo import duckdb_sql as neo
from skyledger.plans.news import duckdb_sql as news
from skyledger.plans.weather import duckdb_sql as weather

NEO_SCHEDULED_LOAD = neo.star_facts(
    neo.validated_records(DOCUMENT_RECORDS, scheduled=True)
)

NEWS_SCHEDULED_LOAD = news.star_facts(news.valid_entries(DOCUMENT_ITEMS))

WEATHER_SCHEDULED_LOAD = f"""
    SELECT station_id AS collector_id, * EXCLUDE (station_id)
    FROM ({weather.star_facts(weather.readings(DOCUMENT_SNAPSHOTS, full_precision=True))})
"""

LAKE_LOAD_RECONCILIATION = f"""
    WITH records AS MATERIALIZED (FROM ({neo.validated_records(DOCUMENT_RECORDS, scheduled=True)}) WHERE reason IS NULL),
    items AS MATERIALIZED ({news.valid_entries(DOCUMENT_ITEMS)}),
    readings AS MATERIALIZED ({weather.readings(DOCUMENT_SNAPSHOTS, full_precision=True)}),
    accepted AS (
        SELECT arrival[2] AS file_id FROM records UNION ALL SELECT arrival[2] FROM items
        UNION ALL SELECT snapshot_id FROM readings),
    facts AS (
        SELECT arrival[2] AS file_id, * EXCLUDE (arrival, times, class_type, description),
            unnest(if(len(times) = 0, [NULL], times)) AS approach_time
        FROM records
        UNION ALL BY NAME SELECT arrival[2] AS file_id, title, summary, news_site, category, published_minute FROM items
        UNION ALL BY NAME ({weather.star_facts("FROM readings", "snapshot_id AS file_id, station_id")})),
    first_givers AS (
        SELECT * EXCLUDE (file_id, fetched_at), arg_min(file_id, (fetched_at, file_id)) AS giver
        FROM (FROM facts JOIN (SELECT file_id, dataset, fetched_at FROM lake_files) USING (file_id)) GROUP BY ALL)
    SELECT files.*, coalesce(n_accepted, 0) AS accepted, entries - coalesce(n_accepted, 0) AS rejected,
        coalesce(n_facts, 0) AS new_facts
    FROM ({FILE_CONTENTS}) AS files
    LEFT JOIN (SELECT file_id, count(*) AS n_accepted FROM accepted GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT giver AS file_id, count(*) AS n_facts FROM first_givers GROUP BY ALL) USING (file_id)
"""

LAKE_FAULT_TRIAGE = f"""
    WITH refusals AS (
        FROM ({FILE_AND_SECTION_ERRORS})
        UNION ALL SELECT arrival[2], reason FROM ({neo.validated_records(DOCUMENT_RECORDS, scheduled=True)})
        WHERE reason IS NOT NULL
        UNION ALL SELECT arrival[2], if(coalesce(published_at, '') = '', 'missing', 'invalid') FROM ({DOCUMENT_ITEMS})
        WHERE {parse_publication_time("published_at")} IS NULL),
    readings AS (
        SELECT snapshot_id AS file_id, count(*) AS accepted
        FROM ({weather.readings(DOCUMENT_SNAPSHOTS, full_precision=True)}) GROUP BY ALL),
    faults AS MATERIALIZED (
        SELECT file_id, reason, count(*) AS refused FROM refusals GROUP BY ALL
        UNION ALL SELECT file_id, 'time_tag', entries - coalesce(accepted, 0) AS refused
        FROM ({FILE_CONTENTS}) LEFT JOIN readings USING (file_id) WHERE dataset = 'weather' AND refused > 0),
    writes AS (
        SELECT dataset, collector_id || '/' || file_name AS name, file_id,
            arg_max(file_id, (fetched_at, file_id)) OVER (PARTITION BY dataset, name) AS current_file_id
        FROM lake_files)
    SELECT dataset, name, file_id, reason, refused, current_file_id,
        CASE WHEN file_id = current_file_id THEN 'open'
            WHEN EXISTS (FROM faults AS later WHERE later.file_id = current_file_id
                AND later.reason IN (own.reason, 'empty', 'malformed', 'wrong_shape')) THEN 'recurring'
            ELSE 'mended' END AS state
    FROM faults AS own JOIN writes USING (file_id)
"""

WEATHER_STREAM_DEDUP = f"""
    SELECT DISTINCT station_id, feed, time_tag, {weather.READING_COLUMNS} FROM ({weather.READINGS})
    WHERE time_tag >= fetched_at - INTERVAL 26 HOURS
"""

WEATHER_STREAM_LATEST = f"""
    SELECT DISTINCT ON (station_id, series) station_id, series, time_tag, value, snapshot_id
    FROM ({weather.SERIES_NUMBERS}) ORDER BY time_tag DESC, fetched_at DESC, snapshot_id DESC, pos DESC
"""

PROTON_STREAM_ALERTS = f"""
    SELECT station_id, date_trunc('hour', time_tag) AS hour_start, count(DISTINCT time_tag) AS high_minutes,
        min(time_tag) AS first_time, max(flux) AS peak_flux, min(fetched_at) AS first_seen
    FROM ({weather.STORM_BAND_NUMBERS}) WHERE flux >= 10 GROUP BY ALL
"""

NEWS_STREAM_SENTIMENT = f"""
    SELECT time_bucket(INTERVAL 12 HOURS, published_ts) - to_hours(shift) AS window_start, category,
        count(*) AS entries,
        count(*) FILTER (sentiment < 0) AS negative, avg(sentiment) AS mean_sentiment
    FROM (SELECT *, unnest([0, 12]) AS shift FROM ({news.NEWS_SENTIMENT_TREND})) GROUP BY ALL
"""

NEO_STREAM_HAZARD_CHANGES = f"""
    SELECT name, first(flag ORDER BY seen, record_id) AS first_flag,
        last(flag ORDER BY seen, record_id) AS current_flag,
        last(record_id ORDER BY seen, record_id) AS record_id, max(seen) FILTER (flag) AS last_hazardous_at,
        max(seen) FILTER (NOT flag) AS last_harmless_at
    FROM (SELECT name, record_id, {to_utc("fetched_at")} AS seen, is_potentially_hazardous_asteroid AS flag
        FROM neo_records)
    WHERE name IS NOT NULL AND flag IS NOT NULL GROUP BY name HAVING count(DISTINCT flag) = 2
"""
