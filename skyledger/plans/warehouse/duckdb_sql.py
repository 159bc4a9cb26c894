"""DuckDB reference SQL for the warehouse-wide queries, defined over the input tables."""

from skyledger.functions.duckdb_sql import parse_time_tag_minute, to_utc
from skyledger.plans.collect import duckdb_sql as collect
from skyledger.plans.lake.duckdb_sql import NEO_RECORD_STRUCTURE, WEATHER_STRUCTURE
from skyledger.plans.neo import duckdb_sql as neo
from skyledger.plans.news import duckdb_sql as news
from skyledger.plans.weather import duckdb_sql as weather
from skyledger.schemas import DIAMETER_UNITS, ORBITAL_NUMERIC_FIELDS

# The fact columns stored in each dimension table. A dimension has no row where its first column is null.
_TABLE_COLUMNS = {
    ("neo", "dim_time"): ["approach_time"],
    ("neo", "dim_magnitude"): ["magnitude"],
    ("neo", "dim_type"): ["class_range"],
    ("neo", "dim_diameter"): ["kilometer", "meter", "miles", "feet"],
    ("neo", "dim_asteroid_detail"): [
        "is_potentially_hazardous",
        "is_sentry_object",
        "arc_in_days",
        *ORBITAL_NUMERIC_FIELDS,
        "orbit_determination_date",
    ],
    ("news", "dim_time"): ["published_minute"],
    ("news", "dim_category"): ["category_name"],
    ("news", "dim_source"): ["source_name"],
    ("news", "dim_sentiment"): ["score"],
    ("news", "dim_news_detail"): ["title", "summary"],
    ("weather", "dim_time"): ["time_tag"],
    ("weather", "dim_mag"): ["bx_gsm", "by_gsm", "bz_gsm"],
    ("weather", "dim_plasma"): ["density", "speed", "temperature"],
    ("weather", "dim_magnetometer"): ["he", "hp", "hn", "total"],
    ("weather", "dim_proton"): ["flux", "energy"],
}

WAREHOUSE_REFRESH_ALL = f"""
    WITH neo AS MATERIALIZED ({neo.NEO_STAR_IMPORT}), news AS MATERIALIZED ({news.NEWS_STAR_IMPORT}),
        weather AS MATERIALIZED ({weather.WEATHER_STAR_IMPORT})
    SELECT 'neo' AS star, 'fact_asteroid' AS table_name, count(*) AS row_count FROM neo
    UNION ALL SELECT 'news', 'fact_news', count(*) FROM news
    UNION ALL SELECT 'weather', 'fact_weather', count(*) FROM weather
""" + "".join(
    f"""
    UNION ALL SELECT '{star}', '{table}', count(*)
    FROM (SELECT DISTINCT {", ".join(columns)} FROM {star} WHERE {columns[0]} IS NOT NULL)
    """ for (star, table), columns in _TABLE_COLUMNS.items()
)

COMPACTED_ROWS = f"""
    SELECT table_name, row_count AS rows_before, row_count AS rows_after, 0::BIGINT AS rows_changed,
        0::BIGINT AS rows_added
    FROM ({WAREHOUSE_REFRESH_ALL}) WHERE star = 'weather'
"""


def _null_if_placeholder(text: str) -> str:
    return f"CASE WHEN lower(trim({text})) NOT IN ('', 'nan', 'n/a', '--', '?') THEN {text} END"


def _repair_number(text: str) -> str:
    has_decimal_comma = rf"regexp_full_match({text}, ' *[+-]?\d+,(\d\d?|\d{{4,}}) *')"
    return f"if({has_decimal_comma}, replace({text}, ',', '.'), {_null_if_placeholder(text)})"


def _repair_numeric_fields(struct: str, *names: str) -> str:
    return ", ".join(
        f"{name} := {_repair_number(f'{struct}.{name}')}" for name in names
    )


_DIAMETER_BOUNDS = "estimated_diameter_min", "estimated_diameter_max"
_REPAIRED_DIAMETERS = ", ".join(
    f"{unit} := struct_pack({_repair_numeric_fields(f'estimated_diameter.{unit}', *_DIAMETER_BOUNDS)})"
    for unit in DIAMETER_UNITS
)
_REPAIRED_APPROACH = r"""coalesce(
    CASE WHEN regexp_full_match(a.close_approach_date_full, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d')
        AND a.close_approach_date_full NOT LIKE '0000%'
    THEN strftime(try_cast(a.close_approach_date_full || ':00' AS TIMESTAMP), '%Y-%b-%d %H:%M') END,
    a.close_approach_date_full)
"""
_REPAIRED_RECORDS = f"""
    SELECT (fetched_at, record_id) AS arrival, name, is_potentially_hazardous_asteroid, is_sentry_object,
        {_repair_number("absolute_magnitude_h")} AS absolute_magnitude_h,
        struct_pack({_REPAIRED_DIAMETERS}) AS estimated_diameter,
        [{{close_approach_date_full: {_REPAIRED_APPROACH}}} FOR a IN close_approach_data] AS close_approach_data,
        struct_pack({_repair_numeric_fields("orbital_data", "data_arc_in_days", *ORBITAL_NUMERIC_FIELDS)},
            orbit_determination_date := {_null_if_placeholder("orbital_data.orbit_determination_date")},
            orbit_class := orbital_data.orbit_class) AS orbital_data
    FROM neo_records
"""

NEO_QUARANTINE_RECOVERY = f"""
    WITH mended AS MATERIALIZED ({_REPAIRED_RECORDS}) {neo.star_facts(neo.validated_records("FROM mended"))}
"""

_LOCAL_TIME_PATTERN = r"^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:[0-5]\d(?:\.\d{1,6})?)(?:([+-])(0\d|1[0-4]):([0-5]\d))?$"
_REPAIRED_ITEMS = f"""
    SELECT (fetched_at, entry_id) AS arrival, category, title, summary, url, image_url, news_site,
        coalesce(strftime(moment, '%Y-%m-%dT%H:%M:%S.%fZ'), published_at) AS published_at
    FROM (SELECT *, if(parts.sign = '-', -1, 1) * (('0' || parts.hh)::INT * 60 + ('0' || parts.mm)::INT) AS ahead,
              if(published_at LIKE '0000%', NULL, try_cast(parts.clock AS TIMESTAMP)) - to_minutes(ahead) AS moment
          FROM (SELECT *, regexp_extract(published_at, '{_LOCAL_TIME_PATTERN}', ['clock', 'sign', 'hh', 'mm']) AS parts
                FROM news_items))
"""

NEWS_QUARANTINE_RECOVERY = news.star_facts(news.valid_entries(_REPAIRED_ITEMS))

_LANDED_RECORDS = f"""
    SELECT (fetched_at, response_id, pos) AS arrival, unnest(from_json(record, '{NEO_RECORD_STRUCTURE}'))
    FROM ({collect.DAILY_RECORDS})
"""

LANDED_SNAPSHOTS = f"""
    SELECT * EXCLUDE (bundle), unnest(from_json(bundle, '{WEATHER_STRUCTURE}'))
    FROM (SELECT min(response_id) AS snapshot_id, station_id, run_at AS fetched_at,
              json_group_object(feed, body::JSON) AS bundle
          FROM ({collect.LATEST_FEEDS}) GROUP BY station_id, run_at)
"""

COLLECT_AND_LOAD_ALL = f"""
    WITH records AS MATERIALIZED ({neo.validated_records(_LANDED_RECORDS)}),
        entries AS MATERIALIZED ({weather.raw_entries_sql(LANDED_SNAPSHOTS)})
    SELECT 'neo' AS star, (SELECT count(*) FROM records) AS landed, (SELECT count(reason) FROM records) AS rejected,
        count(*) AS facts, min(approach_time) AS first_time, max(approach_time) AS last_time
    FROM ({neo.star_facts("FROM records")})
    UNION ALL
    SELECT 'news', count(*), 0,
        count(DISTINCT (coalesce(title, ''), coalesce(summary, ''), coalesce(news_site, ''), category, minute)),
        min(minute), max(minute)
    FROM (SELECT *, date_trunc('minute', published_ts) AS minute FROM ({collect.RECENT_ITEMS}))
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM entries),
        (SELECT count(*) FROM entries WHERE {parse_time_tag_minute("time_tag")} IS NULL),
        count(*), min(time_tag), max(time_tag)
    FROM ({weather.star_facts(weather.readings(LANDED_SNAPSHOTS))})
"""

WAREHOUSE_DATABASE_PUBLISH = f"""
    SELECT category_name, count(*) AS facts, count(DISTINCT (title, summary)) AS stories,
        count(DISTINCT source_name) AS sources, sum(length(summary))::BIGINT AS summary_chars,
        min(published_minute) AS first_minute, max(published_minute) AS last_minute
    FROM ({news.NEWS_STAR_IMPORT}) GROUP BY ALL
"""

WAREHOUSE_ORPHAN_AUDIT = """
    SELECT *, count(*) OVER (PARTITION BY link, missing_id) AS facts_affected FROM (
        SELECT fact_sheet_id, 'news_id' AS link, news_id AS missing_id FROM stored_news_facts
        WHERE news_id IS NOT NULL AND news_id NOT IN (SELECT news_id FROM stored_news_details)
        UNION
        SELECT fact_sheet_id, 'source_id', source_id FROM stored_news_facts
        WHERE source_id IS NOT NULL AND source_id NOT IN (SELECT source_id FROM stored_sources))
"""

WAREHOUSE_DUPLICATE_AUDIT = """
    SELECT * FROM (
        SELECT 'fact_id' AS rule, fact_sheet_id AS first_id, fact_sheet_id AS last_id, count(*) AS copies
        FROM stored_news_facts GROUP BY fact_sheet_id
        UNION ALL SELECT 'fact_key', min(fact_sheet_id), max(fact_sheet_id), count(DISTINCT fact_sheet_id)
        FROM stored_news_facts GROUP BY news_id, source_id, published_minute, category_name
        UNION ALL SELECT 'story_key', min(news_id), max(news_id), count(*) FROM stored_news_details
        GROUP BY title, summary
        UNION ALL SELECT 'source_key', min(source_id), max(source_id), count(*) FROM stored_sources
        GROUP BY source_name)
    WHERE copies > 1
"""

NEWS_SCORE_DRIFT = f"""
    SELECT category_name, date_trunc('month', {to_utc("published_minute")})::DATE AS month, count(*) AS facts,
        avg(stored.score) AS stored_mean, avg(today.score) AS current_mean,
        avg(abs(today.score - stored.score)) AS mean_change,
        count(*) FILTER (sign(today.score) * sign(stored.score) = -1) AS sign_changes
    FROM (SELECT DISTINCT * FROM stored_news_facts WHERE score IS NOT NULL) AS stored
    JOIN ({news.with_scores("FROM stored_news_details")}) AS today USING (news_id) GROUP BY ALL
"""

NEWS_WAREHOUSE_REPAIR = f"""
    WITH stories AS (
        SELECT news_id, score, min(news_id) OVER (PARTITION BY coalesce(title, ''), coalesce(summary, '')) AS story
        FROM ({news.with_scores("FROM stored_news_details")})),
    sites AS (
        SELECT source_id, min(source_id) OVER (PARTITION BY coalesce(source_name, '')) AS site FROM stored_sources),
    linked AS (
        SELECT facts.*, story, site, stories.score AS new_score,
            (news_id IS NULL) = (story IS NULL) AND (source_id IS NULL) = (site IS NULL) AS is_sound
        FROM (SELECT DISTINCT * FROM stored_news_facts) AS facts
        LEFT JOIN stories USING (news_id) LEFT JOIN sites USING (source_id))
    SELECT fact_sheet_id, if(fact_sheet_id = min(fact_sheet_id) OVER alike, 'kept', 'merged') AS action,
        min(fact_sheet_id) OVER alike AS kept_id, story AS news_id, site AS source_id, score AS stored_score,
        if(story IS NULL, score, new_score) AS score
    FROM linked WHERE is_sound WINDOW alike AS (PARTITION BY story, site, published_minute, category_name)
    UNION ALL SELECT fact_sheet_id, 'quarantined', NULL, NULL, NULL, score, NULL FROM linked WHERE NOT is_sound
"""

TIME_DIMENSION = f"""
    SELECT *, year(minute_ts)::INT AS year, quarter(minute_ts)::INT AS quarter, month(minute_ts)::INT AS month,
        week(minute_ts)::INT AS week, day(minute_ts)::INT AS day, hour(minute_ts)::INT AS hour,
        minute(minute_ts)::INT AS minute
    FROM (SELECT 'neo' AS star, unnest(times) AS minute_ts FROM ({neo.ACCEPTED_RECORDS})
          UNION SELECT 'news', published_minute FROM ({news.VALID_ENTRIES})
          UNION SELECT 'weather', time_tag FROM ({weather.READINGS}))
"""

DAILY_SPACE_BRIEFING = f"""
    WITH everything AS (
        SELECT published_minute::DATE AS day, score FROM ({news.NEWS_STAR_IMPORT})
        UNION ALL BY NAME SELECT time_tag::DATE AS day, station_id, series, value FROM ({weather.WEATHER_LONG_SERIES})
        UNION ALL BY NAME SELECT approach_time::DATE AS day, hazardous, miss_km FROM ({neo.NEO_CLOSE_APPROACHES}))
    SELECT day, count(score) AS news_facts, avg(score) AS mean_score, count(DISTINCT station_id) AS stations,
        max(value) FILTER (series = 'speed') AS max_speed, min(value) FILTER (series = 'bz_gsm') AS min_bz,
        count(hazardous) AS approaches, count(*) FILTER (hazardous) AS hazardous_approaches, min(miss_km) AS closest_km
    FROM everything GROUP BY day HAVING news_facts + stations > 0
"""
