"""DuckDB reference queries that compute the expected collector output from the response logs."""

from skyledger.functions.duckdb_sql import to_decimal, parse_publication_time, to_utc
from skyledger.plans.lake.duckdb_sql import QUOTED_BODY, TOP_LEVEL_JSON_TYPE


def _first_valid_response_sql(table: str, request_key: str, json_type: str) -> str:
    return f"""
        WITH good AS MATERIALIZED (
            SELECT * REPLACE ({to_utc("run_at")} AS run_at) FROM {table}
            WHERE http_status = 200 AND {TOP_LEVEL_JSON_TYPE} = '{json_type}'
            QUALIFY row_number() OVER (PARTITION BY {request_key} ORDER BY fetched_at, response_id) = 1)
        FROM good
    """


_CATALOGUE_PAGES = _first_valid_response_sql("neo_pages", "run_id, page_no", "OBJECT")

_LISTED_RECORDS = f"""
    SELECT *, record ->> 'name' AS name, record ->> '$.orbital_data.last_observation_date' AS last_observation_date,
        coalesce(json_array_length(record, '$.close_approach_data'), 0)::INT AS approaches
    FROM (SELECT * EXCLUDE (body, records), unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS pos
          FROM (SELECT *, {QUOTED_BODY} -> '$.near_earth_objects[*]' AS records FROM ({_CATALOGUE_PAGES})))
"""

_PAGE_TOTALS = f"""
    SELECT run_id, total::BIGINT AS total_pages
    FROM (SELECT run_id, {to_decimal("(body ->> '$.page.total_pages')")} AS total FROM ({_CATALOGUE_PAGES})
        WHERE page_no = 0)
    WHERE total = trunc(total)
"""

DAILY_RECORDS = f"""
    SELECT * FROM ({_LISTED_RECORDS})
    WHERE page_no BETWEEN 0 AND 1999 AND last_observation_date = strftime(run_at::DATE - 2, '%Y-%m-%d')
"""

NEO_DAILY_COLLECT = f"""
    SELECT run_id, page_no, pos, if(page_no < 1000, 1, 2) AS shard, run_at::DATE AS run_date, name, approaches
    FROM ({DAILY_RECORDS})
"""

NEO_BACKFILL_COLLECT = f"""
    SELECT run_id, page_no, pos, total_pages, name, last_observation_date, approaches
    FROM ({_LISTED_RECORDS}) JOIN ({_PAGE_TOTALS}) USING (run_id)
    WHERE page_no BETWEEN 0 AND total_pages - 1 AND json_type(record, '$.orbital_data') = 'OBJECT'
"""

_NEWS_PAGES = _first_valid_response_sql(
    "news_pages", "run_id, category, page_url", "OBJECT"
)

_REACHED_PAGES = f"""
    WITH RECURSIVE pages AS MATERIALIZED (SELECT *, nullif(body ->> 'next', '') AS link FROM ({_NEWS_PAGES})),
    walk AS (
        (SELECT run_id, category, response_id, link, [page_url] AS seen FROM pages WHERE is_first
         QUALIFY row_number() OVER (PARTITION BY run_id, category ORDER BY fetched_at, response_id) = 1)
        UNION ALL
        SELECT run_id, category, pages.response_id, pages.link, list_append(seen, page_url)
        FROM walk JOIN pages USING (run_id, category) WHERE page_url = walk.link AND NOT list_contains(seen, page_url))
    SELECT pages.*, (len(seen) - 1)::INT AS hop, seen FROM walk JOIN pages USING (response_id)
"""

_REACHED_ITEMS = f"""
    SELECT *, item ->> 'title' AS title, item ->> 'url' AS url, item ->> 'news_site' AS news_site,
        item ->> 'summary' AS summary, item ->> 'published_at' AS published_at
    FROM (SELECT run_id, run_at, category, hop, unnest(body -> '$.results[*]') AS item,
              (generate_subscripts(body -> '$.results[*]', 1) - 1)::INT AS pos FROM ({_REACHED_PAGES}))
"""

# The sort prevents filter pushdown into the unnest, which triggers an internal error in DuckDB 2.0.0.
RECENT_ITEMS = f"""
    SELECT *, date_trunc('minute', run_at - INTERVAL 12 HOURS) AS cutoff,
        {parse_publication_time("published_at")} AS published_ts
    FROM ({_REACHED_ITEMS} ORDER BY run_id, category, hop, pos OFFSET 0) WHERE published_ts >= cutoff
"""

NEWS_BACKFILL_COLLECT = f"""
    SELECT run_id, category, hop, pos, strftime(run_at, '%Y-%m-%dT%H') AS snapshot_label, title, url, news_site,
        published_at
    FROM ({_REACHED_ITEMS})
"""

NEWS_RECENT_COLLECT = f"""
    SELECT run_id, category, hop, pos, cutoff, published_ts, title, url, news_site FROM ({RECENT_ITEMS})
"""

LATEST_FEEDS = f"""
    SELECT * FROM (
        SELECT *, run_at::DATE AS snapshot_date
        FROM ({_first_valid_response_sql("weather_responses", "station_id, run_at, feed", "ARRAY")})
        WHERE feed IN ('mag', 'plasma', 'magnetometers', 'protons')
        QUALIFY count(*) OVER (PARTITION BY station_id, run_at) = 4)
    QUALIFY run_at = max(run_at) OVER (PARTITION BY station_id, snapshot_date)
"""

WEATHER_SNAPSHOT_COLLECT = f"""
    SELECT station_id, snapshot_date, feed, run_at, len(tags) AS entries, tags[1] AS first_tag, tags[-1] AS last_tag
    FROM (
        SELECT *, CASE WHEN feed IN ('mag', 'plasma')
            THEN [cells[list_position(matrix[1], 'time_tag')] FOR cells IN matrix[2:]]
            ELSE [entry.time_tag FOR entry IN from_json(body, '[{{"time_tag": "VARCHAR"}}]')] END AS tags
        FROM (SELECT *, from_json(body, '[["VARCHAR"]]') AS matrix FROM ({LATEST_FEEDS})))
"""

NEO_CRAWL_COMPLETENESS = f"""
    SELECT run_id, total_pages, count(DISTINCT page_no) AS pages_asked,
        count(DISTINCT page_no) FILTER (good) AS pages_received,
        total_pages - count(DISTINCT page_no) FILTER (good AND page_no BETWEEN 0 AND total_pages - 1) AS missing_pages,
        count(*) FILTER (good IS NOT TRUE) AS failed_responses
    FROM (SELECT *, http_status = 200 AND {TOP_LEVEL_JSON_TYPE} = 'OBJECT' AS good FROM neo_pages)
    LEFT JOIN ({_PAGE_TOTALS}) USING (run_id) GROUP BY run_id, total_pages
"""

NEWS_CHAIN_HEALTH = f"""
    SELECT run_id, category, coalesce(len(seen), 0) AS pages_reached,
        coalesce(good, 0) - pages_reached AS pages_unreached,
        CASE WHEN seen IS NULL THEN 'no_start' WHEN link IS NULL THEN 'complete' WHEN link IN seen THEN 'loop'
            ELSE 'broken' END AS ending
    FROM (SELECT DISTINCT run_id, category FROM news_pages)
    LEFT JOIN (SELECT run_id, category, count(*) AS good FROM ({_NEWS_PAGES}) GROUP BY ALL) USING (run_id, category)
    LEFT JOIN (SELECT DISTINCT ON (run_id, category) * FROM ({_REACHED_PAGES}) ORDER BY hop DESC)
        USING (run_id, category)
"""

WEATHER_RUN_OUTCOMES = f"""
    WITH runs AS (
        SELECT station_id, {to_utc("run_at")} AS started,
            coalesce(list(DISTINCT feed) FILTER (http_status = 200 AND {TOP_LEVEL_JSON_TYPE} = 'ARRAY'), []) AS answered
        FROM weather_responses WHERE feed IN ('mag', 'plasma', 'magnetometers', 'protons') GROUP BY ALL)
    SELECT station_id, started::DATE AS snapshot_date, count(*) AS runs,
        count(*) FILTER (len(answered) = 4) AS complete_runs, max(started) FILTER (len(answered) = 4) AS landed_run_at,
        count(*) FILTER ('mag' NOT IN answered) AS runs_without_mag,
        count(*) FILTER ('plasma' NOT IN answered) AS runs_without_plasma,
        count(*) FILTER ('magnetometers' NOT IN answered) AS runs_without_magnetometers,
        count(*) FILTER ('protons' NOT IN answered) AS runs_without_protons
    FROM runs GROUP BY ALL
"""
