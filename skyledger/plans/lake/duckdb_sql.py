"""DuckDB SQL that computes the expected results of the raw document queries from the input tables."""

import json

from skyledger.functions.duckdb_sql import to_decimal, to_utc
from skyledger.schemas import DIAMETER_UNITS, ORBITAL_NUMERIC_FIELDS


def _varchar_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "VARCHAR")


NEO_RECORD_STRUCTURE = json.dumps(
    {
        **_varchar_fields("name", "absolute_magnitude_h"),
        "is_potentially_hazardous_asteroid": "BOOLEAN",
        "is_sentry_object": "BOOLEAN",
        "estimated_diameter": dict.fromkeys(
            DIAMETER_UNITS,
            _varchar_fields("estimated_diameter_min", "estimated_diameter_max"),
        ),
        "close_approach_data": [
            {
                **_varchar_fields("close_approach_date_full"),
                "miss_distance": _varchar_fields("kilometers"),
            }
        ],
        "orbital_data": {
            **_varchar_fields(
                "orbit_determination_date", "data_arc_in_days", *ORBITAL_NUMERIC_FIELDS
            ),
            "orbit_class": _varchar_fields(
                "orbit_class_type", "orbit_class_description", "orbit_class_range"
            ),
        },
    }
)
NEWS_ITEM_STRUCTURE = json.dumps(
    _varchar_fields("title", "url", "image_url", "news_site", "summary", "published_at")
)
WEATHER_STRUCTURE = json.dumps(
    {
        "mag": [["VARCHAR"]],
        "plasma": [["VARCHAR"]],
        "magnetometers": [_varchar_fields("time_tag", "He", "Hp", "Hn", "total")],
        "protons": [_varchar_fields("time_tag", "flux", "energy")],
    }
)

TOP_LEVEL_JSON_TYPE = "(CASE WHEN json_valid(body) THEN json_type(body) END)"

# DuckDB parses unquoted numbers as doubles, so quote the numeric fields of asteroid records to preserve precision.
QUOTED_BODY = r"""regexp_replace(body, '(": *)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')"""

_FILES = f"""
    SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at),
        (dataset = 'neo' AND {TOP_LEVEL_JSON_TYPE} = 'ARRAY' OR dataset IN ('news', 'weather') AND {TOP_LEVEL_JSON_TYPE} = 'OBJECT')
            IS TRUE AS readable
    FROM lake_files
"""


def _readable_files_sql(dataset: str) -> str:
    return f"WITH kept AS MATERIALIZED (FROM ({_FILES}) WHERE readable AND dataset = '{dataset}') FROM kept"


def _member_lists_sql(dataset: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT file_id, dataset, fetched_at, unnest(json_keys(body)) AS section,
                generate_subscripts(json_keys(body), 1) AS section_no, unnest(body -> '$.*') AS list
            FROM ({_readable_files_sql(dataset)}))
        WHERE json_type(list) = 'ARRAY'
    """


_SECTIONS = f"""
    SELECT file_id, dataset, fetched_at, 'asteroids' AS section, json_array_length(body)::BIGINT AS size
    FROM ({_readable_files_sql("neo")})
    UNION ALL SELECT file_id, dataset, fetched_at, section, json_array_length(list)::BIGINT
    FROM ({_member_lists_sql("news")})
    UNION ALL SELECT file_id, dataset, fetched_at, section,
        greatest(0, json_array_length(list)::BIGINT - (section IN ('mag', 'plasma'))::INT)
    FROM ({_member_lists_sql("weather")}) WHERE section IN ('mag', 'plasma', 'magnetometers', 'protons')
"""

_NEWS_ELEMENTS = f"""
    SELECT file_id, fetched_at, section AS category, item,
        (row_number() OVER (PARTITION BY file_id ORDER BY section_no, place) - 1)::INT AS pos
    FROM (SELECT * EXCLUDE (list), unnest(list -> '$[*]') AS item, generate_subscripts(list -> '$[*]', 1) AS place
          FROM ({_member_lists_sql("news")}))
"""

DOCUMENT_RECORDS = f"""
    SELECT file_id, pos, (fetched_at, file_id, pos) AS arrival, record.*
    FROM (SELECT file_id, fetched_at, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS pos
          FROM (SELECT *, from_json({QUOTED_BODY}, '[{NEO_RECORD_STRUCTURE}]') AS records FROM ({_readable_files_sql("neo")})))
"""

DOCUMENT_ITEMS = f"""
    SELECT (fetched_at, file_id, pos) AS arrival, category, unnest(from_json(item, '{NEWS_ITEM_STRUCTURE}'))
    FROM ({_NEWS_ELEMENTS})
"""

DOCUMENT_SNAPSHOTS = f"""
    SELECT file_id AS snapshot_id, collector_id AS station_id, fetched_at,
        unnest(from_json(body, '{WEATHER_STRUCTURE}'))
    FROM ({_readable_files_sql("weather")})
"""

LAKE_FILE_INVENTORY = f"""
    SELECT file_id, dataset, readable, coalesce(size, 0)::BIGINT AS records,
        row_number() OVER (PARTITION BY collector_id, file_name ORDER BY fetched_at DESC, file_id DESC) = 1
            AS is_current
    FROM ({_FILES}) LEFT JOIN (SELECT file_id, sum(size) AS size FROM ({_SECTIONS}) GROUP BY file_id) USING (file_id)
"""

INGEST_COUNTS = f"""
    SELECT dataset, section, fetched_at::DATE AS fetch_date, count(*) AS files, sum(size)::BIGINT AS records,
        count(*) FILTER (size = 0) AS empty_files
    FROM ({_SECTIONS}) GROUP BY ALL
"""

# Each recursive step appends an array element or a key to the path. Dots, brackets and backslashes in keys are escaped.
LAKE_SCHEMA_DRIFT = rf"""
    WITH RECURSIVE readable AS MATERIALIZED (FROM ({_FILES}) WHERE readable),
    nodes AS (
        SELECT file_id, dataset, fetched_at, '$' AS path, NULL::VARCHAR AS parent, body::JSON AS value FROM readable
        UNION ALL
        SELECT file_id, dataset, fetched_at, path || coalesce('.' || regexp_replace(key, '[.[\\]', '\\\0', 'g'), '[]'),
            if(key IS NULL, NULL, path), child
        FROM (SELECT * EXCLUDE (value), unnest(json_keys(value)) AS key,
                  unnest(if(json_type(value) = 'ARRAY', value -> '$[*]', value -> '$.*')) AS child FROM nodes)),
    totals AS (
        SELECT dataset, path, parent,
            CASE coalesce(json_type(value), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
            END AS kind,
            count(*) AS occurrences, count(DISTINCT file_id) AS files, min(fetched_at) AS first_seen,
            max(fetched_at) AS last_seen
        FROM nodes GROUP BY ALL)
    SELECT own.* EXCLUDE (parent),
        (above.occurrences - sum(own.occurrences) OVER (PARTITION BY own.dataset, own.path))::BIGINT AS absent
    FROM totals AS own
    LEFT JOIN totals AS above ON above.dataset = own.dataset AND above.path = own.parent AND above.kind = 'object'
"""

FILE_CONTENTS = f"""
    SELECT file_id, dataset,
        CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'malformed'
            WHEN readable THEN 'loaded' ELSE 'wrong_shape' END AS status,
        CASE WHEN NOT readable THEN 0 WHEN dataset = 'neo' THEN 1 WHEN dataset = 'weather' THEN 4
            ELSE len(json_keys(body)) END - coalesce(lists, 0) AS bad_sections,
        coalesce(size, 0)::BIGINT AS entries
    FROM ({_FILES})
    LEFT JOIN (SELECT file_id, count(*) AS lists, sum(size) AS size FROM ({_SECTIONS}) GROUP BY ALL) USING (file_id)
"""

FILE_AND_SECTION_ERRORS = f"""
    SELECT file_id, if(dataset IN ('neo', 'news', 'weather'), status, 'unknown_dataset') AS reason
    FROM ({FILE_CONTENTS}) WHERE status != 'loaded'
    UNION ALL SELECT file_id, 'not_a_list'
    FROM (SELECT file_id, unnest(json_type(body, '$.*')) AS kind FROM ({_readable_files_sql("news")})) WHERE kind != 'ARRAY'
    UNION ALL SELECT file_id, if(kind IS NULL, 'absent_section', 'not_a_list')
    FROM (SELECT file_id, unnest(json_type(body, ['$.mag', '$.plasma', '$.magnetometers', '$.protons'])) AS kind
          FROM ({_readable_files_sql("weather")}))
    WHERE kind IS DISTINCT FROM 'ARRAY'
"""


def _midpoint(unit: str) -> str:
    bounds = (
        to_decimal(
            f"coalesce(estimated_diameter.{unit}.estimated_diameter_{bound}, '0')"
        )
        for bound in ("min", "max")
    )
    return f"(({' + '.join(bounds)}) * 0.5)::DECIMAL(38,18)"


NEO_FILE_EXACT_DECIMALS = f"""
    SELECT file_id, pos, name, {to_decimal("absolute_magnitude_h")} AS magnitude,
        {to_decimal("orbital_data.eccentricity")} AS eccentricity, {_midpoint("kilometers")} AS kilometer,
        {_midpoint("meters")} AS meter, {_midpoint("miles")} AS miles, {_midpoint("feet")} AS feet
    FROM ({DOCUMENT_RECORDS})
"""


def _item_field_sql(name: str) -> str:
    return f"if(json_type(item) = 'OBJECT' AND '{name}' NOT IN json_keys(item), '', item ->> '{name}')"


NEWS_FILE_FLATTEN = f"""
    SELECT file_id, pos, category, {_item_field_sql("title")} AS title, {_item_field_sql("summary")} AS summary,
        {_item_field_sql("url")} AS url, {_item_field_sql("image_url")} AS img_url, {_item_field_sql("news_site")} AS source_name,
        {_item_field_sql("published_at")} AS published_at
    FROM ({_NEWS_ELEMENTS})
"""
