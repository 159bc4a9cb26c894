"""Spark DDL schemas for the feed payloads and input tables.

Payload numbers and timestamps are declared as strings and parsed downstream, so a malformed value invalidates only
one record or reading rather than the whole document.
"""

# Units in which an asteroid record reports its estimated diameter.
DIAMETER_UNITS = ("kilometers", "meters", "miles", "feet")

# Decimal fields of a record's orbital data that are stored in the warehouse.
ORBITAL_NUMERIC_FIELDS = (
    "minimum_orbit_intersection",
    "epoch_osculation",
    "eccentricity",
    "semi_major_axis",
    "inclination",
    "ascending_node_longitude",
    "orbital_period",
    "perihelion_distance",
    "perihelion_argument",
    "mean_anomaly",
    "mean_motion",
)

_DIAMETER_BOUNDS_TYPE = (
    "STRUCT<estimated_diameter_min STRING, estimated_diameter_max STRING>"
)

NEO_RECORD_SCHEMA = f"""
    name STRING,
    absolute_magnitude_h STRING,
    is_potentially_hazardous_asteroid BOOLEAN,
    is_sentry_object BOOLEAN,
    estimated_diameter STRUCT<{", ".join(f"{unit} {_DIAMETER_BOUNDS_TYPE}" for unit in DIAMETER_UNITS)}>,
    close_approach_data ARRAY<STRUCT<close_approach_date_full STRING, miss_distance STRUCT<kilometers STRING>>>,
    orbital_data STRUCT<
        last_observation_date STRING,
        orbit_determination_date STRING,
        data_arc_in_days STRING,
        {", ".join(f"{name} STRING" for name in ORBITAL_NUMERIC_FIELDS)},
        orbit_class STRUCT<orbit_class_type STRING, orbit_class_description STRING, orbit_class_range STRING>>
"""

NEWS_ITEM_SCHEMA = "title STRING, url STRING, image_url STRING, news_site STRING, summary STRING, published_at STRING"

WEATHER_FEEDS_SCHEMA = """
    mag ARRAY<ARRAY<STRING>>,
    plasma ARRAY<ARRAY<STRING>>,
    magnetometers ARRAY<STRUCT<time_tag STRING, he STRING, hp STRING, hn STRING, total STRING>>,
    protons ARRAY<STRUCT<time_tag STRING, flux STRING, energy STRING>>
"""

# The weather service capitalises the three magnetometer components; the tables do not.
WEATHER_FEEDS_JSON_SCHEMA = """
    mag ARRAY<ARRAY<STRING>>,
    plasma ARRAY<ARRAY<STRING>>,
    magnetometers ARRAY<STRUCT<time_tag STRING, He STRING, Hp STRING, Hn STRING, total STRING>>,
    protons ARRAY<STRUCT<time_tag STRING, flux STRING, energy STRING>>
"""

_RESPONSE_COLUMNS = "fetched_at TIMESTAMP, http_status INT, body STRING"

TABLE_SCHEMAS = {
    "neo_pages": f"response_id BIGINT, run_id BIGINT, run_at TIMESTAMP, page_no INT, {_RESPONSE_COLUMNS}",
    "neo_records": f"record_id BIGINT, fetched_at TIMESTAMP, {NEO_RECORD_SCHEMA}",
    "news_pages": f"""
        response_id BIGINT, run_id BIGINT, run_at TIMESTAMP, category STRING, page_url STRING, is_first BOOLEAN,
        {_RESPONSE_COLUMNS}
    """,
    "news_items": f"entry_id BIGINT, fetched_at TIMESTAMP, category STRING, {NEWS_ITEM_SCHEMA}",
    "sentiment_lexicon": "word STRING, polarity DOUBLE, intensity DOUBLE, is_modifier BOOLEAN",
    "weather_responses": f"response_id BIGINT, station_id BIGINT, run_at TIMESTAMP, feed STRING, {_RESPONSE_COLUMNS}",
    "weather_snapshots": f"snapshot_id BIGINT, station_id BIGINT, fetched_at TIMESTAMP, {WEATHER_FEEDS_SCHEMA}",
    "lake_files": """
        file_id BIGINT, collector_id BIGINT, dataset STRING, file_name STRING, fetched_at TIMESTAMP, body STRING
    """,
    "stored_sources": "source_id BIGINT, source_name STRING",
    "stored_news_details": "news_id BIGINT, title STRING, summary STRING, url STRING, img_url STRING",
    "stored_news_facts": """
        fact_sheet_id BIGINT, news_id BIGINT, source_id BIGINT, published_minute TIMESTAMP, category_name STRING,
        score DOUBLE
    """,
}

# Tables that jobs read together, listed in the jobs' argument order.
STAR_INPUTS = {
    "neo": "neo_records",
    "news": "news_items",
    "weather": "weather_snapshots",
}
RESPONSE_LOGS = ("neo_pages", "news_pages", "weather_responses")
STORED_NEWS_TABLES = ("stored_news_facts", "stored_news_details", "stored_sources")
