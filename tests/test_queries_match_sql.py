"""Compare every query that has a SQL equivalent against DuckDB, using the sample tables plus edge-case rows."""

from importlib import import_module

import pytest

from skyledger.cli import discover_queries
from skyledger.schemas import TABLE_SCHEMAS
from tests.builders import add_input_file
from tests.comparison import assert_tables_equal, run_sql

QUERIES = discover_queries()

# Distances reach hundreds of millions of kilometres, so they are compared with a tolerance of ten metres.
TOLERANCES = dict.fromkeys(
    (
        "neo_positions",
        "neo_positions_earth_centred",
        "neo_daily_ephemeris",
        "neo_nearest_to_earth",
    ),
    0.01,
)

# The reference SQL for these queries omits columns whose values are arbitrarily assigned or learned by a model.
SQL_NAME_OVERRIDES = {
    "orbit_type_upsert": "ORBIT_TYPES_WITHOUT_IDS",
    "news_detail_upsert": "MERGED_STORIES_WITHOUT_NEW_IDS",
    "news_source_key_lookup": "STORED_SOURCE_IDS",
    "forecast_model_fit": "MODELS_WITHOUT_LOSS",
    "weather_star_compaction": "COMPACTED_ROWS",
}


def get_sql_statement(query_name):
    module = import_module(
        QUERIES[query_name].__module__.replace(".queries", ".duckdb_sql")
    )
    return getattr(module, SQL_NAME_OVERRIDES.get(query_name, query_name.upper()), None)


def assert_query_matches_sql(spark, data_dir, query_name):
    expected = run_sql(data_dir, get_sql_statement(query_name))
    actual = QUERIES[query_name](spark, data_dir).toArrow()
    assert expected.num_rows > 0
    if query_name in SQL_NAME_OVERRIDES:
        actual = actual.select(expected.column_names)
    assert_tables_equal(actual, expected, TOLERANCES.get(query_name, 1e-12))


@pytest.mark.parametrize("name", [name for name in QUERIES if get_sql_statement(name)])
def test_query_matches_sql(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "weather_star_import",
        "news_fact_append",
        "neo_backfill_collect",
        "warehouse_orphan_audit",
    ],
)
def test_query_matches_sql_with_auto_broadcast_disabled(spark, data_dir, name):
    assert_query_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "neo_quarantine",
        "neo_size_hazard_profile",
        "neo_orbit_history",
        "news_source_scorecard",
        "news_fact_append",
        "weather_forecast",
        "weather_stream_dedup",
        "news_warehouse_repair",
    ],
)
def test_query_returns_empty_result_for_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        add_input_file(tmp_path, table, [])
    assert QUERIES[name](spark, str(tmp_path)).count() == 0
