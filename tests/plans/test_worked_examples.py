"""Check reports against hand-calculated results on small synthetic inputs, including each rule's boundary values."""

import os
from datetime import date, timedelta

import pytest

from skyledger.cli import discover_queries
from skyledger.schemas import TABLE_SCHEMAS
from tests.builders import (
    LEXICON,
    PLASMA_HEADER,
    add_input_file,
    make_approach,
    asteroid,
    bounds,
    make_catalogue_page,
    entry,
    feeds,
    hours,
    make_lake_file,
    make_news_page,
    make_orbit,
    orbit_class,
    proton,
    record,
    response,
    make_snapshot,
    make_story,
    tag,
    make_weather_run,
)
from tests.comparison import at, rows

QUERIES = discover_queries()
NEW_YEAR = date(2025, 1, 1)
NEW_YEARS_EVE = date(2024, 12, 31)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that collects a named query's rows. Later calls reuse the first call's input tables."""

    def run_query(query_name, *columns, **tables):
        if not os.listdir(tmp_path):
            for table_name in TABLE_SCHEMAS:
                add_input_file(
                    tmp_path,
                    table_name,
                    {"sentiment_lexicon": LEXICON, **tables}.get(table_name, []),
                )
        result_rows = rows(
            QUERIES[query_name](spark, str(tmp_path)).select(*columns or "*")
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result_rows
        ]

    return run_query


def minute(offset):
    return at("2025-01-01") + timedelta(minutes=offset)


def make_matrix_feed(field_name, readings):
    """Build a single-field matrix feed from (minute offset, value) pairs."""
    return [
        ["time_tag", field_name],
        *([tag(offset), value] for offset, value in readings),
    ]


def make_speed_snapshot(snapshot_id, hour, *readings):
    return make_snapshot(
        snapshot_id, hour=hour, plasma=make_matrix_feed("speed", readings)
    )


def test_alignment_by_minute_and_by_position(result):
    snapshot = make_snapshot(
        1,
        mag=[
            ["bx_gsm", "time_tag"],
            ["1.015", tag(0)],
            ["2", tag(1)],
            ["3", "yesterday"],
        ],
        plasma=make_matrix_feed("density", [(1, "4"), (1, "n/a")]),
        magnetometers=[{"time_tag": tag(2), "he": "5"}],
        protons=[proton(1, "6.125", ">=0.5 MeV"), proton(1, "7", ">=10 MeV")],
    )
    columns = "time_tag", "bx_gsm", "density", "he", "flux", "energy"
    assert result(
        "weather_align",
        *columns,
        weather_snapshots=[snapshot, make_snapshot(2, **feeds([9], "8.888"))],
    ) == [
        (minute(0), 1.01, None, None, None, None),
        (minute(1), 2, 4, None, 6.12, 0),
        (minute(1), 2, 4, None, 7, 10),
        (minute(1), 2, None, None, 6.12, 0),
        (minute(1), 2, None, None, 7, 10),
        (minute(2), None, None, 5, None, None),
        (minute(9), 8.89, 8.89, 8.89, 8.89, 10),
    ]
    assert result("weather_positional_align", "same_minute", *columns) == [
        (False, None, None, 4, 5, 6.125, None),
        (True, minute(9), 8.888, 8.888, 8.888, 8.888, 10),
    ]


def test_series_use_most_recently_received_numeric_value(result):
    snapshots = [
        make_speed_snapshot(9, 1, (0, "400"), (1, "500"), (59, "300")),
        make_speed_snapshot(1, 2, (0, "410"), (0, "420"), (1, "junk"), (61, "700")),
        make_speed_snapshot(2, 2, (0, "400.004"), (1, None), (63, "600")),
    ]
    expected_points = [
        (minute(0), 400),
        (minute(1), 500),
        (minute(59), 300),
        (minute(61), 700),
        (minute(63), 600),
    ]
    assert (
        result("weather_long_series", "time_tag", "value", weather_snapshots=snapshots)
        == expected_points
    )
    assert result("weather_hourly_summary") == [
        (1, "speed", minute(0), 3, 300, 500, 400, 400, 300),
        (1, "speed", minute(60), 2, 600, 700, 650, 700, 600),
    ]
    assert result("weather_reading_revisions") == [
        (1, "speed", minute(0), 3, 2, 400, 400, minute(120))
    ]
    assert result("series_cadence") == [(1, "speed", 5, minute(63), 2, 2, minute(65))]
    assert [
        scaled for _, scaled in result("series_minmax_scale", "time_tag", "scaled")
    ] == [0.25, 0.5, 0, 1, 0.75]


def test_weather_quarantine_chart_coverage_and_gap_reports(result):
    plasma = [
        PLASMA_HEADER,
        [tag(0), "1", "2", "NaN"],
        [tag(1), "", "3", None],
        ["2025-02-30 00:00", "x"],
        [tag(3)],
    ]
    snapshots = [
        make_snapshot(
            1,
            plasma=plasma,
            protons=[proton(0, "1", "?"), proton(5, None), proton(11, "1,25")],
        ),
        make_snapshot(
            2,
            mag=make_matrix_feed("bx_gsm", [(0, "1")]),
            magnetometers=[{"time_tag": tag(0), "he": "1"}],
        ),
    ]
    assert result("weather_quarantine", weather_snapshots=snapshots) == [
        (1, "plasma", 0, "temperature", "blanked", "NaN"),
        (1, "plasma", 1, "density", "blanked", ""),
        (1, "plasma", 2, "time_tag", "dropped", "2025-02-30 00:00"),
        (1, "protons", 2, "flux", "blanked", "1,25"),
    ]
    chart_rows = result("weather_chart_series", "chart", "series", "value")
    assert chart_rows == [("plasma", "density", 1), ("plasma", "speed", 2)]
    assert result("weather_sensor_coverage") == [(1, NEW_YEAR, 5, 1, 1, 1, 1, 1)]
    assert result("weather_feed_gaps") == [
        (1, "plasma", minute(1), minute(3), 2),
        (1, "protons", minute(5), minute(11), 6),
    ]


def test_proton_band_requires_at_least_three_rows(result):
    valid_band = [proton(5, "3"), proton(0, "2"), proton(0, "1")]
    sparse_band = [proton(0, "4", ">=1 MeV")] * 2
    snapshots = [
        make_snapshot(
            1, protons=[*valid_band, *sparse_band, proton(5, None, ">=1 MeV")]
        )
    ]
    assert result(
        "proton_band_series",
        "energy",
        "seq",
        "flux",
        "band_rows",
        weather_snapshots=snapshots,
    ) == [
        (10, 1, 1, 3),
        (10, 2, 2, 3),
        (10, 3, 3, 3),
    ]


def test_storm_episode_spans_gap_of_30_minutes_but_not_31(result):
    readings = [
        (0, "10"),
        (30, "15"),
        (35, "15"),
        (66, "11"),
        (70, "9.999"),
        (75, "12"),
    ]
    snapshots = [
        make_snapshot(
            1,
            protons=[
                *(proton(*reading) for reading in readings),
                proton(50, "99", ">=100 MeV"),
            ],
        )
    ]
    assert result("proton_storm_episodes", weather_snapshots=snapshots) == [
        (1, minute(0), minute(35), 3, 15, minute(30)),
        (1, minute(66), minute(66), 1, 11, minute(66)),
        (1, minute(75), minute(75), 1, 12, minute(75)),
    ]


def test_lagged_correlation(result):
    mag_feed = make_matrix_feed("bz_gsm", [(0, "1"), (1, "2"), (2, "3")])
    magnetometer_feed = [
        {"time_tag": tag(offset), "hp": value}
        for offset, value in [(29, "1"), (30, "3"), (31, "2"), (32, "1")]
    ]
    assert result(
        "solar_wind_lag_correlation",
        weather_snapshots=[
            make_snapshot(1, mag=mag_feed, magnetometers=magnetometer_feed)
        ],
    ) == [
        (1, 27, 1, None),
        (1, 28, 2, None),
        (1, 29, 3, 0.5),
        (1, 30, 3, -1),
    ]


def test_sensor_is_stuck_after_30_consecutive_equal_readings(result):
    snapshots = [
        make_speed_snapshot(1, 12, *enumerate(["5"] * 29 + ["6"] * 30 + ["5"]))
    ]
    assert result(
        "weather_stuck_sensors", "value", "points", weather_snapshots=snapshots
    ) == [(6, 30)]


def test_reverting_to_previous_orbit_creates_new_version(result):
    eccentricities = [".5", "0.50", "?", ".6", ".5"]
    records = [
        record(n, hour=n, orbital_data=make_orbit(eccentricity=value))
        for n, value in enumerate(eccentricities)
    ]
    assert result("neo_orbit_history", neo_records=records + records[:1]) == [
        ("Sample", 1, 0, minute(0), minute(180), 2, True, 0.5),
        ("Sample", 2, 3, minute(180), minute(240), 1, True, 0.6),
        ("Sample", 3, 4, minute(240), None, 1, True, 0.5),
    ]


def test_approach_reports_over_historical_and_current_versions(result):
    non_hazardous = {"is_potentially_hazardous_asteroid": False}
    approaches = [
        make_approach("2024-Dec-31 23:59", "1"),
        make_approach("2025-Jan-01 00:00", None),
        make_approach("2031-Oct-01 00:00", "7"),
    ]
    records = [
        record(1, "A"),
        record(
            2,
            "A",
            1,
            orbital_data=make_orbit(orbit_class=orbit_class("New")),
            **non_hazardous,
        ),
        record(
            3,
            "B",
            close_approach_data=approaches,
            is_sentry_object=True,
            orbital_data=make_orbit(mean_motion=None),
        )
        | non_hazardous,
        record(4, "C", close_approach_data=[], orbital_data=None),
    ]
    assert result("approaches_by_class_quarter", neo_records=records) == [
        ("a > 1", 1900, 2, "New", 2, 1, 1, 1),
        ("a > 1", 2024, 4, "New", 1, 1, 1, 0),
        ("a > 1", 2025, 1, "New", 1, 1, 1, 0),
        ("a > 1", 2031, 4, "New", 3, 2, 2, 1),
        (None, None, None, None, 1, 0, 1, 1),
    ]
    assert result("upcoming_hazard_watchlist") == [
        ("B", False, True, minute(0), None, 2, 7)
    ]
    assert result("threat_features") == [
        ("A", 0.5, 1.6, 10, 0.3896, 9000000.5, 0, True),
        ("B", 0.5, 1.6, 10, 0, 1, 0, True),
        ("C", None, None, None, 0, 0, 1, False),
    ]


def test_ranks_ten_closest_approaches_per_year(result):
    approaches = [
        make_approach(f"2030-Jun-{day} 00:00", str(100 - day)) for day in range(1, 12)
    ]
    records = [
        record(1, "b", close_approach_data=approaches),
        record(2, "B", close_approach_data=approaches[-1:]),
    ]
    expected = [(1, "B", 89), *((rank, "b", 87 + rank) for rank in range(2, 11))]
    assert (
        result(
            "closest_approaches_per_year",
            "place",
            "name",
            "miss_km",
            neo_records=records,
        )
        == expected
    )


def test_size_bands_start_at_140_and_1000_metres(result):
    diameter_ranges = {
        "small": ("139", "140"),
        "medium": ("100", "180"),
        "large": ("1000", "1000"),
        "unknown": ("5", None),
    }
    records = [
        record(
            n,
            name,
            estimated_diameter={"meters": bounds(*min_max)},
            absolute_magnitude_h=["10", "20", "?", None][n],
        )
        | {"is_potentially_hazardous_asteroid": n == 0}
        for n, (name, min_max) in enumerate(diameter_ranges.items())
    ]
    bands = [
        ("large", 1, 0, 0, None),
        ("medium", 1, 0, 0, 20),
        ("small", 1, 1, 1, 10),
        ("unknown", 1, 0, 0, None),
    ]
    assert result("neo_size_hazard_profile", neo_records=records) == [
        *(("band", None, *band) for band in bands),
        *(("cell", "a > 1", *band) for band in bands),
        ("class", "a > 1", None, 4, 1, 0.25, 15),
        ("total", None, None, 4, 1, 0.25, 15),
    ]


def test_daily_sentiment_and_its_drivers(result):
    summaries = {2: "Good, not good.", 8: "Very bad.", 9: "Nothing."}
    items = [
        entry(day, summary=text, published_at=f"2024-12-0{day}T10:00:00Z")
        for day, text in summaries.items()
    ]
    assert result("news_sentiment_daily", news_items=items * 2) == [
        ("articles", date(2024, 12, 2), 1, 1, 0, 0.175, 1, 0.175),
        ("articles", date(2024, 12, 8), 1, 0, 1, -1, 2, -0.4125),
        ("articles", date(2024, 12, 9), 1, 0, 0, 0, 2, -0.5),
    ]
    week_start = date(2024, 12, 2)
    assert result("news_sentiment_drivers") == [
        (week_start, "bad", 1, 0, 1, -1),
        (week_start, "good", 2, 1, 1, 0.175),
    ]


def test_news_source_delays_aliases_and_syndicated_stories(result):
    published_at = "2025-01-01T00:00:59Z"
    items = [
        entry(n, f"Story {n}", hour, published_at=published_at)
        for n, hour in enumerate([-1, 1, 12, 12.5])
    ]
    items += [
        entry(8, "Story 0", 5, published_at=published_at),
        entry(9, "Story 1", 2, news_site="SITE  A "),
    ]
    assert result("news_source_scorecard", news_items=items) == [
        ("SITE  A ", 1, 0.2, 1, 0.7, 720, 0),
        ("Site A", 4, 0.8, 4, 0.7, 390, 1),
    ]
    assert result("news_source_aliases") == [
        ("site a", 2, "Site A", 6, round(5 / 6, 9))
    ]
    assert result("news_syndicated_stories") == [
        (
            "Story 1",
            "A good flight.",
            2,
            2,
            "SITE  A ",
            at("2024-12-31 14:00:05"),
            at("2025-01-01 00:00:59"),
        )
    ]


def test_score_drift(result):
    stored_scores = [(5, 0.9), (5, -0.3), (5, None), (6, 0.1)]
    facts = [
        {
            "fact_sheet_id": n,
            "news_id": news_id,
            "published_minute": hours(n),
            "category_name": "blogs",
            "score": score,
        }
        for n, (news_id, score) in enumerate(stored_scores)
    ]
    details = [{"news_id": 5, "summary": "good"}]
    drift = result(
        "news_score_drift", stored_news_facts=facts * 2, stored_news_details=details
    )
    assert drift == [("blogs", NEW_YEAR, 2, 0.3, 0.7, 0.6, 1)]


def test_daily_space_briefing(result):
    approaches = [
        make_approach("2025-Jan-01 05:00", "9"),
        make_approach("2025-Jan-01 06:00", "8"),
        make_approach("2025-Jan-02 00:00"),
    ]
    tables = {
        "news_items": [entry(1), entry(2, summary="bad")],
        "weather_snapshots": [
            make_snapshot(1, 1, **feeds([0, 1], "3")),
            make_snapshot(2, 2, **feeds([0], "-2")),
        ],
        "neo_records": [record(1, close_approach_data=approaches)],
    }
    assert result("daily_space_briefing", **tables) == [
        (NEW_YEARS_EVE, 2, -0.1, 0, None, None, 0, 0, None),
        (NEW_YEAR, 0, None, 2, 3, -2, 2, 2, 8),
    ]


def test_lake_file_inventory_and_ingest_counts(result):
    files = [
        make_lake_file(1, "neo", [asteroid(), None], file_name="same"),
        make_lake_file(2, "neo", "[{}, {", hour=1, file_name="same"),
        make_lake_file(
            3,
            "news",
            {"blogs": [make_story(), make_story()], "reports": [], "note": "text"},
        ),
        make_lake_file(
            4,
            "weather",
            {"mag": feeds([0, 1, 2])["mag"], "plasma": [PLASMA_HEADER], "other": [1]},
            hour=-1,
        ),
        make_lake_file(5, "news", []),
        make_lake_file(6, "comets", []),
    ]
    assert result("lake_file_inventory", lake_files=files) == [
        (1, "neo", True, 2, False),
        (2, "neo", False, 0, True),
        (3, "news", True, 2, True),
        (4, "weather", True, 3, True),
        (5, "news", False, 0, True),
        (6, "comets", False, 0, True),
    ]
    assert result("ingest_counts") == [
        ("neo", "asteroids", NEW_YEAR, 1, 2, 0),
        ("news", "blogs", NEW_YEAR, 1, 2, 0),
        ("news", "reports", NEW_YEAR, 1, 0, 1),
        ("weather", "mag", NEW_YEARS_EVE, 1, 3, 0),
        ("weather", "plasma", NEW_YEARS_EVE, 1, 0, 1),
    ]


def test_reports_detect_incomplete_collector_runs(result):
    responses = [
        (1, 0, make_catalogue_page(4)),
        (1, 1, "<html>"),
        (1, 1, {}),
        (1, 2, "[]"),
        (1, 9, {}),
        (2, 1, {}),
    ]
    tables = {
        "neo_pages": [
            response(n, body, run_id=run, page_no=page)
            for n, (run, page, body) in enumerate(responses)
        ],
        "news_pages": [
            make_news_page(1, "first", "b"),
            make_news_page(2, "b", ""),
            make_news_page(3, "stray", None),
            make_news_page(4, "first", "gone", run_id=2),
            make_news_page(5, "first", "first", run_id=3),
            make_news_page(6, "b", None, run_id=4),
        ],
        "weather_responses": [
            *make_weather_run(10, 1, 0, feeds([0])),
            *make_weather_run(20, 1, 12, {"mag": [], "plasma": {}}),
        ],
    }
    assert result("neo_crawl_completeness", **tables) == [
        (1, 4, 4, 3, 2, 2),
        (2, None, 1, 1, None, 0),
    ]
    assert result(
        "news_chain_health", "run_id", "pages_reached", "pages_unreached", "ending"
    ) == [
        (1, 2, 1, "complete"),
        (2, 1, 0, "broken"),
        (3, 1, 0, "loop"),
        (4, 0, 1, "no_start"),
    ]
    assert result("weather_run_outcomes") == [
        (1, NEW_YEAR, 2, 1, minute(0), 0, 1, 1, 1)
    ]
