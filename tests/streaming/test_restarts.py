"""Test that streaming output matches SQL over the full input, regardless of batching, order, replays or restarts."""

import os

import pytest

from skyledger.plans.neo.star import asteroid_facts
from skyledger.plans.news.star import news_facts
from skyledger.plans.weather.star import read_weather_facts
from skyledger.sources.raw_files import read_raw_files
from skyledger.sources.tables import stream_table
from skyledger.streaming import duckdb_sql as sql
from skyledger.streaming import neo, news, star_loads, weather
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import (
    LEXICON,
    add_input_file,
    to_response_body,
    asteroid,
    entry,
    feeds,
    make_lake_file,
    make_orbit,
    orbit_class,
    record,
    make_snapshot,
    make_story,
)
from tests.comparison import assert_tables_equal, rows, run_sql

DOCUMENTS = [
    make_lake_file(1, "neo", [asteroid()]),
    make_lake_file(
        2,
        "neo",
        [
            asteroid(
                "Other", orbital_data=make_orbit(orbit_class=orbit_class("Renamed"))
            )
        ],
        hour=1,
    ),
    make_lake_file(3, "news", {"blogs": [make_story(url="older")]}),
    make_lake_file(4, "news", {"blogs": [make_story(url="newer")]}, hour=1),
    make_lake_file(5, "weather", feeds([0, 1])),
    make_lake_file(6, "weather", feeds([1, 2]), hour=1),
]
STORM_SNAPSHOTS = [
    make_snapshot(1, 1, 1, **feeds([0, 59], "12")),
    make_snapshot(2, 1, 2, **feeds([5, 59, 60], "11")),
]
INPUTS = {
    **EDGE_CASE_ROWS,
    "lake_files": DOCUMENTS + EDGE_CASE_ROWS["lake_files"],
    "weather_snapshots": STORM_SNAPSHOTS + EDGE_CASE_ROWS["weather_snapshots"],
}
# The first of three batches is ten days ahead in event time, so the other two arrive ten days late.
LATER_INPUTS = {
    "lake_files": [make_lake_file(7, "weather", feeds([240 * 60]), hour=240)],
    "weather_snapshots": [make_snapshot(3, 1, 240, **feeds([240 * 60]))],
    "news_items": [entry(7, hour=240, published_at="2025-01-11T00:00:00Z")],
    "neo_records": [record(7, hour=240)],
}

JOBS = {
    "asteroid load": (
        "lake_files",
        lambda files_df, _, folder: asteroid_facts(
            star_loads.load_neo_documents(files_df, folder)
        ),
        sql.NEO_SCHEDULED_LOAD,
    ),
    "news load": (
        "lake_files",
        lambda files_df, scorer, folder: news_facts(
            star_loads.load_news_documents(files_df, scorer, folder)
        ),
        sql.NEWS_SCHEDULED_LOAD,
    ),
    "weather load": (
        "lake_files",
        lambda files_df, _, folder: read_weather_facts(
            star_loads.load_weather_documents(files_df, folder)
        ),
        f"SELECT * RENAME (collector_id AS station_id) FROM ({sql.WEATHER_SCHEDULED_LOAD})",
    ),
    "readings": (
        "weather_snapshots",
        lambda snapshots_df, _, folder: weather.deduplicate_readings(
            snapshots_df, folder
        ),
        sql.WEATHER_STREAM_DEDUP,
    ),
    "latest readings": (
        "weather_snapshots",
        lambda snapshots_df, _, folder: weather.latest_readings(snapshots_df, folder),
        sql.WEATHER_STREAM_LATEST,
    ),
    "alerts": (
        "weather_snapshots",
        lambda snapshots_df, _, folder: weather.radiation_alerts(snapshots_df, folder),
        sql.PROTON_STREAM_ALERTS,
    ),
    "sentiment": ("news_items", news.sentiment_windows, sql.NEWS_STREAM_SENTIMENT),
    "hazard changes": (
        "neo_records",
        lambda records_df, _, folder: neo.hazard_changes(records_df, folder),
        sql.NEO_STREAM_HAZARD_CHANGES,
    ),
}


def delete_last_commit(job_dir):
    """Simulate a failure after the last batch was written but before it was committed to the checkpoint."""
    last_commit = max(
        job_dir.glob("**/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_sql_with_late_data_duplicates_and_replayed_batch(
    spark, tmp_path, scorer, name
):
    source, job, statement = JOBS[name]
    stream_input_dir = tmp_path / "delivered"
    full_input_dir = tmp_path / "whole"
    job_dir = tmp_path / "job"
    add_input_file(full_input_dir, source, INPUTS[source] + LATER_INPUTS[source])
    add_input_file(full_input_dir, "sentiment_lexicon", LEXICON)

    add_input_file(stream_input_dir, source, LATER_INPUTS[source])
    add_input_file(stream_input_dir, source, INPUTS[source][1::2])
    job(
        stream_table(spark, str(stream_input_dir), source, batch_bytes=1),
        scorer,
        str(job_dir),
    )
    delete_last_commit(job_dir)
    add_input_file(stream_input_dir, source, INPUTS[source][::2] + INPUTS[source][1::4])
    result_df = job(
        stream_table(spark, str(stream_input_dir), source), scorer, str(job_dir)
    )
    assert list(job_dir.glob("**/commits/2"))

    expected = run_sql(str(full_input_dir), statement)
    assert expected.num_rows > 0
    assert_tables_equal(result_df, expected)


def test_snapshot_arriving_a_year_late_drops_no_readings(spark, tmp_path):
    add_input_file(
        tmp_path,
        "weather_snapshots",
        [make_snapshot(1, hour=9000, **feeds([9000 * 60]))],
    )
    add_input_file(
        tmp_path, "weather_snapshots", [make_snapshot(2, hour=1, **feeds([0]))]
    )
    one_file_per_batch_df = stream_table(
        spark, str(tmp_path), "weather_snapshots", batch_bytes=1
    )
    assert (
        weather.deduplicate_readings(
            one_file_per_batch_df, str(tmp_path / "job")
        ).count()
        == 8
    )
    assert (tmp_path / "job" / "checkpoint" / "commits" / "1").exists()


def test_new_file_with_old_modification_time_is_read(spark, tmp_path):
    def run_and_get_station_ids():
        latest_df = weather.latest_readings(
            stream_table(spark, str(tmp_path), "weather_snapshots"),
            str(tmp_path / "job"),
        )
        return rows(latest_df.select("station_id").distinct())

    add_input_file(
        tmp_path, "weather_snapshots", [make_snapshot(1, station_id=1, **feeds([0]))]
    )
    assert run_and_get_station_ids() == [(1,)]
    add_input_file(
        tmp_path, "weather_snapshots", [make_snapshot(2, station_id=2, **feeds([0]))]
    )
    os.utime(
        tmp_path / "weather_snapshots.parquet" / "delivery-1.parquet", (86400, 86400)
    )
    assert run_and_get_station_ids() == [(1,), (2,)]


def test_loads_json_files_with_any_name_and_quarantines_malformed_files(
    spark, tmp_path, scorer
):
    folder = tmp_path / "raw" / "dataset=news" / "collector_id=7"
    folder.mkdir(parents=True)
    (folder / "news-2024-12-31.json").write_text(
        to_response_body({"articles": [make_story("Without hour")]})
    )
    (folder / "news-2024-12-31T12.json").write_text(
        to_response_body({"briefs": [make_story("With hour"), {"title": "Undated"}]})
    )
    # This document is truncated on purpose.
    (folder / "news-2025-01-01.json").write_text('{"articles": [')

    assert (
        rows(
            read_raw_files(spark, str(tmp_path / "raw")).select(
                "dataset", "collector_id"
            )
        )
        == [("news", 7)] * 3
    )
    star = star_loads.load_news_documents(
        str(tmp_path / "raw"), scorer, str(tmp_path / "stars")
    )
    assert rows(news_facts(star).select("category_name", "title")) == [
        ("articles", "Without hour"),
        ("briefs", "With hour"),
    ]
    quarantined = dict(rows(star.quarantine.read().select("reason", "payload")))
    assert quarantined.keys() == {"missing", "malformed"}
    assert quarantined["malformed"] == '{"articles": ['


def test_modified_file_adds_facts_and_unchanged_file_is_skipped(
    spark, tmp_path, monkeypatch
):
    def load_and_count_facts():
        return (
            star_loads.load_weather_documents(
                str(tmp_path / "raw"), str(tmp_path / "stars")
            )
            .facts.read()
            .count()
        )

    path = (
        tmp_path
        / "raw"
        / "dataset=weather"
        / "collector_id=1"
        / "day [1] {a,b} 100%.json"
    )
    path.parent.mkdir(parents=True)
    path.write_text(to_response_body(feeds([0, 1])))
    assert load_and_count_facts() == 2
    path.write_text(to_response_body(feeds([2, 3, 4])))
    assert load_and_count_facts() == 5
    monkeypatch.delattr(star_loads, "outline_files")
    assert load_and_count_facts() == 5
