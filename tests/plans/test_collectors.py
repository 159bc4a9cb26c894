"""Tests for the snapshots that collectors write to the landing directory, including rerun behavior."""

import json
from decimal import Decimal

import pytest

from skyledger.plans.collect import neo, news, weather
from skyledger.plans.warehouse.landed import collect_all, load_landed
from skyledger.sources.landing import SnapshotKind
from tests.builders import (
    asteroid,
    make_catalogue_page,
    feeds,
    make_news_page,
    make_orbit,
    response,
    make_story,
    table,
    make_weather_run,
)
from tests.comparison import at, rows


def lines(collector_dir, partition_path):
    files = sorted(collector_dir.glob(f"*/snapshots/{partition_path}/*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


def test_asteroid_snapshots_keep_full_records_and_rerun_overwrites_only_its_partition(
    spark, tmp_path
):
    full_record = asteroid(
        "Whole", links={"self": "https://example.org/1"}, absolute_magnitude_h=19.5
    )
    pages = [
        response(1, make_catalogue_page(2000, full_record), run_id=1, page_no=0),
        response(
            2,
            make_catalogue_page(2000, asteroid("Second shard")),
            run_id=1,
            page_no=1000,
        ),
        response(
            3, make_catalogue_page(2000, asteroid("Other run")), run_id=2, page_no=0
        ),
    ]
    assert neo.collect_daily(table(spark, "neo_pages", pages), str(tmp_path)) == 3
    [line] = lines(tmp_path / "neo_daily", "run_date=2025-01-01/run_id=1/shard=1")
    assert line["records"] == [{"pos": 0, "value": full_record}]

    unchanged_page = make_catalogue_page(
        2000, asteroid(orbital_data=make_orbit(last_observation_date="2020-01-01"))
    )
    rerun_pages = [
        response(4, unchanged_page, run_id=1, page_no=0),
        response(5, unchanged_page, run_id=1, page_no=1000),
    ]
    assert (
        neo.collect_daily(
            table(spark, "neo_pages", rerun_pages), str(tmp_path), pages=range(1000)
        )
        == 0
    )
    landed_df = neo.landed_records(neo.DAILY.read(spark, str(tmp_path)))
    assert rows(landed_df.select("name")) == [("Other run",), ("Second shard",)]


def test_news_snapshot_contains_all_categories_of_its_run(spark, tmp_path):
    pages = [
        make_news_page(
            1,
            "first",
            "b",
            make_story("Recent", published_at="2024-12-31T23:00:00Z", featured=True),
        ),
        make_news_page(2, "b", None, make_story("Ten hours old")),
        make_news_page(3, "first", None, make_story("Ten hours old"), category="blogs"),
    ]
    landed_counts = news.collect_recent(
        table(spark, "news_pages", pages), str(tmp_path), lookback_hours=2
    )
    assert landed_counts == {"articles": 1, "blogs": 0}
    snapshot_lines = lines(
        tmp_path / "news_recent", "snapshot_label=2025-01-01T00/run_id=1"
    )
    assert sorted(line["category"] for line in snapshot_lines) == [
        "articles",
        "articles",
        "blogs",
    ]
    assert sorted(
        line["hop"] for line in snapshot_lines if line["category"] == "articles"
    ) == [0, 1]
    assert [
        item["value"]["featured"] for line in snapshot_lines for item in line["items"]
    ] == [True]


def test_only_later_weather_run_replaces_snapshot_for_same_station_and_day(
    spark, tmp_path
):
    morning_responses = [
        *make_weather_run(10, 1, 0, feeds([0])),
        *make_weather_run(20, 2, 0, feeds([0])),
    ]
    landed_counts = weather.collect_snapshots(
        table(spark, "weather_responses", morning_responses), str(tmp_path)
    )
    assert landed_counts == {"mag": 2, "plasma": 2, "magnetometers": 2, "protons": 2}
    noon_responses = [
        *make_weather_run(30, 1, 12, feeds([1, 2])),
        *make_weather_run(40, 2, 12, {"mag": []}),
    ]
    weather.collect_snapshots(
        table(spark, "weather_responses", noon_responses), str(tmp_path)
    )
    weather.collect_snapshots(
        table(spark, "weather_responses", morning_responses), str(tmp_path)
    )
    snapshots_df = weather.landed_snapshots(weather.DAILY.read(spark, str(tmp_path)))
    assert rows(snapshots_df.select("station_id", "run_at", *feeds([]))) == [
        (1, at("2025-01-01 12:00"), *feeds([1, 2]).values()),
        (2, at("2025-01-01 00:00"), *feeds([0]).values()),
    ]


def test_collect_and_load_are_idempotent_and_empty_sources_report_zero(
    spark, tmp_path, scorer
):
    page = make_catalogue_page(1, *[asteroid(), asteroid(absolute_magnitude_h="?")] * 2)
    response_logs = (
        table(spark, "neo_pages", [response(1, page, run_id=1, page_no=0)]),
        table(spark, "news_pages", []),
        table(spark, "weather_responses", []),
    )
    for _ in range(2):
        collect_all(*response_logs, str(tmp_path / "landing"))
        metrics_df = load_landed(
            spark, scorer, str(tmp_path / "landing"), str(tmp_path / "warehouse")
        )
        assert rows(metrics_df.drop("replaced", "facts_added")) == [
            ("neo", 4, 2, 2, at("1900-06-01 00:15"), at("2031-11-15 10:30")),
            ("news", 0, 0, 0, None, None),
            ("weather", 0, 0, 0, None, None),
        ]
    assert (
        sum(
            path.name.startswith(("dim_", "fact_"))
            for path in (tmp_path / "warehouse").glob("*/*")
        )
        == 18
    )


def test_backfill_load_preserves_decimal_precision(spark, tmp_path, scorer):
    body = json.dumps(make_catalogue_page(1, asteroid())).replace(
        '"19.5"', "1.2345678901234567891e1"
    )
    neo.collect_backfill(
        table(spark, "neo_pages", [response(1, body, run_id=1, page_no=0)]),
        str(tmp_path),
    )
    news.collect_backfill(
        table(
            spark, "news_pages", [make_news_page(1, "first", None, make_story(), None)]
        ),
        str(tmp_path),
    )
    metrics_df = load_landed(
        spark, scorer, str(tmp_path), str(tmp_path / "stars")
    ).select("loaded", "rejected", "facts")
    assert rows(metrics_df) == [(0, 0, 0), (1, 0, 2), (2, 1, 1)]
    magnitudes_df = spark.read.parquet(
        str(tmp_path / "stars" / "neo" / "dim_magnitude")
    )
    assert rows(magnitudes_df.select("magnitude")) == [
        (Decimal("12.345678901234567891"),)
    ]


def test_page_ranges_within_one_shard_are_merged(spark, tmp_path):
    def collect_pages(label, pages):
        responses = [
            response(
                n, make_catalogue_page(6, asteroid(f"{label} {n}")), run_id=1, page_no=n
            )
            for n in range(6)
        ]
        return neo.collect_daily(
            table(spark, "neo_pages", responses), str(tmp_path), pages
        )

    assert [
        collect_pages("a", range(3)),
        collect_pages("b", range(3, 1000)),
        collect_pages("c", range(2, 4)),
    ] == [3, 3, 2]
    landed_df = neo.landed_records(neo.DAILY.read(spark, str(tmp_path)))
    assert [name for _, name in rows(landed_df.select("page_no", "name"))] == [
        "a 0",
        "a 1",
        "c 2",
        "c 3",
        "b 4",
        "b 5",
    ]


def test_loads_late_and_replaced_snapshots_and_skips_unchanged_ones(
    spark, tmp_path, scorer, monkeypatch
):
    def collect_and_load(*runs):
        if runs:
            weather.collect_snapshots(
                table(spark, "weather_responses", sum(runs, [])), str(tmp_path)
            )
        metrics_df = load_landed(
            spark, scorer, str(tmp_path), str(tmp_path / "stars")
        ).filter("star = 'weather'")
        return tuple(
            metrics_df.select(
                "loaded", "rejected", "replaced", "facts_added", "facts"
            ).first()
        )

    assert collect_and_load(
        make_weather_run(10, 1, 0, feeds([0])), make_weather_run(20, 2, 0, feeds([0]))
    ) == (8, 0, 0, 2, 2)
    replacement_run = make_weather_run(
        30,
        1,
        12,
        {**feeds([0, 1]), "protons": [*feeds([0, 1])["protons"], {"time_tag": "?"}]},
    )
    assert collect_and_load(
        replacement_run, make_weather_run(40, 3, -500, feeds([-30_000]))
    ) == (13, 1, 1, 2, 4)
    monkeypatch.delattr(SnapshotKind, "read_paths")
    monkeypatch.delattr(SnapshotKind, "latest_folders")
    assert collect_and_load() == (0, 0, 0, 0, 4)


def test_interrupted_rerun_leaves_existing_snapshots_readable(
    spark, tmp_path, monkeypatch
):
    def collect_at_hour(hour):
        responses = [
            *make_weather_run(10, 1, hour, feeds([hour])),
            *make_weather_run(20, 2, hour, feeds([hour])),
        ]
        weather.collect_snapshots(
            table(spark, "weather_responses", responses), str(tmp_path)
        )

    def read_landed_hours():
        return rows(
            weather.DAILY.read(spark, str(tmp_path)).selectExpr(
                "station_id", "hour(run_at)"
            )
        )

    collect_at_hour(0)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(SnapshotKind, "_manifest")
        collect_at_hour(12)
    assert len(list(tmp_path.glob("weather/*/snapshots/*/*/*.json"))) == 4
    assert (
        read_landed_hours() == [(1, 0), (2, 0)]
        and weather.DAILY.superseded(spark, str(tmp_path)) == []
    )
    collect_at_hour(12)
    assert read_landed_hours() == [(1, 12), (2, 12)]
    assert weather.DAILY.superseded(spark, str(tmp_path)) == [
        str(min(tmp_path.glob("weather/0*")))
    ]


def test_item_exceeding_default_parser_limits_round_trips(spark, tmp_path):
    page = make_news_page(
        1, "first", None, make_story(summary="x" * 21_000_000, extra="here")
    )
    page["body"] = page["body"].replace('"here"', "[" * 1100 + "9" * 1200 + "]" * 1100)
    assert news.collect_backfill(table(spark, "news_pages", [page]), str(tmp_path)) == {
        "articles": 1
    }
    landed_df = news.landed_items(news.BACKFILL.read(spark, str(tmp_path)))
    assert rows(landed_df.selectExpr("length(summary)")) == [(21_000_000,)]
