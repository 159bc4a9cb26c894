"""Tests for retries, rate limiting and pagination. All services are fakes, so no network calls are made."""

import io
import json
import urllib.error
import urllib.request
from itertools import pairwise

import pytest

from skyledger.plans.collect import live, neo, news, weather
from skyledger.sources import web
from skyledger.sources.web import RateLimitedConnection, WebService
from tests.builders import (
    START,
    to_response_body,
    asteroid,
    make_catalogue_page,
    feeds,
    make_df,
    make_story,
)
from tests.comparison import rows

HOST = "https://service.example"


class FakeClock:
    """A fake clock that advances only when ``sleep`` is called."""

    def __init__(self):
        self.now = 100.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


@pytest.fixture
def crawl(monkeypatch):
    """Provide a function that crawls scripted responses and returns the attempts and their send times in seconds."""
    clock = FakeClock()
    monkeypatch.setattr(web, "time", clock)

    def run_crawl(responses, pause=0.0):
        response_iter, send_times = iter(responses), []

        def transport(url, request):
            send_times.append(clock.now - 100)
            response = next(response_iter)
            if isinstance(response, Exception):
                raise response
            return response

        connection = RateLimitedConnection(
            transport, dict, pause, max_attempts=5, retry_seconds=5
        )
        return (
            list(connection.crawl({"url": f"{HOST}/0"}, follow_next=True)),
            send_times,
        )

    return run_crawl


def page(next_link):
    return 200, json.dumps({"next": next_link})


def test_failures_are_retried_with_exponential_backoff(crawl):
    attempts, send_times = crawl(
        [(429, "{}"), TimeoutError(), (200, '{"cut'), (200, "[]"), page(None)]
    )
    assert [(row["http_status"], row["is_good"]) for row in attempts] == [
        (429, False),
        (web.NO_REPLY, False),
        (200, False),
        (200, False),
        (200, True),
    ]
    assert send_times == [0, 5, 15, 35, 75]


@pytest.mark.parametrize(
    ("reply", "tries"),
    [((503, None), 5), ((200, '{"next": NaN}'), 5), ((404, None), 1)],
)
def test_retries_stop_at_max_attempts_or_non_retryable_status(crawl, reply, tries):
    assert len(crawl([reply] * 9)[0]) == tries


def test_pagination_respects_rate_limit_and_stops_on_cycle(crawl):
    attempts, send_times = crawl(
        [page(f"{HOST}/1"), page(f"{HOST}/2"), page(f"{HOST}/1")], pause=30
    )
    assert [(row["hop"], row["url"]) for row in attempts] == [
        (hop, f"{HOST}/{hop}") for hop in range(3)
    ]
    assert send_times == [0, 30, 60]


def test_high_rate_limit_stays_accurate_with_coarse_sleep_resolution(monkeypatch):
    class CoarseSleepClock(FakeClock):
        def monotonic(self):
            self.now += 1e-6
            return self.now

        def sleep(self, seconds):
            self.now += max(seconds, 1e-3)

    clock, send_times = CoarseSleepClock(), []
    monkeypatch.setattr(web, "time", clock)
    connection = RateLimitedConnection(
        lambda url, request: send_times.append(clock.now) or (404, None),
        dict,
        2e-5,
        5,
        5,
    )
    for page_no in range(50):
        list(connection.crawl({"url": f"{HOST}/{page_no}"}, follow_next=False))
    assert len(send_times) == 50 and all(
        2e-5 <= later - earlier < 4e-5 for earlier, later in pairwise(send_times)
    )


def test_every_attempt_preserves_request_columns(spark):
    def transport(url, request):
        return 200, (
            json.dumps([request["at"].timestamp()]) if request["at"] else "no time"
        )

    timestamp_expr = "timestamp_seconds(nullif(id % 3, 0)) AS at"
    requests_df = spark.range(600).selectExpr(
        "id", timestamp_expr, f"concat('{HOST}/', id) AS url", "array(id) AS tags"
    )
    responses_df = WebService(
        transport, connections=1, max_attempts=2, retry_seconds=0
    ).fetch(requests_df, list)
    assert rows(
        responses_df.selectExpr("id", "attempt", "tags[0]", "unix_seconds(at)", "body")
    ) == [
        (n, attempt, n, n % 3 or None, f"[{n % 3}.0]" if n % 3 else "no time")
        for n in range(600)
        for attempt in range(1 if n % 3 else 2)
    ]


@pytest.mark.parametrize(
    "link", ["", 7, "file:///etc/hostname", "https://elsewhere.example/1", "https://["]
)
def test_invalid_and_external_links_are_not_followed(crawl, link):
    assert [row["link_refused"] for row in crawl([page(link)])[0]] == [link != ""]


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", None, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert web.http_get(HOST, {}) == (429, "slow down")


def make_flaky_service(pages):
    """Create a fake service that returns HTTP 429 on the first request for each page."""
    bodies = {
        f"{HOST}/{path}": to_response_body(content) for path, content in pages.items()
    }
    throttled_urls = set()

    def transport(url, request):
        if url not in bodies:
            return 404, None
        if url not in throttled_urls:
            throttled_urls.add(url)
            return 429, None
        return 200, bodies[url]

    return WebService(transport, connections=2, retry_seconds=0)


def test_live_backfill_uses_page_count_from_first_page(spark, tmp_path):
    service = make_flaky_service(
        {
            page_no: make_catalogue_page(4, asteroid(f"On {page_no}"))
            for page_no in (0, 1, 3, 4)
        }
    )
    runs_df = make_df(spark, "run_id BIGINT, run_at TIMESTAMP", [(1, START)])
    summary_df = live.collect_asteroids(
        service, HOST + "/{page_no}", runs_df, str(tmp_path), backfill=True
    )
    assert rows(summary_df) == [("neo", 4, 3, 1, 3, 3, 3, 0)]
    landed_df = neo.landed_records(neo.BACKFILL.read(spark, str(tmp_path)))
    assert rows(landed_df.select("name")) == [("On 0",), ("On 1",), ("On 3",)]


def test_live_news_sends_cutoff_and_follows_cursor(spark, tmp_path):
    pages = {
        "blogs?since=2024-12-31T12:00": {
            "next": f"{HOST}/more",
            "results": [make_story("One")],
        },
        "more": {
            "next": None,
            "results": [
                make_story("Two"),
                make_story("Old", published_at="2020-01-01T00:00:00Z"),
            ],
        },
    }
    runs_df = make_df(
        spark, "run_id BIGINT, run_at TIMESTAMP, category STRING", [(1, START, "blogs")]
    )
    live.collect_news(
        make_flaky_service(pages),
        HOST + "/{category}?since={since}",
        runs_df,
        str(tmp_path),
    )
    landed_df = news.landed_items(news.RECENT.read(spark, str(tmp_path)))
    assert rows(landed_df.select("hop", "title")) == [(0, "One"), (1, "Two")]


def test_live_weather_lands_only_stations_whose_feeds_all_succeed(spark, tmp_path):
    pages = {
        f"{station}/{feed}": body
        for station in (1, 2)
        for feed, body in feeds([0, 1]).items()
    }
    del pages["2/plasma"]
    urls = {feed: f"{HOST}/{{station_id}}/{feed}" for feed in feeds([])}
    runs_df = make_df(
        spark, "station_id BIGINT, run_at TIMESTAMP", [(1, START), (2, START)]
    )
    assert rows(
        live.collect_weather(make_flaky_service(pages), urls, runs_df, str(tmp_path))
    ) == [("weather", 8, 7, 1, 7, 7, 8, 0)]
    assert rows(
        weather.landed_snapshots(weather.DAILY.read(spark, str(tmp_path))).select(
            "station_id"
        )
    ) == [(1,)]


def test_daily_run_fetches_beyond_reported_page_count(spark, tmp_path):
    service = make_flaky_service(
        {
            page_no: make_catalogue_page(2, asteroid(f"On {page_no}"))
            for page_no in (0, 5, 1999, 2000)
        }
    )
    runs_df = make_df(spark, "run_id BIGINT, run_at TIMESTAMP", [(1, START)])
    live.collect_asteroids(service, HOST + "/{page_no}", runs_df, str(tmp_path))
    assert rows(neo.DAILY.read(spark, str(tmp_path)).select("page_no")) == [
        (0,),
        (5,),
        (1999,),
    ]


def test_follows_relative_links_and_counts_rejected_links(spark, tmp_path):
    links = {
        "v1/blogs": "/x?page=2",
        "x?page=2": "?page=3",
        "x?page=3": "//elsewhere.example/4",
    }
    pages = {
        path: {"next": link, "results": [make_story(path)]}
        for path, link in links.items()
    }
    runs_df = make_df(
        spark, "run_id BIGINT, run_at TIMESTAMP, category STRING", [(1, START, "blogs")]
    )
    summary_df = live.collect_news(
        make_flaky_service(pages), HOST + "/v1/{category}", runs_df, str(tmp_path)
    )
    assert rows(summary_df.select("received", "landed", "refused_links")) == [(3, 3, 1)]
