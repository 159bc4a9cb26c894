"""The load journal matches the fact table after interrupted and repeated loads, and supports as-of reads."""

import pytest

from skyledger.operators.star import Star
from skyledger.plans.collect.news import collect_backfill
from skyledger.plans.news.star import NEWS_STAR, news_facts
from skyledger.plans.warehouse.landed import load_landed
from skyledger.sources import journal
from skyledger.sources.stored import InsertOnlyTable
from tests.builders import entry, make_news_page, make_story, table
from tests.comparison import rows
from tests.plans.test_stars import load_news_items, get_shuffled_scan_columns


@pytest.fixture
def stopped_load(spark, tmp_path, scorer, monkeypatch):
    """Return a loader that writes all tables, then fails partway through writing the journal entry."""
    create_marker = journal.create_marker

    def create_truncated_marker(session, path, note=""):
        create_marker(session, path, note[:9])
        if note:
            raise InterruptedError

    def load(entries):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(journal, "create_marker", create_truncated_marker)
            load_news_items(spark, tmp_path, scorer, entries)

    return load


def test_star_without_loads_has_empty_journal_and_rejects_as_of_reads(spark, tmp_path):
    star = Star(spark, str(tmp_path), NEWS_STAR)
    assert star.journal.read().isEmpty() and (
        star.last_load(),
        star.journal.last().facts,
    ) == (-1, 0)
    with pytest.raises(ValueError, match="no finished load 0"):
        star.view(as_of=0)


def test_facts_from_interrupted_load_are_counted_in_next_load(
    spark, tmp_path, scorer, stopped_load
):
    first_batch = [
        entry(1, "A"),
        entry(2, "B"),
        entry(3, "B"),
        entry(4, "Refused", published_at=None),
    ]
    star = load_news_items(spark, tmp_path, scorer, first_batch)
    stopped_load([entry(5, "Of another year", published_at="2020-01-01T00:00:00Z")])
    assert star.journal.last().facts == 2
    load_news_items(spark, tmp_path, scorer, [entry(1, "A"), entry(6, "C")])
    load_news_items(spark, tmp_path, scorer, first_batch)
    journal_df = (
        star.journal.read()
        .filter("finished_at <= current_timestamp()")
        .drop("finished_at")
    )
    assert rows(journal_df) == [(0, 1, 2, 2), (1, 2, 2, 4), (2, 1, 0, 4)]
    assert rows(star.journal.read(since=1).select("load_no", "facts")) == [
        (2, star.facts.read().count())
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_as_of_views_survive_later_loads_interruptions_and_compaction(
    spark, tmp_path, scorer, stopped_load
):
    def read_as_of(load_no):
        return rows(news_facts(star, load_no).select("title", "url"))

    star = load_news_items(
        spark,
        tmp_path,
        scorer,
        [entry(1, "A", hour=5, url="a"), entry(2, "B", hour=5, url="b")],
    )
    second_batch = [
        entry(3, "A", hour=6, url="moved"),
        entry(4, "B", hour=1, url="late"),
        entry(5, "C", url="c"),
    ]
    load_news_items(spark, tmp_path, scorer, second_batch)
    stopped_load([entry(6, "A", hour=7, url="unfinished"), entry(7, "D", url="d")])
    assert "news_id" not in get_shuffled_scan_columns(star.view(as_of=0))
    star.compact()
    assert read_as_of(0) == [("A", "a"), ("B", "b")]
    assert read_as_of(1) == [("A", "moved"), ("B", "b"), ("C", "c")]
    with pytest.raises(ValueError, match="no finished load 2"):
        read_as_of(2)


def test_load_landed_never_lists_the_full_fact_table(
    spark, tmp_path, scorer, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    original_scan = InsertOnlyTable._scan
    scanned_dirs = []

    def spy_on_scan(self, paths, *args, **kwargs):
        scanned_dirs.extend(
            path.rpartition("/")[2] for path in paths if "/fact_" in path
        )
        return original_scan(self, paths, *args, **kwargs)

    def collect_and_load(*pages):
        if pages:
            collect_backfill(table(spark, "news_pages", pages), landing_dir)
        metrics_df = load_landed(spark, scorer, landing_dir, str(tmp_path / "stars"))
        return rows(metrics_df.filter("star = 'news'").select("facts_added", "facts"))

    old_story, recent_story = (
        make_story(year, published_at=f"{year}-02-01T00:00:00Z")
        for year in ("2020", "2024")
    )
    assert collect_and_load(
        make_news_page(1, "first", None, old_story, recent_story)
    ) == [(2, 2)]
    monkeypatch.setattr(InsertOnlyTable, "_scan", spy_on_scan)
    assert collect_and_load() == [(0, 2)] and scanned_dirs == []
    assert collect_and_load(
        make_news_page(
            2, "first", None, recent_story, {**recent_story, "title": "New"}, run_id=2
        )
    ) == [(1, 3)]
    assert scanned_dirs == ["published_quarter=2024-01-01"]
