"""Incremental, repeated, out-of-order and retried loads all produce the same star schema contents."""

import json
import re
from decimal import Decimal

import pytest

from skyledger.operators.quarantine import split_rejected
from skyledger.operators.sentiment import SentimentScorer
from skyledger.plans.neo.catalogue import StoredCatalogue, catalogue_page
from skyledger.plans.neo.records import with_record_arrival, with_verdict
from skyledger.plans.neo.star import asteroid_facts, load_records, upsert_orbit_types
from skyledger.plans.news.entries import with_entry_arrival
from skyledger.plans.news.star import STORY, load_items, news_facts
from skyledger.plans.warehouse.refresh import IntegrityError, verify
from skyledger.plans.weather.star import load_snapshots
from skyledger.sources.stored import InsertOnlyTable, MergeTable
from tests.builders import (
    entry,
    feeds,
    make_orbit,
    orbit_class,
    proton,
    record,
    make_snapshot,
    table,
)
from tests.comparison import at, rows


def load_neo_records(spark, warehouse_dir, records):
    return load_records(
        with_record_arrival(table(spark, "neo_records", records)), str(warehouse_dir)
    )


def get_shuffled_scan_columns(df):
    """Return the first column of each Parquet scan that is hash-shuffled before any sort-merge join."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    same_stage_pattern = r"(?:(?!Exchange|SortMergeJoin|Range)[\s\S])*?"
    return re.findall(
        rf"Exchange hashpartitioning{same_stage_pattern}FileScan parquet \S*?\[(\w+)",
        plan,
    )


def load_news_items(spark, warehouse_dir, scorer, entries):
    return load_items(
        with_entry_arrival(table(spark, "news_items", entries)),
        scorer,
        str(warehouse_dir),
    )


def sizes(star):
    return {name: count for _, name, count in rows(star.row_counts())}


def test_asteroid_load_is_idempotent_and_quarantines_rejected_records(spark, tmp_path):
    invalid_record = record(
        4,
        "Refused",
        absolute_magnitude_h="7",
        orbital_data=make_orbit(eccentricity="n/a"),
    )
    records = [
        record(1),
        record(2, absolute_magnitude_h="19.50"),
        record(3, "Bare", close_approach_data=None, orbital_data=None),
        invalid_record,
    ]
    load_neo_records(spark, tmp_path, records)
    star = verify(load_neo_records(spark, tmp_path, records))
    facts_df = asteroid_facts(star).select(
        "asteroid_name", "approach_time", "class_range", "miles", "arc_in_days"
    )
    assert rows(facts_df) == [
        ("Bare", None, None, Decimal("0.248"), 0),
        ("Sample", at("1900-06-01 00:15"), "a > 1", Decimal("0.248"), 400),
        ("Sample", at("2031-11-15 10:30"), "a > 1", Decimal("0.248"), 400),
    ]
    assert sizes(star) == {
        "dim_time": 2,
        "dim_magnitude": 1,
        "dim_type": 1,
        "dim_diameter": 1,
        "dim_asteroid_detail": 2,
        "fact_asteroid": 3,
    }
    [(record_id, reason, payload)] = rows(
        star.quarantine.read().select("arrival.origin_id", "reason", "payload")
    )
    assert (record_id, reason) == (4, "orbital_number")
    assert {
        **json.loads(payload),
        "record_id": 4,
        "fetched_at": invalid_record["fetched_at"],
    } == invalid_record


def test_late_news_entry_does_not_overwrite_existing_score_or_url(
    spark, tmp_path, scorer
):
    def load(entries, batch_scorer):
        return load_items(
            with_entry_arrival(table(spark, "news_items", entries)),
            batch_scorer,
            str(tmp_path),
        )

    load([entry(2, hour=5, url="newest")], scorer)
    updated_lexicon = [
        {"word": "good", "polarity": 0.25, "intensity": 1.0, "is_modifier": False}
    ]
    late_entries = [entry(1, url="older"), entry(3, url="older", news_site="Site B")]
    star = verify(
        load(
            late_entries,
            SentimentScorer(table(spark, "sentiment_lexicon", updated_lexicon)),
        )
    )
    assert rows(news_facts(star).select("source_name", "url", "score")) == [
        ("Site A", "newest", 0.7),
        ("Site B", "newest", 0.25),
    ]


def test_rerun_recovers_from_load_interrupted_between_tables(
    spark, tmp_path, monkeypatch
):
    partial_feeds = {
        **feeds([0, 1]),
        "protons": [proton(0, "3"), proton(2, None), {"time_tag": "no signal"}],
    }
    snapshots_df = table(
        spark, "weather_snapshots", [make_snapshot(1, **partial_feeds)]
    )
    original_upsert = MergeTable.upsert

    def fail_on_plasma_upsert(target_table, source_df):
        if target_table.path.endswith("dim_plasma"):
            raise InterruptedError
        original_upsert(target_table, source_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "upsert", fail_on_plasma_upsert)
        load_snapshots(snapshots_df, str(tmp_path))
    assert (tmp_path / "weather" / "dim_mag").exists()
    assert not (tmp_path / "weather" / "fact_weather").exists()

    star = verify(load_snapshots(snapshots_df, str(tmp_path)))
    sensor_row_counts = dict.fromkeys(
        ("dim_mag", "dim_plasma", "dim_magnetometer", "dim_proton"), 1
    )
    assert sizes(star) == {"dim_time": 3, **sensor_row_counts, "fact_weather": 3}
    assert (
        star.facts.read()
        .filter("coalesce(mag_id, plasma_id, magnetometer_id, proton_id) IS NULL")
        .count()
        == 1
    )
    [(payload,)] = rows(star.quarantine.read().select("payload"))
    assert json.loads(payload) == {
        "station_id": 1,
        "feed": "protons",
        "entry": {"time_tag": "no signal"},
    }


def test_verify_detects_duplicate_keys_and_orphaned_facts(spark, tmp_path):
    star = load_neo_records(spark, tmp_path, [record(1, close_approach_data=[])])
    dim_magnitude = star.dimensions["dim_magnitude"]
    dim_magnitude.read().write.parquet(dim_magnitude.path, mode="append")
    orphan_df = star.facts.read().selectExpr(
        "* EXCEPT (diameter_id)", "X'00' AS diameter_id"
    )
    orphan_df.write.parquet(
        star.facts.path, mode="append", partitionBy=star.facts.partition
    )
    assert rows(star.faults()) == [
        ("neo", "dim_diameter", "missing_row", 1),
        ("neo", "dim_magnitude", "repeated_id", 1),
        ("neo", "dim_magnitude", "repeated_key", 1),
        ("neo", "fact_asteroid", "repeated_id", 1),
    ]
    with pytest.raises(IntegrityError, match="dim_diameter"):
        verify(star)


def test_orbit_types_keep_id_and_first_description_regardless_of_batch_order(
    spark, tmp_path
):
    def merge(record_id):
        neo_record = record(
            record_id,
            hour=record_id,
            orbital_data=make_orbit(
                orbit_class=orbit_class(f"name {record_id}", f"text {record_id}")
            ),
        )
        return rows(
            upsert_orbit_types(table(spark, "neo_records", [neo_record]), str(tmp_path))
        )

    [(_, type_id, *_)] = merge(2)
    merge(3)
    assert merge(1) == merge(2) == [("a > 1", type_id, "name 3", "text 1", 1, 3)]


def test_catalogue_merges_overlapping_batches_in_any_order(spark, tmp_path):
    old, middle, new = (
        record(9 - hour, hour=hour, absolute_magnitude_h=magnitude)
        for hour, magnitude in enumerate(["1", "2", None])
    )
    catalogue = StoredCatalogue(spark, str(tmp_path))
    for batch in ([new, middle], [middle, old, old], [new]):
        catalogue.merge(table(spark, "neo_records", batch))
    assert rows(catalogue.read()) == [
        (
            "Sample",
            7,
            at("2025-01-01"),
            at("2025-01-01 02:00"),
            3,
            True,
            None,
            0.4,
            "APO",
        )
    ]


def test_pages_cover_the_catalogue_without_overlap(spark):
    names = ["", "B", "a", "￮", "\U0001f680"]
    records_df = table(
        spark,
        "neo_records",
        [record(i, name) for i, name in enumerate([None, *names, "a"])],
    )
    pages = [
        rows(catalogue_page(records_df, page, size=2).select("ordinal", "name"))
        for page in range(4)
    ]
    assert list(map(len, pages)) == [2, 2, 1, 0]
    assert [row for page in pages for row in page] == list(enumerate(names))


def test_union_of_accepted_and_rejected_records_equals_input(spark, tmp_path):
    records_df = table(
        spark, "neo_records", [record(1), record(2, absolute_magnitude_h=""), record(3)]
    )
    accepted_df, rejected_df = split_rejected(with_verdict(records_df), str(tmp_path))
    assert rows(rejected_df.select("record_id", "reason")) == [(2, "magnitude")]
    assert rows(
        accepted_df.select(records_df.columns).union(
            rejected_df.select(records_df.columns)
        )
    ) == rows(records_df)


def test_compaction_preserves_rows_reduces_file_count_and_allows_further_loads(
    spark, tmp_path
):
    batches = [
        [record(n, f"Rock {n}", orbital_data=make_orbit(inclination=str(n)))]
        for n in range(3)
    ]
    load_neo_records(spark, tmp_path, batches[0])
    star = load_neo_records(spark, tmp_path, batches[1])
    rows_before = {name: rows(df) for name, df in star.tables().items()}
    file_count_before = len(star.facts.read().inputFiles())
    superseded_paths = star.compact()
    assert {name: rows(df) for name, df in star.tables().items()} == rows_before
    assert (
        len(star.facts.read().inputFiles()) < file_count_before
        and star.facts.path in superseded_paths
    )
    assert (
        sizes(verify(load_neo_records(spark, tmp_path, batches[1] + batches[2])))[
            "fact_asteroid"
        ]
        == 6
    )


@pytest.mark.usefixtures("no_broadcast")
def test_view_does_not_shuffle_large_dimensions(spark, tmp_path):
    star = load_snapshots(
        table(spark, "weather_snapshots", [make_snapshot(1, **feeds([0, 1]))]),
        str(tmp_path),
    )
    assert sorted(get_shuffled_scan_columns(star.view())) == [
        "fact_sheet_id",
        "time_id",
    ]
    assert (
        "Aggregate" not in star.view()._jdf.queryExecution().executedPlan().toString()
    )
    load_snapshots(
        table(spark, "weather_snapshots", [make_snapshot(2, **feeds([1, 2]))]),
        str(tmp_path),
    )
    assert (
        sorted(get_shuffled_scan_columns(star.view())) == ["fact_sheet_id", "time_id"]
        and star.view().count() == 3
    )


@pytest.mark.usefixtures("no_broadcast")
def test_view_and_change_feed_do_not_shuffle_stories_after_three_batches(
    spark, tmp_path, scorer
):
    for batch in range(3):
        entries = [
            entry(100 * batch + n, f"Story {n}", hour=batch, url=str(batch))
            for n in range(10 * batch, 30)
        ]
        star = load_news_items(spark, tmp_path, scorer, entries)
    assert "fact_sheet_id" in get_shuffled_scan_columns(
        star.view()
    ) and "news_id" not in get_shuffled_scan_columns(star.view())
    assert get_shuffled_scan_columns(star.changes(STORY)) == ["load_no"]
    assert rows(news_facts(star).select("title", "url")) == sorted(
        (f"Story {n}", str(n // 10)) for n in range(30)
    )


def test_change_feed_handles_repeated_late_and_interrupted_loads_and_compaction(
    spark, tmp_path, scorer, monkeypatch
):
    first_batch = [
        entry(1, "A", hour=5, url="a"),
        entry(2, "B", hour=5, url="b"),
        entry(3, "C", hour=5, url=None),
    ]
    second_batch = [
        entry(4, "A", hour=6, url="passing"),
        entry(5, "A", hour=7, url="new"),
        entry(6, "B", hour=1, url="late", news_site="Site B"),
        entry(7, "C", hour=6, url=""),
        entry(8, "D", hour=6, url="d"),
        entry(9, "Refused", published_at=None),
    ]
    load_news_items(spark, tmp_path, scorer, first_batch)
    star = load_news_items(spark, tmp_path, scorer, first_batch)
    original_upsert = InsertOnlyTable.upsert

    def fail_after_fact_upsert(target_table, source_df):
        original_upsert(target_table, source_df)
        if target_table.path.endswith("fact_news"):
            raise InterruptedError

    def get_changes(since):
        return rows(
            star.changes(STORY, since).select(
                "load_no", "title", "action", "old_url", "url", "facts_added"
            )
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(InsertOnlyTable, "upsert", fail_after_fact_upsert)
        load_news_items(spark, tmp_path, scorer, second_batch)
    initial_inserts = [
        (0, title, "inserted", None, url, 1)
        for title, url in zip("ABC", ("a", "b", ""))
    ]
    assert get_changes(-1) == initial_inserts
    load_news_items(spark, tmp_path, scorer, second_batch).compact()
    later_changes = [
        (2, "A", "updated", "a", "new", 0),
        (2, "B", "extended", "b", "b", 1),
        (2, "D", "inserted", None, "d", 1),
    ]
    assert (
        get_changes(-1) == initial_inserts + later_changes
        and get_changes(0) == later_changes
        and get_changes(2) == []
    )
