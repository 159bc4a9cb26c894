"""Repairable quarantined rows are loaded exactly once, keeping their arrival order; the rest stay quarantined."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger.functions.numbers import with_decimal_point, without_placeholder
from skyledger.functions.times import as_approach_time, as_publication_time
from skyledger.operators.recovery import reprocess_quarantined
from skyledger.operators.star import Star
from skyledger.plans.lake.triage import triage_faults
from skyledger.plans.neo.records import (
    IMPORT_RULES,
    SCHEDULED_RULES,
    with_record_arrival,
)
from skyledger.plans.neo.star import asteroid_facts, load_records
from skyledger.plans.news.star import NEWS_STAR, news_facts
from skyledger.plans.warehouse.recovery import recover_items, recover_records
from skyledger.sources.stored import InsertOnlyTable
from tests.builders import (
    make_approach,
    entry,
    make_df,
    make_lake_file,
    make_orbit,
    record,
    table,
)
from tests.comparison import rows
from tests.plans.test_stars import load_news_items

# The invalid values in this file are synthetic test data.
NOTATIONS = [
    (
        with_decimal_point,
        {"1,25": "1.25", " -0,1234 ": " -0.1234 "},
        ["1,250", "1,2,3", "1.5", ",5", "1,5\n"],
    ),
    (
        without_placeholder,
        dict.fromkeys(["", " ", "NaN", "N/A", "--", "?"]),
        ["0", "-", "nano"],
    ),
    (
        as_approach_time,
        {"2044-06-11 08:15": "2044-Jun-11 08:15"},
        ["2031-02-30 10:00", "1987-Mar-09", "2044-06-11"],
    ),
    (
        as_publication_time,
        {
            "2025-01-01T01:30:04.25+02:00": "2024-12-31T23:30:04.25Z",
            "2024-10-02 20:47:28": "2024-10-02T20:47:28Z",
        },
        [
            "2024-10-03",
            "2024-11-31T08:00:00+00:00",
            "2024-10-02T20:47:28Z",
            "2024-10-02T20:47:28+25:00",
            "yesterday",
        ],
    ),
]


@pytest.mark.parametrize(("mend", "rewritten", "unchanged"), NOTATIONS)
def test_only_unambiguous_values_are_normalized(spark, mend, rewritten, unchanged):
    expected = {**rewritten, **{text: text for text in [*unchanged, None]}}
    texts_df = make_df(spark, "text STRING", [(text,) for text in expected])
    assert dict(texts_df.selectExpr("text", mend("text")).collect()) == expected


def test_recovered_item_keeps_arrival_order_and_is_removed_from_open_rejects(
    spark, tmp_path, scorer
):
    def run_recovery(**kwargs):
        result_df = recover_items(spark, scorer, str(tmp_path), **kwargs)
        return rows(result_df.select("origin_id", "reason", "remaining_reason"))

    assert run_recovery() == []
    entries = [
        entry(1, "A", url="early", published_at="2024-12-31T15:00:00+02:00"),
        entry(2, "A", url="late"),
        entry(3, "B", url="b", published_at=None),
    ]
    star = load_news_items(spark, tmp_path, scorer, entries + entries)
    assert run_recovery() == [(1, "invalid", None), (3, "missing", "missing")]
    assert rows(news_facts(star).select("url", F.hour("published_minute"))) == [
        ("late", 13),
        ("late", 14),
    ]
    files_df = table(
        spark,
        "lake_files",
        [make_lake_file(file_id, "news", None) for file_id in (1, 2, 3)],
    )
    assert rows(
        triage_faults(spark, str(tmp_path), files_df).select("file_id", "state")
    ) == [(3, "open")]

    assert run_recovery() == [(3, "missing", "missing")] and star.last_load() == 1
    assert run_recovery(
        mend=lambda df: df.fillna({"published_at": "2024-12-01T00:00:00Z"})
    ) == [(3, "missing", None)]
    assert (
        star.journal.last().facts,
        star.quarantine.read().count(),
        star.open_rejects().count(),
    ) == (3, 2, 0)


def test_retrying_recovery_interrupted_after_load_adds_no_duplicates(
    spark, tmp_path, scorer, monkeypatch
):
    star = load_news_items(
        spark, tmp_path, scorer, [entry(1, published_at="2024-12-31T15:00:00")]
    )
    original_upsert = InsertOnlyTable.upsert

    def fail_on_recovered_upsert(self, batch):
        if self.path == star.recovered.path:
            raise InterruptedError
        return original_upsert(self, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(InsertOnlyTable, "upsert", fail_on_recovered_upsert)
        recover_items(spark, scorer, str(tmp_path))
    assert recover_items(spark, scorer, str(tmp_path)).count() == 1
    assert star.facts.read().count() == 1 and star.open_rejects().isEmpty()


@pytest.mark.parametrize(
    ("rules", "missing"), [(IMPORT_RULES, 0), (SCHEDULED_RULES, None)]
)
def test_record_is_recovered_only_if_all_errors_are_repaired(
    spark, tmp_path, rules, missing
):
    single_approach = {"close_approach_data": [make_approach("2044-06-11 08:15")]}
    records = [
        record(1, "Comma", absolute_magnitude_h="19,5", **single_approach),
        record(
            2,
            "Unknown",
            absolute_magnitude_h="n/a",
            close_approach_data=None,
            orbital_data=None,
        ),
        record(
            3,
            "Grouped",
            orbital_data=make_orbit(orbital_period="1,250"),
            **single_approach,
        ),
    ]
    star = load_records(
        with_record_arrival(table(spark, "neo_records", records)), str(tmp_path), rules
    )
    result_df = recover_records(spark, str(tmp_path), rules).select(
        "origin_id", "reason", "remaining_reason"
    )
    assert rows(result_df) == [
        (1, "approach_time", None),
        (2, "magnitude", None),
        (3, "approach_time", "orbital_number"),
    ]
    magnitudes = dict(
        asteroid_facts(star).select("asteroid_name", "magnitude").collect()
    )
    assert magnitudes == {"Comma": Decimal("19.5"), "Unknown": missing}


def test_long_text_is_recovered_without_truncation(spark, tmp_path):
    star = Star(spark, str(tmp_path), NEWS_STAR)
    length = 21_000_000
    loaded_dfs = []
    payloads_df = make_df(
        spark,
        "reason STRING, payload STRING",
        [("invalid", json.dumps({"text": "x" * length}))],
    )
    star.set_aside(
        payloads_df.selectExpr(
            "*", "struct(current_timestamp() AS fetched_at, 1L, 0L) AS arrival"
        )
    )
    reprocess_quarantined(
        star,
        ["invalid"],
        "text STRING",
        lambda df: df.selectExpr("*", "string(NULL) reason"),
        loaded_dfs.append,
    )
    assert rows(loaded_dfs[0].select(F.length("text"))) == [(length,)]
