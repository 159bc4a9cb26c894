"""Appends to an existing warehouse are idempotent and preserve its surrogate keys and integrity."""

import pytest

from skyledger.plans.news import numbered_warehouse
from skyledger.plans.warehouse import audits
from skyledger.plans.warehouse.repair import repair_warehouse
from skyledger.schemas import STORED_NEWS_TABLES
from skyledger.sources.folders import get_latest_version
from skyledger.sources.tables import read_table
from tests.builders import entry, hours, table
from tests.comparison import rows

ENTRIES = [
    entry(1, url="new"),
    entry(2, news_site="Site B"),
    entry(3, "Landing", news_site=None),
    entry(4, "Landing"),
]
STORED_FACT = {
    "fact_sheet_id": 8,
    "news_id": 5,
    "source_id": 3,
    "published_minute": hours(-10),
    "category_name": "articles",
}


@pytest.fixture
def stored(spark):
    return {
        "fact_news": table(
            spark, "stored_news_facts", [{**STORED_FACT, "score": 0.125}]
        ),
        "dim_news_detail": table(
            spark,
            "stored_news_details",
            [{"news_id": 5, "title": "Launch", "summary": "A good flight."}],
        ),
        "dim_source": table(
            spark, "stored_sources", [{"source_id": 3, "source_name": "Site A"}]
        ),
    }


def test_append_is_idempotent_and_preserves_ids(spark, tmp_path, scorer, stored):
    def append(tables):
        items_df = table(spark, "news_items", ENTRIES)
        added_df = numbered_warehouse.append_facts(
            items_df, scorer, *tables.values(), str(tmp_path)
        )
        output_tables = {
            name: spark.read.parquet(
                get_latest_version(spark, f"{tmp_path}/{name}")
            ).select(input_df.columns)
            for name, input_df in tables.items()
        }
        return rows(added_df.select("entry_id")), output_tables

    added_ids, first_tables = append(stored)
    assert added_ids == [(2,), (3,), (4,)]
    assert rows(first_tables["fact_news"])[0] == rows(stored["fact_news"])[0]
    assert [df.count() for df in first_tables.values()] == [4, 2, 3]
    assert (
        rows(audits.find_orphan_facts(*first_tables.values()))
        == rows(audits.find_duplicates(*first_tables.values()))
        == []
    )

    added_ids, second_tables = append(first_tables)
    assert added_ids == []
    assert list(map(rows, second_tables.values())) == list(
        map(rows, first_tables.values())
    )


def test_matching_site_names_share_an_id_and_new_sites_get_unused_ids(
    spark, tmp_path, stored
):
    keyed_df = numbered_warehouse.with_source_ids(
        table(spark, "news_items", ENTRIES), stored["dim_source"], str(tmp_path)
    )
    source_ids = dict(rows(keyed_df.select("entry_id", "source_id")))
    assert source_ids[1] == source_ids[4] == 3
    assert len({source_ids[1], source_ids[2], source_ids[3]} - {None}) == 3


def test_new_story_does_not_reuse_id_referenced_by_orphan_fact(spark, tmp_path, stored):
    orphans_df = spark.range(6, 5000).selectExpr("id AS news_id")
    items_df = table(spark, "news_items", ENTRIES)
    merged_df = numbered_warehouse.merge_stories(
        items_df, stored["dim_news_detail"], str(tmp_path), orphans_df
    )
    assert rows(merged_df.selectExpr("action", "news_id >= 5000")) == [
        ("inserted", True),
        ("matched", False),
    ]


def test_second_batch_appends_to_output_of_first(spark, tmp_path, scorer, stored):
    def append(entries):
        numbered_warehouse.append_facts(
            table(spark, "news_items", entries), scorer, *stored.values(), str(tmp_path)
        )
        latest_dfs = (
            spark.read.parquet(get_latest_version(spark, f"{tmp_path}/{name}"))
            for name in stored
        )
        return [
            set(rows(df.select(input_df.columns)))
            for df, input_df in zip(latest_dfs, stored.values())
        ]

    first_tables = append(ENTRIES[:3])
    second_tables = append([entry(9, "Docking", news_site="Site C")])
    assert [len(table_rows) for table_rows in second_tables] == [4, 3, 4]
    assert all(
        rows_before < rows_after
        for rows_before, rows_after in zip(first_tables, second_tables)
    )


def test_repair_merges_duplicates_quarantines_orphans_and_rescores(
    spark, tmp_path, scorer
):
    stories = [
        (5, "Launch", "A good flight."),
        (6, "Launch", "A good flight."),
        (8, "", None),
        (7, None, ""),
    ]
    foreign_keys = {
        1: (6, 4),
        2: (5, 3),
        3: (8, None),
        4: (99, 3),
        5: (5, 99),
        6: (None, None),
        7: (None, None),
    }
    facts = [
        {
            **STORED_FACT,
            "fact_sheet_id": fact_id,
            "news_id": news_id,
            "source_id": source_id,
            "score": fact_id / 8,
        }
        for fact_id, (news_id, source_id) in foreign_keys.items()
    ]
    input_tables = (
        table(spark, "stored_news_facts", facts + facts[:1]),
        table(
            spark,
            "stored_news_details",
            [dict(zip(("news_id", "title", "summary"), story)) for story in stories],
        ),
        table(
            spark,
            "stored_sources",
            [{"source_id": 4, "source_name": ""}, {"source_id": 3}],
        ),
    )
    assert rows(repair_warehouse(*input_tables, scorer, str(tmp_path))) == [
        (1, "kept", 1, 5, 3, 0.125, 0.7),
        (2, "merged", 1, 5, 3, 0.25, 0.7),
        (3, "kept", 3, 7, None, 0.375, 0),
        (4, "quarantined", None, None, None, 0.5, None),
        (5, "quarantined", None, None, None, 0.625, None),
        (6, "kept", 6, None, None, 0.75, 0.75),
        (7, "merged", 6, None, None, 0.875, 0.875),
    ]
    quarantine_df = spark.read.parquet(
        f"{get_latest_version(spark, str(tmp_path))}/quarantine.parquet"
    )
    orphans = rows(quarantine_df.select("news_id", "source_id", "reason"))
    assert orphans == [(5, 99, "unknown_source"), (99, 3, "unknown_story")]

    repaired_once = [
        read_table(spark, get_latest_version(spark, str(tmp_path)), name)
        for name in STORED_NEWS_TABLES
    ]
    repair_warehouse(*repaired_once, scorer, str(tmp_path))
    repaired_twice = [
        read_table(spark, get_latest_version(spark, str(tmp_path)), name)
        for name in STORED_NEWS_TABLES
    ]
    assert list(map(rows, repaired_twice)) == list(map(rows, repaired_once)) and [
        df.count() for df in repaired_once
    ] == [3, 2, 1]
