"""Compaction preserves all rows, and expirable paths can be deleted without affecting reads or later loads."""

import shutil

import pytest

from skyledger.operators.star import Star
from skyledger.plans.news.star import NEWS_STAR, news_facts
from skyledger.plans.warehouse import upkeep
from skyledger.sources.ledger import get_star_ledger
from skyledger.sources.stored import InsertOnlyTable, MergeTable, checksum
from tests.builders import START, entry, make_df
from tests.comparison import rows
from tests.plans.test_stars import load_news_items
from tests.sources.test_stored import COLUMNS, MERGE_RULES, batch


def delete_folder(path):
    shutil.rmtree(path.removeprefix("file:"))


def test_checksum_changes_when_value_moves_to_another_column(spark):
    left_df, right_df = (
        make_df(spark, "a INT, b INT", [row]) for row in [(1, None), (None, 1)]
    )
    assert checksum(left_df) != checksum(right_df)


def test_compare_tables_counts_duplicates_and_is_null_safe(spark):
    old_df = batch(spark, (1, None, 1), (2, "twice", 1), (2, "twice", 1), (3, "old", 1))
    new_df = batch(spark, (1, None, 1), (2, "twice", 1), (3, "new", 1))
    diff_df = upkeep.compare_tables(
        {"a": old_df, "b": batch(spark)}, {"a": new_df, "b": batch(spark)}
    )
    assert rows(diff_df) == [("a", 4, 3, 3), ("b", 0, 0, 0)]


def test_compaction_that_loses_rows_is_not_committed(spark, tmp_path, monkeypatch):
    target_table = MergeTable(spark, str(tmp_path), COLUMNS, ["id"], MERGE_RULES)
    original_scan = MergeTable._scan
    for key in (1, 2):
        target_table.upsert(batch(spark, (key, "kept", 1)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="compacted"):
        patch.setattr(
            MergeTable,
            "_scan",
            lambda table, paths: original_scan(table, paths).limit(len(paths)),
        )
        target_table.compact()
    # The latest uncommitted version is not expirable because its write may still be in progress.
    assert target_table.read().count() == 2 and target_table.expirable() == []
    target_table.upsert(batch(spark, (3, "kept", 1)))
    assert [path.rpartition("/")[2] for path in target_table.expirable()] == [
        "0000000002-full"
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_auto_compacted_versions_can_be_expired_in_either_order(spark, tmp_path, step):
    target_table = MergeTable(
        spark, str(tmp_path), COLUMNS, ["id"], MERGE_RULES, compact_after=2
    )
    target_table.upsert(
        spark.range(2000).selectExpr("id", "md5(string(id)) AS value", "0 AS period")
    )
    for period in range(1, 7):
        target_table.upsert(batch(spark, (period, "new", period)))
    live_versions = target_table.live_versions()
    expirable_paths = target_table.expirable()
    assert len(expirable_paths) > 3 and len(live_versions) + len(
        expirable_paths
    ) == len(list(tmp_path.iterdir()))
    for path in expirable_paths[::step]:
        delete_folder(path)
        assert target_table.live_versions() == live_versions
    assert rows(target_table.read().selectExpr("count(*)", "sum(period)")) == [
        (2000, 21)
    ]


def test_all_superseded_versions_of_insert_only_table_are_expirable(spark, tmp_path):
    target_table = InsertOnlyTable(
        spark, str(tmp_path / "table"), COLUMNS, ["id"], "period"
    )
    target_table.upsert(batch(spark, (1, "kept", 1)))
    assert target_table.expirable() == []
    superseded_paths = target_table.compact() + target_table.compact()
    assert target_table.expirable() == superseded_paths
    delete_folder(superseded_paths[0])
    assert target_table.expirable() == superseded_paths[1:] and rows(
        target_table.read()
    ) == [(1, "kept", 1)]


def test_empty_star_reports_zero_storage_for_every_table(spark, tmp_path):
    star = Star(spark, str(tmp_path), NEWS_STAR)
    assert upkeep.compact(star) == []
    assert set(rows(upkeep.storage(star))) == {
        (name, 0, 0, 0, 0) for name in (*star.stored_tables(), "loaded_files")
    }


def test_storage_counts_every_file_and_star_remains_usable_after_expiry(
    spark, tmp_path, scorer
):
    warehouse_dir = tmp_path / "a warehouse"
    ledger = get_star_ledger(spark, str(warehouse_dir), "news").loaded
    for i in (1, 2):
        star = load_news_items(
            spark,
            warehouse_dir,
            scorer,
            [entry(i, f"{i}"), entry(-i, published_at=None)],
        )
        ledger.upsert(
            make_df(
                spark,
                "path STRING, modified_at TIMESTAMP, length BIGINT",
                [("a.json", START, i)],
            )
        )

    def get_disk_usage():
        file_sizes = [file.stat().st_size for file in warehouse_dir.rglob("*.parquet")]
        return len(file_sizes), sum(file_sizes)

    usage_before = get_disk_usage()
    expirable_paths = upkeep.compact(star)
    (totals,) = rows(upkeep.storage(star).groupBy().sum())
    for path in expirable_paths:
        delete_folder(path)
    assert (
        totals == (*get_disk_usage(), *usage_before) and get_disk_usage() < usage_before
    )
    assert upkeep.expirable(star) == [] and (
        ledger.read().count(),
        star.quarantine.read().count(),
    ) == (2, 2)
    load_news_items(spark, warehouse_dir, scorer, [entry(2, "2"), entry(3, "3")])
    assert rows(news_facts(star).select("title")) == [("1",), ("2",), ("3",)]
    assert rows(news_facts(star, as_of=0).select("title")) == [("1",)]
