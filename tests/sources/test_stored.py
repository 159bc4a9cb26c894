"""Tests for idempotent Parquet tables and versioned folders."""

import pytest

from skyledger.sources import listing
from skyledger.sources.buckets import read_bucket_count
from skyledger.sources.folders import get_latest_version, new_version
from skyledger.sources.ledger import FileLedger
from skyledger.sources.stored import InsertOnlyTable, MergeTable
from tests.builders import make_df
from tests.comparison import rows

COLUMNS = {"id": "INT", "value": "STRING", "period": "INT"}
MERGE_RULES = {"value": "max_by(value, period)", "period": "max(period)"}


def batch(spark, *values):
    return make_df(spark, "id INT, value STRING, period INT", values)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "layout", [{}, {"partition": "period"}, {"partition": "period", "locality": "id"}]
)
def test_insert_skips_existing_keys(spark, tmp_path, layout):
    table = InsertOnlyTable(spark, str(tmp_path / "a table"), COLUMNS, ["id"], **layout)
    assert rows(table.read()) == []
    table.upsert(batch(spark, (1, "first", 10), (1, "first", 10), (2, "first", None)))
    table.upsert(
        batch(spark, (1, "second", 10), (2, "second", None), (3, "second", 20))
    )
    assert rows(table.read()) == [
        (1, "first", 10),
        (2, "first", None),
        (3, "second", 20),
    ]


def test_insert_reads_only_affected_partitions(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), COLUMNS, ["id"], "period")
    (tmp_path / "period=10").mkdir()
    # This file is corrupt on purpose: reading it would fail.
    (tmp_path / "period=10" / "part.parquet").write_text("not Parquet")
    batch_df = batch(spark, (3, "new", 20))
    table.upsert(batch_df)
    assert rows(table.read_periods_of(batch_df)) == [(3, "new", 20)]


@pytest.mark.parametrize(
    ("kind", "period"),
    [
        ("INT", "id - 2"),
        ("DATE", "date_from_unix_date(id * 999999 - 999999)"),
        ("TIMESTAMP", "timestamp_millis(id)"),
    ],
)
def test_insert_lists_only_affected_partitions_and_returns_inserted_count(
    spark, tmp_path, kind, period
):
    def make_range_df(*bounds):
        return spark.range(*bounds).selectExpr(
            "id", "'' AS value", f"IF(id = 3, NULL, {period}) AS period"
        )

    table = InsertOnlyTable(
        spark, str(tmp_path / "table"), {**COLUMNS, "period": kind}, ["id"], "period"
    )
    assert [table.upsert(make_range_df(size)) for size in (0, 5, 6, 6, 0)] == [
        0,
        5,
        1,
        0,
        0,
    ]
    assert len(table.read().inputFiles()) == 6
    assert len(table.absent(make_range_df(3, 9)).inputFiles()) == 3


@pytest.mark.parametrize("locality", [None, "id"])
def test_leftover_files_from_killed_write_are_not_committed(spark, tmp_path, locality):
    batch_df = batch(spark, (1, "once", 10))
    table = InsertOnlyTable(
        spark, str(tmp_path / "table"), COLUMNS, ["id"], locality=locality
    )
    table.upsert(batch(spark))
    batch_df.write.parquet(
        str(tmp_path / "table" / "_temporary" / "0" / "task_of_a_killed_job")
    )
    table.upsert(batch_df)
    assert rows(table.read()) == [(1, "once", 10)]


def test_ledger_keeps_file_version_pending_until_load_succeeds(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in "abc":
        (tmp_path / "in" / name).write_text(name)
    ledger = FileLedger(spark, str(tmp_path / "ledger"))
    folders = [str(tmp_path / "in"), str(tmp_path / "absent")]
    interrupted_batches = ledger.waiting(folders, batch_files=2)
    assert [next(interrupted_batches).count(), next(interrupted_batches).count()] == [
        2,
        1,
    ]
    assert [
        file.path[-1]
        for pending_df in ledger.waiting(folders)
        for file in pending_df.collect()
    ] == ["c"]
    assert list(ledger.waiting(folders)) == []


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("bucketed", [False, True])
def test_merge_handles_out_of_order_batches_replays_and_compaction(
    spark, tmp_path, bucketed
):
    table = MergeTable(
        spark,
        str(tmp_path / "a table"),
        COLUMNS,
        ["id"],
        MERGE_RULES,
        compact_after=2,
        bucketed=bucketed,
    )
    assert rows(table.read()) == []
    version_counts = []
    for period in (2, 5, 1, 5, 3):
        table.upsert(
            batch(spark, (0, f"from {period}", period), (period, "own", period))
        )
        version_counts.append(len(table.live_versions()))
    assert version_counts == [1, 2, 3, 1, 2]
    assert rows(table.read()) == [
        (0, "from 5", 5),
        (1, "own", 1),
        (2, "own", 2),
        (3, "own", 3),
        (5, "own", 5),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_small_batches_compact_without_rewriting_base_and_bucket_count_scales(
    spark, tmp_path, monkeypatch
):
    table = MergeTable(
        spark,
        str(tmp_path),
        COLUMNS,
        ["id"],
        MERGE_RULES,
        compact_after=2,
        bucketed=True,
    )
    table.upsert(
        spark.range(5000).selectExpr("id", "md5(string(id)) AS value", "0 AS period")
    )
    [base_version] = table.live_versions()
    for period in range(1, 4):
        table.upsert(batch(spark, (7, f"from {period}", period)))
    assert len(table.live_versions()) == 2 and table.live_versions()[0] == base_version
    rows_before = rows(table.read())
    assert len(rows_before) == 5000 and rows_before[7] == (7, "from 3", 3)

    monkeypatch.setattr("skyledger.sources.stored.BUCKET_BYTES", 10_000)
    assert base_version in table.compact() and rows(table.read()) == rows_before
    assert (
        read_bucket_count(spark, base_version)
        == 8
        < read_bucket_count(spark, *table.live_versions())
    )


@pytest.mark.usefixtures("no_broadcast")
def test_finds_all_existing_keys_with_scattered_locality_values(spark, tmp_path):
    def make_range_df(step):
        return spark.range(0, 9000, step).selectExpr("id", "'' AS value", "0 AS period")

    table = InsertOnlyTable(
        spark,
        str(tmp_path / "table"),
        COLUMNS,
        ["id"],
        locality="IF(id = 6, NULL, xxhash64(id))",
    )
    table.upsert(make_range_df(2))
    assert rows(table.absent(make_range_df(3)).select("id")) == [
        (n,) for n in range(3, 9000, 6)
    ]


@pytest.mark.parametrize("on_executors", [True, False])
def test_listing_includes_empty_and_nested_files_and_skips_hidden_files(
    spark, tmp_path, monkeypatch, on_executors
):
    visible_files = {"empty": "", "a=1/100% [x].json": "x", "a=1/_b=2/deep/file": "xy"}
    for name, text in {
        **visible_files,
        "_SUCCESS": "",
        "a=1/.file.crc": "x",
        "_temporary/0/file": "x",
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    if on_executors:
        monkeypatch.delattr(listing, "walk")
    else:
        monkeypatch.setattr(listing, "_tasks_reach", lambda uri: False)
    files_df = listing.list_files(spark, [str(tmp_path)])
    assert rows(files_df.drop("modified_at")) == sorted(
        (f"file:{tmp_path}/{name}", len(visible_files[name])) for name in visible_files
    )
    expected_df = spark.read.load(
        str(tmp_path), "binaryFile", recursiveFileLookup=True
    ).drop("content")
    assert rows(files_df.filter("length > 0")) == rows(expected_df)


def test_interrupted_write_leaves_previous_version_readable(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_latest_version(spark, folder)
    with new_version(spark, folder) as first_version:
        spark.range(1).write.parquet(first_version)
    with pytest.raises(InterruptedError), new_version(
        spark, folder
    ) as interrupted_version:
        spark.range(2).write.parquet(interrupted_version)
        raise InterruptedError
    assert get_latest_version(spark, folder).endswith(first_version)
    with new_version(spark, folder) as third_version:
        spark.range(3).write.parquet(third_version)
    assert spark.read.parquet(get_latest_version(spark, folder)).count() == 3
