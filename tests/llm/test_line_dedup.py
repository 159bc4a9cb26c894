"""Tests for line deduplication using an index with levelled compaction."""

import random

import pytest

from skyledger.llm import duckdb_sql, queries
from skyledger.llm.line_dedup import LineIndex, deduplicate_lines
from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.llm.duckdb_runner import run_duckdb_sql


def deduplicate_batch(index, batch_name, batch):
    return rows(
        index.add_batch(documents(index.spark, batch), batch_name).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    )


def test_dedup_keys_match_hand_computed_examples(spark, tmp_path):
    batch = [
        (
            1,
            "All rights kept\nnine char\nAll rights kept\nÉté comme hiver\n🚀🚀🚀🚀🚀🚀🚀🚀🚀",
        ),
        (
            2,
            "\t ALL RIGHTS KEPT\x0b\x0c\r\nnine char\nété comme hiver\n🚀🚀🚀🚀🚀🚀🚀🚀🚀\nall rights kept\n",
        ),
        (3, "ten chars!\nAll rights kept\u00a0"),
        (4, "ten chars!"),
        (5, None),
    ]
    assert deduplicate_batch(LineIndex(spark, str(tmp_path)), "only", batch) == [
        (*batch[0], 5, 0),
        (2, "nine char\nété comme hiver\n🚀🚀🚀🚀🚀🚀🚀🚀🚀\n", 6, 2),
        (*batch[2], 2, 0),
        (4, "", 1, 1),
        (5, None, 1, 0),
    ]


def test_runs_are_compacted_by_level_and_replay_is_idempotent(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), fan_out=2)
    batches = [
        [
            (
                10 - day,
                "\n".join(f"line of day {line_day}" for line_day in range(day + 1)),
            )
        ]
        for day in range(7)
    ]
    levels = []
    for day, batch in enumerate(batches):
        assert deduplicate_batch(index, f"day-{day}", batch) == [
            (10 - day, f"line of day {day}", day + 1, day)
        ]
        levels.append([run.level for run in index.live_runs()])
    assert levels == [[0], [0, 0], [1, 0], [1, 0, 0], [2, 0], [2, 0, 0], [2, 1, 0]]
    assert spark.read.parquet(*(run.path for run in index.live_runs())).count() == 7

    runs = index.runs()
    (tmp_path / "0000000099-level0-buckets8-stopped").mkdir()
    assert deduplicate_batch(
        LineIndex(spark, str(tmp_path), fan_out=2), "day-1", batches[1]
    ) == [(9, "line of day 1", 2, 1)]
    assert index.runs() == runs


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_duckdb_regardless_of_batch_count(spark, no_broadcast, batches):
    rng = random.Random(1)
    line_pool = [
        f"{pad}Shared line {number}" for number in range(150) for pad in ("", "  ")
    ] + ["hot line everywhere"] * 99
    overlapping_rows = [
        (rng.choice([None, *range(80)]), "\n".join(rng.choices(line_pool, k=4)))
        for _ in range(200)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, overlapping_rows + EDGE_CASE_ROWS)
    )
    result_df = deduplicate_lines(
        docs_df.selectExpr("*", "'mine' AS n_lines"), batches=batches
    )
    assert result_df.columns == [*docs_df.columns, "n_lines", "n_dropped"]
    digests_df = result_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )
    assert_tables_equal(
        digests_df,
        run_duckdb_sql(
            duckdb_sql.DEDUPLICATED_LINES,
            documents=docs_df.select("doc_id", "text").toArrow(),
        ),
    )


def test_empty_input_returns_empty_output(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_query_matches_duckdb(spark, sample_dir):
    assert_tables_equal(
        queries.deduplicated_lines(spark, sample_dir),
        run_duckdb_sql(duckdb_sql.DEDUPLICATED_LINES, sample_dir),
    )
