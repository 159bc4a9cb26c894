"""Blockwise window results match those of a single window partitioned by key."""

import random

import pytest

from skyledger.operators.sequences import (
    with_blockwise_windows,
    slice_in_order,
    with_balanced_blocks,
)
from tests.builders import make_df
from tests.comparison import assert_tables_equal, rows


@pytest.fixture
def sequences(spark):
    """Sequences covering a hot key with gaps that leave blocks empty, a null key, null values and a single-row key."""
    rng = random.Random(1)
    steps_by_key = {"hot": rng.sample(range(5000), 600), None: range(30), "single": [3]}
    values = [
        (key, step, rng.choice([None, 1, 2, 9]))
        for key, steps in steps_by_key.items()
        for step in steps
    ]
    return make_df(spark, "key STRING, step INT, value BIGINT", values)


def run_block_scan(df, block_expr):
    totals = {"largest": ("max", "value"), "size": ("sum", "1L")}
    return with_blockwise_windows(
        df,
        ["key"],
        ["step"],
        block_expr,
        previous={"before": "value"},
        running={"so_far": "value"},
        totals=totals,
    )


def reference_windows(df):
    return df.selectExpr(
        "*",
        "lag(value) OVER (PARTITION BY key ORDER BY step) AS before",
        "sum(value) OVER (PARTITION BY key ORDER BY step) AS so_far",
        "max(value) OVER (PARTITION BY key) AS largest",
        "count(*) OVER (PARTITION BY key) AS size",
    )


@pytest.mark.parametrize("block", ["step", "step DIV 13", "0"])
def test_blockwise_windows_match_reference_for_any_block_size(sequences, block):
    assert_tables_equal(run_block_scan(sequences, block), reference_windows(sequences))


def test_balanced_blocks_split_a_hot_key(spark, sequences):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        balanced_df = with_balanced_blocks(sequences, ["key", "step"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(size for _, size in rows(balanced_df.groupBy("block").count())) < 150
    assert_tables_equal(
        run_block_scan(balanced_df, "block").drop("block"), reference_windows(sequences)
    )


@pytest.mark.parametrize("top_rows", [1000, 0], ids=["top rows", "numbering all"])
def test_slice_is_ordered_and_stops_at_last_row(spark, top_rows):
    shuffled_df = spark.range(100).selectExpr(
        "id * 37 % 100 * 2 AS step", "id * 37 % 100 AS expected"
    )
    slice_df = slice_in_order(shuffled_df, "step", start=95, size=10, top_rows=top_rows)
    assert list(map(tuple, slice_df.collect())) == [
        (ordinal, 2 * ordinal, ordinal) for ordinal in range(95, 100)
    ]
