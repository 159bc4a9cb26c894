"""Tests for skew-safe joins and ID allocation."""

import pytest

from skyledger.operators.identifiers import assign_new_ids
from skyledger.operators.joins import (
    fits_broadcast,
    compute_salt_buckets,
    join_dimensions,
    apply_bloom_filter,
    salted_join,
    split_by_bloom_filter,
)
from tests.builders import make_df
from tests.comparison import assert_tables_equal, rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    salt_buckets = compute_salt_buckets(skewed, ["key"], rows_per_slice=100)
    assert_tables_equal(
        salted_join(skewed, lookup_df, ["key"], "id", how, salt_buckets),
        skewed.join(lookup_df, "key", how),
    )


def test_only_hot_keys_get_salt_buckets_proportional_to_row_count(skewed):
    assert rows(
        compute_salt_buckets(skewed, ["key"], rows_per_slice=100).select("slices")
    ) == [(10,), (11,)]


@pytest.mark.parametrize("words", [2**21, 64, 1])
def test_bloom_filter_keeps_all_matches_with_expected_false_positive_rate(spark, words):
    batch_df = spark.range(0, 40_000, 200)
    filtered_rows = rows(
        apply_bloom_filter(spark.range(20_000), batch_df, ["id"], words)
    )
    assert set(filtered_rows) >= {(key,) for key in range(0, 20_000, 200)}
    assert len(set(filtered_rows)) == len(filtered_rows)
    false_positive_rate = 1 - (1 - 1 / (64 * words)) ** batch_df.count()
    assert len(filtered_rows) - 100 == pytest.approx(
        19_900 * false_positive_rate, rel=0.1, abs=1
    )


@pytest.mark.parametrize(
    ("words", "most_likely"), [(2**21, 2210), (16, 2400), (1, 3000)]
)
def test_bloom_filter_split_preserves_all_rows_without_false_negatives(
    skewed, words, most_likely
):
    match_condition = "key IS NULL OR key < 100"
    candidates_df, unmatched_df = split_by_bloom_filter(
        skewed, skewed.filter(match_condition).select("key").distinct(), ["key"], words
    )
    assert_tables_equal(candidates_df.union(unmatched_df), skewed)
    assert unmatched_df.filter(match_condition).isEmpty()
    assert candidates_df.count() <= most_likely


def test_large_tables_are_not_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("stored_ids", [[], [5, -3, 40], [2**63 - 1, 0], [-(2**63), 9]])
def test_new_ids_are_unused_and_independent_of_partitioning(spark, stored_ids):
    existing_df = make_df(spark, "number BIGINT", [(value,) for value in stored_ids])
    assignments = rows(assign_new_ids(spark.range(10_000), "id", existing_df, "number"))
    new_ids = {new_id for _, new_id in assignments}
    assert len(new_ids) == 10_000
    assert new_ids.isdisjoint(stored_ids)
    assert (
        rows(
            assign_new_ids(
                spark.range(10_000).repartition(3), "id", existing_df, "number"
            )
        )
        == assignments
    )


@pytest.mark.usefixtures("no_broadcast")
def test_join_dimensions_matches_left_joins_and_balances_hot_and_null_keys(
    spark, skewed
):
    facts_df = skewed.selectExpr("*", "id % 11 AS other")
    dimensions = {
        name: spark.range(400).selectExpr(f"id AS {name}", f"id * 2 AS {name}_value")
        for name in ("key", "other")
    }
    expected_df = facts_df.join(dimensions["key"], "key", "left").join(
        dimensions["other"], "other", "left"
    )
    assert_tables_equal(
        join_dimensions(facts_df, "id", dimensions, sample_every=2).select(
            expected_df.columns
        ),
        expected_df,
    )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = join_dimensions(
        facts_df, "id", {"key": dimensions["key"]}, sample_every=2
    )
    partition_sizes = rows(
        joined_df.selectExpr("spark_partition_id() AS task", "key_value")
        .groupBy("task")
        .count()
        .select("count")
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) == 8 and max(partition_sizes) < (500,)
