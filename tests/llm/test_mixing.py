"""Tests for source mixing by Poisson replication."""

import math
from collections import Counter
from itertools import product

import pytest

from skyledger.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'0123456789' AS text", source_expr
    )


def reference_inverse_cdf(mean, probability):
    count, cdf = 0, math.exp(-mean)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_quantiles_match_reference_inverse_cdf_for_small_and_large_means(spark):
    cases = list(
        product((1e-6, 0.3, 1.0, 7.5, 80.0, 90.0, 5e3), (1e-9, 0.2, 0.5, 0.74, 0.99999))
    )
    quantiles_df = spark.createDataFrame(cases, "mean double, part double").selectExpr(
        poisson_quantile("mean", "part")
    )
    assert [count for (count,) in quantiles_df.collect()] == [
        reference_inverse_cdf(*case) for case in cases
    ]


def test_sampling_rates_are_temperature_scaled(corpus):
    rates = {
        row.source: (row.size, row.share, row.rate)
        for row in compute_sampling_rates(corpus, size="1").collect()
    }
    expected = {
        "web": (16000, 4 / 7, 0.75),
        "books": (4000, 2 / 7, 1.5),
        None: (1000, 1 / 7, 3),
    }
    assert rates == {
        source: pytest.approx(values) for source, values in expected.items()
    }


def test_source_proportions_match_weights(corpus):
    mixed = (
        mix_sources(corpus, {"books": 3, None: 1, "absent": 5}, epochs=0.5)
        .toArrow()
        .to_pylist()
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == {
        "books": pytest.approx(7875, rel=0.04),
        None: pytest.approx(2625, rel=0.06),
    }
    assert len({(row["doc_id"], row["copy"]) for row in mixed}) == len(mixed)


def test_copy_counts_follow_poisson_distribution(spark):
    docs_df = spark.range(200_000).selectExpr(
        "id AS doc_id", "'x' AS text", "'web' AS source"
    )
    tail_counts = dict(
        mix_sources(docs_df, epochs=2).groupBy("copy").count().collect()
    ) | {-1: 200_000}
    for count in range(7):
        share = (tail_counts[count - 1] - tail_counts[count]) / 200_000
        assert share == pytest.approx(
            math.exp(-2) * 2**count / math.factorial(count), abs=0.004
        )


def test_output_order_is_shuffled_and_depends_only_on_seed(corpus, no_broadcast):
    def get_mixed_ids(df, seed):
        return mix_sources(df, seed=seed).toArrow()["doc_id"].to_pylist()

    ids = get_mixed_ids(corpus, 1)
    assert ids == get_mixed_ids(corpus.repartition(7), 1) != get_mixed_ids(corpus, 2)
    assert sum(prev_id < next_id for prev_id, next_id in zip(ids, ids[1:])) / len(
        ids
    ) == pytest.approx(0.5, abs=0.02)
    assert sum(prev_id == next_id for prev_id, next_id in zip(ids, ids[1:])) < 10


def test_heavily_duplicated_row_matches_its_weight_and_is_evenly_distributed(
    spark, no_broadcast
):
    columns = (
        "IF(id % 3 > 0, id, NULL) AS doc_id",
        "'x' AS text",
        "IF(id % 3 > 0, 'web', 'flood') AS source",
    )
    docs_df = spark.range(30_000).selectExpr(*columns)
    mixed = mix_sources(docs_df, {"web": 1, "flood": 1}).toArrow()
    sources = mixed["source"].to_pylist()
    assert Counter(sources) == dict.fromkeys(
        ("web", "flood"), pytest.approx(15_000, rel=0.03)
    )
    assert all(
        400 < sources[start : start + 1000].count("flood") < 600
        for start in range(0, 28_000, 1000)
    )
    assert (
        mix_sources(docs_df.repartition(7), {"web": 1, "flood": 1})
        .toArrow()
        .equals(mixed)
    )


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS[:-1], (1, None, "en", "hollow")])
    )
    mixed_df = mix_sources(docs_df.selectExpr("*", "'mine' AS COPY"), epochs=30)
    assert mixed_df.columns == [*docs_df.columns, "copy", "shuffle_key"]
    sampled_counts = Counter(str(row[:-2]) for row in mixed_df.collect())
    assert sampled_counts.keys() == {
        str(row[:]) for row in docs_df.filter("NOT source <=> 'hollow'").collect()
    }


@pytest.mark.parametrize("weights", [None, {}, {"web": 1}])
def test_empty_input_returns_empty_output(spark, weights):
    assert mix_sources(documents(spark, []), weights).isEmpty()


def test_negative_weights_raise_value_error(corpus):
    with pytest.raises(ValueError):
        mix_sources(corpus, {"web": -1})
