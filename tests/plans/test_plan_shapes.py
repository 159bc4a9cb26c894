"""Tests for physical plan properties and row ordering, which comparisons of sorted results cannot verify."""

import re

import pytest

from skyledger.cli import discover_queries

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name):
        QUERIES[query_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["weather_clean_readings", "weather_align", "weather_positional_align"]
)
def test_cleaning_and_alignment_avoid_key_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(
        "hashpartitioning|rangepartitioning|Join|Python|Pandas", plan_of(name)
    )


def test_summaries_are_scored_before_any_shuffle_by_key(plan_of):
    plan = plan_of("news_sentiment_daily")
    assert not re.search("Join|Python|Pandas", plan)
    shuffles = [node for node in plan.split("\n\n") if "hashpartitioning" in node]
    assert shuffles
    assert not any("summary" in node for node in shuffles)


def test_scan_prunes_unused_nested_fields(plan_of):
    plan = plan_of("neo_positions")
    [read_schema] = re.findall("ReadSchema: (.*)", plan)
    assert "eccentricity" in read_schema
    assert not re.search(
        "close_approach_data|estimated_diameter|orbit_class|orbital_period", read_schema
    )
    assert "PushedFilters: [IsNotNull(name)]" in plan


def test_yearly_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("closest_approaches_per_year")
    )


def test_aligned_rows_are_in_time_order_within_each_snapshot(spark, data_dir):
    aligned_pdf = QUERIES["weather_align"](spark, data_dir).toPandas()
    assert aligned_pdf.groupby("snapshot_id").time_tag.is_monotonic_increasing.all()


def test_sentiment_trend_is_in_publication_order(spark, data_dir):
    assert (
        QUERIES["news_sentiment_trend"](spark, data_dir)
        .toPandas()
        .published_ts.is_monotonic_increasing
    )
