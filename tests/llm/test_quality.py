"""Tests for the quality rules. The low-quality texts are synthetic, deliberately corrupted prose."""

import random
import time

import pytest

from skyledger.llm import duckdb_sql, queries
from skyledger.llm.quality import (
    METRIC_COLUMNS,
    assess_quality,
    common_words,
    drop_low_quality,
    jensen_shannon_distance,
)
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.duckdb_runner import run_duckdb_sql
from tests.llm.plans import get_text_shuffle_row_counts

CLEAN_ROWS = [
    (n, generate_text(n, 50 + n * 37 % 500, lang), lang)
    for n, lang in enumerate(list(LANGUAGES) * 40)
]
JUNK_CASES = {
    500: ("characters", generate_text(500, 200).upper()),
    501: ("characters", generate_text(501, 200).replace(" ", " | ")),
    502: (
        "characters",
        " ".join(
            f"{word} {n * 7919}"
            for n, word in enumerate(generate_text(502, 100).split())
        ),
    ),
    503: (
        "words",
        " ".join(
            word
            for word in generate_text(503, 600).split()
            if word not in LANGUAGES["en"][0]
        ),
    ),
    504: ("words", generate_text(504, 400, "fr")),
    505: ("repetitive", f"{generate_text(505, 100)} " * 2),
    506: ("too_short", generate_text(506, 49)),
}
JUNK_ROWS = [(doc_id, text) for doc_id, (_, text) in JUNK_CASES.items()]


def test_metrics_match_hand_computed_values(spark):
    expected_by_text = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "a b c d x a b c y b c d": (12, 12, 0, 0, 10),
        "ab c d a bc d": (6, 8, 0, 0, 0),
        "<é> #1\n\n \n<é> #1\n\n \n<é> #1 ": (6, 15, 9, 1, 6),
        "A b c a b c 🚀\u00a0x": (7, 9, 0, 0, 0),
    }
    metrics_df = (
        assess_quality(documents(spark, enumerate(expected_by_text)))
        .orderBy("doc_id")
        .select(*METRIC_COLUMNS)
    )
    assert [tuple(row) for row in metrics_df.collect()] == list(
        expected_by_text.values()
    )


def test_jensen_shannon_distance_matches_hand_computed_values(spark):
    pairs = [
        ("1D, 0D", "0D, 1D"),
        ("0.3D, 0.7D", "0.3D, 0.7D"),
        ("1D, 0D", "0.5D, 0.5D"),
    ]
    distances_df = spark.range(1).selectExpr(
        *(jensen_shannon_distance(f"array({p})", f"array({q})") for p, q in pairs)
    )
    assert tuple(distances_df.first()) == pytest.approx((1, 0, 0.557923), abs=1e-6)


def test_common_words_breaks_ties_lexicographically(spark):
    docs_df = documents(
        spark, [(1, "z z b a c"), (2, "y", "fr"), (3, "x", None), (4, None, "de")]
    )
    assert dict(common_words(docs_df, 3).collect()) == {
        "en": ["z", "a", "b"],
        "fr": ["y"],
    }


def test_rejects_junk_and_keeps_clean_text_despite_heavily_duplicated_junk(
    spark, no_broadcast
):
    duplicate_junk_rows = [(1000 + n, JUNK_CASES[500][1]) for n in range(20)]
    no_reference_rows = [
        (600, generate_text(600, 300, "fr"), None),
        (601, generate_text(601, 300), "xx"),
        (602, JUNK_CASES[500][1], None),
    ]
    assessed = assess_quality(
        documents(
            spark, CLEAN_ROWS + JUNK_ROWS + duplicate_junk_rows + no_reference_rows
        )
    ).collect()
    rejected = {
        row.doc_id: row.reason for row in assessed if not row.kept and row.doc_id < 1000
    }
    assert rejected == {
        doc_id: reason for doc_id, (reason, _) in JUNK_CASES.items()
    } | {602: "characters"}
    assert all(
        (row.word_distance is None) == (row.n_words < 150)
        for row in assessed
        if row.doc_id < 500
    )


def test_metrics_match_duckdb_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(3)
    repetitive_rows = [(n, "".join(rng.choices("abc  \n#", k=n))) for n in range(200)]
    docs_df = documents(spark, EDGE_CASE_ROWS + repetitive_rows)
    assessed = assess_quality(with_conflicting_columns(docs_df)).toArrow()
    assert_tables_equal(
        assessed.select(range(7)),
        run_duckdb_sql(duckdb_sql.QUALITY_MEASURES, documents=docs_df.toArrow()),
    )
    assert not any(row["kept"] for row in assessed.to_pylist() if row["base_failed"])


def test_drop_low_quality_preserves_passing_rows_and_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, CLEAN_ROWS + JUNK_ROWS + EDGE_CASE_ROWS + [(0, JUNK_CASES[500][1])]
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [
        row[:2]
        for row in CLEAN_ROWS + EDGE_CASE_ROWS
        if len((row[1] or "").split()) >= 50
    ]
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_drop_low_quality_shuffles_only_rejected_texts(spark, no_broadcast):
    filtered_df = drop_low_quality(documents(spark, CLEAN_ROWS + JUNK_ROWS))
    assert len(filtered_df.collect()) == len(CLEAN_ROWS)
    assert get_text_shuffle_row_counts(filtered_df) == [len(JUNK_ROWS)]


def test_long_repetitive_text_is_processed_in_linear_time(spark):
    half_expr = "array_join(sequence(1, 300000), ' ')"
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id",
        f"concat({half_expr}, ' ', id, ' ', {half_expr}) AS text",
        "'en' AS lang",
    )
    start = time.monotonic()
    assert assess_quality(docs_df).select("n_words", "n_repeat_words").first() == (
        600_001,
        600_000,
    )
    assert time.monotonic() - start < 120


def test_empty_input_returns_empty_output(spark):
    assert assess_quality(documents(spark, [])).isEmpty()


def test_query_matches_duckdb_and_agrees_with_quality_labels(spark, sample_dir):
    assessed_df = queries.document_quality(spark, sample_dir)
    assert_tables_equal(
        assessed_df.select(assessed_df.columns[:7]),
        run_duckdb_sql(duckdb_sql.QUALITY_MEASURES, sample_dir),
    )
    labelled_df = assessed_df.filter("n_words >= 50").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "CAST(kept AS INT)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.25
