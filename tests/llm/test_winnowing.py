"""Tests for winnowing fingerprints against a reference implementation that hashes each k-gram from scratch."""

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm import queries
from skyledger.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingRules,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprints(text, rules=WinnowingRules()):
    def hash_kgram(kgram):
        value = 0
        for token in kgram:
            value = (value << 1 | value >> 63) % 2**64 ^ xxh64_intdigest(
                token.encode(), 42
            )
        return value - 2**64 * (value >= 2**63)

    def get_window_starts(items, size):
        return range(max(len(items) - size + 1, 1) if items else 0)

    segments = re.split(
        "([\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff])", (text or "").lower()
    )
    tokens = [
        token
        for segment in segments
        for token in re.findall(rules.token, segment, re.ASCII)
    ]
    hashes = [
        hash_kgram(tokens[start : start + rules.gram_tokens])
        for start in get_window_starts(tokens, rules.gram_tokens)
    ]
    windows = (
        range(start, min(start + rules.window, len(hashes)))
        for start in get_window_starts(hashes, rules.window)
    )
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(reversed(window), key=hashes.__getitem__) for window in windows}
        )
    ]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    fingerprinted_df = fingerprint_documents(
        fingerprint_documents(pairs_df), text="other", output="other_marks"
    )
    fingerprint_cols = fingerprinted_df.marks, fingerprinted_df.other_marks
    return fingerprinted_df.select(
        jaccard_similarity(*fingerprint_cols), matching_positions(*fingerprint_cols)
    ).collect()


@pytest.mark.parametrize(
    "rules",
    [WinnowingRules(), WinnowingRules(1, 1), WinnowingRules(20, 7, CHARACTER_PATTERN)],
)
def test_rolling_hash_fingerprints_match_reference_on_edge_cases_and_short_texts(
    spark, rules
):
    rows = [
        *EDGE_CASE_ROWS,
        *((length, generate_text(length, length)) for length in range(45)),
        (50, "la di " * 40),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    fingerprinted_df = fingerprint_documents(
        df.withColumn("Marks", F.lit("mine")), rules
    )
    assert fingerprinted_df.columns == [*df.columns, "marks"]
    assert [list(map(tuple, row.marks)) for row in fingerprinted_df.collect()] == [
        reference_fingerprints(row[1], rules) for row in rows
    ]


def test_hash_ties_select_rightmost_position(spark):
    (positions,) = (
        fingerprint_documents(documents(spark, [(1, "la " * 12)]))
        .select("marks.position")
        .first()
    )
    assert positions == [3, 4, 5, 6, 7]


def test_shared_passage_matches_at_guarantee_threshold_but_not_below_kgram_size(spark):
    rules, rng = WinnowingRules(), random.Random(1)
    cases = [
        (rules.guaranteed_tokens if n % 2 else 4, rng.randrange(30), rng.randrange(30))
        for n in range(200)
    ]
    pairs = [
        tuple(
            f"{f'{filler} ' * start}{generate_text(n, length)} {f'{filler} ' * 9}"
            for filler, start in zip("xy", starts)
        )
        for n, (length, *starts) in enumerate(cases)
    ]
    for (length, start, other_start), (similarity, matches) in zip(
        cases, compare_pairs(spark, pairs)
    ):
        assert bool(matches) == (similarity > 0) == (length == rules.guaranteed_tokens)
        assert all(
            0 <= pos - start == other_pos - other_start < rules.window
            for pos, other_pos in matches
        )


def test_similarity_ignores_case_and_whitespace_and_scales_with_overlap(spark):
    first, second, third = (generate_text(seed, 600) for seed in range(3))
    pairs = [
        (None, " "),
        (first, first.upper().replace(" ", "\n ")),
        (f"{first} {second}", f"{first} {third}"),
    ]
    actual = [
        similarity
        for similarity, _ in compare_pairs(
            spark, [*pairs, (first, second), (first, "")]
        )
    ]
    assert actual == [1, 1, pytest.approx(1 / 3, abs=0.04), 0, 0]


def test_finds_shared_passage_in_script_without_spaces(spark):
    # Build the passage from consecutive CJK ideographs.
    passage = "".join(
        map(chr, range(0x4E00, 0x4E00 + WinnowingRules().guaranteed_tokens))
    )
    [(_, matches)] = compare_pairs(spark, [(f"one{passage}two", f"あい{passage}う")])
    assert {other_pos - pos for pos, other_pos in matches} == {1}


def test_million_word_text_has_fingerprint_in_every_window(spark):
    df = spark.range(1, 2).selectExpr("array_join(sequence(id, 1000000), ' ') AS text")
    (positions,) = fingerprint_documents(df).select("marks.position").first()
    assert (
        max(curr - prev for prev, curr in zip([-1, *positions], [*positions, 999_996]))
        == 4
    )


def test_empty_input_produces_empty_output(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_query_matches_reference_without_python_udfs_or_hash_partitioning(
    spark, sample_dir
):
    fingerprinted_df = queries.document_marks(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|hashpartitioning",
        fingerprinted_df._jdf.queryExecution().executedPlan().toString(),
    )
    source_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    actual = {
        doc_id: list(map(tuple, fingerprints))
        for doc_id, fingerprints in fingerprinted_df.collect()
    }
    assert actual == {
        row["doc_id"]: reference_fingerprints(row["text"]) for row in source_rows
    }
