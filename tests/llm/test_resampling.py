"""Tests for importance resampling and its parallel sort against reference implementations."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm import duckdb_sql, queries
from skyledger.llm.ranking import choose_splitters, with_ranks
from skyledger.llm.resampling import METRIC_COLUMNS, ResamplingRules, resample
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.duckdb_runner import run_duckdb_sql


def reference_resample(rows, target_texts, rules=ResamplingRules()):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        lengths = range(1, rules.max_run_words + 1)
        ngrams = (
            words[start : start + length]
            for length in lengths
            for start in range(len(words) - length + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % rules.buckets for ngram in ngrams]

    source_counts = Counter(
        bucket for _, text, *_ in rows for bucket in hash_ngrams(text)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + rules.buckets
    target_total = target_counts.total() + rules.buckets
    ratios = {
        bucket: (target_counts[bucket] + 1) * source_total / ((n + 1) * target_total)
        for bucket, n in source_counts.items()
    }
    scored = []
    for doc_id, text, *_ in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket])) for bucket in hash_ngrams(text)
        ]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        sampling_hash = int(
            hashlib.sha256(
                f"{rules.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((sampling_hash + 0.5) / 2**32))
        )
        scored.append(
            [doc_id, len(log_ratios), weight, score, None, len(tokenize(text))]
        )
    eligible = [row for row in scored if row[5] >= rules.min_words]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(
        eligible[: rules.percent * len(eligible) // 100], start=1
    ):
        row[4] = rank
    return Counter(map(tuple, scored))


@pytest.mark.parametrize(
    "rules",
    [
        ResamplingRules(),
        ResamplingRules(3, buckets=97, min_words=0, percent=100, seed=1),
    ],
)
def test_weights_and_ranks_match_reference_on_edge_case_rows(spark, rules):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n % 50, "fr" if n % 3 else "en")) for n in range(400)),
    ]
    target_rows = [(1, generate_text(1, 500, "fr")), (2, None), (2, "")]
    resampled_df = resample(
        *(
            with_conflicting_columns(documents(spark, data))
            for data in (rows, target_rows)
        ),
        rules,
    )
    assert Counter(map(tuple, resampled_df.collect())) == reference_resample(
        rows, [text for _, text in target_rows], rules
    )


def test_sample_is_biased_toward_target_and_keeps_requested_columns(spark):
    languages = ["de" if n % 10 == 0 else "en" for n in range(1000)]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [(n, generate_text(n, 80, lang), lang) for n, lang in enumerate(languages)],
        )
    )
    resampled_df = resample(
        docs_df,
        documents(spark, [(1, generate_text(-1, 50_000, "de"))]),
        keep=["lang", "n_words", "tags"],
    )
    assert resampled_df.columns == ["lang", "tags", *METRIC_COLUMNS]
    lang_counts = Counter(
        row.lang for row in resampled_df.filter("rank IS NOT NULL").collect()
    )
    assert lang_counts.total() == 100 and lang_counts["de"] > 40


def test_handles_empty_inputs(spark):
    rows = [(n, generate_text(n, 30)) for n in range(9)]
    empty_df = documents(spark, [])
    assert resample(empty_df, documents(spark, rows)).isEmpty()
    assert Counter(
        map(tuple, resample(documents(spark, rows), empty_df).collect())
    ) == reference_resample(rows, [])


@pytest.mark.parametrize(("segment_rows", "top"), [(10**6, None), (40, 1234)])
def test_ranks_are_exact_regardless_of_segment_size_and_ties(spark, segment_rows, top):
    df = spark.range(3000, numPartitions=7).selectExpr(
        "id", "IF(id % 3 = 0, 5, id * id % 101) AS key", "0 AS rank"
    )
    ranked = sorted(
        (row.key, row.id, row.rank)
        for row in with_ranks(df, "key", top, segment_rows).collect()
    )
    assert [rank for *_, rank in ranked] == [
        n if n <= (top or n) else None for n in range(1, 3001)
    ]


@pytest.mark.parametrize("key", ["id", "-id * id * id", "xxhash64(id)"])
def test_splitters_keep_segments_under_twice_the_mean_size(spark, key):
    df = spark.range(20_000, numPartitions=9)
    splitters = choose_splitters(df, key, 20)
    segment_sizes = dict(
        df.groupBy(splitters.segment_of(F.expr(key))).count().collect()
    )
    assert segment_sizes.keys() == set(range(20)) and max(segment_sizes.values()) < 2000


def test_query_matches_reference_and_duckdb(spark, sample_dir):
    source, target = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        list(zip(source["doc_id"], source["text"])), target["text"]
    )
    resampled_df = queries.importance_sample(spark, sample_dir)
    assert Counter(map(tuple, resampled_df.collect())) == expected
    assert_tables_equal(
        resampled_df, run_duckdb_sql(duckdb_sql.IMPORTANCE_SAMPLE, sample_dir)
    )
