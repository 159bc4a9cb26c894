"""Tests for each stage of the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from skyledger.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic benchmark item.
BENCHMARK_ITEM = generate_text(4711, 30)


def write_inputs(spark, data_dir, docs_df):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (
            n,
            generate_text(n, 900 if n == 0 else 200),
            "en",
            "books" if n % 10 == 9 else "web",
        )
        for n in range(300)
    ]
    low_quality = generate_text(400, 200).upper()
    contaminated = f"{generate_text(403, 200)} {BENCHMARK_ITEM}"
    duplicate = clean_rows[1][1]
    near_duplicate = f"{clean_rows[0][1]} End."
    rows = [
        *clean_rows,
        *enumerate([low_quality, duplicate, near_duplicate, contaminated], start=400),
        *EDGE_CASE_ROWS,
    ]
    docs_df = input_df = write_inputs(
        spark, tmp_path, with_conflicting_columns(documents(spark, rows))
    )
    id_counts = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert docs_df.columns == input_df.columns + ["shard"] * (name == "sharding")
        id_counts.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )

    raw, filtered, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw - filtered == Counter([400, *range(900, 906), None])
    assert filtered - deduplicated == Counter([401, 402, 907])
    assert deduplicated - decontaminated == Counter([403])
    assert (
        mixed.keys() < decontaminated.keys()
        and sum(mixed[n] for n in range(9, 300, 10)) > 50
    )
    assert sharded == mixed
    assert (
        Counter(
            row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == mixed
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    write_inputs(spark, tmp_path, documents(spark, []))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
