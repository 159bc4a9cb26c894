"""Tests for the filter audit and its tries against a brute-force evaluation of every filter order."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import duckdb_sql, queries
from skyledger.llm.filter_audit import audit_filters
from skyledger.llm.text_tries import RadixTrie, flag_duplicates
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.duckdb_runner import run_duckdb_sql

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def reference_duplicate_flags(rows):
    ids = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_id_by_text = {
        text: doc_id
        for doc_id, text in sorted(zip(ids, (text for _, text in rows)), reverse=True)
    }
    return [min_id_by_text[text] < doc_id for doc_id, (_, text) in zip(ids, rows)]


def reference_audit(rows, labels):
    texts = [(row["doc_id"], row["text"] or "") for row in rows]
    docs_by_part = defaultdict(list)
    for row, (doc_id, text), is_duplicate in zip(
        rows, texts, reference_duplicate_flags(texts)
    ):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = re.findall("[A-Z]", text)
        is_repetitive = 100 * len(set(words)) < 80 * len(words)
        has_excess_caps = 100 * len(capitals) > 10 * len(text)
        failures = (
            len(words) < 100,
            is_repetitive,
            has_excess_caps,
            set(text) & set("#$%&*|"),
            is_duplicate,
        )
        docs_by_part[row["lang"] or ""].append(
            (
                doc_id,
                {filter_id for filter_id, failed in zip("ABCDE", failures) if failed},
            )
        )
    quality_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row[name] == 1} - {None}
        for name in ("quality", "toxic")
    )
    steps, shapley = [], Counter()
    for part, part_docs in docs_by_part.items():
        for order in map("".join, permutations("ABCDE")):
            remaining = part_docs
            for step, filter_id in enumerate(order, start=1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                failing = [
                    failures for _, failures in part_docs if filter_id in failures
                ]
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({filter_id}),
                    *removed_by_label,
                )
                steps.append((part, order, step, *counts))
                shapley[part, filter_id] += len(removed)
    return sorted(
        (part, order, step, *counts, shapley[part, order[step - 1]])
        for part, order, step, *counts in steps
    )


@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-3, 3), st.text("aé\0", max_size=6).map(str.encode)
        )
    )
)
def test_trie_yields_all_rows_in_text_order_with_duplicate_flags(rows):
    trie = RadixTrie()
    for doc_id, text in rows:
        trie.insert(text, doc_id, "tag", 1)
    actual = [
        (row["doc_id"], row["text"], row["is_copy"])
        for row in trie.traverse()
        for _ in range(row["n_rows"])
    ]
    assert [text for _, text, _ in actual] == sorted(text for _, text in rows)
    assert Counter(actual) == Counter(
        (*row, is_duplicate)
        for row, is_duplicate in zip(rows, reference_duplicate_flags(rows))
    )
    assert list(trie.traverse()) == []


@pytest.mark.parametrize("trie_bytes", [2**25, 3000])
def test_audit_matches_reference_on_edge_case_rows_and_labels(spark, trie_bytes):
    borderline = [
        " ".join(f"w{n % distinct}" for n in range(100)) for distinct in (79, 80)
    ]
    borderline += ["A" + "é" * n for n in (8, 9)]
    texts = [
        *borderline,
        "a" * 5000,
        "a" * 5000 + "b",
        "A | B",
        *(generate_text(n, 95 + n) for n in range(10)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((500 - n, texts[n % len(texts)], ("en", "", None)[n % 3]) for n in range(60)),
    ]
    docs_df = documents(spark, rows)
    label_rows = [
        (907, 1, None),
        (907, 1, 1),
        (None, 1, 1),
        *((n, n % 2, n % 3) for n in range(450, 520)),
    ]
    labels_df = spark.createDataFrame(label_rows, LABEL_SCHEMA)
    audit_df = audit_filters(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        trie_bytes=trie_bytes,
    )
    assert sorted(audit_df.collect()) == reference_audit(
        docs_df.collect(), labels_df.collect()
    )


def test_hot_key_and_long_common_prefix_do_not_skew_partitions(spark):
    text_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat(repeat('same ', 300), id DIV 6) ELSE md5(string(id)) END"
    ids_df = spark.range(9000, numPartitions=4)
    docs_df = ids_df.selectExpr(
        "id AS doc_id", f"{text_expr} AS text", "struct(id % 3 AS kind) AS tag"
    )
    flagged = (
        flag_duplicates(docs_df, trie_bytes=2**19)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row.tag.kind for row in flagged if row.is_copy) == {0: 2999, 1: 1500}
    assert (
        len(flagged) == 9000
        and max(Counter(row.task for row in flagged).values()) < 2000
    )


def test_custom_filters_and_grouping_column(spark):
    docs_df = documents(spark, [(1, "a"), (2, "a"), (3, "b c")])
    labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    audit_df = audit_filters(
        docs_df, labels_df, {"S": "size(words) < 2"}, copy_filter="C", part="source"
    )
    assert sorted(
        audit_df.select(
            "part", "filter_order", "step", "kept", "removed", "shapley"
        ).collect()
    ) == [
        ("web", "CS", 1, 2, 1, 1),
        ("web", "CS", 2, 1, 1, 3),
        ("web", "SC", 1, 1, 2, 3),
        ("web", "SC", 2, 1, 0, 1),
    ]
    assert audit_filters(documents(spark, []), labels_df).isEmpty()


def test_query_matches_reference_and_duckdb(spark, sample_dir):
    inputs = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("documents", "labels")
    )
    audit_df = queries.filter_interactions(spark, sample_dir)
    assert sorted(audit_df.collect()) == reference_audit(*inputs)
    assert_tables_equal(
        audit_df, run_duckdb_sql(duckdb_sql.FILTER_INTERACTIONS, sample_dir)
    )
