"""Tests for sharding with extendible hashing."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.sharding import HASH_BITS, assign_shards, split_buckets, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


def reference_shard_assignment(sizes, max_bytes, shard=1):
    """Map each hash to its shard by recursively splitting buckets that exceed the size limit."""
    if len(sizes) <= 1 or sum(sizes.values()) <= max_bytes:
        return dict.fromkeys(sizes, shard)
    shift = HASH_BITS - shard.bit_length()
    halves = (
        {key: size for key, size in sizes.items() if key >> shift & 1 == bit}
        for bit in (0, 1)
    )
    return {
        k: v
        for bit, half in enumerate(halves)
        for k, v in reference_shard_assignment(half, max_bytes, 2 * shard + bit).items()
    }


def make_numbered_documents(spark, count):
    return spark.range(count).selectExpr(
        "id AS doc_id", "repeat('x', CAST(id % 97 AS INT)) AS text"
    )


def test_manifest_and_shard_assignment_match_reference(spark, no_broadcast):
    sizes = {i * 0x9E3779B97F4A7C15 % 2**HASH_BITS: i % 50 for i in range(1, 3000)}
    sizes |= {0: 150, 2**36: 150, 2**61: 999}
    cells_df = spark.createDataFrame(sizes.items(), "hash long, n_bytes long")
    cells_df = cells_df.selectExpr("*", "1L AS n_rows", "0 AS place")
    manifest = split_buckets(cells_df, 200)
    expected = reference_shard_assignment(sizes, 200)
    assert (
        dict(assign_shards(cells_df, manifest).select("hash", "shard").collect())
        == expected
    )
    assert dict(manifest.select("shard", "n_rows").collect()) == Counter(
        expected.values()
    )
    assert [
        (row.n_rows, row.n_bytes) for row in manifest.filter("oversized").collect()
    ] == [(1, 999)]


def test_writes_all_rows_in_order_and_growth_only_splits_shards(spark, tmp_path):
    small = write_shards(
        make_numbered_documents(spark, 600), str(tmp_path / "small"), 4000
    )
    large = write_shards(
        make_numbered_documents(spark, 900), str(tmp_path / "large"), 4000
    )
    ids_by_shard = defaultdict(list)
    for row in small.rows.collect():
        ids_by_shard[row.shard].append(row.doc_id)
    assert sorted(sum(ids_by_shard.values(), [])) == list(range(600))
    assert all(ids == sorted(ids) for ids in ids_by_shard.values())
    sizes = {
        shard: sum(doc_id % 97 for doc_id in ids) for shard, ids in ids_by_shard.items()
    }
    assert (
        dict(small.manifest.select("shard", "n_bytes").collect()) == sizes
        and max(sizes.values()) <= 4000
    )
    assert len(list(tmp_path.glob("small/shards/shard=*/*.parquet"))) == len(sizes)
    new_shard_by_id = dict(large.rows.select("doc_id", "shard").collect())
    assert all(
        bin(new_shard_by_id[doc_id]).startswith(bin(shard))
        for shard, ids in ids_by_shard.items()
        for doc_id in ids
    )


def test_duplicates_exceeding_size_limit_are_split_across_shards(spark, tmp_path):
    df = make_numbered_documents(spark, 200).union(
        spark.range(300).selectExpr("7L", "repeat('y', 40)")
    )
    shards = write_shards(df, str(tmp_path), 1500)
    sizes = (
        shards.rows.selectExpr("shard", "length(text) AS size")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert dict(sizes) == dict(shards.manifest.select("shard", "n_bytes").collect())
    assert max(size for _, size in sizes) <= 1500
    assert Counter(shards.rows.drop("shard").collect()) == Counter(df.collect())


def test_spread_repeats_shards_duplicates_independently_and_deterministically(
    spark, tmp_path
):
    df = (
        make_numbered_documents(spark, 400)
        .withColumn("repeat", F.explode(F.lit([1, 2])))
        .drop("repeat")
    )
    first_run, second_run = (
        sorted(
            write_shards(input_df, str(tmp_path / name), 4000, spread_repeats=True)
            .rows.drop("text")
            .collect()
        )
        for name, input_df in (("one", df), ("other", df.repartition(3)))
    )
    assert first_run == second_run and [row.doc_id for row in first_run] == sorted(
        [*range(400)] * 2
    )
    assert len(set(first_run)) > 750
    writer_task_ids = {
        path.name.split("-")[1]
        for path in tmp_path.glob("one/shards/shard=*/*.parquet")
    }
    assert len(writer_task_ids) == len({row.shard for row in first_run}) > 8


def test_query_lists_every_document_with_its_size(spark, sample_dir):
    source_rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], 1, "", len(row["text"].encode())) for row in source_rows
    ]
    assert sorted(queries.document_shards(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    shards = write_shards(df.selectExpr("*", "'mine' AS shard"), str(tmp_path), 2000)
    assert shards.rows.columns == [*df.columns, "shard"]
    assert sorted(map(str, shards.rows.drop("shard").collect())) == sorted(
        map(str, df.collect())
    )
    assert [row.n_rows for row in shards.manifest.filter("oversized").collect()] == [1]


def test_empty_input_produces_no_shards(spark, tmp_path):
    shards = write_shards(documents(spark, []), str(tmp_path))
    assert shards.rows.isEmpty() and shards.manifest.isEmpty()


def test_size_limit_must_be_positive(spark, tmp_path):
    with pytest.raises(ValueError):
        write_shards(make_numbered_documents(spark, 1), str(tmp_path), 0)
