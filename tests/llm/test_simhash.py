"""Tests for SimHash fingerprints, the byte index and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.components import find_component_roots, build_spanning_stars
from skyledger.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plans import get_text_shuffle_row_counts


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_roots(edges):
    """Map each non-root node to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def find_near_pairs(values, max_distance):
    return [
        (left, right)
        for left, right in combinations(values, 2)
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def reference_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    roots = reference_component_roots(
        find_near_pairs({value for _, value in doc_fingerprints}, 3)
    )
    canonical_ids = {}
    for doc_id, value in sorted(
        (row for row in doc_fingerprints if row[0] is not None), reverse=True
    ):
        canonical_ids[roots.get(value, value)] = doc_id
    return sorted(
        (
            (doc_id, value, canonical_ids.get(roots.get(value, value)))
            for doc_id, value in doc_fingerprints
        ),
        key=str,
    )


def make_near_duplicates():
    words = generate_text(1, 400).split()
    return [
        (doc_id, " ".join([*words[: 7 * doc_id], "edit", *words[7 * doc_id + 1 :]]))
        for doc_id in range(1, 40)
    ]


def test_shingle_hash_matches_spark_xxhash64(spark):
    expected = spark.sql("SELECT xxhash64('a É c')").first()[0]
    assert fingerprints(
        pa.array([" A\tÉ\n\nc", "", "a É c a"], pa.large_string()), 3
    ).to_pylist()[:2] == [expected, 0]


@pytest.mark.parametrize(
    ("distance", "slice_size"), [(3, 256), (3, 8), (1, 8), (4, 256), (6, 256)]
)
def test_index_components_match_all_pairs_comparison(spark, distance, slice_size):
    rng, values = random.Random(distance), set()
    for cluster in range(150):
        centre = rng.getrandbits(64)
        for _ in range(200 if cluster == 0 else 2):
            flipped_bits = (
                8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(distance - 1, 7))
            )
            values |= {
                centre - 2**63,
                (centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
            }
    df = spark.createDataFrame(pa.table({"fingerprint": sorted(values)}))
    assert reference_component_roots(
        build_fingerprint_edges(df, distance, slice_size).collect()
    ) == reference_component_roots(find_near_pairs(values, distance))


def test_connected_components_of_path_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(5)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (7, 7),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]
    expected = reference_component_roots(edges)
    actual = find_component_roots(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert dict(actual) == expected and len(actual) == len(expected)
    assert dict(zip(*build_spanning_stars(*np.array(edges).T))) == expected


def test_groups_near_duplicates_and_edge_case_rows(spark):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    groups = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sorted(
        ((row[0], row[1] % 2**64, row[2]) for row in groups), key=str
    ) == reference_groups(rows)
    assert len({row.fingerprint for row in groups if row.component_size > 10}) > 5
    assert {row.component_size for row in groups if row.fingerprint == 0} == {4}


def test_deduplication_keeps_one_row_per_group_and_shuffles_candidate_texts_once(
    spark, no_broadcast
):
    rows = (
        make_near_duplicates()
        + EDGE_CASE_ROWS
        + [(907, generate_text(907, 70), "de", "books")]
    )
    df = with_conflicting_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(df)
    assert deduplicated.columns == df.columns
    deduplicated, shuffle_row_counts = (
        deduplicated.collect(),
        get_text_shuffle_row_counts(deduplicated),
    )
    # The shuffle contains at most the dropped rows plus the one retained copy of the duplicated row.
    assert (
        len(shuffle_row_counts) == 1
        and shuffle_row_counts[0] <= len(rows) - len(deduplicated) + 1
    )
    expected = {
        (doc_id, value)
        for doc_id, value, canonical_id in reference_groups(rows)
        if doc_id == canonical_id
    }
    assert sorted(
        ((row.doc_id, reference_fingerprint(row.text)) for row in deduplicated), key=str
    ) == sorted(expected, key=str)
    assert [row.lang for row in deduplicated if row.doc_id == 907] == ["de"]


def test_empty_input_produces_empty_output(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, sample_dir):
    source_table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = reference_groups(
        zip(source_table["doc_id"].to_pylist(), source_table["text"].to_pylist())
    )
    actual = {row[:3] for row in queries.near_duplicates(spark, sample_dir).collect()}
    assert actual == {
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in expected
    }
