"""Near-duplicate detection with 64-bit SimHash fingerprints and an inverted index of their bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The index keeps a posting
list of fingerprints for each (position, byte). The exact distance is computed only for candidate pairs that co-occur
in at least ``8 - d`` posting lists.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is sharded by *anchor*
bytes. At least half of a pair's matching bytes fall in the same half of the fingerprint, and for each such set of
positions, the fingerprints that match on it form a shard. For ``d = 3`` there are 8 sets of 3 bytes, or 2^27 shards.
Skewed shards are split further into slices, and each pair of slices is indexed together. No pair within the distance
threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.arrays import (
    blocks,
    lengths_to_offsets,
    expand_ranges,
    slices_by_weight,
)
from skyledger.llm.components import find_component_roots, build_spanning_stars
from skyledger.llm.rows import DOCUMENT_KEY, pack_row, unpack
from skyledger.llm.texts import join_words, split_words, make_text_udf
from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.operators.joins import join_lookup, split_by_bloom_filter
from skyledger.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_SIZE = 256

_SHINGLE_HASH_SEED = 42
# Number of shingles per batch. Per-batch bit counts must fit in 16-bit counters.
_SHINGLE_BATCH_SIZE = 8192
# Small index shards are batched together up to this many potential pairs.
_PAIR_BATCH_SIZE = 2**19


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (BIGINT), ``component_id`` and ``component_size`` for every input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0 to 6), and ``component_id`` is
    the smallest id in the connected component. ``slice_size`` bounds task memory and does not affect the result.

    A text that is null or has no words gets fingerprint 0 and is matched like any other. Duplicate rows are preserved.
    A row with a null id still connects its neighbours, and ``component_id`` is null only if every member's id is null.
    Other columns are ignored. Empty input returns no rows.
    """
    fingerprint_df = _materialize_fingerprints(documents, shingle_words)
    members, components = _find_components(fingerprint_df, max_distance, slice_size)
    labels = materialize(
        join_lookup(members, components, ["root"], "fingerprint"), "simhash-labels"
    )
    return join_lookup(fingerprint_df, labels, ["fingerprint"], "document").selectExpr(
        "document.doc_id",
        "fingerprint",
        "first.document.doc_id AS component_id",
        "size AS component_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by text hash and then by the other columns.
    Rows ruled out by a Bloom filter of the duplicate keys skip the shuffle; the rest go through an exact join.
    """
    fingerprint_df = _materialize_fingerprints(documents, shingle_words)
    _, components = _find_components(fingerprint_df, max_distance, SLICE_SIZE)
    canonical = components.select("first.document")
    deltas = fingerprint_df.selectExpr("document", "1 AS n_rows").union(
        canonical.selectExpr("document", "-1 AS n_rows")
    )
    duplicates = (
        deltas.groupBy("document")
        .agg(F.sum("n_rows").alias("n_rows"))
        .filter("n_rows > 0")
    )
    rows = pack_row(documents, document=DOCUMENT_KEY)
    candidates, unmatched = split_by_bloom_filter(
        rows, materialize(duplicates, "simhash-surplus"), ["document"]
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("others"))
    # With identical join key types, the inner join reuses the window's partitioning, so texts are shuffled only once.
    deduplicated = (
        candidates.withColumn(
            "document", F.col("document").cast(canonical.schema["document"].dataType)
        )
        .withColumn("others", F.to_json(F.col("row").dropFields("text")))
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return unpack(unmatched).union(unpack(deduplicated.join(canonical, "document")))


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash fingerprint of each text.

    A bit is 1 if it is set in more than half of the XXH64 hashes of the text's word shingles, including duplicates.
    A-Z are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words, word_offsets = split_words(pc.ascii_lower(texts))
    joined = (
        join_words(words, np.array([0, len(words)])).cast(pa.large_binary())[0].as_py()
    )
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(np.diff(word_offsets), shingle_words)
    n_shingles = np.where(widths > 0, np.diff(word_offsets) - widths + 1, 0)
    text_indices, first_words = expand_ranges(word_offsets[:-1], n_shingles)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for block in blocks(len(text_indices), _SHINGLE_BATCH_SIZE):
        text_idx = text_indices[block]
        word_idx = first_words[block]
        spans = zip(
            byte_offsets[word_idx].tolist(),
            (byte_offsets[word_idx + widths[text_idx]] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(joined[start:stop], _SHINGLE_HASH_SEED)
                for start, stop in spans
            ],
            "<u8",
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .astype(np.uint16)
        )
        starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
        bit_counts[text_idx[starts]] += np.add.reduceat(
            bits.view(np.uint64), starts
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def build_fingerprint_edges(
    distinct: DataFrame, max_distance: int, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as the full graph of near fingerprints."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    masks = ", ".join(f"{mask}L" for mask in _anchor_masks(max_distance))
    entries = distinct.selectExpr(
        "fingerprint", f"explode(array({masks})) AS anchors"
    ).selectExpr("*", "fingerprint & anchors AS anchored")
    shard_key = ["anchors", "anchored"]
    slice_counts = entries.groupBy(*shard_key).agg(
        F.ceil(F.count("*") / slice_size).alias("n_slices")
    )
    skewed_shards = materialize(slice_counts.filter("n_slices > 2"), "simhash-crowded")
    other_slices = (
        "IF(own IS NULL, array(own), array_remove(sequence(0L, n_slices - 1), own))"
    )
    candidate_groups = (
        join_lookup(entries, skewed_shards, shard_key, "fingerprint")
        .selectExpr("*", "pmod(xxhash64(fingerprint), n_slices) AS own")
        .selectExpr("*", f"explode({other_slices}) AS partner")
        .selectExpr(
            "fingerprint",
            *shard_key,
            "least(own, partner) AS low",
            "greatest(own, partner) AS high",
        )
        .repartition(get_shuffle_partition_count(distinct), *shard_key, "low", "high")
        .groupBy(*shard_key, "low", "high")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            for rows in slices_by_weight(counts * counts // 2, _PAIR_BATCH_SIZE):
                members = batch["members"][rows].flatten().to_numpy()
                anchors = batch["anchors"][rows].to_numpy()
                src, dst = build_spanning_stars(
                    *find_near_pairs(members, counts[rows], anchors, max_distance)
                )
                yield pa.record_batch({"one": src, "other": dst})

    return candidate_groups.select("anchors", "members").mapInArrow(
        build_partition_edges, "one BIGINT, other BIGINT"
    )


def find_near_pairs(
    members: np.ndarray, counts: np.ndarray, anchors: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shard's pairs within ``max_distance``. Shard ``i`` is the next ``counts[i]`` items of ``members``."""
    shard_ids = np.repeat(np.arange(len(counts)), counts)
    is_anchor = anchors[shard_ids].view(np.uint8).reshape(-1, 8) != 0
    member_idx, byte_idx = np.nonzero(~is_anchor)
    keys = (shard_ids[member_idx] * 8 + byte_idx) * 256 + members.view(
        np.uint8
    ).reshape(-1, 8)[member_idx, byte_idx]
    order = np.argsort(keys, kind="stable")
    member_idx, keys = member_idx[order], keys[order]

    next_idx = np.arange(1, len(keys) + 1)
    left_idx, right_idx = expand_ranges(
        next_idx, np.searchsorted(keys, keys, side="right") - next_idx
    )
    pairs, n_matches = np.unique(
        member_idx[left_idx] * len(members) + member_idx[right_idx], return_counts=True
    )
    min_matches = 8 - max_distance - _anchor_count(max_distance)
    left, right = (
        members[indices]
        for indices in np.divmod(pairs[n_matches >= min_matches], len(members))
    )

    is_near = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_near], right[is_near]


def _anchor_count(max_distance: int) -> int:
    return (8 - max_distance + 1) // 2


def _anchor_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two fingerprints within ``max_distance`` match under at least one mask."""
    return [
        int.from_bytes(
            bytes(255 * (position in anchor_positions) for position in range(8)),
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for anchor_positions in combinations(half, _anchor_count(max_distance))
    ]


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    simhash_udf = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    fingerprint_df = documents.select(
        F.expr(DOCUMENT_KEY).alias("document"), simhash_udf("text").alias("fingerprint")
    )
    return materialize(fingerprint_df, "simhash-fingerprints")


def _find_components(
    fingerprint_df: DataFrame, max_distance: int, slice_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each fingerprint's component ``root``, and each component's ``first`` document and ``size`` in rows.

    Fingerprints are deduplicated before candidate pairs are generated.
    """
    sort_key = F.struct(F.isnull("document.doc_id").alias("unnamed"), "document")
    distinct = fingerprint_df.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("size")
    )
    distinct = materialize(distinct, "simhash-distinct")
    roots = find_component_roots(
        build_fingerprint_edges(distinct, max_distance, slice_size)
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    return members.select("fingerprint", "root"), materialize(
        components, "simhash-components"
    )
