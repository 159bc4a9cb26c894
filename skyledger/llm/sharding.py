"""Partition a corpus into size-bounded shards using extendible hashing.

A bucket is identified by a row hash prefix. Starting from the empty prefix, any bucket over the byte limit is split on
the next bit, leaving the other buckets unchanged. As the corpus grows, a row therefore either stays in its shard or
moves to one of that shard's children.

A shard id is its prefix with a leading 1 bit: the whole corpus is shard 1, and shard ``n`` splits into
``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import pack_row, unpack
from skyledger.operators.joins import join_lookup, split_by_bloom_filter
from skyledger.operators.sequences import with_blockwise_windows
from skyledger.session import materialize

SHARD_BYTES = 64 * 2**20

# Use 62 bits so that hashes and shard ids fit in positive BIGINTs.
HASH_BITS = 62
# Number of split levels resolved in one pass over the row sizes.
_LEVELS_PER_PASS = 8
# Maximum directory depth, in bits, beyond the shallowest bucket. Without this cap, two large rows with a long common
# prefix would double the directory many times. Deeper buckets are listed under a shared directory entry.
_DIRECTORY_SLACK = 4
# Maximum number of rows with the same key that are numbered in one window partition.
_DUPLICATE_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus.

    ``rows`` contains the stored documents with their ``shard``. ``manifest`` has one row per non-empty shard:
    ``shard``, local ``depth``, ``prefix``, ``n_rows``, ``n_bytes`` and ``oversized``.
    """

    rows: DataFrame
    manifest: DataFrame


def write_shards(
    documents: DataFrame,
    output_dir: str,
    max_bytes: int = SHARD_BYTES,
    *,
    key: Sequence[str] = ("doc_id", "text"),
    size: str = "octet_length(text)",
    spread_repeats: bool = False,
) -> ShardedCorpus:
    """Write one Parquet file per shard to ``<output_dir>/shards/shard=<n>/``, then write ``<output_dir>/manifest``.

    Rows are hashed on ``key`` and sized by the SQL expression ``size``. Every row is written once, and input order is
    preserved within each shard. An existing ``shard`` column is overwritten.

    Nulls are hashed like any other value, and a null size counts as 0. A row over the limit gets its own shard, marked
    ``oversized``. Rows with duplicate keys share a shard unless their total size exceeds the limit or
    ``spread_repeats`` is set, in which case they are salted with a row number and distributed like distinct rows.
    Empty input produces no shards.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = pack_row(
        documents,
        "shard",
        hash=_hash(*key),
        n_bytes=f"CAST(coalesce({size}, 0) AS BIGINT)",
    )
    rows, hash_stats = _salt_duplicates(hashed, -1 if spread_repeats else max_bytes)
    manifest = split_buckets(hash_stats, max_bytes)
    sharded = unpack(assign_shards(rows, manifest), "shard")
    sharded.write.partitionBy("shard").parquet(f"{output_dir}/shards")
    manifest.write.parquet(f"{output_dir}/manifest")
    spark = documents.sparkSession
    return ShardedCorpus(
        spark.read.schema(sharded.schema).parquet(f"{output_dir}/shards"),
        spark.read.schema(manifest.schema).parquet(f"{output_dir}/manifest"),
    )


def split_buckets(hash_stats: DataFrame, max_bytes: int) -> DataFrame:
    """Build the manifest from ``hash_stats``, a materialized table of ``n_rows`` and ``n_bytes`` per ``hash``."""
    leaf_buckets = []
    for start_depth in range(0, HASH_BITS, _LEVELS_PER_PASS):
        end_depth = min(start_depth + _LEVELS_PER_PASS, HASH_BITS)
        buckets = materialize(
            _split_levels(hash_stats, start_depth, end_depth, max_bytes),
            "shard-buckets",
        )
        leaf_buckets.append(buckets.filter("NOT splits"))
        pending = buckets.filter("splits").select("prefix")
        if pending.isEmpty():
            break
        prefixed = hash_stats.withColumn(
            "prefix", F.shiftright("hash", HASH_BITS - end_depth)
        )
        hash_stats = join_lookup(prefixed, pending, ["prefix"], "hash", "inner").drop(
            "prefix"
        )
    return reduce(DataFrame.union, leaf_buckets).selectExpr(
        "shiftleft(1L, depth) + prefix AS shard",
        "* EXCEPT (splits)",
        f"n_bytes > {max_bytes} AS oversized",
    )


def assign_shards(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Look up each row's ``shard`` by ``hash`` in the directory, then co-locate each shard's rows in ``place`` order.

    There is roughly one partition per shard, and a shard's leading hash bits determine its partition id.
    """
    min_depth, max_depth, n_shards = manifest.agg(
        F.min("depth"), F.max("depth"), F.count("*")
    ).first()
    task_bits = max(n_shards - 1, 0).bit_length()
    depth = min(max_depth or 0, (min_depth or 0) + _DIRECTORY_SLACK)
    rows_with_slot = rows.withColumn("slot", F.shiftright("hash", HASH_BITS - depth))
    bucket_expr = (
        f"filter(buckets, b -> b.prefix = shiftright(hash, {HASH_BITS} - b.depth))[0]"
    )
    task_id = f"CAST(shiftright(shiftleft(bucket.prefix, {HASH_BITS} - bucket.depth), {HASH_BITS - task_bits}) AS INT)"
    return (
        join_lookup(
            rows_with_slot, build_hash_directory(manifest, depth), ["slot"], "hash"
        )
        .withColumn("bucket", F.expr(bucket_expr))
        .selectExpr("* EXCEPT (buckets, bucket)", "bucket.shard", f"{task_id} AS task")
        .repartitionById(2**task_bits, "task")
        .sortWithinPartitions("shard", "place")
    )


def build_hash_directory(manifest: DataFrame, depth: int) -> DataFrame:
    """Map each ``slot`` (the first ``depth`` bits of a hash) to the ``buckets`` that overlap its hash range."""
    min_hash = f"shiftleft(prefix, {HASH_BITS} - depth)"
    max_hash = f"shiftleft(prefix + 1, {HASH_BITS} - depth) - 1"
    slots = f"sequence(shiftright({min_hash}, {HASH_BITS - depth}), shiftright({max_hash}, {HASH_BITS - depth}))"
    entries = manifest.selectExpr(
        f"explode({slots}) AS slot", "struct(shard, depth, prefix) AS bucket"
    )
    return materialize(
        entries.groupBy("slot").agg(F.collect_list("bucket").alias("buckets")),
        "shard-directory",
    )


def _salt_duplicates(hashed: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Salt duplicate hashes totaling over ``max_bytes``. Return the rows, with ``place`` added, and per-hash stats."""
    rows = hashed.withColumn("place", F.monotonically_increasing_id())
    hash_stats = materialize(_cells(hashed), "shard-cells")
    is_hot_key = F.expr(f"n_rows > 1 AND n_bytes > {max_bytes}")
    if hash_stats.filter(is_hot_key).isEmpty():
        return rows, hash_stats
    hot_keys = materialize(
        hash_stats.filter(is_hot_key).select("hash"), "shard-crowded"
    )
    candidates, unmatched = split_by_bloom_filter(rows, hot_keys, ["hash"])
    # ``place`` can change when a task is retried, so materialize it before using it to number rows.
    candidates = materialize(candidates, "shard-copies")
    numbered = with_blockwise_windows(
        candidates,
        ["hash"],
        ["place"],
        f"place DIV {_DUPLICATE_BATCH_SIZE}",
        running={"nth": "1L"},
        totals={"all_bytes": ("sum", "n_bytes")},
    )
    salted_hash = (
        f"IF(nth > 1 AND all_bytes > {max_bytes}, {_hash('hash', 'nth')}, hash)"
    )
    rows = unmatched.unionByName(
        numbered.withColumn("hash", F.expr(salted_hash)).select(rows.columns)
    )
    return rows, materialize(_cells(rows), "shard-cells")


def _cells(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hash").agg(
        F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )


def _split_levels(
    hash_stats: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Split buckets from ``start_depth`` to ``end_depth``. ``splits`` flags those that need further splitting."""
    totals = F.sum("n_rows").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    prefix_stats = hash_stats.groupBy(
        F.shiftright("hash", HASH_BITS - end_depth).alias("prefix")
    ).agg(*totals)
    sibling_window = "OVER (PARTITION BY depth, shiftright(prefix, 1))"
    return (
        prefix_stats.selectExpr(
            "*", f"explode(sequence({start_depth}, {end_depth})) AS depth"
        )
        .groupBy("depth", F.expr(f"shiftright(prefix, {end_depth} - depth) AS prefix"))
        .agg(*totals)
        .selectExpr(
            "*",
            f"n_rows > 1 AND n_bytes > {max_bytes} AND depth < {HASH_BITS} AS splits",
            f"sum(n_rows) {sibling_window} > 1 AND sum(n_bytes) {sibling_window} > {max_bytes} AS parent_splits",
        )
        .filter(f"(parent_splits OR depth = 0) AND (NOT splits OR depth = {end_depth})")
        .drop("parent_splits")
    )


def _hash(*expressions: str) -> str:
    return f"shiftrightunsigned(xxhash64('shard', {', '.join(expressions)}), {64 - HASH_BITS})"
