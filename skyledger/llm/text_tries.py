"""Exact duplicate detection with radix tries: flag rows whose full text also appears with a smaller id.

1. Each task inserts its texts into a trie whose terminal nodes track the minimum id. A row with a larger id is a known
   duplicate, so its text is dropped before the shuffle. Each trie thus emits a text once, however often it occurs.
2. Each text gets a partition key, ``cell``: its shortest prefix of 1, 2, 4, ... bytes that is not a hot prefix. Keys
   grow only where many texts share a prefix, and identical texts always share a key. Cells are range-partitioned.
3. The remaining texts are inserted into tries again, whole cells at a time, and a traversal flags the other duplicates.

Texts are compared byte by byte. Hashing and sampling only affect partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from xxhash import xxh64_digest

from skyledger.functions.keys import stable_fraction
from skyledger.llm.ranking import choose_splitters
from skyledger.llm.rows import iter_row_dicts
from skyledger.operators.frames import estimate_size_bytes, get_shuffle_partition_count
from skyledger.session import materialize

TRIE_BYTES = 32 * 2**20

# Approximate trie memory overhead per text, in bytes.
_NODE_BYTES = 600
# Number of cells that fit in a range partition, and approximate number of sampled texts per full cell.
_CELLS_PER_RANGE, _SAMPLES_PER_CELL = 4, 8
# Broadcast only this many of the hottest prefixes, at 8 bytes each. Any others result in larger cells.
_MAX_HOT_PREFIXES = 2**20
# Longer prefixes are truncated to this many bytes and suffixed with a hash of the full prefix.
_CELL_KEY_BYTES = 24
# The seed used by Spark's xxhash64.
_SPARK_HASH_SEED = 42
# Flush a trie once this many rows are buffered at its terminal nodes.
_MAX_BUFFERED_ROWS = 2**16
_ROW_BATCH_SIZE = 256


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming edge ``label``. The node is terminal if ``rows`` is not None."""

    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    min_id: float = math.inf
    rows: Counter | None = None


class RadixTrie:
    """A compressed prefix tree of byte strings. Null ids sort last."""

    def __init__(self) -> None:
        self.root = _Node(b"")
        self.n_bytes = 0
        self.n_waiting = 0

    def insert(
        self, text: bytes, doc_id: int | None, tag: Hashable, n_rows: int
    ) -> None:
        """Insert ``text`` and buffer ``n_rows`` rows with this ``doc_id`` and ``tag`` at its terminal node."""
        node, depth = self.root, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = _Node(text[depth:])
                self.n_bytes += len(child.label)
            elif not text.startswith(child.label, depth):
                suffix_node = child
                prefix_length = _common_prefix_length(
                    child.label, memoryview(text)[depth:]
                )
                child = _Node(
                    suffix_node.label[:prefix_length],
                    {suffix_node.label[prefix_length]: suffix_node},
                )
                suffix_node.label = suffix_node.label[prefix_length:]
            node.children[text[depth]] = child
            node, depth = child, depth + len(child.label)
        if node.rows is None:
            node.rows = Counter()
            self.n_bytes += _NODE_BYTES
        node.min_id = min(node.min_id, _nulls_last_key(doc_id))
        node.rows[doc_id, tag] += n_rows
        self.n_waiting += 1

    def traverse(self) -> Iterator[dict]:
        """Yield and clear the buffered rows in text order, flagged with ``is_copy``. Nodes retain their minimum ids."""
        self.n_waiting, path, stack = 0, bytearray(), [(self.root, 0)]
        while stack:
            node, depth = stack.pop()
            path[depth:] = node.label
            stack += (
                (node.children[byte], len(path))
                for byte in sorted(node.children, reverse=True)
            )
            if node.rows:
                text = bytes(path)
                for (doc_id, tag), n_rows in node.rows.items():
                    is_duplicate = node.min_id < _nulls_last_key(doc_id)
                    yield {
                        "text": text,
                        "doc_id": doc_id,
                        "tag": tag,
                        "n_rows": n_rows,
                        "is_copy": is_duplicate,
                    }
                node.rows.clear()


def flag_duplicates(df: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Flag exact duplicate texts, returning ``doc_id``, ``tag``, ``n_rows`` and ``is_copy``.

    ``df`` must have ``doc_id``, ``text`` and ``tag``, a pass-through struct of primitive values. ``n_rows`` is the
    number of identical input rows that an output row represents. Null texts are treated as empty, and null ids sort
    last. Rows with the same id and text are not considered duplicates of each other. ``trie_bytes`` is the approximate
    size limit per trie, plus one text, and does not affect the flags.
    """
    texts = df.selectExpr(
        "CAST(doc_id AS BIGINT)",
        "tag",
        "1L AS n_rows",
        "false AS is_copy",
        "CAST(coalesce(text, '') AS BINARY) AS text",
        "CAST(NULL AS BINARY) AS cell",
    )
    range_bytes = min(
        estimate_size_bytes(texts) // get_shuffle_partition_count(df) + 1, trie_bytes
    )
    schema = to_arrow_schema(texts.schema)
    cell_bytes = math.ceil(range_bytes / _CELLS_PER_RANGE)
    sample = _sample_by_size(texts, math.ceil(cell_bytes / _SAMPLES_PER_CELL))
    hot_prefixes = df.sparkSession.sparkContext.broadcast(
        _find_hot_prefixes(sample, cell_bytes)
    )

    @F.arrow_udf("BINARY")
    def cell_key_udf(sampled_texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_cell_key(text.as_py(), hot_prefixes.value) for text in sampled_texts],
            pa.binary(),
        )

    def flag_before_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flagged = (
            (
                {**row, "text": None}
                if row["is_copy"]
                else {**row, "cell": get_cell_key(row["text"], hot_prefixes.value)}
            )
            for row in _flag_partition_duplicates(batches, trie_bytes)
        )
        return _to_record_batches(flagged, schema)

    def flag_after_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                {**row, "text": None}
                for row in _flag_partition_duplicates(batches, trie_bytes)
            ),
            schema,
        )

    n_ranges = max(
        math.ceil((sample.agg(F.sum("weight")).first()[0] or 0) / trie_bytes),
        get_shuffle_partition_count(df),
    )
    splitters = choose_splitters(
        sample.select(cell_key_udf("text").alias("cell")), "cell", n_ranges
    )
    hash_partition = F.pmod(F.hash("doc_id"), F.lit(splitters.segments))
    partition_id = F.when(F.col("is_copy"), hash_partition).otherwise(
        splitters.segment_of(F.col("cell"))
    )
    return (
        texts.mapInArrow(flag_before_shuffle, texts.schema.toNullable())
        .repartitionById(splitters.segments, partition_id)
        .sortWithinPartitions("cell", F.asc_nulls_last("doc_id"))
        .mapInArrow(flag_after_shuffle, texts.schema.toNullable())
        .drop("text", "cell")
    )


def get_cell_key(text: bytes, hot_prefixes: Container[bytes]) -> bytes:
    """Return the key of the shortest power-of-two prefix whose hash is not in ``hot_prefixes``, or of the full text."""
    length = 1
    while (
        digest := xxh64_digest(text[:length], _SPARK_HASH_SEED)
    ) in hot_prefixes and length < len(text):
        length *= 2
    return (
        text[:length] if length <= _CELL_KEY_BYTES else text[:_CELL_KEY_BYTES] + digest
    )


def _sample_by_size(texts: DataFrame, step_bytes: int) -> DataFrame:
    """Sample about one distinct ``text`` per ``step_bytes`` of distinct text. ``weight`` is the bytes it represents."""
    size_expr = f"length(text) + {_NODE_BYTES}L"
    sample = (
        texts.where(f"{stable_fraction('text', 0)} * {step_bytes} < {size_expr}")
        .select("text")
        .distinct()
    )
    return materialize(
        sample.selectExpr("text", f"greatest({size_expr}, {step_bytes}) AS weight"),
        "text-sample",
    )


def _find_hot_prefixes(sample: DataFrame, cell_bytes: int) -> frozenset[bytes]:
    lengths = "transform(sequence(0, 30), power -> shiftleft(1, power))"
    hashes = f"transform(filter({lengths}, n -> n < length(text)), n -> xxhash64(substr(text, 1, n)))"
    prefixes = sample.selectExpr(f"explode({hashes}) AS hash", "weight")
    weights = prefixes.groupBy("hash").agg(F.sum("weight").alias("weight"))
    hottest = (
        weights.where(F.col("weight") > cell_bytes)
        .orderBy(F.desc("weight"), "hash")
        .limit(_MAX_HOT_PREFIXES)
    )
    return frozenset(
        value.to_bytes(8, signed=True)
        for value in hottest.toArrow()["hash"].to_pylist()
    )


def _flag_partition_duplicates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[dict]:
    """Flag a partition's rows. Each cell's rows must be sorted by ascending id and are never split across tries."""
    trie, current_cell = RadixTrie(), None
    for row in iter_row_dicts(batches, _ROW_BATCH_SIZE):
        row["tag"] = tuple(row["tag"].values())
        if row["is_copy"]:
            yield row
            continue
        if trie.n_bytes > trie_bytes and (
            current_cell is None or current_cell != row["cell"]
        ):
            yield from trie.traverse()
            trie = RadixTrie()
        elif trie.n_waiting == _MAX_BUFFERED_ROWS:
            yield from trie.traverse()
        current_cell = row["cell"]
        trie.insert(row["text"], row["doc_id"], row["tag"], row["n_rows"])
    yield from trie.traverse()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(row_batch), schema)
        for row_batch in batched(rows, _ROW_BATCH_SIZE)
    )


def _common_prefix_length(label: bytes, suffix: memoryview) -> int:
    length = min(len(label), len(suffix))
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        suffix, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _nulls_last_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id
