"""Read single-document JSON files of any size and formatting as many small documents with the same structure.

Spark splits a file into blocks that start at a comma. Running sums of the quotes and brackets in the preceding blocks
determine whether that comma is inside a string and how deeply it is nested. A block's split point is its first comma
between two records. The text between consecutive split points is wrapped in brackets to form a standalone *chunk*. The
file is well-formed if and only if all its chunks are. Only per-block statistics go to a single task, never the text.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import to_select_exprs, get_shuffle_partition_count
from skyledger.session import configure, materialize
from skyledger.sources.listing import get_escaped_paths
from skyledger.sources.raw_files import DOCUMENT_COLUMNS

# Pickle this module by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**20
# Longer text with no split point, such as the rest of a file after an unmatched quote, cannot fit in a column value.
_MAX_CHUNK_BYTES = 2**30
# Codec for the intermediate tables that hold the full file contents.
TEXT_COMPRESSION = "zstd"
# Broadcast block metadata for up to this many blocks to avoid shuffling the text in joins.
_MAX_BROADCAST_BLOCKS = 2**17

# Nesting depth is encoded as one integer: an open bracket adds 1 and an open brace adds this weight.
_BRACE_WEIGHT = 2**32
_BLOCK_KEY = ["path_hash", "split", "number"]
_BLOCK_SCHEMA = """
    path_hash BIGINT, split BIGINT, number BIGINT, opens_object BOOLEAN, size BIGINT,
    flips BIGINT, if_outside BIGINT, if_inside BIGINT, text BINARY
"""

_FILE_WINDOW = "OVER (PARTITION BY path_hash)"
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY path_hash ORDER BY split, number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def read_dump_chunks(batch_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read a batch of listed files as one ``lake_files`` row per chunk, plus ``path`` and a 0-based ``piece`` index.

    Records are the elements of a top-level array, or of the array fields of a top-level object. For an object, each
    chunk after the first starts with a field that has an empty name and continues the previous chunk's last field.
    Every file produces at least one chunk, even if it is empty. If a chunk is too large for a column value, ``fits`` is
    false and its text is dropped.
    """
    files = batch_df.selectExpr(
        "xxhash64(path) AS path_hash",
        "path",
        "length",
        *to_select_exprs(DOCUMENT_COLUMNS),
    )
    blocks = materialize(
        _scan_blocks(files, block_bytes), "dump-blocks", TEXT_COMPRESSION
    )
    join_strategy = (
        "broadcast" if blocks.count() <= _MAX_BROADCAST_BLOCKS else "shuffle_hash"
    )
    split_points = materialize(
        _find_split_points(blocks, join_strategy).join(files, "path_hash"), "dump-cuts"
    )
    return _assemble_chunks(blocks.join(split_points.hint(join_strategy), _BLOCK_KEY))


def find_nesting_changes(
    text: bytes, in_string: bool
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Find the brackets, braces and commas outside string literals.

    Return their offsets, the depth change at each one, and whether ``text`` ends inside a string.
    """
    codes = np.frombuffer(text.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)
    depth_deltas = np.zeros(256, np.int64)
    is_structural = np.zeros(256, bool)
    depth_deltas[list(b"[]{}")], is_structural[list(b"[]{},")] = (
        1,
        -1,
        _BRACE_WEIGHT,
        -_BRACE_WEIGHT,
    ), True
    quote_offsets = np.flatnonzero(codes == ord('"'))
    offsets = np.flatnonzero(is_structural[codes])
    offsets = offsets[np.searchsorted(quote_offsets, offsets) % 2 == in_string]
    return offsets, depth_deltas[codes[offsets]], len(quote_offsets) % 2 != in_string


def _scan_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Split each file into blocks, preceded by an empty sentinel block.

    Each row holds the block's quote parity and its net depth change when starting outside or inside a string.
    """

    def compute_block_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (path_hash, split), segments in groupby(
            _merge_fragments(batches), itemgetter(0)
        ):
            for block_index, text in enumerate(
                _split_at_commas(map(itemgetter(1), segments), block_bytes)
            ):
                is_first = split == block_index == 0
                # A comma was prepended to every fragment, but the file's first fragment had none to restore.
                text = text[1:] if is_first else text
                _, outside_deltas, quote_parity = find_nesting_changes(
                    text, in_string=False
                )
                _, inside_deltas, _ = find_nesting_changes(text, in_string=True)
                block_key = {
                    "path_hash": path_hash,
                    "split": split,
                    "number": block_index,
                }
                metadata = {
                    "opens_object": is_first and text.lstrip().startswith(b"{"),
                    "size": len(text),
                }
                stats = {
                    "flips": int(quote_parity),
                    "if_outside": outside_deltas.sum(),
                    "if_inside": inside_deltas.sum(),
                }
                yield pa.RecordBatch.from_pylist(
                    [{**block_key, **metadata, **stats, "text": text}]
                )

    sentinels = files.selectExpr(
        "path_hash",
        "-1L AS split",
        "0L AS number",
        "false AS opens_object",
        "0L AS size",
    )
    sentinels = sentinels.selectExpr(
        "*", "0L AS flips", "0L AS if_outside", "0L AS if_inside", "X'' AS text"
    )
    if not (paths := get_escaped_paths(files.filter("length > 0"))):
        return sentinels
    fragments = (
        configure(files.sparkSession)
        .read.text(paths, lineSep=",")
        .selectExpr(
            "xxhash64(url_decode(replace(_metadata.file_path, '+', '%2B'))) AS path_hash",
            "_metadata.file_block_start AS split",
            "concat(X'2C', CAST(value AS BINARY)) AS text",
        )
    )
    return sentinels.union(fragments.mapInArrow(compute_block_stats, _BLOCK_SCHEMA))


def _merge_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bytes]]:
    """Concatenate each batch's consecutive fragments by file split, yielding ``((path_hash, split), text)``."""
    for batch in batches:
        split_keys = np.stack([batch["path_hash"], batch["split"]])
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(split_keys).any(axis=0)) + 1, len(batch)]
        ):
            fragments = pa.ListArray.from_arrays(
                [start, stop], batch["text"].cast(pa.binary())
            )
            yield tuple(split_keys[:, start].tolist()), pc.binary_join(fragments, b"")[
                0
            ].as_py()


def _split_at_commas(segments: Iterable[bytes], min_bytes: int) -> Iterator[bytes]:
    buffer = b""
    for segment in segments:
        buffer, start = buffer + segment, 0
        while (stop := buffer.find(b",", start + min_bytes)) > 0:
            yield buffer[start:stop]
            start = stop
        buffer = buffer[start:]
    yield buffer


def _find_split_points(blocks: DataFrame, join_strategy: str) -> DataFrame:
    """Return each block's split offset (``cut``, if any), starting chunk index (``piece``) and file-level totals."""

    @F.arrow_udf("BIGINT")
    def find_first_split(
        texts: pa.Array, in_string_flags: pa.Array, depths: pa.Array
    ) -> pa.Array:
        split_offsets = []
        for text, in_string, relative_depth in zip(
            texts, in_string_flags.to_pylist(), depths.to_pylist()
        ):
            offsets, deltas, _ = find_nesting_changes(text.as_py(), in_string)
            split_offsets.append(
                next(
                    iter(
                        offsets[
                            (deltas == 0) & (relative_depth + np.cumsum(deltas) == 0)
                        ]
                    ),
                    None,
                )
            )
        return pa.array(split_offsets, pa.int64())

    quote_states = blocks.selectExpr(
        "* EXCEPT (text)",
        f"coalesce(sum(flips) {_PRECEDING_BLOCKS_WINDOW}, 0) % 2 = 1 AS in_string",
        f"any(opens_object) {_FILE_WINDOW} AS is_object",
    )
    depth_expr = f"coalesce(sum(IF(in_string, if_inside, if_outside)) {_PRECEDING_BLOCKS_WINDOW}, 0)"
    relative_depth_expr = (
        f"{depth_expr} - IF(is_object, {_BRACE_WEIGHT + 1}, 1) AS depth"
    )
    parser_states = quote_states.selectExpr(
        *_BLOCK_KEY, "in_string", "is_object", relative_depth_expr
    )
    blocks_with_state = blocks.join(parser_states.hint(join_strategy), _BLOCK_KEY)
    split_points = blocks_with_state.withColumn(
        "cut", find_first_split("text", "in_string", "depth")
    ).selectExpr(
        *_BLOCK_KEY,
        "is_object",
        "size",
        "cut",
        f"count(cut) {_PRECEDING_BLOCKS_WINDOW} AS piece",
        f"count(cut) {_FILE_WINDOW} AS last_piece",
        f"sum(size) {_FILE_WINDOW} AS bytes_read",
    )
    size_check_expr = (
        f"sum(size) OVER (PARTITION BY path_hash, piece) <= {_MAX_CHUNK_BYTES} AS fits"
    )
    return split_points.selectExpr("* EXCEPT (size)", size_check_expr)


def _assemble_chunks(blocks: DataFrame) -> DataFrame:
    head = "substr(text, 1, IF(fits, coalesce(cut, size), 0))"
    tail = "substr(text, cut + 1)"
    segments = blocks.selectExpr(
        "* EXCEPT (piece, fits)",
        f"stack(2, piece, fits, {head}, piece + 1, true, {tail}) AS (piece, fits, half)",
    )
    sorted_segments_expr = "sort_array(collect_list(struct(split, number, CAST(half AS STRING) AS half))).half"
    # The comma at a split point needs a record on both sides. Otherwise the chunk keeps the comma or is left unclosed,
    # so it stays malformed.
    concat_args = r"""IF(is_object, '{"":[', '['), IF(text RLIKE r'^,\s*\]', text, substr(text, 2))"""
    # Spark's text reader drops a file's trailing comma and byte order mark, either of which makes the JSON malformed.
    body_expr = r"""CASE
        WHEN piece = last_piece THEN IF(bytes_read = length, opened, concat(opened, ','))
        WHEN opened RLIKE r'\[\s*+\z' THEN opened
        ELSE concat(opened, IF(is_object, ']}', ']'))
    END"""
    return (
        segments.filter("half IS NOT NULL")
        .repartition(get_shuffle_partition_count(blocks), "path", "piece")
        .groupBy(
            "path",
            "piece",
            *DOCUMENT_COLUMNS,
            "is_object",
            "last_piece",
            "bytes_read",
            "length",
        )
        .agg(
            F.expr(f"array_join({sorted_segments_expr}, '') AS text"),
            F.expr("every(fits) AS fits"),
        )
        .selectExpr("*", f"IF(piece = 0, text, concat({concat_args})) AS opened")
        .selectExpr(*DOCUMENT_COLUMNS, "path", "piece", "fits", f"{body_expr} AS body")
    )
