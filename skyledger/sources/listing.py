"""Recursively list files as a DataFrame, including empty files.

Spark's built-in listing collects every file status on the driver and omits empty files. Here executors list directories
one level at a time. For file systems that only Spark can access, the driver pages through the listing instead.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.operators.frames import empty_frame, get_shuffle_partition_count
from skyledger.session import materialize
from skyledger.sources.folders import exists, qualify_path, walk

# Pickle this module by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = {"path": "STRING", "modified_at": "TIMESTAMP", "length": "BIGINT"}
# Approximate number of files per batch, which limits how many paths are held in memory.
BATCH_FILES = 50_000

_ENTRY = pa.schema({"path": pa.string(), "millis": pa.int64(), "length": pa.int64()})
_LINE = pa.schema({"path": pa.string(), "line": pa.binary()})
# File and directory names that Spark ignores: markers, checksums and in-progress copies.
_HIDDEN = re.compile(r"/(\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(/|$)")


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Return a materialized ``FILE_COLUMNS`` listing of all files at or under ``roots``, skipping missing roots."""
    root_uris = [qualify_path(spark, root) for root in roots if exists(spark, root)]
    listings = (
        _list_on_executors(spark, root_uris)
        if is_executor_accessible(root_uris)
        else _list_on_driver(spark, root_uris)
    )
    file_dfs = (
        df.selectExpr("path", "timestamp_millis(millis) AS modified_at", "length")
        for df in listings
    )
    return reduce(DataFrame.union, file_dfs, empty_frame(spark, FILE_COLUMNS))


def split_into_batches(files: DataFrame) -> Iterator[DataFrame]:
    """Split a listing by path hash into batches of about ``BATCH_FILES`` files."""
    num_batches = -(-files.count() // BATCH_FILES)
    return (
        files.where(f"pmod(xxhash64(path), {num_batches}) = {batch_index}")
        for batch_index in range(num_batches)
    )


def get_escaped_paths(batch_df: DataFrame) -> list[str]:
    """Collect each ``path`` in a batch, escaping glob characters because Spark's readers treat paths as patterns."""
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in batch_df.select("path").collect()
    ]


def is_executor_accessible(uris: Sequence[str]) -> bool:
    """Return whether executors can open all ``uris`` directly, without going through Spark's readers."""
    return all(map(_tasks_reach, uris))


def read_folder_lines(folders: DataFrame) -> DataFrame:
    """Read every non-blank ``line`` under each ``path``. Directories must be small and accessible from executors."""

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (path for batch in batches for path in batch["path"].to_pylist()):
            if lines := list(filter(bytes.strip, _iter_lines(uri))):
                yield pa.record_batch([[uri] * len(lines), lines], _LINE)

    lines_df = folders.select("path").mapInArrow(read_lines, from_arrow_schema(_LINE))
    return lines_df.selectExpr("path", "string(line) AS line")


def _list_on_executors(spark: SparkSession, roots: list[str]) -> Iterator[DataFrame]:
    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return map(
            _to_record_batch,
            batched(chain.from_iterable(map(_entries, paths)), BATCH_FILES),
        )

    pending_df = spark.createDataFrame(pa.table({"path": pa.array(roots, pa.string())}))
    pending_count = len(roots)
    while pending_count:
        partitioned_df = pending_df.repartition(
            min(pending_count, get_shuffle_partition_count(pending_df)), "path"
        )
        entries_df = materialize(
            partitioned_df.mapInArrow(list_children, from_arrow_schema(_ENTRY)),
            "listing",
        )
        yield entries_df.where("length IS NOT NULL")
        pending_df = entries_df.where("length IS NULL")
        pending_count = pending_df.count()


def _list_on_driver(spark: SparkSession, roots: list[str]) -> Iterator[DataFrame]:
    visible = (
        file
        for root in roots
        for file in walk(spark, root)
        if not _HIDDEN.search(file[0].removeprefix(root))
    )
    for page in batched(visible, BATCH_FILES):
        yield materialize(
            spark.createDataFrame(pa.table(_to_record_batch(page))), "listing"
        )


def _entries(address: str) -> Iterator[tuple]:
    """Yield the file at ``address`` or the directory's direct children. Directories have a null mtime and length."""
    fs, path = _resolve_filesystem(address)
    path_info = fs.get_file_info(path)
    for entry in (
        [path_info] if path_info.is_file else fs.get_file_info(FileSelector(path))
    ):
        entry_uri = address if path_info.is_file else f"{address}/{entry.base_name}"
        if not _HIDDEN.match(f"/{entry.base_name}"):
            yield (
                (entry_uri, entry.mtime_ns // 10**6, entry.size)
                if entry.is_file
                else (entry_uri, None, None)
            )


def _iter_lines(address: str) -> Iterator[bytes]:
    """Yield the lines of all files under the directory at ``address``, skipping those that Spark ignores."""
    fs, path = _resolve_filesystem(address)
    for entry in fs.get_file_info(FileSelector(path, recursive=True)):
        if entry.is_file and not _HIDDEN.search(entry.path.removeprefix(path)):
            with fs.open_input_stream(entry.path) as file:
                yield from file.read().splitlines()


def _tasks_reach(address: str) -> bool:
    try:
        fs, path = _resolve_filesystem(address)
        return fs.get_file_info(path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", address), safe="/:@"))


def _to_record_batch(entries: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(list(map(list, zip(*entries))), _ENTRY)
