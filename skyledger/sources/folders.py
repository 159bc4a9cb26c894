"""Helpers for directories and their numbered versions on any Hadoop-compatible file system."""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_COMMITTED"
_VERSION_DIGITS = 10


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def walk(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    """Lazily yield the path, modification time in milliseconds and length of each file at or under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile():
            yield status.getPath().toString(), status.getModificationTime(), status.getLen()
        else:
            yield from walk(spark, status.getPath().toString())


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the committed versions in ``folder``, oldest first."""
    return [
        marker.rpartition("/")[0]
        for marker in glob(spark, f"{folder}/[0-9]*/{_COMMIT_MARKER}")
    ]


def list_all_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions in ``folder``, including uncommitted ones, oldest first."""
    return glob(spark, f"{folder}/{'[0-9]' * _VERSION_DIGITS}-*")


def is_committed(spark: SparkSession, version_path: str) -> bool:
    """Return whether the version at ``version_path`` has a commit marker."""
    return exists(spark, f"{version_path}/{_COMMIT_MARKER}")


def get_latest_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version in ``folder``."""
    versions = list_committed_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"{folder} holds no finished version")
    return versions[-1]


@contextmanager
def new_version(spark: SparkSession, folder: str, label: str = "full") -> Iterator[str]:
    """Yield the path of the next version, and commit it for readers only if the ``with`` block succeeds.

    Nothing is overwritten, so a failed write leaves the previous version readable. Assumes one writer per directory.
    """
    version_names = [
        path.rpartition("/")[2] for path in list_all_versions(spark, folder)
    ]
    next_version = int(version_names[-1][:_VERSION_DIGITS]) + 1 if version_names else 0
    path = f"{folder}/{next_version:0{_VERSION_DIGITS}d}-{label}"
    yield path
    create_marker(spark, f"{path}/{_COMMIT_MARKER}")


def create_marker(spark: SparkSession, path: str, note: str = "") -> None:
    """Create a marker file, optionally containing a short ``note``. Fails if the file already exists."""
    fs, marker_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(marker_path, False)) as stream:
        stream.write(note.encode())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file."""
    fs, marker_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(marker_path)) as stream:
        return stream.readAllBytes().decode()


def isolated_staging_options() -> dict[str, int]:
    """Return write options that give an append its own staging directory.

    By default, writes share a staging directory, so a commit would also publish files left by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": secrets.randbits(31)}


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version in ``folder`` and read it back."""
    spark = df.sparkSession
    with new_version(spark, folder) as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
