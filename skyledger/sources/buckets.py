"""Parquet directories that are hash-bucketed and sorted by a key, so joins on that key can avoid a shuffle.

Spark stores bucketing metadata in its catalog. Here the directory is the table, and a catalog entry is registered only
temporarily, while Spark plans the read or write. The table is external, so dropping it does not delete any files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.folders import (
    create_marker,
    glob,
    isolated_staging_options,
    qualify_path,
)


def write_bucket_count(spark: SparkSession, path: str, buckets: int) -> None:
    """Record the bucket count of a new directory in a marker file."""
    create_marker(spark, f"{path}/_BUCKETS_{buckets}")


def read_bucket_count(spark: SparkSession, path: str) -> int | None:
    """Return the bucket count recorded by :func:`write_bucket_count`, or ``None`` if there is no marker."""
    return next(
        (
            int(marker.rpartition("_")[2])
            for marker in glob(spark, f"{path}/_BUCKETS_*")
        ),
        None,
    )


def append_buckets(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Append at most one sorted file per bucket. All writes to ``path`` must use the same key and bucket count."""
    spark = df.sparkSession
    with _temporary_bucketed_table(
        spark, path, df.schema.toDDL().replace(" NOT NULL", ""), key, buckets
    ) as table_name:
        df.repartition(buckets, *key).write.insertInto(table_name)


def read_buckets(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read data written by :func:`append_buckets` with the same ``key`` and ``buckets``."""
    with _temporary_bucketed_table(spark, path, schema, key, buckets) as table_name:
        return spark.table(table_name)


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int
) -> Iterator[str]:
    table_name = f"buckets_{uuid.uuid4().hex}"
    key_columns = ", ".join(key)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    options = ", ".join(
        f"'{option}' '{value}'" for option, value in isolated_staging_options().items()
    )
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS ({options})"
        f" CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
