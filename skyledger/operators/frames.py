"""DataFrame helpers for named projections, predicate pushdown barriers and repartitioning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum split size for file scans (the default of spark.sql.files.openCostInBytes).
_MIN_SPLIT_BYTES = 4 * 2**20
# Raw text expands when parsed, so the target size per task is lower than for a stored table.
_PARSED_BYTES_PER_TASK = 16 * 2**20


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert ``{name: expression}`` to aliased ``selectExpr`` arguments."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def named_struct(expressions: Mapping[str, str]) -> str:
    """Convert ``{name: expression}`` to a ``named_struct`` SQL expression."""
    return (
        "named_struct("
        + ", ".join(
            f"'{name}', {expression}" for name, expression in expressions.items()
        )
        + ")"
    )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert ``{name: type}`` to a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a DataFrame with the given ``{name: type}`` columns that the optimizer knows is empty."""
    null_exprs = {
        name: f"CAST(NULL AS {data_type})" for name, data_type in columns.items()
    }
    return spark.range(1).selectExpr(*to_select_exprs(null_exprs)).limit(0)


def with_columns_no_pushdown(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns and block pushdown of downstream filters on them.

    Catalyst pushes a filter below a projection by inlining the expression, which would parse a document once per
    predicate. Filters on a generator's output are not pushed down, so the columns come from a single-row generator.
    """
    return df.selectExpr("*", f"inline(array({named_struct(expressions)}))")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate without running a job. For a stored table it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores for expensive per-row work. Skip large or streaming inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= num_cores * _MIN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores)


def repartition_for_parsing(df: DataFrame, num_files: int) -> DataFrame:
    """Repartition input read from ``num_files`` files by size, before it is parsed and cached.

    Spark packs only a few dozen files into a partition, however small they are, and every job on the cached data
    would inherit that partition count.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= num_files * _MIN_SPLIT_BYTES:
        return repartition_if_small(df)
    return repartition_by_size(df, size_bytes)


def repartition_by_size(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition rows representing ``size_bytes`` of raw text for parsing, with at least one partition per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * (size_bytes // (num_cores * _PARSED_BYTES_PER_TASK) + 1)
    )


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-bound stages, which Spark should not coalesce based on data size."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
