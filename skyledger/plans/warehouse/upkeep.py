"""Storage maintenance for star schemas: compact small files and find directories that are no longer referenced.

This module deletes nothing. Expirable directories can be removed individually or in any combination, once all readers
that started before they were replaced have finished.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.star import Star
from skyledger.sources.folders import qualify_path
from skyledger.sources.ledger import get_star_ledger
from skyledger.sources.listing import list_files
from skyledger.sources.stored import InsertOnlyTable, MergeTable

_FOLDER_SCHEMA = pa.schema(
    {"table_name": pa.string(), "folder": pa.string(), "is_live": pa.bool_()}
)
# Under a star's root, each file belongs to a table directory or to one of its numbered version subdirectories.
_OWNING_FOLDER_PATTERN = r"^/[^/]+(/[0-9]+-[^/]+(?=/))?"


def compact(star: Star) -> list[str]:
    """Compact the star's tables and its ledger of loaded files, and return all expirable directories."""
    star.compact()
    _ledger(star).compact()
    return expirable(star)


def expirable(star: Star) -> list[str]:
    """Return the directories superseded by a compaction or merge, or left behind by interrupted writes."""
    return [
        folder
        for table in _get_star_tables(star).values()
        for folder in table.expirable()
    ]


def storage(star: Star) -> DataFrame:
    """Return the count and total bytes of live and expirable data files per ``table_name``."""
    spark = star.spark
    root = qualify_path(star.spark, f"{star.warehouse}/{star.schema.name}")
    folders = [
        {
            "table_name": name,
            "folder": qualify_path(spark, folder).removeprefix(root),
            "is_live": is_live,
        }
        for name, table in _get_star_tables(star).items()
        for is_live, paths in (
            (True, table.live_versions() or [table.path]),
            (False, table.expirable()),
        )
        for folder in paths
    ]
    files = list_files(spark, [root + entry["folder"] for entry in folders])
    folder_col = F.regexp_extract(
        F.substr("path", F.lit(len(root) + 1)), _OWNING_FOLDER_PATTERN, 0
    ).alias("folder")
    folder_sizes = files.groupBy(folder_col).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    agg_exprs = (
        F.expr(
            f"coalesce(sum({metric}) FILTER (WHERE {condition}), 0) AS {state}_{metric}"
        )
        for state, condition in (("live", "is_live"), ("expirable", "NOT is_live"))
        for metric in ("files", "bytes")
    )
    folders_df = spark.createDataFrame(pa.Table.from_pylist(folders, _FOLDER_SCHEMA))
    return (
        folders_df.join(folder_sizes, "folder", "left")
        .groupBy("table_name")
        .agg(*agg_exprs)
    )


def compare_tables(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and ``rows_changed`` (rows on only one side) per ``table_name``.

    Rows are compared on all columns with null-safe equality, and duplicates are counted.
    """

    def compare_table(name: str) -> DataFrame:
        old = before[name]
        new = after[name].select(*before[name].columns)
        unioned = old.selectExpr("struct(*) AS row", "1 AS old", "0 AS new").union(
            new.selectExpr("struct(*)", "0", "1")
        )
        row_counts = unioned.groupBy("row").agg(
            F.sum("old").alias("old"), F.sum("new").alias("new")
        )
        metrics = {
            "rows_before": "old",
            "rows_after": "new",
            "rows_changed": "abs(old - new)",
        }
        agg_exprs = (
            f"coalesce(sum({expr}), 0) AS {metric}" for metric, expr in metrics.items()
        )
        return row_counts.selectExpr(f"'{name}' AS table_name", *agg_exprs)

    return reduce(DataFrame.union, map(compare_table, before))


def _ledger(star: Star) -> InsertOnlyTable:
    return get_star_ledger(star.spark, star.warehouse, star.schema.name).loaded


def _get_star_tables(star: Star) -> dict[str, InsertOnlyTable | MergeTable]:
    return {**star.stored_tables(), "loaded_files": _ledger(star)}
