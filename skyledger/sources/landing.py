"""Landing zone of partitioned JSON snapshots, each of which a rerun can replace without affecting the others.

A snapshot is a partition directory of JSON Lines files. Unlike a single pretty-printed document, it can be written and
read in parallel.

Each collector run writes its snapshots and their manifest to a new versioned directory, a *publication*, which becomes
visible only once committed. For each partition, the snapshot from the latest publication is the current one. A failed
run therefore leaves earlier snapshots readable, and the manifests serve as a change log.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.arrival import last_per_key
from skyledger.operators.frames import (
    to_select_exprs,
    empty_frame,
    get_shuffle_partition_count,
    repartition_by_size,
    repartition_for_parsing,
    to_ddl,
)
from skyledger.sources.folders import list_committed_versions, new_version, qualify_path
from skyledger.sources.json_folders import write_json_folders
from skyledger.sources.listing import (
    FILE_COLUMNS,
    read_folder_lines,
    is_executor_accessible,
    get_escaped_paths,
)

_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_READ_OPTIONS = {
    "timestampFormat": _TIME_FORMAT,
    "mode": "FAILFAST",
    "maxStringLen": str(2**31 - 1),
}
# Snapshots up to this size are read by a single task. Larger ones use Spark's reader, which splits them.
_SMALL_SNAPSHOT_BYTES = 2**20

# Extracts the collector and partition from a snapshot's ``path``, giving a key that is stable across publications.
SNAPSHOT_NAME_EXPR = "regexp_replace(path, '.*/([^/]*)/[^/]*/snapshots/', '$1/')"


@dataclass(frozen=True)
class SnapshotKind:
    """The layout of one collector's snapshots: subdirectory, partition columns and data columns.

    ``name_columns`` are the partition columns. The first must be a date, or a string that starts with one.
    """

    sub_folder: str
    name_columns: Mapping[str, str]
    line_columns: Mapping[str, str]

    def write(
        self, lines: DataFrame, landing: str, part: str = "0", **totals: str
    ) -> dict[str, int]:
        """Replace the snapshots present in ``lines``. Return the row count and the sum of each ``totals`` expression.

        Within a snapshot, rows with the same ``part`` value go to one file, so ``part`` should limit the rows per file.
        """
        partitioned_df = lines.repartition(
            get_shuffle_partition_count(lines),
            *self.name_columns,
            F.expr(f"CAST({part} AS BIGINT)"),
        )
        metrics = {
            "lines": "count(*)",
            **{name: f"coalesce(sum({expr}), 0)" for name, expr in totals.items()},
        }
        observation = Observation()
        observed_df = partitioned_df.observe(
            observation, *map(F.expr, to_select_exprs(metrics))
        )
        # The random label prevents path collisions between collectors that start concurrently.
        with new_version(
            lines.sparkSession, f"{landing}/{self.sub_folder}", secrets.token_hex(4)
        ) as publication:
            output_df = observed_df.selectExpr(*self.line_columns, *self.name_columns)
            write_json_folders(
                output_df,
                f"{publication}/snapshots",
                [*self.name_columns],
                timestampFormat=_TIME_FORMAT,
            )
            self._manifest(lines.sparkSession, publication).write.parquet(
                f"{publication}/manifest"
            )
        return observation.get

    def publications(self, spark: SparkSession, landing: str) -> list[str]:
        """Return the names of this collector's committed publications, oldest first."""
        return [
            path.rpartition("/")[2]
            for path in list_committed_versions(spark, f"{landing}/{self.sub_folder}")
        ]

    def latest_folders(
        self, spark: SparkSession, landing: str, publications: Sequence[str]
    ) -> DataFrame:
        """Return ``path``, ``modified_at`` and ``length`` for each snapshot's latest directory in ``publications``."""
        root = qualify_path(spark, f"{landing}/{self.sub_folder}")
        manifests = spark.read.schema(to_ddl(FILE_COLUMNS)).parquet(
            *(f"{root}/{n}/manifest" for n in publications)
        )
        qualified_df = manifests.withColumn("path", F.concat(F.lit(root), "path"))
        return last_per_key(
            qualified_df.withColumn("name", F.expr(SNAPSHOT_NAME_EXPR)),
            ["name"],
            "path",
        ).drop("name")

    def superseded(self, spark: SparkSession, landing: str) -> list[str]:
        """Return the paths of publications that contain no current snapshot and can be expired."""
        if not (publications := self.publications(spark, landing)):
            return []
        publication_expr = f"split_part(path, '/', {-len(self.name_columns) - 2})"
        current = (
            self.latest_folders(spark, landing, publications)
            .selectExpr(publication_expr)
            .distinct()
            .collect()
        )
        return [
            f"{landing}/{self.sub_folder}/{name}"
            for name in sorted({*publications} - {n for (n,) in current})
        ]

    def read(
        self, spark: SparkSession, landing: str, since: date | None = None
    ) -> DataFrame:
        """Read the current snapshots with their partition columns, optionally only those dated ``since`` or later."""
        if not (publications := self.publications(spark, landing)):
            return self.read_paths(spark, [])
        date_expr = _extract_partition_value("path", next(iter(self.name_columns)))
        folders = self.latest_folders(spark, landing, publications).filter(
            f"{date_expr} >= '{since or ''}'"
        )
        return self.read_paths(spark, get_escaped_paths(folders))

    def read_folders(self, folders: DataFrame) -> DataFrame:
        """Read a materialized batch from :meth:`latest_folders` with its partition columns, repartitioned by size.

        Executors list and read small snapshots directly where possible. Spark's reader takes longer to open such a file
        than to parse it, and while its rows are cached, every write in the session iterates over all its input paths.
        """
        spark = folders.sparkSession
        is_small = F.col("length") <= _SMALL_SNAPSHOT_BYTES
        small_bytes, sample_path = (
            folders.filter(is_small).selectExpr("sum(length)", "min(path)").first()
        )
        can_read_directly = sample_path is not None and is_executor_accessible(
            [sample_path]
        )
        paths = get_escaped_paths(
            folders.filter(~is_small) if can_read_directly else folders
        )
        spark_reader_df = repartition_for_parsing(
            self.read_paths(spark, paths), len(paths)
        )
        if not can_read_directly:
            return spark_reader_df
        lines = read_folder_lines(
            repartition_by_size(folders.filter(is_small), small_bytes)
        )
        parsed_cols = F.inline(
            F.array(F.from_json("line", to_ddl(self.line_columns), _READ_OPTIONS))
        )
        small_df = lines.select(parsed_cols, *map(F.expr, self._names("path")))
        return small_df.union(spark_reader_df) if paths else small_df

    def read_paths(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the given snapshot directories of this collector, including their partition columns."""
        if not paths:
            return empty_frame(spark, {**self.line_columns, **self.name_columns})
        reader = spark.read.schema(to_ddl(self.line_columns)).options(
            recursiveFileLookup=True, **_READ_OPTIONS
        )
        return reader.json(paths).selectExpr("*", *self._names("_metadata.file_path"))

    def _names(self, path_col: str) -> list[str]:
        """Return select expressions that extract the partition columns from ``path_col``."""
        fields = self.name_columns.items()
        return to_select_exprs(
            {
                name: f"try_cast({_extract_partition_value(path_col, name)} AS {dtype})"
                for name, dtype in fields
            }
        )

    def _manifest(self, spark: SparkSession, publication: str) -> DataFrame:
        """Build one manifest row per snapshot. Paths start at the publication, so the landing zone can be moved."""
        files = spark.read.load(
            f"{publication}/snapshots", "binaryFile", recursiveFileLookup=True
        )
        folder_expr = f"regexp_extract(path, '((?:/[^/]*){{{len(self.name_columns) + 2}}})/[^/]*$', 1) AS path"
        aggregates = F.max("modificationTime").alias("modified_at"), F.sum(
            "length"
        ).alias("length")
        return (
            files.coalesce(spark.sparkContext.defaultParallelism)
            .groupBy(F.expr(folder_expr))
            .agg(*aggregates)
        )


def _extract_partition_value(path_col: str, partition_col: str) -> str:
    return f"regexp_extract({path_col}, '.*/{partition_col}=([^/]*)', 1)"
