"""Keyed Parquet tables with idempotent writes, so any load can be retried after a failure.

Write cost scales with the batch size rather than the table size: ``InsertOnlyTable`` reads only the existing keys near
those in the batch, and ``MergeTable`` reads none. Each table supports one writer at a time. This module never deletes
or overwrites a file.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import (
    to_select_exprs,
    empty_frame,
    get_shuffle_partition_count,
    to_ddl,
)
from skyledger.operators.joins import fits_broadcast, prefilter_history
from skyledger.sources.buckets import (
    append_buckets,
    write_bucket_count,
    read_buckets,
    read_bucket_count,
)
from skyledger.sources.folders import (
    list_committed_versions,
    exists,
    new_version,
    isolated_staging_options,
    list_all_versions,
    get_size_bytes,
)

# A table starts with one bucket per shuffle partition. A full compaction uses one bucket per BUCKET_BYTES if that gives
# more buckets, capped at Spark's limit.
BUCKET_BYTES, _MAX_BUCKETS = 128 * 2**20, 100_000

_MAX_LISTED_PERIODS = 10_000
# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A batch's locality values are covered by at most _MAX_RANGES ranges, unless there are too many values to collect.
_MAX_RANGES, _MAX_LISTED_LOCALITIES = 256, 2**20
# Parquet skips whole pages, so the page size sets the minimum read for a single key lookup.
_ROWS_PER_PAGE = 1024


@dataclass(frozen=True)
class _TypedTable:
    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    key: Sequence[str]

    def _conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        cast_exprs = {
            name: f"CAST(`{name}` AS {data_type})"
            for name, data_type in self.columns.items()
        }
        return rows.selectExpr(*to_select_exprs(cast_exprs), *extra_exprs)

    def _scan(
        self, paths: Sequence[str], base_path: str | None = None, **extra_columns: str
    ) -> DataFrame:
        columns = {**self.columns, **extra_columns}
        if not paths:
            return empty_frame(self.spark, columns)
        return self.spark.read.load(
            list(paths),
            "parquet",
            to_ddl(columns),
            **({"basePath": base_path} if base_path else {}),
        )


@dataclass(frozen=True)
class InsertOnlyTable(_TypedTable):
    """A Parquet table that inserts a row only if its non-null key does not already exist.

    Both options let a write avoid a full table scan, and both must be determined by the key. ``partition`` names a
    calendar period column; only the partitions that a write touches are listed and read. ``locality`` is a BIGINT
    expression over the input rows whose values are clustered within a batch. Files are sorted by it, so Parquet's
    page-level min/max statistics can skip the pages that cannot contain a key.
    """

    partition: str | None = None
    locality: str | None = None

    def location(self) -> str:
        """Return the current data directory, which is ``path`` until the table is compacted."""
        return [
            self.path,
            *list_committed_versions(self.spark, f"{self.path}-compacted"),
        ][-1]

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return exists(self.spark, self.location())

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table has not been written yet."""
        return self._read(self.location()).drop("locality")

    def read_periods_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to, or the whole table if there are too many to list."""
        return self._periods_of(rows).drop("locality")

    def absent(self, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key and drop existing keys. Rows with the same key must be interchangeable."""
        rows = self._conform(
            rows, *to_select_exprs(self._locality(f"CAST({self.locality} AS BIGINT)"))
        )
        deduplicated = rows.dropDuplicates(list(self.key))
        if not self.exists():
            return deduplicated
        existing = self._periods_of(rows)
        if self.locality and not fits_broadcast(existing):
            existing = existing.filter(_build_range_predicate(rows))
        return deduplicated.join(
            prefilter_history(existing.select(*self.key), rows, self.key),
            list(self.key),
            "left_anti",
        )

    def upsert(self, rows: DataFrame) -> int:
        """Append the rows with new keys (see :meth:`absent`) and return the number inserted."""
        new_rows = self.absent(rows)
        observation = Observation()
        if self.partition:
            # Rebalancing splits a large partition across many tasks and writes a small one as a single file.
            new_rows = new_rows.hint("rebalance", self.partition)
        elif self.locality:
            new_rows = new_rows.repartitionByRange("locality", *self.key)
        # Count rows after the last shuffle, where a retried task is counted only once.
        self._append(
            new_rows.observe(observation, F.count("*").alias("rows")), self.location()
        )
        return observation.get["rows"]

    def compact(self) -> list[str]:
        """Compact the table into fewer files and return the superseded directories, which can be expired.

        The compacted copy is committed only after its checksum matches the original.
        """
        superseded = self.location()
        if not self.exists():
            return []
        with new_version(self.spark, f"{self.path}-compacted") as path:
            self._append(
                self._read(superseded).repartitionByRange(
                    *self._file_order(), *self.key
                ),
                path,
            )
            if checksum(self._read(path)) != checksum(self._read(superseded)):
                raise RuntimeError(f"{superseded} changed while it was being compacted")
        return [superseded]

    def live_versions(self) -> list[str]:
        """Return the current data directory as a single-element list."""
        return [self.location()]

    def expirable(self) -> list[str]:
        """Return directories superseded or left incomplete by compaction, excluding possible in-progress writes."""
        if (live_path := self.location()) == self.path:
            return []
        older_versions = [
            path
            for path in list_all_versions(self.spark, f"{self.path}-compacted")
            if path < live_path
        ]
        return (
            [self.path, *older_versions]
            if exists(self.spark, self.path)
            else older_versions
        )

    def _locality(self, value: str) -> dict[str, str]:
        return {"locality": value} if self.locality else {}

    def _file_order(self) -> list[str]:
        return [name for name in (self.partition, self.locality and "locality") if name]

    def _read(self, table_dir: str) -> DataFrame:
        return self._scan(
            [table_dir] if exists(self.spark, table_dir) else [],
            **self._locality("BIGINT"),
        )

    def _periods_of(self, rows: DataFrame) -> DataFrame:
        """Read matching partitions by explicit path. With a filter, Spark would first list every file in the table."""
        table_dir = self.location()
        if self.partition is None:
            return self._read(table_dir)
        partition_col = (
            F.col(self.partition).cast(self.columns[self.partition]).cast("string")
        )
        partitions = rows.select(partition_col).distinct().take(_MAX_LISTED_PERIODS)
        if len(partitions) == _MAX_LISTED_PERIODS:
            return self._read(table_dir)
        paths = sorted(
            f"{table_dir}/{self.partition}={quote(value or _NULL_PARTITION, safe=' +')}"
            for (value,) in partitions
        )
        return self._scan(
            [path for path in paths if exists(self.spark, path)],
            table_dir,
            **self._locality("BIGINT"),
        )

    def _append(self, rows: DataFrame, table_dir: str) -> None:
        options = isolated_staging_options()
        if self.locality:
            rows = rows.sortWithinPartitions(*self._file_order())
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        rows.write.options(**options).parquet(
            table_dir, mode="append", partitionBy=self.partition
        )


@dataclass(frozen=True)
class MergeTable(_TypedTable):
    """A merge-on-read table. Each write stores only its own batch, and reads merge the batches by key.

    ``rules`` maps each non-key column to an aggregate expression, such as ``max_by(url, arrival)``. Aggregates must be
    order-independent and idempotent so that late and replayed batches are safe. ``batch_rules`` override individual
    rules within a batch. All versions of a ``bucketed`` table use the same bucketing, so neither the merge nor a join
    on the key shuffles it.

    A write that finds more than ``compact_after`` versions also compacts the newest ones, back to the oldest version
    that is no larger than all later ones combined. A row is therefore rewritten only when its version doubles in size.
    """

    rules: Mapping[str, str]
    compact_after: int = 16
    bucketed: bool = False
    batch_rules: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._read(self.live_versions())

    def upsert(self, rows: DataFrame) -> None:
        """Merge ``rows`` into the table. The input may contain duplicate keys."""
        versions = self.live_versions()
        self._write(
            self._fold(self._conform(rows), {**self.rules, **self.batch_rules}),
            versions,
            [],
        )
        if len(versions) > self.compact_after:
            sizes = [
                get_size_bytes(self.spark, version) for version in self.live_versions()
            ]
            self._merge_from(
                next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes),
                )
            )

    def compact(self) -> list[str]:
        """Compact all live versions into one and return the superseded directories, which can be expired.

        The compacted version is committed only after its checksum matches the current table.
        """
        return self._merge_from(0, verify=True)

    def live_versions(self) -> list[str]:
        """Return the versions that have not been superseded, oldest first. Other directories may be expired."""
        live_paths = []
        for path in list_committed_versions(self.spark, self.path):
            label = path.rpartition("-")[2]
            num_retained = (
                0
                if label == "full"
                else (
                    len(live_paths)
                    if label == "changes"
                    else int(label.removeprefix("after"))
                )
            )
            live_paths = [*live_paths[:num_retained], path]
        return live_paths

    def expirable(self) -> list[str]:
        """Return superseded or incomplete versions, excluding possible in-progress writes."""
        live_paths = self.live_versions()
        older_versions = (
            path
            for path in list_all_versions(self.spark, self.path)
            if live_paths and path < live_paths[-1]
        )
        return [path for path in older_versions if path not in live_paths]

    def _merge_from(self, start: int, verify: bool = False) -> list[str]:
        versions = self.live_versions()
        if len(versions) - start < 2:
            return []
        self._write(
            self._read(versions[start:]), versions[:start], versions[start:], verify
        )
        return versions[start:]

    def _write(
        self,
        rows: DataFrame,
        retained: Sequence[str],
        superseded: Sequence[str],
        verify: bool = False,
    ) -> None:
        label = (
            "full"
            if not retained
            else f"after{len(retained)}" if superseded else "changes"
        )
        with new_version(self.spark, self.path, label) as path:
            if num_buckets := self.bucketed and self._buckets(
                rows, retained, superseded
            ):
                write_bucket_count(self.spark, path, num_buckets)
                append_buckets(rows, path, self.key, num_buckets)
            else:
                rows.write.parquet(path)
            if verify and checksum(self._scan([path])) != checksum(self.read()):
                raise RuntimeError(f"{self.path} changed while it was being compacted")

    def _buckets(
        self, rows: DataFrame, retained: Sequence[str], superseded: Sequence[str]
    ) -> int | None:
        if retained:
            return read_bucket_count(self.spark, retained[0])
        total_bytes = sum(get_size_bytes(self.spark, version) for version in superseded)
        return min(
            max(
                math.ceil(total_bytes / BUCKET_BYTES), get_shuffle_partition_count(rows)
            ),
            _MAX_BUCKETS,
        )

    def _read(self, versions: Sequence[str]) -> DataFrame:
        rows = self._scan(versions)
        if (
            versions
            and not fits_broadcast(rows)
            and (num_buckets := read_bucket_count(self.spark, versions[0]))
        ):
            dir_names = ",".join(version.rpartition("/")[2] for version in versions)
            rows = read_buckets(
                self.spark,
                f"{self.path}/{{{dir_names}}}",
                to_ddl(self.columns),
                self.key,
                num_buckets,
            )
        return self._fold(rows, self.rules) if len(versions) > 1 else rows

    def _fold(self, rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
        return (
            rows.groupBy(*self.key)
            .agg(*map(F.expr, to_select_exprs(rules)))
            .selectExpr(*self.columns)
        )


def checksum(rows: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in rows.columns)
    return rows.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38)))"
    ).first()


def _build_range_predicate(rows: DataFrame) -> str:
    """Build a SQL predicate that matches every ``locality`` in ``rows`` and excludes the widest gaps between them."""
    localities = (
        rows.select("locality")
        .dropna()
        .distinct()
        .limit(_MAX_LISTED_LOCALITIES)
        .toArrow()
    )
    if localities.num_rows == _MAX_LISTED_LOCALITIES:
        return "true"
    values = np.sort(localities["locality"].to_numpy())
    gaps = np.diff(values).view(np.uint64)
    widest_indices = np.argsort(gaps)[1 - _MAX_RANGES :]
    groups = (
        np.split(values, np.sort(widest_indices[gaps[widest_indices] > 1]) + 1)
        if len(values)
        else []
    )
    return " OR ".join(
        [
            "locality IS NULL",
            *(
                f"locality >= {group[0]} AND locality <= {group[-1]}"
                for group in groups
            ),
        ]
    )
