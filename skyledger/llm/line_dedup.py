"""Deduplicate lines across documents incrementally, using an LSM-style index of line hashes.

A run is a Parquet directory of 128-bit line hashes, bucketed and sorted by hash. Each batch's hashes are checked
against every live run with a sort-merge anti join, without shuffling the run, and the unseen hashes are written as a
new level-0 run. Every ``fan_out`` batches, level 0 is compacted into the single level-1 run; every ``fan_out ** 2``
batches, both are compacted into the level-2 run; and so on. Each batch is therefore joined with a logarithmic number of
runs, and most compactions rewrite only recent hashes.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.rows import DOCUMENT_KEY, pack_row, unpack
from skyledger.operators.frames import (
    with_columns_no_pushdown,
    get_shuffle_partition_count,
)
from skyledger.session import materialize, new_scratch_path
from skyledger.sources.buckets import append_buckets, read_buckets
from skyledger.sources.folders import list_committed_versions, new_version

MIN_KEY_CHARS = 10

_LINES = r"split(coalesce(text, ''), '\n')"
_RUN_SCHEMA = "line_hash BINARY, owner BIGINT"
_RUN_LABEL = re.compile(r"-level(\d+)-buckets(\d+)-([\w.-]*)$")


@dataclass(frozen=True)
class IndexRun:
    """Metadata for a persisted run. A level-0 run holds the hashes of lines first seen in its ``batch``."""

    path: str
    level: int
    buckets: int
    batch: str


@dataclass(frozen=True)
class LineIndex:
    """An index of line hashes, stored as sorted runs in ``folder``. Supports only one writer at a time.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. Only keys of at least
    ``min_key_chars`` code points are deduplicated. New runs get one bucket per shuffle partition; keep that session
    setting constant across batches, or the smaller runs will be shuffled. Runs are immutable and never deleted.
    """

    spark: SparkSession
    folder: str
    fan_out: int = 3
    min_key_chars: int = MIN_KEY_CHARS

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    def add_batch(self, documents: DataFrame, name: str) -> DataFrame:
        """Index a batch and return its rows with deduplicated ``text``, plus ``n_lines`` and ``n_dropped``.

        A key is kept, with all its occurrences, only in the lowest ``doc_id`` of the first batch that contains it.
        Retries are idempotent: adding the same batch under the same ``name`` writes nothing and returns the same rows.

        Null or empty text counts as one empty line and is unchanged; text with every line dropped becomes empty. Rows
        that share an ID, including null, count as one document, and null IDs sort last. The two counts overwrite input
        columns of the same names; all other columns are preserved. Each text is processed in a single task's memory,
        regardless of length. An empty batch returns an empty DataFrame.
        """
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                "a batch name consists of letters, digits, '_', '.' and '-'"
            )
        lines = materialize(self._hashed_lines(documents), "line-hashes")
        batch_run = next(
            (run for run in self.runs() if run.batch == name), None
        ) or self._add_run(lines, name)
        # Include the owner in the join key to avoid skew from lines shared by many documents.
        line_owners = self._read(batch_run).selectExpr(
            "line_hash", "struct(owner AS doc_id) AS holder"
        )
        dropped_lines = (
            lines.withColumn(
                "holder",
                F.struct(F.col("document.doc_id").cast("bigint").alias("doc_id")),
            )
            .join(line_owners, ["line_hash", "holder"], "left_anti")
            .groupBy("document")
            .agg(F.collect_set("line_no").alias("dropped"))
        )
        return _remove_lines(documents, dropped_lines)

    def runs(self) -> list[IndexRun]:
        """Return all committed runs, oldest first."""
        matches = (
            (path, _RUN_LABEL.search(path))
            for path in list_committed_versions(self.spark, self.folder)
        )
        return [
            IndexRun(path, int(match[1]), int(match[2]), match[3])
            for path, match in matches
        ]

    def live_runs(self) -> list[IndexRun]:
        """Return the runs that together contain every hash exactly once.

        A compacted run supersedes all earlier runs at or below its level.
        """
        live: list[IndexRun] = []
        for run in self.runs():
            live = [
                *(older for older in live if run.level == 0 or older.level > run.level),
                run,
            ]
        return live

    def compact(self) -> None:
        """If level 0 is full, merge it and all other full levels into the next level."""
        live = self.live_runs()
        if sum(run.level == 0 for run in live) < self.fan_out:
            return
        n_batches, level = sum(run.level == 0 for run in self.runs()), 1
        while n_batches % self.fan_out ** (level + 1) == 0:
            level += 1
        self._write(
            reduce(
                DataFrame.union, (self._read(run) for run in live if run.level <= level)
            ),
            level,
            "",
        )

    def _hashed_lines(self, documents: DataFrame) -> DataFrame:
        keyed = documents.selectExpr(f"{DOCUMENT_KEY} AS document", "text")
        lines = keyed.selectExpr(
            "document", f"posexplode_outer({_LINES}) AS (line_no, line)"
        )
        stripped = with_columns_no_pushdown(
            lines, stripped=r"btrim(line, ' \t\n\u000B\u000C\r')"
        )
        dedup_key = F.translate(
            "stripped", string.ascii_uppercase, string.ascii_lowercase
        )
        eligible_lines = stripped.filter(F.length("stripped") >= self.min_key_chars)
        return eligible_lines.select(
            "document", "line_no", F.unhex(F.md5(dedup_key)).alias("line_hash")
        )

    def _add_run(self, lines: DataFrame, name: str) -> IndexRun:
        self.compact()
        new_hashes = lines.groupBy("line_hash").agg(
            F.min("document.doc_id").cast("bigint").alias("owner")
        )
        for run in self.live_runs():
            new_hashes = new_hashes.join(
                self._read(run).hint("merge"), "line_hash", "left_anti"
            )
        return self._write(new_hashes, 0, name)

    def _write(self, hashes: DataFrame, level: int, batch_name: str) -> IndexRun:
        n_buckets = get_shuffle_partition_count(hashes)
        with new_version(
            self.spark, self.folder, f"level{level}-buckets{n_buckets}-{batch_name}"
        ) as path:
            append_buckets(hashes, path, ["line_hash"], n_buckets)
        return IndexRun(path, level, n_buckets, batch_name)

    def _read(self, run: IndexRun) -> DataFrame:
        # Without this setting, Spark would re-sort every run for the sort-merge join.
        self.spark.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
        return read_buckets(
            self.spark, run.path, _RUN_SCHEMA, ["line_hash"], run.buckets
        )


def deduplicate_lines(
    documents: DataFrame, index: LineIndex | None = None, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across a corpus by adding it to an empty ``index`` in ``batches`` ranges of IDs.

    The default index is created in the scratch directory. Ranges are processed in ascending order, so each duplicate
    line is kept in the lowest ``doc_id`` that contains it, regardless of the range boundaries. See
    :meth:`LineIndex.add_batch` for the output and edge cases. More batches can be added to the same index later.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id")
    index = index or LineIndex(spark, new_scratch_path(spark, "line-runs"))
    if batches < 1 or index.runs():
        raise ValueError("batches must be at least 1 and the index empty")
    fractions = F.lit([i / batches for i in range(1, batches + 1)])
    quantiles = documents.agg(F.percentile_approx(doc_id, fractions)).first()[0] or []
    boundaries = sorted(set(quantiles[:-1]))
    is_before = [
        F.lit(False),
        *(doc_id.isNotNull() & (doc_id <= boundary) for boundary in boundaries),
        F.lit(True),
    ]
    deduplicated_batches = [
        index.add_batch(documents.filter(~before_start & before_end), f"range{i}")
        for i, (before_start, before_end) in enumerate(pairwise(is_before))
    ]
    return reduce(DataFrame.union, deduplicated_batches)


def _remove_lines(documents: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    joined = pack_row(documents, "n_lines", "n_dropped", document=DOCUMENT_KEY).join(
        dropped_lines, "document", "left"
    )
    cleaned_text = r"array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), no -> lines[no]), '\n')"
    cleaned = with_columns_no_pushdown(
        joined.select("row", "row.text", "dropped"), lines=_LINES
    ).select(
        F.col("row")
        .withField("text", F.expr(f"IF(dropped IS NULL, text, {cleaned_text})"))
        .alias("row"),
        F.expr("CAST(size(lines) AS BIGINT) AS n_lines"),
        F.expr("CAST(coalesce(array_size(dropped), 0) AS BIGINT) AS n_dropped"),
    )
    return unpack(cleaned, "n_lines", "n_dropped")
