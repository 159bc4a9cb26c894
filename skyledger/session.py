"""SparkSession configuration, the shared scratch directory, and helpers for running multiple Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Required for correct results: all timestamps are UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

# Tuning settings that do not affect results. Some can only be set at session startup.
STARTUP_SETTINGS = {
    # Skip capturing a Python call site for each expression when building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache generated code across batches, and keep methods below the JVM's JIT compilation size limit.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # An input row can hold an entire snapshot or document, so use a smaller batch size than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Let sort-merge joins skip the sort when each bucket is a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Clean up checkpoint files once no plan references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# By default Spark runs one listing task per path, up to 10,000, and the task overhead far exceeds the listing time.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session and, if unset, scale file listing parallelism to its cores."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if spark.conf.get(_LISTING_TASKS, None) is None:
        spark.conf.set(
            _LISTING_TASKS,
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return spark


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without that setting gets a temporary folder; a cluster must name one.
    """
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint loop state to truncate its lineage. Unlike a table, Spark cleans it up once it is unreferenced."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory to the scratch root unless one is already configured."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))


def materialize(
    frame: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` to the scratch directory and read it back, so it is computed once and survives executor loss."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly, because concurrent actions would otherwise each compute it on different executors.
    """
    frame.persist()
    try:
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and wait for all. Raise the first failure in submission order."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
