"""Write rows as JSON Lines to a large number of small partition directories.

On a mounted file system, Hadoop without its native library spawns a ``chmod`` process for every directory, file and
checksum, and the driver then moves the directories sequentially. To avoid this, tasks write directly to such mounts.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.folders import qualify_path

# Pickle this module by value so the library does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCAL_PATH_PATTERN = re.compile(r"file:(/[^/].*)")
# The characters Spark escapes in partition directory names, and its placeholder for null partition values.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_json_folders(
    rows: DataFrame, folder: str, partition_cols: Sequence[str], **options: str
) -> None:
    """Write like ``rows.write.partitionBy(*partition_cols).json(folder, **options)``, except for the success marker.

    ``folder`` must not exist. Individual files appear atomically but the write as a whole is not atomic, so the caller
    must signal completion to readers.
    """
    if not (
        local_match := _LOCAL_PATH_PATTERN.fullmatch(
            qualify_path(rows.sparkSession, folder)
        )
    ):
        rows.write.partitionBy(*partition_cols).json(folder, **options)
        return
    root = Path(local_match[1])
    root.mkdir(parents=True)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for partition_values, partition_records in groupby(
            records, lambda record: record[1:]
        ):
            partition_dir = root.joinpath(
                *map(_format_partition_dir, partition_cols, partition_values)
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            # Readers skip hidden temp files left by failed attempts, and a retried task overwrites its earlier output.
            temp_path = partition_dir / f".attempt-{task_context.taskAttemptId()}"
            with temp_path.open("wb") as file:
                file.writelines(record[0] + b"\n" for record in partition_records)
            temp_path.replace(
                partition_dir / f"part-{task_context.partitionId():05d}.json"
            )
        return iter(())

    json_line = F.to_json(F.struct(*rows.drop(*partition_cols).columns), options).cast(
        "binary"
    )
    sort_keys = [
        F.expr(f"coalesce(nullif(string(`{name}`), ''), '{_NULL_PARTITION}')")
        for name in partition_cols
    ]
    sorted_df = (
        rows.sortWithinPartitions(*sort_keys)
        .select(json_line, *sort_keys)
        .toDF("_line", *partition_cols)
    )
    sorted_df.mapInArrow(write_partition, "nothing BOOLEAN").collect()


def _format_partition_dir(column: str, value: str) -> str:
    return f"{column}=" + _ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", value
    )
