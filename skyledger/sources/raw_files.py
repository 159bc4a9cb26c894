"""Read raw JSON documents, one per file, as rows with the ``lake_files`` schema.

Raw file paths end in ``dataset=<dataset>/collector_id=<id>/<name>``. Files are discovered by listing, so no naming
convention is required. Each file becomes one row, which limits it to 2 GiB; see ``json_dumps`` for larger files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import to_select_exprs
from skyledger.session import configure
from skyledger.sources.listing import list_files, get_escaped_paths

# Document metadata columns derived from the file listing.
DOCUMENT_COLUMNS = {
    "file_id": "xxhash64(path, modified_at)",
    "collector_id": "try_cast(regexp_extract(path, '/collector_id=([^/]*)/', 1) AS BIGINT)",
    "dataset": "regexp_extract(path, '/dataset=([^/]*)/', 1)",
    "file_name": "split_part(path, '/', -1)",
    "fetched_at": "modified_at",
}

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder``, including empty files. ``fetched_at`` is the modification time."""
    return _read(list_files(spark, [folder]), [folder])


def read_listed_files(batch_df: DataFrame) -> DataFrame:
    """Read a batch of listed files in the same way as :func:`read_raw_files`."""
    return _read(batch_df, get_escaped_paths(batch_df.filter("length > 0")))


def _read(listing: DataFrame, paths: list[str]) -> DataFrame:
    """Read ``paths`` and add the empty files from ``listing``, since Spark's reader skips them."""
    files = listing.filter("length = 0").selectExpr("path", "modified_at", "'' AS body")
    if paths:
        nonempty_files = configure(listing.sparkSession).read.load(
            paths, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
        )
        files = files.union(
            nonempty_files.selectExpr(
                "path", "modificationTime", "CAST(content AS STRING)"
            )
        )
    return files.selectExpr(*to_select_exprs(DOCUMENT_COLUMNS), "body")
