"""Write WARC archives and read them through an index.

Writing produces ``<folder>/archives/*.warc.gz`` and an index at ``<folder>/index`` with the file, offset, length, URL
and digest of every record. To read, filter the index like any other table. The selected byte ranges are sorted, nearby
ranges are coalesced into single reads, and the reads are distributed across tasks, so the rest of an archive is never
fetched or decompressed.

Tasks open the archives with PyArrow, which supports shared local folders, S3, GCS, Azure and HDFS.
"""

from __future__ import annotations

import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.llm.rows import iter_row_dicts
from skyledger.llm.warc_records import (
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    http_head,
)
from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.operators.joins import join_lookup
from skyledger.session import materialize
from skyledger.sources.folders import qualify_path

_IDENTITY_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("record_id", pa.string()),
    ("refers_to_record", pa.string()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_IDENTITY_FIELDS,
        ("digest", pa.string()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*_IDENTITY_FIELDS, ("payload", pa.binary())])


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing and reading archives.

    The writer rolls over to a new archive at ``file_bytes``. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated. A single read spans gaps of up to ``max_gap_bytes`` between selected records, and covers records that
    start within the same chunk of ``read_bytes``.
    """

    file_bytes: int = 2**30
    min_revisit_bytes: int = 100
    compression_level: int = 4
    max_gap_bytes: int = 64 * 2**10
    read_bytes: int = 4 * 2**20


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``, and return the index.

    Among duplicate payloads, the row with the smallest ``page_id`` becomes a ``response`` record and the others become
    ``revisit`` records. An archive is renamed to its content hash only once it is complete, and the index lists only
    archives from successful tasks, so a failed task cannot corrupt the output.

    A null ``html`` becomes an empty payload. A null ``url`` stays null in the index and is ``about:blank`` in the
    record. A null ``page_id`` sorts last. Rows that tie for the smallest id are all responses, and exact duplicate rows
    share a record id. Other columns are ignored. A very long page is still one record and must fit in a task's memory.
    Empty input produces an empty index and no archives.
    """
    spark = pages_df.sparkSession
    payload = "CAST(coalesce(html, '') AS BINARY)"
    captures_df = pages_df.selectExpr(
        "CAST(page_id AS BIGINT)", "url", f"{payload} AS payload"
    ).selectExpr(
        "*", "sha2(payload, 256) AS digest", "length(payload) AS payload_bytes"
    )
    originals_df = (
        captures_df.where(f"payload_bytes >= {settings.min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            F.expr("min(struct(isnull(page_id) AS unnamed, page_id, url)) AS original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    is_response = "original IS NULL OR original.page_id <=> page_id"
    records_df = join_lookup(
        captures_df,
        materialize(originals_df, "warc-originals"),
        ["digest"],
        "page_id, url",
    ).selectExpr(
        "* EXCEPT (payload, original, copies)",
        f"IF({is_response}, payload, X'') AS payload",
        f"IF({is_response}, NULL, original) AS original",
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    writer = _ArchiveWriter(
        qualify_path(spark, f"{folder}/archives"),
        f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        settings,
    )
    records_df.mapInArrow(writer.write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of the archives in ``folder``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def plan_reads(
    index_df: DataFrame, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Coalesce index rows into byte-range reads: ``file``, ``start``, ``stop`` and the ``records`` in that range."""
    offset_window = Window.partitionBy("file", "stretch").orderBy("offset")
    gap = F.col("offset") - F.lag(F.col("offset") + F.col("length")).over(offset_window)
    return (
        index_df.selectExpr(
            "file",
            f"offset DIV {settings.read_bytes} AS stretch",
            "offset",
            "length",
            "url",
        )
        .repartition(get_shuffle_partition_count(index_df), "file", "stretch")
        .withColumn("gap", gap)
        .withColumn(
            "read",
            F.count_if(F.col("gap") > settings.max_gap_bytes).over(offset_window),
        )
        .groupBy("file", "stretch", "read")
        .agg(
            F.min("offset").alias("start"),
            F.expr("max(offset + length) AS stop"),
            F.expr("sort_array(collect_list(struct(offset, length, url))) AS records"),
        )
        .drop("stretch", "read")
    )


def read_records(
    index_df: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Read the stored record for each row of ``index_df``. Revisit records have an empty ``payload``.

    A corrupt record is never skipped: it fails the job with an error giving its file and offset.
    """
    archives_path = qualify_path(index_df.sparkSession, f"{folder}/archives")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(archives_path)
        for byte_range in iter_row_dicts(batches, at_once=1):
            with file_system.open_input_file(f"{root}/{byte_range['file']}") as archive:
                data = archive.read_at(
                    byte_range["stop"] - byte_range["start"], byte_range["start"]
                )
            records = [
                _decode_record_row(data, byte_range, **entry)
                for entry in byte_range["records"]
            ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)

    return plan_reads(index_df, settings).mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )


def read_pages(
    index_df: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Return ``page_id``, ``url``, the full ``payload``, ``record_type`` and ``refers_to`` per row of ``index_df``.

    A revisit is resolved to the payload and page id of the response it refers to. That response is read once for all
    its revisits, whether or not it is in ``index_df``.
    """
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids_df = (
        index_df.where(is_revisit)
        .selectExpr("refers_to_record AS record_id")
        .distinct()
    )
    entries_df = (
        read_index(index_df.sparkSession, folder)
        .join(referenced_ids_df, "record_id")
        .dropDuplicates(["record_id"])
    )
    originals_df = read_records(entries_df, folder, settings).selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload"
    )
    revisits_df = join_lookup(
        read_records(index_df.where(is_revisit), folder, settings).drop("payload"),
        materialize(originals_df, "warc-payloads"),
        ["refers_to_record"],
        "record_id",
        key_source=index_df.where(is_revisit),
    )
    pages_df = read_records(index_df.where(~is_revisit), folder, settings).unionByName(
        revisits_df, allowMissingColumns=True
    )
    return pages_df.select("page_id", "url", "payload", "record_type", "refers_to")


@dataclass(frozen=True)
class _ArchiveWriter:
    """Streams a task's records into archives and yields their index rows."""

    archives: str
    date: str
    settings: ArchiveSettings

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = iter_row_dicts(batches, at_once=256)
        for first_capture in captures:
            yield self._fill_archive(chain([first_capture], captures))

    def _fill_archive(self, captures: Iterator[dict]) -> pa.RecordBatch:
        file_system, root = _resolve_filesystem(self.archives)
        file_system.create_dir(root)
        temp_path = f"{root}/.{uuid.uuid4().hex}.open"
        content_hash = hashlib.sha256()
        entries = []
        with file_system.open_output_stream(temp_path, compression=None) as archive:
            offset = archive.write(self._warcinfo())
            for capture in captures:
                entry, gzip_member = self._record(**capture)
                entries.append({**entry, "offset": offset, "length": len(gzip_member)})
                content_hash.update(gzip_member)
                offset += archive.write(gzip_member)
                if offset >= self.settings.file_bytes:
                    break
        file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
        file_system.move(temp_path, f"{root}/{file_name}")
        return pa.RecordBatch.from_pylist(
            [{**entry, "file": file_name} for entry in entries], INDEX_SCHEMA
        )

    def _warcinfo(self) -> bytes:
        """Build the leading ``warcinfo`` record, uncompressed so that offsets are stable across task attempts."""
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": self.date,
            "Content-Type": "application/warc-fields",
        }
        return encode_record(
            fields, b"software: skyledger\r\nformat: WARC File Format 1.1\r\n", level=0
        )

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        digest: str,
        payload_bytes: int,
        payload: bytes,
        original: dict | None,
    ) -> tuple[dict, bytes]:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _make_record_id(page_id, url, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _make_record_id(
                    original["page_id"], original["url"], digest
                ),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
            }
        entry = {
            "page_id": page_id,
            "url": url,
            "record_type": fields["WARC-Type"],
            "record_id": fields["WARC-Record-ID"],
            "refers_to_record": fields.get("WARC-Refers-To"),
            "digest": digest,
        }
        return entry, encode_record(
            fields, http_head(payload_bytes) + payload, self.settings.compression_level
        )


def _decode_record_row(
    data: bytes, byte_range: dict, offset: int, length: int, url: str | None
) -> dict:
    """Decode one record from a byte-range read. Only the URL comes from the index, which stores it unescaped."""
    start = offset - byte_range["start"]
    try:
        record = decode_record(data[start : start + length])
    except ValueError as error:
        raise ValueError(
            f"{byte_range['file']} is damaged at offset {offset}: {error}"
        ) from error
    page_id = record.fields.get("warc-page-id")
    return {
        "page_id": page_id and int(page_id),
        "url": url,
        "record_type": record.fields["warc-type"],
        "record_id": record.fields["warc-record-id"],
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": record.payload,
    }


def _make_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page_id, url, digest))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters in the URL to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
