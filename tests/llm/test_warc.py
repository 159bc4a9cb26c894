"""Tests for writing and reading WARC archives. All pages and URLs are synthetic."""

import gzip
import hashlib
from datetime import datetime, timezone
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from skyledger.llm import duckdb_sql, queries
from skyledger.llm.warc import ArchiveSettings, plan_reads, read_pages, write_archives
from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.llm.duckdb_runner import run_duckdb_sql

SCHEMA = "page_id long, url string, html string"
HTML_WITH_WARC_HEADER = (
    "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "x" * 100
)
PAGES = [
    (5, "https://example.org/five", HTML_WITH_WARC_HEADER),
    (2, "https://example.org/zwei ü\r\nWARC-Type: forged", HTML_WITH_WARC_HEADER),
    (2, "https://example.org/zwei ü\r\nWARC-Type: forged", HTML_WITH_WARC_HEADER),
    (None, None, HTML_WITH_WARC_HEADER),
    (0, "", "é" * 50),
    (7, "https://example.org/seven", "é" * 50),
    (8, "https://example.org/eight", "y" * 99),
    (9, "https://example.org/nine", "y" * 99),
    (10, None, None),
    (11, "https://example.org/empty", ""),
    (12, "https://example.org/long", generate_text(12, 30_000)),
]


def parse_warc_records(path):
    """Yield each record's headers and content block, reading sequentially like a standard WARC reader."""
    with gzip.open(path) as archive:
        while version := archive.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(archive.readline, b"\r\n")
            )
            yield headers, archive.read(int(headers["Content-Length"]))
            assert archive.read(4) == b"\r\n\r\n"


def make_numbered_pages(spark):
    return spark.createDataFrame(
        [(n, f"https://example.org/{n}", generate_text(n, 80)) for n in range(60)],
        SCHEMA,
    ).coalesce(1)


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcast):
    output_dir = str(tmp_path / "a folder 100%")
    index = write_archives(
        with_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA)), output_dir
    )
    original_ids = {5: 2, None: 2, 7: 0}
    expected = [
        (
            page_id,
            url,
            (html or "").encode(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, url, html in PAGES
    ]
    assert sorted(rows(read_pages(index, output_dir)), key=str) == sorted(
        expected, key=str
    )
    assert rows(read_pages(index.filter("page_id = 5"), output_dir)) == expected[:1]


def test_archives_are_valid_warc_and_index_ranges_are_contiguous(spark, tmp_path):
    capture_time = datetime(2024, 3, 5, 7, 30, tzinfo=timezone.utc)
    pages_df = spark.createDataFrame(PAGES, SCHEMA).coalesce(1)
    index = write_archives(
        pages_df, str(tmp_path), capture_time, ArchiveSettings(file_bytes=1500)
    ).collect()
    archives = list((tmp_path / "archives").iterdir())
    assert len(archives) > 2 and {path.name for path in archives} == {
        entry.file for entry in index
    }
    for path in archives:
        (warcinfo, _), *records = parse_warc_records(path)
        entries = sorted(
            (entry for entry in index if entry.file == path.name),
            key=lambda entry: entry.offset,
        )
        assert warcinfo["WARC-Type"] == "warcinfo"
        assert all(
            prev.offset + prev.length == curr.offset for prev, curr in pairwise(entries)
        )
        assert entries[-1].offset + entries[-1].length == path.stat().st_size
        for entry, (headers, block) in zip(entries, records, strict=True):
            body = block.partition(b"\r\n\r\n")[2]
            assert (headers["WARC-Type"], headers["WARC-Date"]) == (
                entry.record_type,
                "2024-03-05T07:30:00Z",
            )
            assert headers["WARC-Payload-Digest"] == f"sha256:{entry.digest}"
            assert (
                body == b""
                if "WARC-Refers-To" in headers
                else hashlib.sha256(body).hexdigest() == entry.digest
            )


def test_nearby_records_are_coalesced_into_one_read(spark, tmp_path):
    selected_df = write_archives(make_numbered_pages(spark), str(tmp_path)).filter(
        "page_id IN (3, 1, 2, 5, 40, 41, 59)"
    )

    def get_page_ids_per_read(**settings):
        planned_reads = (
            plan_reads(selected_df, ArchiveSettings(**settings))
            .orderBy("start")
            .collect()
        )
        return [
            [int(record.url.rpartition("/")[2]) for record in read.records]
            for read in planned_reads
        ]

    assert get_page_ids_per_read(max_gap_bytes=0) == [[1, 2, 3], [5], [40, 41], [59]]
    assert get_page_ids_per_read(max_gap_bytes=1000) == [[1, 2, 3, 5], [40, 41], [59]]
    assert get_page_ids_per_read() == [[1, 2, 3, 5, 40, 41, 59]]
    assert get_page_ids_per_read(read_bytes=100) == [
        [1],
        [2],
        [3],
        [5],
        [40],
        [41],
        [59],
    ]


def test_corruption_is_reported_only_for_selected_records(spark, tmp_path):
    index = write_archives(make_numbered_pages(spark), str(tmp_path))
    entry = index.filter("page_id = 30").first()
    with (tmp_path / "archives" / entry.file).open("r+b") as archive:
        archive.seek(entry.offset + 40)
        archive.write(bytes(8))
    assert read_pages(index.filter("page_id != 30"), str(tmp_path)).count() == 59
    with pytest.raises(PythonException, match=f"damaged at offset {entry.offset}"):
        read_pages(index, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    index = write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert index.isEmpty() and read_pages(index, str(tmp_path)).isEmpty()


def test_query_matches_duckdb(spark, sample_dir):
    assert_tables_equal(
        queries.archived_pages(spark, sample_dir),
        run_duckdb_sql(duckdb_sql.ARCHIVED_PAGES, sample_dir),
    )
