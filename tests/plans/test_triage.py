"""A quarantined error stays unresolved until a later version of the same file no longer has it."""

import os

import pytest

from skyledger.plans.lake.triage import triage_faults
from skyledger.sources.tables import read_table, stream_table
from skyledger.streaming.star_loads import load_news_documents
from tests.builders import add_input_file, to_response_body, make_lake_file, make_story
from tests.comparison import rows

# Synthetic documents; the first two are intentionally malformed.
TRUNCATED_JSON = '{"articles": [{"title": "Cut'
UNDATED_DOCUMENT = {
    "articles": [make_story("A", published_at=None), make_story("B", published_at="")],
    "blogs": "none",
}
VALID_DOCUMENT = {"articles": [make_story()]}


@pytest.mark.usefixtures("no_broadcast")
def test_latest_file_version_determines_error_state(spark, tmp_path, scorer):
    files = [
        make_lake_file(2, "news", TRUNCATED_JSON, hour=0, file_name="a"),
        make_lake_file(1, "news", VALID_DOCUMENT, hour=1, file_name="a"),
        make_lake_file(
            3, "news", TRUNCATED_JSON, hour=0, file_name="a", collector_id=2
        ),
        make_lake_file(4, "news", UNDATED_DOCUMENT, file_name="b"),
        make_lake_file(5, "news", {**UNDATED_DOCUMENT, "blogs": []}, file_name="b"),
        make_lake_file(6, "news", {"blogs": 1}, hour=0, file_name="c"),
        make_lake_file(7, "news", None, hour=1, file_name="c"),
    ]
    add_input_file(tmp_path, "lake_files", files)
    input_dir = str(tmp_path)
    warehouse_dir = str(tmp_path / "stars")
    load_news_documents(
        stream_table(spark, input_dir, "lake_files"), scorer, warehouse_dir
    )
    assert rows(
        triage_faults(
            spark, warehouse_dir, read_table(spark, input_dir, "lake_files")
        ).drop("dataset")
    ) == [
        ("1/a", 2, "malformed", 1, 1, "mended"),
        ("1/b", 4, "missing", 2, 5, "recurring"),
        ("1/b", 4, "not_a_list", 1, 5, "mended"),
        ("1/b", 5, "missing", 2, 5, "open"),
        ("1/c", 6, "not_a_list", 1, 7, "recurring"),
        ("1/c", 7, "empty", 1, 7, "open"),
        ("2/a", 3, "malformed", 1, 3, "open"),
    ]


def test_raw_file_error_is_resolved_after_corrected_file_is_loaded(
    spark, tmp_path, scorer
):
    raw_dir = tmp_path / "raw"
    warehouse_dir = str(tmp_path / "stars")
    file_path = raw_dir / "dataset=news" / "collector_id=1" / "bundle.json"
    file_path.parent.mkdir(parents=True)
    assert triage_faults(spark, warehouse_dir).isEmpty()
    for mtime, (content, expected_state) in enumerate(
        [(TRUNCATED_JSON, "open"), (VALID_DOCUMENT, "mended")], start=1
    ):
        file_path.write_text(to_response_body(content))
        os.utime(file_path, (mtime, mtime))
        load_news_documents(str(raw_dir), scorer, warehouse_dir)
        [(name, *triage_result)] = rows(
            triage_faults(spark, warehouse_dir).select("name", "reason", "state")
        )
        assert name.endswith(str(file_path)) and triage_result == [
            "malformed",
            expected_state,
        ]
