"""Test that tasks read small snapshots directly and return the same rows as Spark's reader."""

import pytest
from py4j.protocol import Py4JJavaError

from skyledger.session import materialize
from skyledger.sources.landing import SnapshotKind
from tests.comparison import assert_tables_equal

SNAPSHOT_KIND = SnapshotKind(
    "runs",
    {"day": "DATE", "run": "BIGINT"},
    {"at": "TIMESTAMP", "text": "STRING", "value": "VARIANT"},
)


def land(spark, landing_dir):
    """Write six two-line snapshots and return their folders. Only the snapshot for run 0 is large."""
    lines_df = spark.range(12).selectExpr(
        "DATE '2025-01-01' AS day",
        "nullif(id % 6, 5) AS run",
        "timestamp_micros(nullif(id, 3)) AS at",
        r"concat('☄\r\n\u0085\u2028', repeat('x', IF(id = 0, 2000000, id))) AS text",
        """parse_json('{"a": [1.2345678901234567891, null]}') AS value""",
    )
    SNAPSHOT_KIND.write(lines_df, landing_dir, part="length(text)")
    return materialize(
        SNAPSHOT_KIND.latest_folders(
            spark, landing_dir, SNAPSHOT_KIND.publications(spark, landing_dir)
        ),
        "folders",
    )


def to_json_lines(df):
    return df.selectExpr("to_json(struct(*)) AS line", "at")


def test_only_large_snapshots_use_spark_file_reader(spark, tmp_path):
    landing_dir = tmp_path / "landing 100%"
    folders_df = land(spark, str(landing_dir))
    (small_snapshot_dir,) = landing_dir.glob("runs/*/snapshots/*/run=1")
    # Simulate leftover files from an incomplete write.
    (small_snapshot_dir / ".attempt-7").write_text('{"text": "unfini')
    (small_snapshot_dir / "part-99999.json").write_text("\n \r\n")
    lines_df = SNAPSHOT_KIND.read_folders(folders_df)
    assert {
        path.split("/")[-2] for path in lines_df.inputFiles() if "/snapshots/" in path
    } == {"run=0"}
    assert lines_df.count() == 12
    assert_tables_equal(
        to_json_lines(lines_df),
        to_json_lines(SNAPSHOT_KIND.read(spark, str(landing_dir))),
    )


def test_hadoop_filesystem_read_matches_local_read(spark, tmp_path):
    (tmp_path / "store").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.snapshots.link./out", f"file://{tmp_path}/store"
    )
    remote_df, local_df = (
        SNAPSHOT_KIND.read_folders(land(spark, folder))
        for folder in ("viewfs://snapshots/out", str(tmp_path))
    )
    assert remote_df.count() == 12 and local_df.count() == 12
    assert_tables_equal(to_json_lines(remote_df), to_json_lines(local_df))


def test_truncated_small_snapshot_raises_on_read(spark, tmp_path):
    folders_df = land(spark, str(tmp_path))
    # Simulate a truncated file.
    min(tmp_path.glob("runs/*/snapshots/*/run=1/*.json")).write_text('{"text": "unfini')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        SNAPSHOT_KIND.read_folders(folders_df).select("text").collect()
