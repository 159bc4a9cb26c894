"""Test that tasks write small JSON partitions with the same output as Spark's writer, using one file each."""

from skyledger.sources.json_folders import write_json_folders
from skyledger.sources.landing import SnapshotKind


def read_partitioned_lines(folder):
    files = folder.rglob("*.json")
    return sorted(
        (path.parent.relative_to(folder), line)
        for path in files
        for line in path.read_bytes().splitlines()
    )


def make_edge_case_rows(spark):
    return spark.range(0, 30, numPartitions=2).selectExpr(
        "get(array('plain', '../a/b', '5% = é: [x]', ''), int(id % 5)) AS label",
        "date_add(DATE '2025-01-01', int(id % 2)) AS day",
        "timestamp_micros(nullif(id, 3)) AS at",
        "concat('line', char(10), '☄', id) AS text",
        """parse_json('{"a": [1.50, null]}') AS value""",
    )


def test_partitions_and_lines_match_spark_json_writer(spark, tmp_path):
    df = make_edge_case_rows(spark)
    options = {"timestampFormat": "yyyy-MM-dd ss.SSSSSS"}
    df.write.partitionBy("label", "day").json(str(tmp_path / "spark"), **options)
    write_json_folders(df, f"file://{tmp_path}/own 100%", ["label", "day"], **options)
    assert read_partitioned_lines(tmp_path / "own 100%") == read_partitioned_lines(
        tmp_path / "spark"
    )
    assert len(read_partitioned_lines(tmp_path / "spark")) == 30


def test_hadoop_filesystem_write_matches_local_write(spark, tmp_path):
    (tmp_path / "store").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.folders.link./out", f"file://{tmp_path}/store"
    )
    for folder in ("viewfs://folders/out/days", str(tmp_path / "days")):
        write_json_folders(make_edge_case_rows(spark), folder, ["day"])
    assert (
        read_partitioned_lines(tmp_path / "store" / "days")
        == read_partitioned_lines(tmp_path / "days")
        != []
    )


def test_writes_one_file_per_small_snapshot(spark, tmp_path):
    kind = SnapshotKind("runs", {"day": "DATE", "run": "BIGINT"}, {"id": "BIGINT"})
    lines_df = spark.range(40).selectExpr(
        "id", "DATE '2025-01-01' AS day", "id % 20 AS run"
    )
    assert kind.write(lines_df, str(tmp_path), ids="id") == {"lines": 40, "ids": 780}
    assert sum(path.is_file() for path in tmp_path.glob("runs/*/snapshots/**/*")) == 20
    assert sorted(kind.read(spark, str(tmp_path)).collect()) == sorted(
        lines_df.collect()
    )
