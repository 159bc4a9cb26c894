"""Test that task counts for listing and parsing small files scale with cores and data size, not file count."""

from skyledger.plans.lake.outlines import outline_files
from skyledger.sources.listing import list_files
from skyledger.sources.raw_files import read_listed_files
from tests.tasks import stage_widths


def listed(spark, root, num_files, body):
    folder = root / "dataset=neo" / "collector_id=1"
    folder.mkdir(parents=True)
    for index in range(num_files):
        (folder / f"{index}.json").write_text(body)
    return list_files(spark, [str(root)])


def test_listing_does_not_launch_one_task_per_file(spark, tmp_path):
    files_df = listed(spark, tmp_path, 100, "[]")
    with stage_widths(spark) as task_counts:
        assert read_listed_files(files_df).count() == 100
    assert max(task_counts) <= 4 * spark.sparkContext.defaultParallelism


def test_many_small_files_are_parsed_in_one_task_per_core(spark, tmp_path):
    (outlines_df,) = outline_files(listed(spark, tmp_path, 400, f"[{' ' * 50_000}]"))
    assert outlines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert outlines_df.filter("reason IS NULL").count() == 400
