"""Many small snapshots are read once, then processed in only as many tasks as their size requires."""

import json
from contextlib import nullcontext

from skyledger.plans.collect import news, weather
from skyledger.plans.warehouse import landed
from tests.builders import feeds, make_story, table, make_weather_run
from tests.comparison import rows


def test_many_small_snapshots_are_loaded_in_one_task_per_core(
    spark, tmp_path, scorer, monkeypatch
):
    snapshots_df = spark.range(200).selectExpr(
        "'2025-01-01T00' AS snapshot_label",
        "id AS run_id",
        "id AS response_id",
        "TIMESTAMP '2025-01-01' AS cutoff",
        "TIMESTAMP '2025-01-01' AS fetched_at",
        "'blogs' AS category",
        "0 AS hop",
        f"array(named_struct('pos', 0, 'value', parse_json('{json.dumps(make_story())}'))) AS items",
    )
    news.RECENT.write(snapshots_df, str(tmp_path / "landing"))
    original_load = landed.load_items
    partition_counts = []

    def spy_load_items(items, **kwargs):
        partition_counts.append(items.select("pos").rdd.getNumPartitions())
        return original_load(items, **kwargs)

    monkeypatch.setattr(landed, "load_items", spy_load_items)
    metrics_df = landed.load_landed(
        spark, scorer, str(tmp_path / "landing"), str(tmp_path / "stars")
    )
    assert rows(
        metrics_df.filter("star = 'news'").select("loaded", "rejected", "facts")
    ) == [(200, 0, 1)]
    assert partition_counts == [spark.sparkContext.defaultParallelism]


def test_load_plan_does_not_reference_small_snapshot_files(
    spark, tmp_path, scorer, monkeypatch
):
    weather.collect_snapshots(
        table(spark, "weather_responses", make_weather_run(10, 1, 0, feeds([0]))),
        str(tmp_path),
    )
    original_load = landed.load_snapshots
    input_files = []

    def spy_load_snapshots(snapshots, **kwargs):
        input_files.extend(snapshots.inputFiles())
        return original_load(snapshots, **kwargs)

    monkeypatch.setattr(landed, "load_snapshots", spy_load_snapshots)
    monkeypatch.setattr(landed, "cached", nullcontext)
    metrics_df = landed.load_landed(
        spark, scorer, str(tmp_path), str(tmp_path / "stars")
    )
    assert rows(
        metrics_df.filter("star = 'weather'").select("loaded", "rejected", "facts")
    ) == [(4, 0, 1)]
    assert [path for path in input_files if "/snapshots/" in path] == []
