"""The number of training tasks scales with the number of training windows."""

from skyledger.operators import forecasting, series_training
from tests.tasks import stage_widths


def test_task_count_scales_with_window_count(
    spark, tmp_path, monkeypatch, no_broadcast
):
    monkeypatch.setattr(series_training, "_WINDOWS_PER_TASK", 50, raising=False)
    columns = (
        "id % 40 AS series",
        "timestamp_seconds(60 * id) AS time_tag",
        "sin(id) AS value",
    )
    points_df = spark.range(1200).selectExpr(*columns)
    with stage_widths(spark) as task_counts:
        models_df = forecasting.fit_models(
            points_df,
            ["series"],
            series_training.ForecastSettings(epochs=2),
            str(tmp_path),
        )
    assert models_df.filter("windows = 20 AND loss IS NOT NULL").count() == 40
    assert max(task_counts) == 40 * 20 // 50 + 1
