"""Forecasting jobs on a data directory's weather snapshots. Models are saved to a new scratch path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import forecasting, timeseries
from skyledger.operators.series_training import ForecastSettings
from skyledger.plans.weather.feeds import SERIES
from skyledger.plans.weather.series import SERIES_KEY, build_long_series
from skyledger.session import materialize, new_scratch_path
from skyledger.sources.tables import read_table

HORIZON = 50
FIELD_COMPONENTS = ("bx_gsm", "by_gsm", "bz_gsm")


def series_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each series to [0, 1], keeping its minimum and maximum for the inverse transform."""
    return timeseries.minmax_scale(_read_series_points(spark, data_dir), SERIES_KEY)


def series_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' latest sampling interval, used for forecast timestamps, with its most frequent interval."""
    return timeseries.compute_cadence(_read_series_points(spark, data_dir), SERIES_KEY)


def forecast_training_windows(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Split each scaled series into sliding windows, by default with nine inputs and one target."""
    return timeseries.build_training_windows(
        _read_series_points(spark, data_dir), SERIES_KEY, window
    )


def forecast_model_fit(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Fit a one-step-ahead model per station and series, and compare its loss with a mean baseline."""
    models = _fit_forecast_models(_read_series_points(spark, data_dir), settings)
    return models.selectExpr(
        *SERIES_KEY,
        "windows",
        "min_value",
        "max_value",
        "status",
        "baseline_loss",
        "loss",
    )


def weather_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast the next readings of all 13 series at every station."""
    return forecasting.forecast(
        _fit_forecast_models(_read_series_points(spark, data_dir), settings),
        SERIES_KEY,
        horizon,
    )


def weather_forecast_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: ForecastSettings = ForecastSettings(),
    horizon: int = HORIZON,
) -> DataFrame:
    """Combine the history and forecasts of the three solar-wind field components into one timeline."""
    points = materialize(
        _read_series_points(spark, data_dir, FIELD_COMPONENTS), "series-points"
    )
    return forecasting.build_timeline(
        points,
        forecasting.forecast(
            _fit_forecast_models(points, settings), SERIES_KEY, horizon
        ),
        SERIES_KEY,
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Backtest the forecaster by holding out the last 50 readings of each series that has at least 150."""
    model_dir = new_scratch_path(spark, "forecast-models")
    return forecasting.backtest(
        _read_series_points(spark, data_dir),
        SERIES_KEY,
        settings,
        model_dir,
        holdout=50,
        min_points=150,
    )


def forecast_skill(
    spark: SparkSession, data_dir: str, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Compare the forecaster with the last-value and mean baselines on held-out readings of each of the 13 series."""
    return forecasting.compute_forecast_skill(
        forecast_backtest(spark, data_dir, settings), ["series"]
    )


def _read_series_points(
    spark: SparkSession, data_dir: str, series: Sequence[str] = SERIES
) -> DataFrame:
    return build_long_series(read_table(spark, data_dir, "weather_snapshots"), series)


def _fit_forecast_models(points: DataFrame, settings: ForecastSettings) -> DataFrame:
    return forecasting.fit_models(
        points,
        SERIES_KEY,
        settings,
        new_scratch_path(points.sparkSession, "forecast-models"),
    )
