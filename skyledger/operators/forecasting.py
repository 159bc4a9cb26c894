"""Fit a one-step-ahead recurrent model per series, generate forecasts, and backtest on held-out points."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.lstm import Network
from skyledger.operators.series_training import (
    REPORT_EVERY,
    ForecastSettings,
    train_networks,
)
from skyledger.operators.timeseries import (
    split_into_shards,
    with_series_position,
    scaled,
    inverse_scale,
)
from skyledger.session import materialize
from skyledger.sources.folders import get_latest_version, write_version

log = logging.getLogger(__name__)


def fit_models(
    points_df: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings,
    model_dir: str,
) -> DataFrame:
    """Fit a model per series, save them as a new version in ``model_dir``, log training metrics, and return the models.

    The result has one row per series with its scaling parameters, ``weights``, final ``loss``, the ``loss_history`` of
    every tenth epoch, and the seed values for :func:`forecast`. A series with no full training window has ``status``
    ``too_short``.
    """
    keys, window_size = list(keys), settings.window
    shards_df = materialize(
        split_into_shards(points_df, keys, window_size, settings.shard_windows),
        "series-shards",
    )
    shards_df = shards_df.selectExpr(
        "*", f"greatest(length - {window_size}, 0) AS windows"
    )
    trained_df = train_networks(shards_df.where("windows > 0"), keys, settings)
    series_df = shards_df.where("shard = last_shard").selectExpr(
        *keys,
        "windows",
        "min_value",
        "max_value",
        "IF(windows > 0, 'fitted', 'too_short') AS status",
        f"array({window_size - 1}, {settings.units}, {settings.layers}) AS shape",
        f"slice(values, {-window_size - 1}, {window_size + 1}) AS recent",
        "element_at(times, -1) AS last_time",
        "element_at(times, -1) - try_element_at(times, -2) AS last_gap",
        "last_value",
    )
    # Never broadcast the weights: Spark estimates their size from the input points, but they can be far larger.
    models_df = series_df.join(trained_df.hint("merge"), keys, "left")
    return _save_models_and_log_metrics(models_df, model_dir, settings.epochs)


def load_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load the latest models that :func:`fit_models` saved in ``model_dir``."""
    return spark.read.parquet(get_latest_version(spark, model_dir))


def forecast(
    models_df: DataFrame, keys: Sequence[str], horizon: int, seed_lag: int = 0
) -> DataFrame:
    """Forecast ``horizon`` steps autoregressively for each fitted series, spaced by its last observed interval.

    The seed window ends at the latest point, or ``seed_lag`` (1 or 2) points earlier. A timestamp that overflows, which
    a single outlier time tag can cause, becomes null and does not fail the other series.
    """
    if seed_lag not in (0, 1, 2):
        raise ValueError("seed_lag must be 0, 1 or 2")

    @F.pandas_udf("array<double>")
    def predict(
        shapes: pd.Series, weights: pd.Series, recent_values: pd.Series
    ) -> pd.Series:
        network = Network(*shapes.iloc[0])
        seed_windows = np.stack(recent_values)[:, 2 - seed_lag :][:, : network.inputs]
        return pd.Series(list(network.extend(np.stack(weights), seed_windows, horizon)))

    fitted_df = models_df.where("status = 'fitted'")
    steps_df = fitted_df.withColumn(
        "path", predict("shape", "weights", "recent")
    ).selectExpr("*", "posexplode(path)")
    return steps_df.selectExpr(
        *keys,
        "pos + 1 AS step",
        "try_add(last_time, try_multiply(last_gap, pos + 1)) AS time_tag",
        "last_value",
        f"{inverse_scale('col')} AS forecast",
    )


def build_timeline(
    points_df: DataFrame, forecasts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the ``observed`` points and their ``forecast`` steps into one table."""
    history_df = points_df.selectExpr(
        *keys, "time_tag", "false AS is_forecast", "value AS observed"
    )
    future_df = forecasts_df.selectExpr(
        *keys, "time_tag", "true AS is_forecast", "forecast"
    )
    return history_df.unionByName(future_df, allowMissingColumns=True)


def backtest(
    points_df: DataFrame,
    keys: Sequence[str],
    settings: ForecastSettings,
    model_dir: str,
    holdout: int,
    min_points: int,
) -> DataFrame:
    """Fit on all but the last ``holdout`` points of each series, and predict the held-out points one step ahead.

    Series with fewer than ``min_points`` points are skipped.
    """
    if min_points <= holdout + settings.window:
        raise ValueError(
            "min_points must leave a training window before the held-out points"
        )
    keys, network = list(keys), settings.network
    indexed_df = with_series_position(points_df, keys).where(f"length >= {min_points}")
    indexed_df = materialize(
        indexed_df.selectExpr(*keys, "time_tag", "value", "length - place AS later"),
        "series-points",
    )
    train_df = indexed_df.where(f"later >= {holdout}").drop("later")
    models_df = fit_models(train_df, keys, settings, model_dir).selectExpr(
        *keys, "min_value", "max_value", "weights"
    )
    means_df = train_df.groupBy(*keys).agg(F.expr("avg(value) AS train_mean"))
    tails_df = (
        indexed_df.where(f"later < {holdout + network.inputs}")
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(time_tag, value))) AS tail"))
    )

    @F.pandas_udf("array<double>")
    def predict(weights: pd.Series, tails: pd.Series) -> pd.Series:
        windows = (sliding_window_view(tail[:-1], network.inputs) for tail in tails)
        return pd.Series(map(network.predict, weights, windows), dtype=object)

    scaled_tail = F.expr(f"transform(tail, point -> {scaled('point.value')})")
    predictions_df = (
        tails_df.join(models_df, keys)
        .join(means_df, keys)
        .withColumn("path", predict("weights", scaled_tail))
    )
    return predictions_df.selectExpr("*", "posexplode(path)").selectExpr(
        *keys,
        "pos + 1 AS step",
        f"tail[pos + {network.inputs}].time_tag AS time_tag",
        f"tail[pos + {network.inputs}].value AS actual",
        f"tail[pos + {network.inputs - 1}].value AS previous",
        "train_mean",
        f"{inverse_scale('col')} AS predicted",
    )


def compute_forecast_skill(
    backtest_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute the :func:`backtest` mean absolute error per group for the model and the last-value and mean baselines."""
    return backtest_df.groupBy(*group_columns).agg(
        F.expr("count(*) AS predictions"),
        F.expr("avg(abs(predicted - actual)) AS model_error"),
        F.expr("avg(abs(previous - actual)) AS last_value_error"),
        F.expr("avg(abs(train_mean - actual)) AS mean_error"),
    )


def _save_models_and_log_metrics(
    models_df: DataFrame, model_dir: str, epochs: int
) -> DataFrame:
    logged_epochs = range(REPORT_EVERY, epochs + 1, REPORT_EVERY)
    observation = Observation()
    observed_df = models_df.observe(
        observation,
        F.expr("count_if(windows > 0) AS fitted"),
        F.expr("count_if(windows = 0) AS too_short"),
        *(
            F.expr(f"coalesce(avg(loss_history[{i}]), 0) AS epoch_{epoch}")
            for i, epoch in enumerate(logged_epochs)
        ),
    )
    saved_df = write_version(observed_df, model_dir)
    metrics = observation.get
    log.info(
        "fitted %d series; %d more are marked too_short in %s",
        metrics["fitted"],
        metrics["too_short"],
        model_dir,
    )
    for epoch in logged_epochs:
        log.info(
            "mean training loss in epoch %d: %.5f", epoch, metrics[f"epoch_{epoch}"]
        )
    return saved_df
