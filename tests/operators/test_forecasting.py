"""Tests for the LSTM network and for fitting it to time series of any length."""

import tracemalloc
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from skyledger.operators import forecasting, lstm, timeseries
from skyledger.operators.lstm import Network
from skyledger.operators.series_training import ForecastSettings
from skyledger.plans.weather.series import SERIES_KEY, build_long_series
from skyledger.sources.tables import read_table
from tests.builders import START, make_df
from tests.comparison import assert_tables_equal, at, rows

KEYS = ["series"]
SETTINGS = ForecastSettings()
SINE_WAVE = np.sin(np.arange(260) / 4)


def points(spark, **series):
    records = [
        (name, START + timedelta(minutes=10 * i), float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_df(spark, "series STRING, time_tag TIMESTAMP, value DOUBLE", records)


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("models"))
    short_series = {"eleven": range(11), "ten": range(10), "one": [4]}
    noise = np.random.default_rng(0).normal(size=300)
    series_df = points(
        spark,
        wave=5 + 3 * SINE_WAVE[:240],
        constant=[2.5] * 30,
        noise=noise,
        **short_series
    )
    forecasting.fit_models(series_df, KEYS, SETTINGS, model_dir)
    return forecasting.load_models(spark, model_dir)


@pytest.mark.parametrize("layers", [1, 3])
def test_gradient_matches_finite_differences(layers):
    rng = np.random.default_rng(0)
    network = Network(inputs=4, units=3, layers=layers)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    values = rng.random(1100)
    _, gradient = network.error_and_gradient(weights, values)

    def compute_error(perturbed_weights):
        return network.error_and_gradient(perturbed_weights, values)[0]

    estimates = [
        (compute_error(weights + step) - compute_error(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(estimates, rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("shard_windows", [1, 7, 10])
def test_training_windows_are_independent_of_shard_size(spark, shard_windows):
    series_df = points(
        spark, long=SINE_WAVE, twenty=range(20), eleven=range(11), ten=range(10)
    )
    assert_tables_equal(
        timeseries.build_training_windows(series_df, KEYS, 10, shard_windows),
        timeseries.build_training_windows(series_df, KEYS),
    )


def test_series_without_full_window_are_reported_as_too_short(models):
    assert rows(models.selectExpr("series", "windows", "status", "loss IS NULL")) == [
        ("constant", 20, "fitted", False),
        ("eleven", 1, "fitted", False),
        ("noise", 290, "fitted", False),
        ("one", 0, "too_short", True),
        ("ten", 0, "too_short", True),
        ("wave", 230, "fitted", False),
    ]


def test_forecast_extrapolates_sine_wave_and_constant_series(models):
    forecasts = (
        forecasting.forecast(models, KEYS, horizon=20).toPandas().sort_values("step")
    )
    assert set(forecasts.series) == {"wave", "constant", "eleven", "noise"}
    assert set(forecasts[forecasts.series == "constant"].forecast) == {2.5}
    wave = forecasts[forecasts.series == "wave"]
    assert wave.forecast.to_numpy() == pytest.approx(5 + 3 * SINE_WAVE[240:], abs=0.5)
    assert list(wave.time_tag) == [
        at("2025-01-01") + timedelta(minutes=10 * i) for i in range(240, 260)
    ]


def test_white_noise_forecast_reverts_to_mean(models):
    forecasts = (
        forecasting.forecast(models, KEYS, horizon=50)
        .where("series = 'noise' AND step > 20")
        .toPandas()
    )
    assert abs(forecasts.forecast.mean()) < 0.5


def test_timestamp_overflow_returns_null_instead_of_failing(models):
    large_gap_df = models.selectExpr(
        "* EXCEPT (last_gap)", "INTERVAL 3000000 DAYS AS last_gap"
    ).where("series = 'wave'")
    assert rows(
        forecasting.forecast(large_gap_df, KEYS, 50).selectExpr(
            "count(*)", "count(time_tag)"
        )
    ) == [(50, 35)]


def test_seed_lag_predicts_already_observed_points(models):
    first_step = (
        forecasting.forecast(models, KEYS, horizon=1, seed_lag=2)
        .where("series = 'wave'")
        .first()
    )
    assert first_step.forecast == pytest.approx(5 + 3 * SINE_WAVE[238], abs=0.1)


def test_sharded_training_matches_unsharded_training(spark, tmp_path):
    series_df = points(spark, long=SINE_WAVE, short=SINE_WAVE[:40])
    settings = ForecastSettings(units=3, layers=2, epochs=10, learning_rate=0.02)
    unsharded, sharded = (
        forecasting.fit_models(series_df, KEYS, run_settings, str(tmp_path))
        .toPandas()
        .sort_values("series")
        for run_settings in (settings, replace(settings, shard_windows=60))
    )
    for column in (
        "weights",
        "loss",
        "loss_history",
        "baseline_loss",
        "recent",
        "windows",
    ):
        assert np.stack(sharded[column]) == pytest.approx(
            np.stack(unsharded[column]), rel=1e-3, abs=1e-5
        )


def test_backtest_beats_naive_baseline_without_holdout_leakage(spark, tmp_path):
    spiked_values = np.append(SINE_WAVE[:-1], 1000)
    series_df = points(
        spark, wave=SINE_WAVE, spiked=spiked_values, short=SINE_WAVE[:149]
    )
    results = forecasting.backtest(
        series_df, KEYS, SETTINGS, str(tmp_path), holdout=50, min_points=150
    ).toPandas()
    assert set(results.series) == {"wave", "spiked"}
    wave, spiked = (
        results[results.series == name].sort_values("step")
        for name in ("wave", "spiked")
    )
    assert list(wave.actual) == list(SINE_WAVE[-50:])
    assert list(wave.previous) == list(SINE_WAVE[-51:-1])
    assert list(wave.train_mean) == pytest.approx([SINE_WAVE[:-50].mean()] * 50)
    assert (wave.predicted - wave.actual).abs().mean() < 0.3 * (
        wave.previous - wave.actual
    ).abs().mean()
    assert list(spiked.predicted) == list(wave.predicted)


def test_batched_training_matches_per_series_training():
    network = SETTINGS.network
    series = [SINE_WAVE[:40], SINE_WAVE[:11], SINE_WAVE[5:30] / 2]
    initial_weights = np.stack([network.initial_weights(1)] * 3)
    learning_rates = SETTINGS.rates[:5]
    weights, losses = network.train(initial_weights, series, learning_rates)
    for i, values in enumerate(series):
        unbatched = network.train(initial_weights[:1], [values], learning_rates)
        assert weights[i] == pytest.approx(unbatched[0][0], abs=1e-4)
        assert losses[i] == pytest.approx(unbatched[1][0], rel=1e-3)


def test_epochs_reuse_activation_buffers(monkeypatch):
    network = SETTINGS.network
    original_adam_step = lstm.adam_step
    transient_bytes = []

    def spy_adam_step(*args):
        current, peak = tracemalloc.get_traced_memory()
        transient_bytes.append(peak - current)
        tracemalloc.reset_peak()
        return original_adam_step(*args)

    monkeypatch.setattr(lstm, "adam_step", spy_adam_step)
    tracemalloc.start()
    try:
        network.train(
            network.initial_weights(1)[None],
            [np.tile(SINE_WAVE, 3)],
            SETTINGS.rates[:3],
        )
    finally:
        tracemalloc.stop()
    states_bytes = 4 * 3 * len(SINE_WAVE) * network.inputs * network.units
    assert len(transient_bytes) == 4 and max(transient_bytes) < states_bytes


def test_matrix_setup_is_not_repeated_per_epoch(monkeypatch):
    network = SETTINGS.network
    original_matrices = Network._matrices
    calls = []
    monkeypatch.setattr(
        Network, "_matrices", lambda *args: calls.append(1) or original_matrices(*args)
    )
    initial_weights = network.initial_weights(1)[None]
    weights, _ = network.train(initial_weights, [SINE_WAVE], SETTINGS.rates[:5])
    assert len(calls) == 2
    state = lstm.init_adam_state(initial_weights)
    for epoch, learning_rate in enumerate(SETTINGS.rates[:5], start=1):
        _, gradient = network.error_and_gradient(state[0], SINE_WAVE[None])
        state = lstm.adam_step(
            state, gradient / (len(SINE_WAVE) - SETTINGS.window), epoch, learning_rate
        )
    assert np.array_equal(weights, state[0])


def test_final_loss_is_computed_without_backward_pass(monkeypatch):
    network = SETTINGS.network
    original_backward = lstm._ActivationBuffers.backward
    calls = []
    monkeypatch.setattr(
        lstm._ActivationBuffers,
        "backward",
        lambda *args: calls.append(1) or original_backward(*args),
    )
    weights, losses = network.train(
        network.initial_weights(1)[None], [SINE_WAVE], SETTINGS.rates[:3]
    )
    assert len(calls) == 3
    error, _ = network.error_and_gradient(weights[0], SINE_WAVE)
    assert losses[0, -1] == error / (len(SINE_WAVE) - SETTINGS.window)


def test_forget_gate_is_skipped_on_first_timestep(monkeypatch):
    network = SETTINGS.network
    original_tanh = np.tanh
    sizes = []
    monkeypatch.setattr(
        np, "tanh", lambda x, out: sizes.append(x.size) or original_tanh(x, out)
    )
    network.predict(network.initial_weights(1), SINE_WAVE[None, : network.inputs])
    assert sum(sizes) == (5 * network.inputs - 1) * network.units


def test_default_model_beats_linear_baseline_on_sample_series(
    spark, sample_dir, tmp_path
):
    series_df = build_long_series(read_table(spark, sample_dir, "weather_snapshots"))
    models_df = forecasting.fit_models(
        series_df, SERIES_KEY, SETTINGS, str(tmp_path)
    ).where("baseline_loss > 0")
    losses = (
        models_df.select(*SERIES_KEY, "loss")
        .toPandas()
        .set_index(list(SERIES_KEY))
        .loss
    )
    beats_baseline = []
    for key, values in (
        series_df.toPandas().sort_values("time_tag").groupby(list(SERIES_KEY)).value
    ):
        if key in losses.index:
            scaled = (
                (values - values.min()) / (values.max() - values.min())
            ).to_numpy()
            previous, target = scaled[8:-2], scaled[9:-1]
            beats_baseline.append(
                losses[key]
                < np.var(target - np.polyfit(previous, target, 1)[0] * previous)
            )
    assert len(beats_baseline) > 50 and np.mean(beats_baseline) >= 0.9


def test_forecast_skill_reports_mae_for_model_and_baselines(spark):
    schema = "series STRING, actual DOUBLE, previous DOUBLE, train_mean DOUBLE, predicted DOUBLE"
    backtest_df = make_df(
        spark,
        schema,
        [
            ("a", 1.0, 3.0, 5.0, 1.5),
            ("a", 2.0, 1.0, 5.0, 1.0),
            ("b", 0.0, 0.0, 0.0, 0.0),
        ],
    )
    assert rows(forecasting.compute_forecast_skill(backtest_df, KEYS)) == [
        ("a", 2, 0.75, 1.5, 3.5),
        ("b", 1, 0, 0, 0),
    ]


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="window"):
        ForecastSettings(window=1)
