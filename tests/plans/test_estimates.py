"""Sketches stay within their error bounds, and forecasts on the sample data meet accuracy thresholds."""

import numpy as np

from skyledger.plans.forecast import queries as forecast
from skyledger.plans.forecast.duckdb_sql import SERIES_CADENCE
from skyledger.plans.neo.duckdb_sql import NEO_CLOSE_APPROACHES
from skyledger.plans.neo.queries import miss_distance_quantiles_approx
from skyledger.plans.news.duckdb_sql import EXACT_DIMENSION_GROWTH
from skyledger.plans.news.queries import news_dimension_growth_approx
from skyledger.plans.weather.duckdb_sql import WEATHER_LONG_SERIES
from skyledger.plans.weather.queries import weather_quantiles_approx
from tests.comparison import assert_tables_equal, rows, run_sql

SERIES_STATS_SQL = f"""
    SELECT * FROM ({SERIES_CADENCE}) JOIN (
        SELECT station_id, series, min(value) AS low, max(value) AS high, high - low AS span,
            arg_max(value, time_tag) AS newest
        FROM ({WEATHER_LONG_SERIES}) GROUP BY station_id, series) USING (station_id, series)
"""


def assert_quantiles(values, estimates, quantiles):
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        ranks = np.flatnonzero(np.sort(values) == estimate) + 1
        assert np.abs(ranks - quantile * len(values)).min() <= 0.005 * len(values) + 1


def with_series_stats(df, data_dir):
    return df.toPandas().merge(
        run_sql(data_dir, SERIES_STATS_SQL).to_pandas(), on=["station_id", "series"]
    )


def test_weather_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"SELECT series, time_tag::DATE, list(value) FROM ({WEATHER_LONG_SERIES}) GROUP BY ALL",
    )
    estimated = rows(weather_quantiles_approx(spark, data_dir))
    for (*group_key, values), (series, day, point_count, *estimates) in zip(
        rows(exact), estimated, strict=True
    ):
        assert [series, day, point_count] == [*group_key, len(values)]
        assert_quantiles(values, estimates, (0.01, 0.5, 0.95, 0.99))


def test_miss_distance_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT year(approach_time) // 10 * 10, hazardous, list(miss_km) FROM ({NEO_CLOSE_APPROACHES})
        WHERE miss_km IS NOT NULL GROUP BY ALL
    """
    estimated = rows(miss_distance_quantiles_approx(spark, data_dir))
    for (*group_key, values), row in zip(
        rows(run_sql(data_dir, exact_sql)), estimated, strict=True
    ):
        assert row[:4] == (*group_key, len(values), min(values))
        assert_quantiles(values, row[4:], (0.05, 0.5, 0.95))


def test_dimension_growth(spark, data_dir):
    estimated = rows(news_dimension_growth_approx(spark, data_dir))
    for exact, row in zip(
        rows(run_sql(data_dir, EXACT_DIMENSION_GROWTH)), estimated, strict=True
    ):
        assert row[:2] == exact[:2]
        assert all(
            abs(estimate - count) <= max(3, 0.05 * count)
            for estimate, count in zip(row[2:], exact[2:])
        )


def test_models_outperform_mean_baseline(spark, sample_dir):
    models_pdf = (
        forecast.forecast_model_fit(spark, sample_dir)
        .where("windows >= 100 AND baseline_loss > 0")
        .toPandas()
    )
    assert (models_pdf.loss < models_pdf.baseline_loss).mean() >= 0.9


def test_forecasts_start_near_the_last_value_and_stay_in_range(spark, sample_dir):
    pdf = with_series_stats(forecast.weather_forecast(spark, sample_dir), sample_dir)
    assert (
        len(pdf)
        == 50
        * run_sql(sample_dir, f"FROM ({SERIES_CADENCE}) WHERE points > 10").num_rows
    )
    assert (
        pdf.time_tag
        == pdf.last_time + pdf.step * pdf.last_gap_minutes * np.timedelta64(1, "m")
    ).all()
    assert (pdf.last_value == pdf.newest).all()
    assert (pdf.forecast == pdf.newest)[pdf.span == 0].all()
    varying_pdf = pdf[pdf.span > 0]
    assert ((varying_pdf.forecast - varying_pdf.newest).abs() / varying_pdf.span)[
        varying_pdf.step == 1
    ].mean() < 0.2
    assert (
        varying_pdf.forecast.between(
            varying_pdf.low - varying_pdf.span, varying_pdf.high + varying_pdf.span
        ).mean()
        >= 0.95
    )
    assert (varying_pdf.forecast != varying_pdf.newest).mean() > 0.95


def test_timeline_is_the_history_followed_by_fifty_forecasts(spark, data_dir):
    timeline_df = forecast.weather_forecast_timeline(spark, data_dir)
    history_df = timeline_df.where("NOT is_forecast AND forecast IS NULL")
    assert_tables_equal(
        history_df.selectExpr("station_id", "series", "time_tag", "observed AS value"),
        run_sql(
            data_dir,
            f"FROM ({WEATHER_LONG_SERIES}) WHERE series IN ('bx_gsm', 'by_gsm', 'bz_gsm')",
        ),
    )
    for _, series_pdf in with_series_stats(timeline_df, data_dir).groupby(
        ["station_id", "series"]
    ):
        future_pdf = series_pdf[series_pdf.is_forecast]
        assert (
            future_pdf.time_tag.nunique()
            == len(future_pdf)
            == (50 if series_pdf.points.iloc[0] > 10 else 0)
        )
        assert (
            (future_pdf.time_tag > future_pdf.last_time)
            & np.isfinite(future_pdf.forecast)
            & future_pdf.observed.isna()
        ).all()


def test_backtest_outperforms_mean_baseline(spark, sample_dir):
    backtest_pdf = with_series_stats(
        forecast.forecast_backtest(spark, sample_dir), sample_dir
    )
    assert (
        len(backtest_pdf)
        == 50
        * run_sql(sample_dir, f"FROM ({SERIES_CADENCE}) WHERE points >= 150").num_rows
    )
    varying_pdf = backtest_pdf[backtest_pdf.span > 0]
    model_error, baseline_error = (
        ((varying_pdf[column] - varying_pdf.actual).abs() / varying_pdf.span).mean()
        for column in ("predicted", "train_mean")
    )
    assert model_error < 0.8 * baseline_error
