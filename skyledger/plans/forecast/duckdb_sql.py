"""DuckDB SQL equivalents of the exactly reproducible parts of the forecasting queries, over the input tables."""

from skyledger.plans.weather.duckdb_sql import WEATHER_LONG_SERIES

SERIES_MINMAX_SCALE = f"""
    SELECT *, min(value) OVER whole AS min_value, max(value) OVER whole AS max_value,
        if(min_value = max_value, 0, (value - min_value) / (max_value - min_value)) AS scaled
    FROM ({WEATHER_LONG_SERIES}) WINDOW whole AS (PARTITION BY station_id, series)
"""

FORECAST_TRAINING_WINDOWS = f"""
    SELECT station_id, series, (row_number() OVER by_time - 1)::INT AS window_no,
        lead(time_tag, 9) OVER by_time AS target_time,
        list(scaled) OVER (by_time ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS inputs,
        lead(scaled, 9) OVER by_time AS target
    FROM ({SERIES_MINMAX_SCALE}) WINDOW by_time AS (PARTITION BY station_id, series ORDER BY time_tag)
    QUALIFY lead(time_tag, 10) OVER by_time IS NOT NULL
"""

SERIES_CADENCE = f"""
    WITH gaps AS (
        SELECT *,
            date_diff('minute', lag(time_tag) OVER (PARTITION BY station_id, series ORDER BY time_tag), time_tag) AS gap
        FROM ({WEATHER_LONG_SERIES}))
    SELECT station_id, series, count(*) AS points, max(time_tag) AS last_time,
        last(gap ORDER BY time_tag) AS last_gap_minutes, first(gap ORDER BY uses DESC, gap) AS usual_gap_minutes,
        last_time + to_minutes(last_gap_minutes) AS next_time
    FROM (SELECT *, count(gap) OVER (PARTITION BY station_id, series, gap) AS uses FROM gaps)
    GROUP BY station_id, series
"""

MODELS_WITHOUT_LOSS = f"""
    SELECT station_id, series, coalesce(windows, 0) AS windows, min_value, max_value,
        if(windows IS NULL, 'too_short', 'fitted') AS status, baseline_loss
    FROM (SELECT DISTINCT station_id, series, min_value, max_value FROM ({SERIES_MINMAX_SCALE}))
    LEFT JOIN (SELECT station_id, series, count(*) AS windows, var_pop(target) AS baseline_loss
               FROM ({FORECAST_TRAINING_WINDOWS}) GROUP BY ALL) USING (station_id, series)
"""
