"""Space-weather jobs and reports over the tables in a data directory. Jobs write to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.star import Dimension
from skyledger.operators.timeseries import find_constant_runs
from skyledger.plans.weather import alignment, feeds, reports, series, star
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_repartitioned, read_table


def weather_star_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the aligned feeds into an empty star schema and return the stored facts with their dimension values."""
    snapshots = read_repartitioned(spark, data_dir, "weather_snapshots")
    return star.read_weather_facts(
        star.load_snapshots(snapshots, new_scratch_path(spark, "warehouse"))
    )


def dim_mag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dimension table of distinct solar-wind field vectors."""
    return _load_sensor_dimension(spark, data_dir, star.MAG_SENSOR)


def dim_plasma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dimension table of distinct plasma readings."""
    return _load_sensor_dimension(spark, data_dir, star.PLASMA_SENSOR)


def dim_magnetometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dimension table of distinct magnetometer readings."""
    return _load_sensor_dimension(spark, data_dir, star.MAGNETOMETER_SENSOR)


def dim_proton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the dimension table of distinct proton fluxes and energy bands."""
    return _load_sensor_dimension(spark, data_dir, star.PROTON_SENSOR)


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid readings and entries with invalid time tags, and return the quarantined rows."""
    snapshots = read_table(spark, data_dir, "weather_snapshots")
    return feeds.quarantine_invalid_readings(
        snapshots, new_scratch_path(spark, "weather-quarantine")
    ).drop("entry")


def weather_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the matrix and record feeds into one typed table of minute-level readings."""
    return feeds.clean_readings(read_table(spark, data_dir, "weather_snapshots")).drop(
        "fetched_at"
    )


def weather_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the four feeds of each snapshot by minute into one wide table, ordered by time within each snapshot."""
    return alignment.align_on_minute(
        read_repartitioned(spark, data_dir, "weather_snapshots")
    )


def weather_positional_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the feeds by array position and flag rows with mismatched minutes."""
    return alignment.align_by_position(read_table(spark, data_dir, "weather_snapshots"))


def weather_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping snapshots into 13 series per station, keeping the latest revision of each minute."""
    return series.build_long_series(read_table(spark, data_dir, "weather_snapshots"))


def weather_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute-level readings into hourly statistics per station and series."""
    return series.compute_hourly_summary(weather_long_series(spark, data_dir))


def weather_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of each series across all stations."""
    return series.estimate_daily_quantiles(weather_long_series(spark, data_dir))


def weather_reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings revised by later snapshots, which produce multiple fact rows for the same minute."""
    return series.find_reading_revisions(
        read_table(spark, data_dir, "weather_snapshots")
    )


def solar_wind_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation between the solar-wind field and each station's magnetometer."""
    return series.compute_lag_correlation(
        read_table(spark, data_dir, "weather_snapshots")
    )


def weather_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data for the three standard charts, using only complete readings."""
    return reports.build_chart_series(read_table(spark, data_dir, "weather_snapshots"))


def proton_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proton flux time series for each energy band with more than two readings in a snapshot."""
    return reports.proton_band_series(
        read_repartitioned(spark, data_dir, "weather_snapshots")
    )


def weather_sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minutes per day in which each station's four sensors reported data."""
    return reports.compute_sensor_coverage(
        read_table(spark, data_dir, "weather_snapshots")
    )


def weather_stuck_sensors(
    spark: SparkSession, data_dir: str, min_points: int = 30
) -> DataFrame:
    """Find constant-value runs in each series, which look like valid data but indicate a stuck sensor."""
    return find_constant_runs(
        weather_long_series(spark, data_dir), series.SERIES_KEY, min_points
    )


def weather_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's feeds that no snapshot covers."""
    return reports.find_feed_gaps(read_table(spark, data_dir, "weather_snapshots"))


def proton_storm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect radiation storms: periods when a station's 10 MeV proton flux stays at or above the threshold."""
    return reports.find_storm_episodes(read_table(spark, data_dir, "weather_snapshots"))


def _load_sensor_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    snapshots = read_table(spark, data_dir, "weather_snapshots")
    return star.upsert_sensor_dimension(
        snapshots, dimension, new_scratch_path(spark, "dimension")
    ).selectExpr(*dimension.key)
