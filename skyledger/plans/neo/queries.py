"""Asteroid jobs and reports over the tables in a data directory. Jobs write to a new scratch directory."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.quarantine import split_rejected
from skyledger.operators.star import Dimension
from skyledger.plans.neo import catalogue, positions, reports, star
from skyledger.plans.neo.records import (
    accepted_records,
    with_record_arrival,
    with_verdict,
)
from skyledger.session import new_scratch_path
from skyledger.sources.tables import read_repartitioned, read_table

# Default as-of timestamp and date range for reports.
AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)
AS_OF_MONTH = (date(2025, 1, 1), date(2025, 1, 31))


def neo_star_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import asteroid records into an empty star schema and return the stored facts with their dimension values."""
    records = with_record_arrival(read_repartitioned(spark, data_dir, "neo_records"))
    return star.asteroid_facts(
        star.load_records(records, new_scratch_path(spark, "warehouse"))
    )


def neo_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected asteroid records to separate tables and return the rejects with their reasons."""
    records = read_table(spark, data_dir, "neo_records").dropDuplicates(["record_id"])
    rejected = split_rejected(
        with_verdict(records), new_scratch_path(spark, "neo-quarantine")
    ).rejected
    return rejected.selectExpr("record_id", "name", "reason", "bad_approaches")


def orbit_type_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the orbit class dimension, keeping the first description and latest name for each class range."""
    return star.upsert_orbit_types(
        read_repartitioned(spark, data_dir, "neo_records"),
        new_scratch_path(spark, "orbit-types"),
    )


def dim_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the magnitude dimension: absolute magnitudes, deduplicated by numeric value."""
    return _load_dimension(spark, data_dir, star.MAGNITUDE)


def dim_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the diameter dimension: the distinct diameter midpoints in four units."""
    return _load_dimension(spark, data_dir, star.DIAMETER)


def dim_asteroid_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the detail dimension: the distinct flags and orbits, so a refitted orbit adds a new row."""
    return _load_dimension(spark, data_dir, star.DETAIL)


def neo_current_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill and the daily changes into a stored catalogue with one current row per asteroid."""
    stored_catalogue = catalogue.StoredCatalogue(
        spark, new_scratch_path(spark, "catalogue")
    )
    stored_catalogue.merge(read_table(spark, data_dir, "neo_records"))
    return stored_catalogue.read()


def neo_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the current catalogue into one row per asteroid and close approach."""
    return catalogue.close_approaches(read_table(spark, data_dir, "neo_records"))


def neo_catalogue_page(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 10
) -> DataFrame:
    """Return one page of the catalogue, sorted by name."""
    return catalogue.catalogue_page(
        read_table(spark, data_dir, "neo_records"), page, page_size
    )


def neo_orbit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build orbit versions with validity periods (SCD Type 2) from successive asteroid records."""
    return catalogue.orbit_history(read_repartitioned(spark, data_dir, "neo_records"))


def approaches_by_class_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report close approaches and hazardous asteroids per orbit class, year and quarter."""
    return reports.approaches_by_class_quarter(
        read_repartitioned(spark, data_dir, "neo_records")
    )


def closest_approaches_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten closest approaches of every year."""
    return reports.closest_approaches_per_year(
        read_table(spark, data_dir, "neo_records")
    )


def upcoming_hazard_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List hazardous or Sentry-monitored asteroids with their next close approach."""
    return reports.hazard_watchlist(read_table(spark, data_dir, "neo_records"), as_of)


def miss_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate miss distance quantiles per decade and hazard flag."""
    return reports.miss_distance_quantiles(read_table(spark, data_dir, "neo_records"))


def neo_size_hazard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current catalogue by orbit class and size, with hazard shares and subtotals."""
    return reports.size_hazard_profile(read_table(spark, data_dir, "neo_records"))


def neo_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute every asteroid's heliocentric position at a given time."""
    return positions.solar_positions(read_table(spark, data_dir, "neo_records"), as_of)


def neo_positions_earth_centred(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute every asteroid's position as in legacy reports, treating its elements as a geocentric orbit."""
    return positions.earth_centred_positions(
        read_table(spark, data_dir, "neo_records"), as_of
    )


def neo_daily_ephemeris(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = AS_OF_MONTH
) -> DataFrame:
    """Compute every asteroid's position and distance from the Sun for each day in a date range."""
    return positions.daily_ephemeris(
        read_table(spark, data_dir, "neo_records"), *date_range
    )


def neo_nearest_to_earth(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = AS_OF_MONTH
) -> DataFrame:
    """Rank the ten asteroids closest to the Earth for each day in a date range."""
    return positions.nearest_to_earth(
        read_table(spark, data_dir, "neo_records"), *date_range
    )


def _load_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    accepted = accepted_records(read_repartitioned(spark, data_dir, "neo_records"))
    return dimension.upsert(accepted, new_scratch_path(spark, "dimension")).selectExpr(
        *dimension.key
    )
