"""Bytes read by a small incremental load stay roughly constant when the star schema's history grows tenfold."""

import pytest

from skyledger.plans.neo.records import with_record_arrival
from skyledger.plans.neo.star import load_records
from skyledger.plans.news.entries import with_entry_arrival
from skyledger.plans.news.star import load_items
from skyledger.plans.weather.star import load_snapshots
from tests.builders import MAG_HEADER, table

HISTORY_ROWS = 20_000
TIMESTAMP_FROM_AGE_EXPR = "timestampadd(MINUTE, -int(id), TIMESTAMP '2025-01-01')"


def neo_records(spark, ids_df):
    """Build synthetic NEO records whose orbits were determined ``id`` minutes before 2025."""
    orbit_expr = f"struct(string({TIMESTAMP_FROM_AGE_EXPR}) AS orbit_determination_date) AS orbital_data"
    records_df = ids_df.selectExpr("id AS record_id", "string(id) AS name", orbit_expr)
    return with_record_arrival(
        table(spark, "neo_records", []).unionByName(
            records_df, allowMissingColumns=True
        )
    )


def news_items(spark, ids_df):
    """Build synthetic news items published ``id`` minutes before 2025. Every 50th has an invalid timestamp."""
    items_df = ids_df.selectExpr(
        "id AS entry_id",
        f"{TIMESTAMP_FROM_AGE_EXPR} AS fetched_at",
        "'articles' AS category",
        "'Site' AS news_site",
        *(
            f"md5(string(id)) AS {name}"
            for name in ("title", "summary", "url", "image_url")
        ),
        f"""IF(id % 50 = 0, '?', date_format({TIMESTAMP_FROM_AGE_EXPR}, "yyyy-MM-dd'T'HH:mm:ss'Z'")) AS published_at""",
    )
    return with_entry_arrival(items_df)


def weather_snapshots(spark, ids_df):
    """Build synthetic single-reading snapshots, 100 per station."""
    reading_expr = "array('2025-01-01 00:00', string(id), string(hash(id)), '0')"
    mag_expr = f"array(array{tuple(MAG_HEADER)}, {reading_expr}) AS mag"
    snapshots_df = ids_df.selectExpr(
        "id AS snapshot_id", "id DIV 100 AS station_id", mag_expr
    )
    return table(spark, "weather_snapshots", []).unionByName(
        snapshots_df, allowMissingColumns=True
    )


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.fixture
def counted_reads(spark):
    """Make Hadoop's read statistics accurate: they omit Parquet's vectored reads and count a full buffer per seek."""
    settings = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "io.file.buffer.size": "4096",
        "fs.file.impl.disable.cache": "true",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.usefixtures("no_broadcast", "counted_reads")
@pytest.mark.parametrize("star", ["neo", "news", "weather"])
def test_incremental_load_reads_stay_bounded_with_10x_history(
    spark, tmp_path, scorer, star
):
    def load(ids_df, warehouse_dir):
        if star == "neo":
            return load_records(neo_records(spark, ids_df), warehouse_dir)
        if star == "news":
            return load_items(news_items(spark, ids_df), scorer, warehouse_dir)
        return load_snapshots(weather_snapshots(spark, ids_df), warehouse_dir)

    # The batch mixes new rows, rows that overlap the most recent history, and a few duplicates of much older rows.
    batch_df = spark.range(-200, 200).union(spark.range(1001, HISTORY_ROWS, 6000))
    bytes_per_load = []
    for history_size in (HISTORY_ROWS, 10 * HISTORY_ROWS):
        fact_table = load(
            spark.range(history_size), str(tmp_path / str(history_size))
        ).facts
        count_before = fact_table.read().count()
        bytes_before = bytes_read(spark)
        load(batch_df, str(tmp_path / str(history_size)))
        bytes_per_load.append(bytes_read(spark) - bytes_before)
        assert fact_table.read().count() - count_before == (
            196 if star == "news" else 200
        )
    assert bytes_per_load[1] < 1.5 * bytes_per_load[0]
