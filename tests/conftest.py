"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger.operators.sentiment import SentimentScorer
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import build_session
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.builders import LEXICON, add_input_file, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local Spark session. The JIT is limited to C1, which is faster for the many tiny jobs that tests run."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:ParallelGCThreads=2"
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": str(tmp_dir / "scratch"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the unmodified sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def data_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Combine the sample tables with the edge-case rows, storing each table as a directory of Parquet files."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        add_input_file(tables_dir, name, EDGE_CASE_ROWS[name])
        shutil.copyfile(
            Path(sample_dir, f"{name}.parquet"),
            tables_dir / f"{name}.parquet" / "sample.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def scorer(spark: SparkSession) -> SentimentScorer:
    """Create a sentiment scorer from the small lexicon in ``tests.builders``."""
    return SentimentScorer(table(spark, "sentiment_lexicon", LEXICON))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins, since most tables on a cluster are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
