"""Read text tables from a data directory and split them into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import repartition_if_small

NUM_FOLDS = 5


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, repartitioning small inputs to use all cores."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def in_fold(fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``NUM_FOLDS``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    ).eqNullSafe(fold)
