"""Five-stage pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
materialized as Parquet and read back as the next stage's ``docs``, so losing an executor only recomputes part of one
stage. Every stage except the last preserves its input columns.

Edge cases follow the underlying operators: null and empty texts are dropped in the first stage and duplicate rows in
the second. Null ids, languages and sources pass through, as do extra columns, except that the last stage overwrites an
existing ``shard`` column. Each text must fit in a single task's memory. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import mix_sources
from skyledger.llm.quality import drop_low_quality
from skyledger.llm.rows import pack_row, unpack
from skyledger.llm.sharding import write_shards
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.tables import read_corpus
from skyledger.session import materialize, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to weight each source by the square root of its byte size, then shuffle them."""
    return unpack(
        mix_sources(pack_row(docs, doc_id="doc_id", text="text", source="source"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write size-bounded shards to the scratch directory and return their rows with a ``shard`` column.

    Upsampled copies of a document are assigned to shards independently and keep their shuffled order within each shard.
    """
    return write_shards(
        docs, new_scratch_path(spark, "shards"), spread_repeats=True
    ).rows


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
