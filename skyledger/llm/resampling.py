"""Select the documents most similar to a target corpus using importance resampling.

Features are hashed into a fixed number of buckets. A bucket's *gain* is the log ratio of its target probability to its
source probability, and a document's *weight* is the mean gain of its features, read from a single lookup array. Adding
Gumbel noise to the weights gives *scores*, and the top-k scores form a sample without replacement. All three are
fixed-point integers scaled by 1000, so results do not depend on summation order.

Texts are scanned twice and never shuffled; only the bucket counts and scores are shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, expand_ranges
from skyledger.llm.ranking import with_ranks
from skyledger.llm.rows import pack_row, unpack
from skyledger.llm.texts import iter_text_chunks, make_broadcast_text_udf, split_words
from skyledger.session import materialize

METRIC_COLUMNS = ("n_features", "weight", "score", "rank", "n_words")

# Fixed-point scale factor for gains, weights and scores, which are in natural-log units.
_SCALE = 1000
# Limits the size of the broadcast gains array, which takes 8 bytes per bucket.
_MAX_BUCKETS = 2**22
# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


@dataclass(frozen=True)
class ResamplingRules:
    """Feature extraction and sampling settings.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Features are all
    space-joined n-grams of 1 to ``max_run_words`` words, bucketed by CRC-32 modulo ``buckets``. The sample size is
    ``percent`` percent of the documents with at least ``min_words`` words, rounded down.
    """

    max_run_words: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024

    def __post_init__(self) -> None:
        if not (
            self.max_run_words >= 1
            and 1 <= self.buckets <= _MAX_BUCKETS
            and 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"max_run_words must be positive, buckets 1 to {_MAX_BUCKETS} and percent 0 to 100"
            )


def resample(
    documents: DataFrame,
    target: DataFrame,
    rules: ResamplingRules = ResamplingRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``keep`` columns plus ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

    ``rank`` numbers the sampled documents from 1 by descending score and is null for the rest. Ties are broken by
    ascending ``doc_id`` (nulls last), then by input order. The noise depends only on the seed and the id, with a null
    id treated as an empty string. Duplicate rows are counted and ranked individually.

    A null or empty text has no features and weight 0. Each text is loaded fully into one task's memory, regardless of
    length. An empty target is treated as a uniform distribution over buckets, and empty input returns no rows. Other
    columns in both tables are ignored, and a ``keep`` column with the same name as a metric is overwritten.
    """
    gains = compute_bucket_log_ratios(
        count_buckets(documents, rules), count_buckets(target, rules)
    )
    weight_udf = make_broadcast_text_udf(
        documents.sparkSession,
        partial(_compute_importance_weights, gains=gains, rules=rules),
        "struct<n_words: bigint, n_features: bigint, weight: bigint>",
    )
    drop_cols = {name.lower() for name in documents.columns if name not in keep}
    rows = pack_row(
        documents, *drop_cols, *METRIC_COLUMNS, doc_id="doc_id", text="text"
    ).withColumn("found", weight_udf("text"))
    score_expr = f"found.weight + {_gumbel_noise('doc_id', rules.seed)} AS score"
    scored = materialize(
        rows.selectExpr("row", "doc_id", "found.*", score_expr), "importance-scores"
    )

    is_eligible = F.col("n_words") >= rules.min_words
    eligible = scored.filter(is_eligible)
    sort_key = (
        "named_struct('score', -score, 'unnamed', doc_id IS NULL, 'doc_id', doc_id)"
    )
    ranked = with_ranks(eligible, sort_key, top=rules.percent * eligible.count() // 100)
    return unpack(
        ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True),
        *METRIC_COLUMNS,
    )


def count_buckets(texts: DataFrame, rules: ResamplingRules) -> np.ndarray:
    """Count the ``text`` column's features per bucket. Each task emits one partial count per non-empty bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                for buckets, _ in iter_feature_buckets(chunk, rules):
                    counts += np.bincount(buckets, minlength=rules.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket BIGINT, count BIGINT"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(rules.buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals


def compute_bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, with add-one smoothing, scaled and floored."""
    source_counts = source_counts + 1
    target_counts = target_counts + 1
    ratios = (
        target_counts
        * float(source_counts.sum())
        / (source_counts * float(target_counts.sum()))
    )
    # Use math.log because the last bit of NumPy's log is CPU-dependent and could change the floored result.
    return np.array(
        [math.floor(_SCALE * math.log(ratio)) for ratio in ratios.tolist()], np.int64
    )


def iter_feature_buckets(
    texts: pa.Array, rules: ResamplingRules
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a chunk's n-gram bucket ids and per-text n-gram counts for each n from 1 to ``max_run_words``."""
    _, offsets, content = texts.buffers()
    normalized = pa.py_buffer(content.to_pybytes().translate(_WORD_TRANSLATION_TABLE))
    words, word_offsets = split_words(
        pa.Array.from_buffers(texts.type, len(texts), [None, offsets, normalized])
    )
    ngrams = words
    for length in range(1, rules.max_run_words + 1):
        counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
        if length > 1:
            _, starts = expand_ranges(word_offsets[:-1], counts)
            ngram_words = (words.take(starts + offset) for offset in range(length))
            ngrams = pc.binary_join_element_wise(
                *ngram_words, pa.scalar(" ", words.type)
            )
        encoded = ngrams.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        buckets = (
            np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
            % rules.buckets
        )
        yield buckets[encoded.indices.to_numpy()], counts


def _compute_importance_weights(
    texts: pa.Array, gains: np.ndarray, rules: ResamplingRules
) -> pa.Array:
    total_gain = np.zeros(len(texts), np.int64)
    counts_by_length = []
    for buckets, counts in iter_feature_buckets(texts, rules):
        total_gain += np.diff(
            lengths_to_offsets(gains[buckets])[lengths_to_offsets(counts)]
        )
        counts_by_length.append(counts)
    n_features = sum(counts_by_length)
    return pa.StructArray.from_arrays(
        [counts_by_length[0], n_features, total_gain // np.maximum(n_features, 1)],
        ["n_words", "n_features", "weight"],
    )


def _gumbel_noise(id_col: str, seed: int) -> str:
    digest = f"sha2(concat('{seed}:', coalesce(CAST({id_col} AS STRING), '')), 256)"
    uniform = f"(CAST(conv(left({digest}, 8), 16, 10) AS DOUBLE) + 0.5D) / {2**32}D"
    return f"floor(-{_SCALE} * ln(-ln({uniform})))"
