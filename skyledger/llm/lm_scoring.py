"""Score texts with the context-mixing model and a smoothed word unigram baseline.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. The vocabulary grows
with the corpus, so only the most frequent tokens are broadcast, up to a fixed size limit. This covers the hot keys; all
other tokens are looked up exactly with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.context_mixing import (
    ContextMixingModel,
    MixerSettings,
    train_context_mixer,
)
from skyledger.llm.texts import iter_text_chunks, make_broadcast_text_udf, split_words
from skyledger.session import materialize

END_TOKEN = "\n"
SMOOTHING = 0.5
FREQUENT_VOCAB_BYTES = 4 * 2**20

_SUMS_TYPE = (
    "struct<n_tokens: bigint, n_known: bigint, log_gain: double, rare: array<string>>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of every training ``token``, split into ``frequent`` and ``rare`` tables."""

    frequent: pa.Table
    rare: DataFrame
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class TextScorer:
    """A context-mixing model and a unigram vocabulary trained on the same texts."""

    mixing: ContextMixingModel
    vocabulary: Vocabulary


def train_scorer(
    texts: DataFrame,
    settings: MixerSettings = MixerSettings(),
    frequent_bytes: int = FREQUENT_VOCAB_BYTES,
) -> TextScorer:
    """Train both models on the full ``text`` of every row, including duplicates. Null text is treated as empty."""
    return TextScorer(
        train_context_mixer(texts, settings), build_vocabulary(texts, frequent_bytes)
    )


def score_texts(documents: DataFrame, scorer: TextScorer) -> DataFrame:
    """Return ``doc_id``, token counts and the text's log10 probability under both models for each input row.

    ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 * (V + 1)))`` over the ``n_tokens`` tokens, of which ``n_known``
    have a training count ``c`` above 0; ``N`` is ``train_tokens`` and ``V`` is the vocabulary size. ``score``,
    ``total_bits`` and ``bits_per_byte`` come from the context-mixing model.

    Null or empty text is scored as just the end token. IDs are passed through and may be null or duplicated. Other
    columns are ignored. Each text is scored in a single task's memory, regardless of length. Empty input returns an
    empty DataFrame.
    """
    vocabulary = scorer.vocabulary
    sum_frequent_tokens = partial(_frequent_token_sums, frequent=vocabulary.frequent)
    frequent_sums = make_broadcast_text_udf(
        documents.sparkSession, sum_frequent_tokens, _SUMS_TYPE
    )("text")
    scored = documents.select(
        "doc_id",
        frequent_sums.alias("sums"),
        scorer.mixing.known_code_length("text").alias("code"),
    )
    # Generated row IDs can change on task retry, so materialize them before use.
    scored = scored.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "sums.*", "code.*"
    )
    scored = materialize(scored, "text-scores")
    # A rare token may be common in these texts, but it matches only one row, so AQE can split the skewed partition.
    rare_sums = (
        scored.select("row_no", F.explode("rare").alias("token"))
        .join(vocabulary.rare, "token")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(
        SMOOTHING / (vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1))
    )
    return (
        scorer.mixing.with_total_bits(scored, "row_no")
        .join(rare_sums, "row_no", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(rare_known, 0) AS n_known",
            f"{vocabulary.n_tokens}L AS train_tokens",
            f"n_tokens * {oov_log_prob!r}D + log_gain + coalesce(rare_gain, 0) AS base_score",
            "-total_bits * log10(2) AS score",
            "total_bits",
            "total_bits / n_bytes AS bits_per_byte",
        )
    )


def build_vocabulary(
    texts: DataFrame, frequent_bytes: int = FREQUENT_VOCAB_BYTES
) -> Vocabulary:
    """Count all tokens and split them into frequent and rare tables.

    The count threshold is the lowest power of two at which the frequent tokens fit in ``frequent_bytes``.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"token": [END_TOKEN], "count": [batch.num_rows]})
            for chunk in iter_text_chunks(batch["text"]):
                tokens, counts = pc.value_counts(
                    split_words(pc.ascii_lower(chunk))[0]
                ).flatten()
                yield pa.record_batch(
                    {"token": tokens.cast(pa.string()), "count": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token STRING, count BIGINT"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
    )
    level = F.length(F.bin("count"))
    agg_exprs = map(
        F.expr,
        (
            "sum(count) AS uses",
            "count(*) AS tokens",
            "sum(octet_length(token) + 12) AS bytes",
        ),
    )
    level_stats = sorted(
        counts.groupBy(level.alias("level")).agg(*agg_exprs).collect(), reverse=True
    )
    cumulative_bytes = accumulate(row.bytes for row in level_stats)
    is_frequent = level >= min(
        (
            row.level
            for row, size in zip(level_stats, cumulative_bytes)
            if size <= frequent_bytes
        ),
        default=65,
    )
    return Vocabulary(
        counts.filter(is_frequent).toArrow().combine_chunks(),
        counts.filter(~is_frequent),
        sum(row.uses for row in level_stats),
        sum(row.tokens for row in level_stats),
    )


def _frequent_token_sums(texts: pa.Array, frequent: pa.Table) -> pa.Array:
    """Score each text's tokens against the ``frequent`` table.

    Return the total and frequent token counts, the frequent tokens' summed log10 probability gain over
    out-of-vocabulary tokens, and the tokens not found in the table.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = pa.concat_arrays(
        [pa.array([END_TOKEN], words.type), words]
    ).dictionary_encode()
    token_ids = np.insert(encoded.indices.to_numpy()[1:], offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    tokens = encoded.dictionary.cast(pa.string())
    match_indices = pc.index_in(frequent["token"], tokens)
    counts = np.zeros(len(tokens))
    counts[match_indices.drop_null().to_numpy()] = (
        frequent["count"].filter(match_indices.is_valid()).to_numpy()
    )
    log_gains = np.log10(counts / SMOOTHING + 1)[token_ids]
    rare_offsets = lengths_to_offsets(log_gains == 0)[offsets]
    return pa.StructArray.from_arrays(
        [
            np.diff(offsets),
            np.diff(offsets - rare_offsets),
            np.add.reduceat(log_gains, offsets[:-1]),
            pa.ListArray.from_arrays(
                rare_offsets, tokens.take(token_ids[log_gains == 0])
            ),
        ],
        ["n_tokens", "n_known", "log_gain", "rare"],
    )
