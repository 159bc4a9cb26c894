"""A byte-level language model based on logistic context mixing.

Each byte is predicted bit by bit. For each order k, the previous k bytes and the current byte's earlier bits are hashed
to a slot that counts the zeros and ones that followed. The logits of these predictors are mixed using one of many
weight sets, selected by a gate based on the longest observed context and its count. An adaptive probability map then
refines the result. The weights and the map are trained by online gradient descent on the coding cost.

An n-gram (``gram`` in the code) is a byte together with its longest context. Training uses only the counts of distinct
n-grams, so the model depends on all texts but not on their order or partitioning. Scoring does not update the model:
each text is scored independently, and held-out texts never affect training.

Short orders share a broadcast hash table. Long orders are counted exactly, with n-grams sharded by context suffix, so
the model grows with the corpus. The costs of the most frequent n-grams are broadcast, and all other costs are looked
up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyledger.llm.arrays import GOLDEN_GAMMA, blocks, lengths_to_offsets, mix64
from skyledger.llm.texts import (
    CHUNK_BYTES,
    iter_text_chunks,
    join_words,
    split_words,
    make_text_udf,
)
from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.session import materialize

# Words contain no ASCII whitespace, so a tab can serve as left padding and a newline as the end-of-text marker.
_BEFORE, _END = "\t", "\n"
# Additive smoothing for both counts of a slot.
_PRIOR = np.float32(0.4)
# Number of power-of-two buckets for the context count when selecting a gate.
_COUNT_LEVELS = 12
# The probability map has a knot at every integer logit from -_MAX_LOGIT to _MAX_LOGIT.
_MAX_LOGIT = 12
_KNOTS = 2 * _MAX_LOGIT + 2
# The lowest long order, and also the length in bytes of the context suffix used as the shard key.
_MIN_LONG_ORDER = 3
# Number of slices the count table is split into for aggregation.
_TABLE_SLICES = 64
# Approximate number of distinct n-grams per shard, and the mini-batch size.
_GRAMS_PER_LEARNER, _GRAMS_PER_STEP = 2**16, 256
# Lookup batch size for a scoring task, and the number of index bits in its cost cache.
_GRAMS_PER_LOOKUP, _CACHE_BITS = 2**18, 21


@dataclass(frozen=True)
class MixerSettings:
    """Configuration for the context mixing model.

    ``orders`` lists the context lengths in bytes, ascending. Orders below 3 share ``2 ** table_bits`` 8-byte slots.
    At most ``2 ** broadcast_bits`` n-gram costs are broadcast, at 16 bytes each; this limit does not affect scores.
    """

    orders: tuple[int, ...] = (0, 1, 2, 3, 4, 5)
    table_bits: int = 22
    learning_rate: float = 0.1
    broadcast_bits: int = 21

    def __post_init__(self) -> None:
        is_ascending = list(self.orders) == sorted(set(self.orders) & set(range(8)))
        if not (
            self.orders
            and is_ascending
            and self.orders[0] < _MIN_LONG_ORDER <= self.orders[-1]
        ):
            raise ValueError(
                f"orders must ascend within 0 to 7, from below {_MIN_LONG_ORDER} to {_MIN_LONG_ORDER} or more"
            )
        if not all(8 <= bits <= 27 for bits in (self.table_bits, self.broadcast_bits)):
            raise ValueError("table_bits and broadcast_bits must be between 8 and 27")


@dataclass(frozen=True)
class BitFeatures:
    """Per-bit features: the bit's ``value``, its byte's earlier bits (``node``), context ``hashes`` and ``slots``."""

    value: np.ndarray
    node: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, grams: np.ndarray, orders: Sequence[int], table_bits: int
    ) -> BitFeatures:
        """Extract eight bits per n-gram, most significant first, with one row of hashes and slots per order."""
        bit_prefixes = (grams & 255 | 256).astype(np.intp)[:, None] >> np.arange(
            7, -1, -1
        )
        node = bit_prefixes >> 1
        contexts = np.stack(
            [mix64((grams >> 8 & 256**order - 1) * 8 + order) for order in orders]
        )
        hashes = (
            contexts[:, :, None] ^ mix64(np.arange(256, dtype=np.uint64))[node]
        ) * GOLDEN_GAMMA
        hashes = hashes.reshape(len(contexts), -1)
        return cls(
            (bit_prefixes & 1).ravel(),
            node.ravel(),
            hashes,
            (hashes >> 64 - table_bits).view(np.int64),
        )


class ContextCountShard:
    """Zero and one counts for the long contexts in a shard of n-grams, keyed by the full context hash."""

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, settings: MixerSettings
    ) -> None:
        self.orders = tuple(
            order for order in settings.orders if order >= _MIN_LONG_ORDER
        )
        bits = BitFeatures.of(grams, self.orders, settings.table_bits)
        self.hashes, slots = np.unique(bits.hashes.ravel(), return_inverse=True)
        cells = 2 * slots + np.tile(bits.value, len(self.orders))
        weights = np.tile(counts.repeat(8), len(self.orders))
        self.table = (
            np.bincount(cells, weights, 2 * len(self.hashes))
            .astype(np.float32)
            .reshape(-1, 2)
        )

    def counts(self, bits: BitFeatures) -> np.ndarray:
        """Look up the counts for each long order. ``bits`` must come from n-grams in this shard."""
        return self.table.take(
            np.searchsorted(self.hashes, bits.hashes[-len(self.orders) :]), axis=0
        )


class Mixer:
    """The gated weights and the probability map, stored as views of a single ``parameters`` vector."""

    def __init__(
        self, settings: MixerSettings, parameters: np.ndarray | None = None
    ) -> None:
        n_inputs = len(settings.orders)
        n_gates = (n_inputs + 1) * _COUNT_LEVELS * 2
        if parameters is None:
            parameters = np.concatenate(
                [np.full(n_inputs * n_gates, 1 / n_inputs), np.zeros(256 * _KNOTS)]
            )
        self.settings = settings
        self.parameters = parameters.astype(np.float32)
        self.weights = self.parameters[: n_inputs * n_gates].reshape(n_inputs, n_gates)
        self.corrections = self.parameters[n_inputs * n_gates :]

    def costs(
        self, table: np.ndarray, grams: np.ndarray, shard: ContextCountShard
    ) -> np.ndarray:
        """Return the cost in bits of encoding each n-gram's last byte. ``shard`` provides the long-order counts."""
        bits = self._bits(grams)
        logits = self._refine(bits, self._mix(table, bits, shard, own=0)[2])[2].astype(
            float
        )
        return (
            np.log2(1 + np.exp(np.where(bits.value, -logits, logits)))
            .reshape(-1, 8)
            .sum(axis=1)
        )

    def learn(
        self,
        table: np.ndarray,
        grams: np.ndarray,
        counts: np.ndarray,
        shard: ContextCountShard,
    ) -> None:
        """Run one online training pass with AdaGrad, weighting each n-gram by its count.

        The occurrence being predicted is subtracted from the counts (leave-one-out) to mimic scoring unseen text.
        """
        squared_grad_sum = np.full(len(self.parameters), 1.0)
        for batch in blocks(len(grams), _GRAMS_PER_STEP):
            bits, sample_weight = self._bits(grams[batch]), np.repeat(counts[batch], 8)
            inputs, gate, mixed_logits = self._mix(table, bits, shard, own=1)
            knot, fraction, refined_logits = self._refine(bits, mixed_logits)
            mixed_error, refined_error = (
                sample_weight * (bits.value - 1 / (1 + np.exp(-x)))
                for x in (mixed_logits, refined_logits)
            )
            gate_grads = [
                np.bincount(gate, mixed_error * row, self.weights.shape[1])
                for row in inputs
            ]
            knot_grads = np.bincount(
                knot, refined_error * (1 - fraction), len(self.corrections)
            )
            knot_grads += np.bincount(
                knot + 1, refined_error * fraction, len(self.corrections)
            )
            gradient = np.concatenate([*gate_grads, knot_grads])
            squared_grad_sum += gradient * gradient
            self.parameters += (
                self.settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
            )

    def _bits(self, grams: np.ndarray) -> BitFeatures:
        return BitFeatures.of(grams, self.settings.orders, self.settings.table_bits)

    def _mix(
        self, table: np.ndarray, bits: BitFeatures, shard: ContextCountShard, own: int
    ) -> tuple[np.ndarray, ...]:
        """Return the predictors' logits, the gate index, and the mixed logit that the bit is 1."""
        counts = np.concatenate(
            [table.take(bits.slots[: -len(shard.orders)], axis=0), shard.counts(bits)]
        )
        if own:
            counts = np.maximum(counts - np.eye(2, dtype=np.float32)[bits.value], 0)
        # A context cannot occur more often than its suffix, so any excess comes from a hash collision.
        for order in range(1, len(counts)):
            np.minimum(counts[order], counts[order - 1], out=counts[order])
        zeros = counts[..., 0]
        ones = counts[..., 1]
        bit_indices = np.arange(counts.shape[1])
        n_seen_orders = np.count_nonzero(zeros + ones, axis=0)
        longest_zeros, longest_ones = counts[n_seen_orders - 1, bit_indices].T
        level = np.minimum(np.frexp(longest_zeros + longest_ones)[1], _COUNT_LEVELS - 1)
        gate = (n_seen_orders * _COUNT_LEVELS + level) * 2 + (
            np.minimum(longest_zeros, longest_ones) > 0
        )
        inputs = np.log((ones + _PRIOR) / (zeros + _PRIOR))
        return (
            inputs,
            gate,
            (inputs * self.weights.take(gate, axis=1))
            .sum(axis=0)
            .clip(-_MAX_LOGIT, _MAX_LOGIT),
        )

    def _refine(
        self, bits: BitFeatures, logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the lower knot index, the interpolation fraction, and the logits plus the interpolated correction."""
        fraction, lower = np.modf(logits + _MAX_LOGIT)
        knot = bits.node * _KNOTS + lower.astype(np.intp)
        return (
            knot,
            fraction,
            logits
            + self.corrections[knot] * (1 - fraction)
            + self.corrections[knot + 1] * fraction,
        )


@dataclass(frozen=True)
class ContextMixingModel:
    """A trained model: the broadcast count ``table``, the ``mixer``, and the training ``grams`` with their ``count``.

    ``frequent`` holds the most frequent n-grams, sorted, and their costs.
    """

    table: Broadcast
    mixer: Mixer
    grams: DataFrame
    frequent: Broadcast

    def known_code_length(self, text: Column | str) -> Column:
        """Return a struct of the text's ``n_bytes``, ``rare_grams`` and ``known_bits`` (the cost of all other n-grams).

        The text is encoded as its words separated by single spaces, followed by one end-of-text byte.
        """
        result_type = "struct<known_bits: double, n_bytes: bigint, rare_grams: array<struct<gram: bigint, uses: int>>>"
        return make_text_udf(_Scorer(self).code_lengths, result_type)(text)

    def with_total_bits(self, scored_df: DataFrame, key: str) -> DataFrame:
        """Add ``total_bits`` to a materialized DataFrame with a unique ``key`` and the ``known_code_length`` fields."""
        rare_df = scored_df.select(key, F.inline("rare_grams"))
        query_df = rare_df.select("gram").distinct()
        costs_df = materialize(
            gram_costs(self.table, self.mixer, self.grams, query_df), "gram-costs"
        )
        rare_bits_df = (
            rare_df.join(costs_df, "gram")
            .groupBy(key)
            .agg(F.expr("sum(uses * cost) AS rare_bits"))
        )
        return scored_df.join(rare_bits_df, key, "left").withColumn(
            "total_bits", F.expr("known_bits + coalesce(rare_bits, 0)")
        )


def gram_costs(
    table: Broadcast, mixer: Mixer, train_df: DataFrame, query_df: DataFrame
) -> DataFrame:
    """Compute each distinct ``gram``'s ``cost`` by co-locating it with training n-grams sharing its long contexts."""

    def score_shard(group: pa.Table) -> pa.Table:
        grams = group["gram"].to_numpy().view(np.uint64)
        counts = group["count"].to_numpy()
        shard = ContextCountShard(grams, counts, mixer.settings)
        query_grams = grams[counts == 0]
        costs = np.zeros(len(query_grams))
        for block in blocks(len(query_grams), 4 * _GRAMS_PER_STEP):
            costs[block] = mixer.costs(table.value, query_grams[block], shard)
        return pa.table({"gram": query_grams.view(np.int64), "cost": costs})

    combined_df = train_df.union(
        materialize(query_df.selectExpr("gram", "0L AS count"), "asked-grams")
    )
    return _group_into_shards(combined_df).applyInArrow(
        score_shard, "gram BIGINT, cost DOUBLE"
    )


def train_context_mixer(
    texts: DataFrame, settings: MixerSettings = MixerSettings()
) -> ContextMixingModel:
    """Train on every byte of the ``text`` column, after lowercasing ASCII letters and collapsing whitespace.

    One mixer is trained per shard, and their parameters are averaged. With no training text, every bit costs 1.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                for _, grams in iter_ngram_blocks(
                    frame_texts(chunk, settings)[0], settings, 2 * CHUNK_BYTES
                ):
                    unique_grams, counts = np.unique(
                        grams[_is_not_padding(grams)], return_counts=True
                    )
                    yield pa.record_batch(
                        {"gram": unique_grams.view(np.int64), "count": counts}
                    )

    partial_counts_df = texts.select("text").mapInArrow(
        count_ngrams, "gram BIGINT, count BIGINT"
    )
    grams_df = materialize(
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")),
        "byte-grams",
    )
    broadcast = texts.sparkSession.sparkContext.broadcast
    table = broadcast(_build_count_table(grams_df, settings))

    def train_shard(group: pa.Table) -> pa.Table:
        mixer = Mixer(settings)
        grams = group["gram"].to_numpy().view(np.uint64)
        permutation = np.argsort(mix64(grams))
        counts = group["count"].to_numpy()
        mixer.learn(
            table.value,
            grams[permutation],
            counts[permutation],
            ContextCountShard(grams, counts, settings),
        )
        return pa.table(
            {"place": np.arange(len(mixer.parameters)), "value": mixer.parameters}
        )

    params_df = _group_into_shards(grams_df).applyInArrow(
        train_shard, "place BIGINT, value FLOAT"
    )
    mean_params = (
        params_df.groupBy("place")
        .agg(F.avg("value").alias("value"))
        .toArrow()
        .sort_by("place")["value"]
        .to_numpy()
    )
    mixer = Mixer(settings, mean_params if len(mean_params) else None)
    return ContextMixingModel(
        table,
        mixer,
        grams_df,
        broadcast(_compute_frequent_costs(table, mixer, grams_df)),
    )


def frame_texts(texts: pa.Array, settings: MixerSettings) -> tuple[bytes, np.ndarray]:
    """Normalize, left-pad and terminate each text, then return the concatenated bytes and the text offsets."""
    lines = (
        join_words(*split_words(pc.ascii_lower(texts)))
        .cast(pa.large_binary())
        .to_pylist()
    )
    framed = [
        _BEFORE.encode() * settings.orders[-1] + line + _END.encode() for line in lines
    ]
    return b"".join(framed), lengths_to_offsets([len(text) for text in framed])


def iter_ngram_blocks(
    framed: bytes, settings: MixerSettings, block_size: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of ``block_size`` bytes with the integer-encoded n-gram ending at each of its bytes."""
    windows = np.ndarray(len(framed), ">u8", bytes(7) + framed, strides=1)
    mask = np.uint64(256 ** (settings.orders[-1] + 1) - 1)
    for block in blocks(len(framed), block_size):
        yield block, windows[block] & mask


class _Scorer:
    """Scores texts within one task. Most n-grams recur, so their costs are kept in a fixed-size cache."""

    def __init__(self, model: ContextMixingModel) -> None:
        self.settings = model.mixer.settings
        self.frequent = model.frequent
        self.cache = None

    def code_lengths(self, texts: pa.Array) -> pa.Array:
        settings = self.settings
        framed, offsets = frame_texts(texts, settings)
        known_bits = np.zeros(len(texts))
        n_rare = np.zeros(len(texts), np.int64)
        rare_chunks = [np.zeros(0, np.uint64)]
        for block, grams in iter_ngram_blocks(framed, settings, _GRAMS_PER_LOOKUP):
            local_offsets = offsets.clip(block.start, block.stop) - block.start
            overlaps_block = np.diff(local_offsets) > 0
            costs = self._costs(grams)
            rare_indices = np.flatnonzero(np.isnan(costs))
            costs[rare_indices] = 0
            known_bits[overlaps_block] += np.add.reduceat(
                costs, local_offsets[:-1][overlaps_block]
            )
            n_rare += np.diff(np.searchsorted(rare_indices, local_offsets))
            rare_chunks.append(grams[rare_indices])
        n_bytes = np.diff(offsets) - settings.orders[-1]
        rare_grams = _count_ngrams_by_text(np.concatenate(rare_chunks), n_rare)
        return pa.StructArray.from_arrays(
            [known_bits, n_bytes, rare_grams], ["known_bits", "n_bytes", "rare_grams"]
        )

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        """Return the cost of each n-gram, or NaN if it must be looked up with the join."""
        if self.cache is None:
            self.cache = np.array(
                [(ord(_BEFORE), 0)], [("gram", np.uint64), ("cost", float)]
            ).repeat(2**_CACHE_BITS)
        slots = (grams * GOLDEN_GAMMA >> 64 - _CACHE_BITS).view(np.int64)
        entries = self.cache.take(slots)
        misses = np.flatnonzero(entries["gram"] != grams)
        uncached, inverse = np.unique(grams[misses], return_inverse=True)
        costs = np.zeros(len(uncached))
        for block in blocks(len(uncached), 4 * _GRAMS_PER_STEP):
            costs[block] = np.where(
                _is_not_padding(uncached[block]),
                self._uncached_costs(uncached[block]),
                0,
            )
        entries["gram"][misses], entries["cost"][misses] = (
            uncached[inverse],
            costs[inverse],
        )
        self.cache[slots[misses]] = entries[misses]
        return entries["cost"]

    def _uncached_costs(self, grams: np.ndarray) -> np.ndarray:
        known_grams, known_costs = self.frequent.value
        indices = np.searchsorted(known_grams, grams)
        costs = np.full(len(grams), np.nan)
        is_known = indices < np.searchsorted(known_grams, grams, side="right")
        costs[is_known] = known_costs[indices[is_known]]
        return costs


def _count_ngrams_by_text(grams: np.ndarray, grams_per_text: np.ndarray) -> pa.Array:
    """Return each text's distinct n-grams with their occurrence counts (``uses``)."""
    text_indices = np.repeat(np.arange(len(grams_per_text)), grams_per_text)
    grams = grams[np.lexsort((grams, text_indices))].view(np.int64)
    run_starts = np.flatnonzero(
        np.diff(np.stack([text_indices, grams]), prepend=-1).any(axis=0)
    )
    counts = np.diff(run_starts, append=len(grams)).astype(np.int32)
    gram_counts = pa.StructArray.from_arrays(
        [grams[run_starts], counts], ["gram", "uses"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(run_starts, lengths_to_offsets(grams_per_text)), gram_counts
    )


def _is_not_padding(grams: np.ndarray) -> np.ndarray:
    return grams & 255 != ord(_BEFORE)


def _context_suffix(order: int) -> Column:
    return F.expr(f"gram & {256 ** (order + 1) - 256}")


def _truncate_ngram(order: int) -> Column:
    return F.expr(f"gram & shiftrightunsigned(-1L, {8 * (7 - order)})")


def _group_into_shards(grams_df: DataFrame) -> GroupedData:
    """Deal the grams by the ends of their contexts into groups of about ``_GRAMS_PER_LEARNER``."""
    n_shards = max(math.ceil(grams_df.count() / _GRAMS_PER_LEARNER), 1)
    sharded_df = grams_df.withColumn(
        "shard", F.pmod(F.xxhash64(_context_suffix(_MIN_LONG_ORDER)), F.lit(n_shards))
    )
    return sharded_df.repartition(
        get_shuffle_partition_count(grams_df), "shard"
    ).groupBy("shard")


def _compute_frequent_costs(
    table: Broadcast, mixer: Mixer, train_df: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent n-grams, sorted, and their costs.

    The count threshold is the lowest power of two that keeps the result within the broadcast limit.
    """
    level = F.length(F.bin("count"))
    limit = 2**mixer.settings.broadcast_bits
    histogram = sorted(
        train_df.groupBy(level.alias("level")).count().collect(), reverse=True
    )
    cumulative_sizes = accumulate(row["count"] for row in histogram)
    min_level = min(
        (row.level for row, size in zip(histogram, cumulative_sizes) if size <= limit),
        default=65,
    )
    costs = gram_costs(
        table, mixer, train_df, train_df.filter(level >= min_level)
    ).toArrow()
    grams = costs["gram"].to_numpy().view(np.uint64)
    sort_indices = np.argsort(grams)
    return grams[sort_indices], costs["cost"].to_numpy()[sort_indices]


def _build_count_table(grams_df: DataFrame, settings: MixerSettings) -> np.ndarray:
    """Aggregate zero and one counts per slot for the short orders. Tasks emit only non-zero cells, packed by slice."""
    table = np.zeros(
        (_TABLE_SLICES, 2 * 2**settings.table_bits // _TABLE_SLICES), np.float32
    )
    cells_per_slice = table.shape[1]
    orders = [order for order in settings.orders if order < _MIN_LONG_ORDER]
    grams_df = grams_df.groupBy(_truncate_ngram(orders[-1]).alias("gram")).agg(
        F.sum("count").alias("count")
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = BitFeatures.of(
                batch["gram"].to_numpy().view(np.uint64), orders, settings.table_bits
            )
            cells, inverse = np.unique(
                (2 * bits.slots + bits.value).astype(np.int32).ravel(),
                return_inverse=True,
            )
            sums = np.bincount(
                inverse, np.tile(np.repeat(batch["count"].to_numpy(), 8), len(orders))
            )
            offsets = np.searchsorted(
                cells, np.arange(_TABLE_SLICES + 1) * cells_per_slice
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in (cells % cells_per_slice, sums)
            ]
            yield pa.record_batch(
                [np.arange(_TABLE_SLICES), *list_arrays], ["slice", "cells", "sums"]
            )

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells_per_slice)
        for batch in batches:
            total += np.bincount(
                batch["cells"].flatten(), batch["sums"].flatten(), cells_per_slice
            )
        yield pa.record_batch(
            {"slice": [key[0].as_py()], "sums": [total.astype(np.float32).tobytes()]}
        )

    # N-grams with the same context suffix share most slots, so co-locating them reduces the partial counts shuffled.
    suffixes = [_context_suffix(order) for order in (2, 3, 4, 5)]
    clustered_df = grams_df.repartition(
        get_shuffle_partition_count(grams_df), suffixes[1]
    ).sortWithinPartitions(*suffixes)
    partial_counts_df = clustered_df.mapInArrow(
        compute_partial_counts, "slice BIGINT, cells ARRAY<INT>, sums ARRAY<DOUBLE>"
    )
    for slice_index, sums in (
        partial_counts_df.groupBy("slice")
        .applyInArrow(merge_partial_counts, "slice BIGINT, sums BINARY")
        .collect()
    ):
        table[slice_index] = np.frombuffer(sums, np.float32)
    return table.reshape(-1, 2)
