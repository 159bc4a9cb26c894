"""Detect benchmark contamination in documents using sliding-window SimHash.

1. Each benchmark item is fingerprinted over a few windows, with sizes derived from its length and rounded down to a
   fixed set: the whole item, and overlapping windows of about half its length that match truncated or edited copies.
2. Each document is fingerprinted at every word offset, once per window size.
3. Fingerprints are split into four 16-bit blocks. Two fingerprints within Hamming distance ``radius`` have a block that
   differs in at most ``radius // 4`` bits, and each item window is indexed under all such block values. The lookup
   therefore finds every item window within the radius.
4. Candidates are verified by the weighted fraction of the item's shingles that occur in the surrounding passage.

The benchmark index is broadcast, so searching does not shuffle the documents. A benchmark above a fixed size is split
into shards, with one pass over the documents per shard.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.arrays import (
    GOLDEN_GAMMA,
    blocks,
    lengths_to_offsets,
    expand_ranges,
    mix64,
    slices_by_weight,
)
from skyledger.llm.rows import DOCUMENT_KEY, pack_row, unpack
from skyledger.llm.texts import (
    fold,
    make_broadcast_text_udf,
    split_words,
    make_text_udf,
)
from skyledger.operators.joins import join_lookup
from skyledger.operators.sequences import with_blockwise_windows
from skyledger.session import materialize

LEAKS_TYPE = "array<struct<item_id: bigint, first_word: bigint, similarity: double>>"

# Words are weighted by length up to this cap, because short words are the most frequent in any language.
_MAX_WORD_WEIGHT = 7
# Han ideographs are written without spaces, so a run of them is a whole clause rather than a word.
_IDEOGRAPH = r"\p{Han}"
# Windows fingerprinted per batch, sized to keep their counters in the CPU cache.
_WINDOW_BATCH_SIZE = 2048
# Fingerprints looked up per batch.
_QUERY_BATCH_SIZE = 2**16
# Approximate number of fingerprints or shingles compared per batch, regardless of the candidate count.
_COMPARISON_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class LeakRules:
    """Settings for benchmark leak detection.

    Words are runs of letters and digits after case folding and Unicode normalization. A shingle of ``shingle_words``
    words is weighted by 1 over the number of distinct items containing it, which downweights shared instructions.
    Windows within Hamming distance ``radius`` are candidates. A candidate is a leak if ``min_similarity`` of the item's
    weight lies within ``reach`` words of its position, so a copy may be interrupted by about a page of other text.
    Each broadcast benchmark shard has at most ``part_words`` words plus one item; sharding does not change the result.

    Each Han ideograph counts as one word. An item with fewer words than a shingle is treated as a single shingle,
    provided its words total at least ``short_item_chars`` characters.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    reach: int = 750
    part_words: int = 500_000
    short_item_chars: int = 16

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.reach, self.part_words, self.short_item_chars
        if min(sizes) < 1 or not (
            0 < self.min_similarity <= 1 and 0 <= self.radius < 16
        ):
            raise ValueError(
                "sizes must be positive, min_similarity in (0, 1] and radius between 0 and 15"
            )


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``leaks``: the ``similarity`` and ``first_word`` of each item found in ``text``, sorted by ``item_id``.

    ``first_word`` is the offset of the best-matching item-length passage, and similarity is measured around it.
    ``benchmark`` must have ``item_id`` and ``text``. An existing ``leaks`` column is replaced; all others are kept.

    Null or empty texts have no leaks, and rows are evaluated independently, regardless of id. Items that are null or
    have too few words and characters for ``rules`` are indistinguishable from ordinary prose, so they are skipped and
    counted in a warning. Duplicate benchmark rows count once, items with the same text are all reported, and a null
    ``item_id`` is reported as null. Ties between occurrences of an item go to the earlier offset. An empty benchmark
    flags nothing. Very long texts are searched in full and must fit in a single task's memory.
    """
    return unpack(
        _with_leaks(
            pack_row(documents, "leaks", document=DOCUMENT_KEY), benchmark, rules
        ),
        "leaks",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows in which :func:`mark_contamination` finds no leaks, preserving all columns."""
    return unpack(
        _with_leaks(
            pack_row(documents, document=DOCUMENT_KEY), benchmark, rules
        ).filter("size(leaks) = 0")
    )


@dataclass(frozen=True)
class HashedWords:
    """Flattened, dictionary-encoded words of a batch of texts; ``ids`` index into ``hashes`` and ``weights``."""

    ids: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedWords:
        """Normalize and tokenize ``texts``, then hash and weight each distinct word."""
        normalized = pa.array(fold(texts, "LMN"), pa.large_string())
        words, bounds = split_words(normalized)
        encoded = words.dictionary_encode()
        if pc.any(pc.match_substring_regex(encoded.dictionary, _IDEOGRAPH)).as_py():
            words, bounds = split_words(
                pc.replace_substring_regex(normalized, _IDEOGRAPH, r" \0 ")
            )
            encoded = words.dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh64_intdigest, vocabulary), "<u8", len(vocabulary))
        weights = np.minimum(
            pc.utf8_length(encoded.dictionary).to_numpy(), _MAX_WORD_WEIGHT
        ).astype(np.uint8)
        return cls(encoded.indices.to_numpy(), bounds, hashes, weights)

    def shingles(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Hash the shingles that begin at word offsets ``starts`` and span ``widths`` words."""
        combined = np.zeros(len(starts), np.uint64)
        for offset in range(widths.max(initial=0)):
            extended = (
                combined * GOLDEN_GAMMA
                + self.hashes[self.ids.take(starts + offset, mode="clip")]
            )
            combined = np.where(offset < widths, extended, combined)
        return combined

    def window_fingerprints(
        self, sizes: list[int]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (window size, starting word offset, fingerprints) batches covering all windows of all sizes.

        A word votes ``max weight + weight`` for its 1 bits and ``max weight - weight`` for its 0 bits, so a window's
        votes are a difference of prefix sums. Several counters are packed into each 64-bit integer; carries between
        them cancel in the subtraction. Windows that cross into the next text are included.
        """
        bits = np.unpackbits(self.hashes.view(np.uint8)).reshape(-1, 64)
        votes = (_MAX_WORD_WEIGHT - self.weights)[:, None] + bits * (2 * self.weights)[
            :, None
        ]
        counter_dtype = np.promote_types(
            np.uint16, np.min_scalar_type(2 * _MAX_WORD_WEIGHT * max(sizes))
        )

        def fingerprint_batch(start: int) -> Iterator[np.ndarray]:
            ids = self.ids[start : start + _WINDOW_BATCH_SIZE + max(sizes) - 1]
            packed = votes.take(ids, axis=0).astype(counter_dtype).view("<u8")
            sums = np.zeros((len(packed) + 1, packed.shape[1]), "<u8")
            np.cumsum(packed, axis=0, out=sums[1:])
            for size in sizes:
                ends = sums[size : size + _WINDOW_BATCH_SIZE]
                yield np.packbits(
                    (ends - sums[: len(ends)]).view(counter_dtype)
                    > _MAX_WORD_WEIGHT * size
                ).view("<u8")

        for block in blocks(len(self.ids), _QUERY_BATCH_SIZE):
            batches = [
                list(fingerprint_batch(start))
                for start in range(block.start, block.stop, _WINDOW_BATCH_SIZE)
            ]
            yield from (
                (size, block.start, np.concatenate(chunks))
                for size, chunks in zip(sizes, zip(*batches))
            )


class HammingIndex:
    """Index for finding all 64-bit fingerprints within Hamming distance ``radius`` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self.radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(2**16)) <= radius // 4
        ).astype(np.uint16)
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, 4).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=2**16)
            ids = np.argsort(keys, kind="stable") // len(flip_masks)
            self.tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts),
                    ids.astype(np.int32),
                    fingerprints[ids],
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching (query indices, stored fingerprint indices). A pair appears once per block that finds it."""
        keys_by_block = (
            queries.view(np.uint16).reshape(-1, 4).T.astype(np.intp, order="C")
        )
        for keys, (is_occupied, bounds, ids, fingerprints) in zip(
            keys_by_block, self.tables
        ):
            query_ids = np.flatnonzero(is_occupied.take(keys))
            starts, stops = (
                offsets.take(keys.take(query_ids))
                for offsets in (bounds[:-1], bounds[1:])
            )
            counts = stops - starts
            for batch in slices_by_weight(counts, _COMPARISON_BATCH_SIZE):
                parent_idx, entries = expand_ranges(starts[batch], counts[batch])
                diff_bits = queries.take(query_ids[batch]).take(
                    parent_idx
                ) ^ fingerprints.take(entries)
                if len(
                    matches := np.flatnonzero(
                        np.bitwise_count(diff_bits) <= self.radius
                    )
                ):
                    yield query_ids[batch][parent_idx[matches]], ids[entries[matches]]


class BenchmarkIndex:
    """Index of the window fingerprints and weighted shingles of one benchmark shard."""

    def __init__(self, items: pa.RecordBatch, rules: LeakRules) -> None:
        words = HashedWords.of(items["text"])
        self.rules = rules
        self.item_ids = items["item_id"]
        self.lengths = np.diff(words.bounds)
        self.widths = np.minimum(self.lengths, rules.shingle_words)

        shingles = items["shingles"].flatten()
        item_idx = pc.list_parent_indices(items["shingles"]).to_numpy()
        weights = shingles.field("weight").to_numpy()
        keys = _shingle_keys(
            item_idx, shingles.field("shingle").to_numpy().view(np.uint64)
        )
        order = np.argsort(keys)
        self.shingle_keys = keys[order]
        self.shingle_shares = (weights / np.bincount(item_idx, weights)[item_idx])[
            order
        ]

        lengths = enumerate(self.lengths.tolist())
        windows = np.array(
            [
                (item, *window)
                for item, length in lengths
                for window in get_item_windows(length, rules)
            ]
        )
        self.windows = {}
        for size in np.unique(windows[:, 1]).tolist():
            item, _, offset = windows[windows[:, 1] == size].T
            fingerprints = np.concatenate(
                [batch for _, _, batch in words.window_fingerprints([size])]
            )
            self.windows[size] = (
                HammingIndex(fingerprints[words.bounds[item] + offset], rules.radius),
                item,
                offset,
            )

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks found in each of ``texts``."""
        words = HashedWords.of(texts)
        candidates = self._candidates(words)
        text, item, start = candidates = candidates[
            :, np.argsort(-self._shares(words, candidates, 0), kind="stable")
        ]
        # Verify only the best-aligned candidate per text and item in each bucket of ``reach`` words.
        text, item, start = candidates = candidates[
            :, np.sort(_unique_column_indices(text, item, start // self.rules.reach))
        ]
        similarity = self._shares(words, candidates, self.rules.reach)
        leaks = np.flatnonzero(similarity >= self.rules.min_similarity)
        best = leaks[_unique_column_indices(text[leaks], item[leaks])]
        fields = (
            self.item_ids.take(item[best]),
            np.maximum(start[best], 0),
            similarity[best],
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text[best], minlength=len(texts))),
            pa.StructArray.from_arrays(fields, ["item_id", "first_word", "similarity"]),
        )

    def _candidates(self, words: HashedWords) -> np.ndarray:
        """Return the distinct (text index, item index, implied item start in the text) of matching windows."""
        batches = [np.zeros((3, 0), np.int64)]
        for size, batch_start, fingerprints in words.window_fingerprints(
            list(self.windows)
        ):
            index, items, offsets = self.windows[size]
            for window, entry in index.search(fingerprints):
                text = (
                    np.searchsorted(words.bounds, batch_start + window, side="right")
                    - 1
                )
                in_bounds = batch_start + window + size <= words.bounds[text + 1]
                start = batch_start + window - offsets[entry] - words.bounds[text]
                candidates = np.stack([text, items[entry], start])[:, in_bounds]
                batches.append(candidates[:, _unique_column_indices(*candidates)])
        candidates = np.concatenate(batches, axis=1)
        return candidates[:, _unique_column_indices(*candidates)]

    def _shares(
        self, words: HashedWords, candidates: np.ndarray, margin: int
    ) -> np.ndarray:
        """Return the weighted fraction of the item's shingles found within ``margin`` words of each candidate."""
        slices = slices_by_weight(
            self.lengths[candidates[1]] + 2 * margin, _COMPARISON_BATCH_SIZE
        )
        return np.concatenate(
            [
                self._passage_shares(words, *candidates[:, batch], margin)
                for batch in slices
            ]
        ).round(9)

    def _passage_shares(
        self,
        words: HashedWords,
        text: np.ndarray,
        item: np.ndarray,
        start: np.ndarray,
        margin: int,
    ) -> np.ndarray:
        span_start = words.bounds[text] + np.maximum(start - margin, 0)
        span_stop = np.minimum(
            words.bounds[text] + start + self.lengths[item] + margin,
            words.bounds[text + 1],
        )
        candidate, position = expand_ranges(
            span_start, np.maximum(span_stop - span_start - self.widths[item] + 1, 0)
        )
        keys = _shingle_keys(
            item[candidate], words.shingles(position, self.widths[item[candidate]])
        )
        n_keys = len(self.shingle_keys)
        entry = np.searchsorted(self.shingle_keys, keys) % n_keys
        candidate, entry = np.divmod(
            np.unique((candidate * n_keys + entry)[self.shingle_keys[entry] == keys]),
            n_keys,
        )
        return np.bincount(candidate, self.shingle_shares[entry], len(text)).astype(
            float
        )


def get_item_windows(n_words: int, rules: LeakRules) -> list[tuple[int, int]]:
    """Return each item window as (size, word offset). Windows of the same size overlap by half and cover both ends.

    The smaller size fits within the longest span left intact by one edit, or by two if the similarity threshold allows
    them. Matching copies with more edits relies on the Hamming radius.
    """
    overlap = min(n_words, rules.shingle_words) - 1
    min_shingles = math.ceil(rules.min_similarity * (n_words - overlap))
    n_edits = 2 if n_words - overlap - min_shingles >= 2 * overlap else 1
    intact_length = math.ceil(min_shingles / (n_edits + 1)) + overlap
    return [
        (size, start)
        for size in sorted(
            {choose_window_size(intact_length), choose_window_size(n_words)}
        )
        for start in (*range(0, n_words - size, max(size // 2, 1)), n_words - size)
    ]


def choose_window_size(n_words: int) -> int:
    """Return the largest size in the sequence 1, 2, 3, 4, 5, 7, 9, 12, 15, 19, ... not exceeding ``n_words``."""
    size = 1
    while (next_size := math.ceil(size * 1.25)) <= n_words:
        size = next_size
    return size


def _unique_column_indices(*rows: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct column, sorted by value. The first row must be non-negative."""
    order = np.lexsort(rows[::-1])
    return order[np.diff(np.stack(rows)[:, order], prepend=-1).any(axis=0)]


def _shingle_keys(item_idx: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    return shingles ^ mix64(item_idx.astype(np.uint64))


def _hash_shingles(texts: pa.Array, rules: LeakRules) -> pa.Array:
    words = HashedWords.of(texts)
    widths = np.minimum(np.diff(words.bounds), rules.shingle_words)
    n_chars = np.array([len(text) - text.count(" ") for text in fold(texts, "LMN")])
    is_searchable = (widths == rules.shingle_words) | (
        n_chars >= rules.short_item_chars
    )
    counts = (np.diff(words.bounds) - widths + 1) * is_searchable
    text_idx, starts = expand_ranges(words.bounds[:-1], counts)
    hashes = words.shingles(starts, widths[text_idx])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), hashes.view(np.int64))


def _weight_benchmark_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return distinct items that have shingles, with ``n_words`` and ``shingles`` weighted by inverse frequency."""
    shingle_udf = make_text_udf(partial(_hash_shingles, rules=rules), "array<bigint>")
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    hashed = items.withColumn("sequence", shingle_udf("text")).withColumn(
        "wording", F.xxhash64("sequence")
    )
    items = materialize(hashed, "benchmark-shingles")
    if n_skipped := items.filter("size(sequence) = 0").count():
        warnings.warn(
            f"benchmark items left out as too short to search for: {n_skipped}",
            stacklevel=2,
        )
    item_shingles = items.selectExpr(
        "wording", "explode(sequence) AS shingle"
    ).distinct()
    weights = item_shingles.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    weighted = (
        join_lookup(item_shingles, weights, ["shingle"], "wording")
        .groupBy("wording")
        .agg(F.expr("sort_array(collect_list(struct(shingle, weight))) AS shingles"))
    )
    n_words_expr = f"size(sequence) + {rules.shingle_words - 1} AS n_words"
    return items.join(weighted, "wording").selectExpr(
        "item_id", "text", "shingles", n_words_expr
    )


def _iter_leak_columns(benchmark: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield one column expression per benchmark shard that finds its leaks in ``row.text``."""
    items = materialize(_weight_benchmark_items(benchmark, rules), "benchmark-items")
    keyed = items.selectExpr("*", "0 AS benchmark", "xxhash64(item_id, text) AS draw")
    cumulative = with_blockwise_windows(
        keyed,
        ["benchmark"],
        ["draw"],
        "shiftright(draw, 56)",
        running={"words": "n_words"},
    )
    for start in range(
        0, items.agg(F.sum("n_words")).first()[0] or 0, rules.part_words
    ):
        shard = cumulative.filter(
            f"words > {start} AND words <= {start + rules.part_words}"
        ).toArrow()
        if shard.num_rows:
            index = BenchmarkIndex(shard.combine_chunks().to_batches()[0], rules)
            yield make_broadcast_text_udf(
                benchmark.sparkSession, index.find, LEAKS_TYPE
            )("row.text")


def _with_leaks(rows: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Add ``leaks``. Search the first shard inline and materialize the other results so no task holds two indexes."""
    leak_columns = _iter_leak_columns(benchmark, rules)
    empty_leaks = F.array().cast(LEAKS_TYPE)
    leaks = next(leak_columns, empty_leaks)
    if shard_leaks := [
        materialize(rows.select("document", F.explode(column)), "leaks")
        for column in leak_columns
    ]:
        other_leaks = (
            reduce(DataFrame.union, shard_leaks)
            .groupBy("document")
            .agg(F.collect_set("col").alias("others"))
        )
        rows = rows.join(materialize(other_leaks, "leaks"), "document", "left")
        leaks = F.concat(leaks, F.coalesce("others", empty_leaks))
    return rows.withColumn("leaks", F.array_distinct(F.sort_array(leaks)))
