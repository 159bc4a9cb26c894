"""Fingerprint documents with the winnowing algorithm, using only built-in functions and no shuffle.

A rolling hash is computed over the token n-grams of a text. From every *window* of consecutive hashes, the minimum is
selected along with its position, taking the rightmost on ties. The selected pairs are the document's *fingerprints*.

Selection depends only on the window's contents, so two texts that share a passage of ``guaranteed_tokens`` tokens both
have a fingerprint at the same offset within it, while a passage shorter than one n-gram never matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import pack_row, unpack

WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"\S"

# Thai, Lao, kana and the common Han ideographs, which are written without spaces. They are padded with spaces in a
# separate pass, which is several times faster than excluding them in the word pattern.
_UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]"
# Appending to an array copies it, so the rolling hash restarts after this many n-grams.
_NGRAMS_PER_SEGMENT = 16


@dataclass(frozen=True)
class WinnowingRules:
    """Winnowing parameters: ``gram_tokens`` tokens per n-gram and ``window`` n-grams per window.

    Tokens are matches of the ``token`` regex, such as ``WORD_PATTERN`` or ``CHARACTER_PATTERN``, in the lowercased
    text. Characters from scripts written without spaces are padded with spaces before tokenisation.
    """

    gram_tokens: int = 5
    window: int = 4
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not (1 <= self.gram_tokens < 64 and self.window >= 1):
            raise ValueError(
                "gram_tokens must be between 1 and 63, and window positive"
            )

    @property
    def guaranteed_tokens(self) -> int:
        """The minimum length, in tokens, at which a shared passage is guaranteed to produce a shared fingerprint."""
        return self.gram_tokens + self.window - 1


def fingerprint_documents(
    documents_df: DataFrame,
    rules: WinnowingRules = WinnowingRules(),
    text: str = "text",
    output: str = "marks",
) -> DataFrame:
    """Add ``output``, the fingerprints of the full ``text``: each a ``hash`` and its zero-based token ``position``.

    Text that is null, empty or has no tokens yields no fingerprints. Text shorter than an n-gram counts as one n-gram,
    and fewer n-grams than a window count as one window. Run time and task memory are linear in text length, even for
    very long texts. Rows are processed independently, so identical texts get identical fingerprints regardless of id.
    An existing ``output`` column is replaced and all other columns are preserved. Empty input produces empty output.
    """
    normalized_text = F.regexp_replace(
        F.lower(F.coalesce("text", F.lit(""))), _UNSPACED_SCRIPT_PATTERN, " $0 "
    )
    tokens = F.regexp_extract_all(normalized_text, F.lit(rules.token), 0)
    token_hashes = F.transform(tokens, lambda token: F.xxhash64(token))
    ngram_hashes = _bind_once(
        token_hashes, lambda hashes: _rolling_hashes(hashes, rules.gram_tokens)
    )
    fingerprints = _bind_once(
        ngram_hashes, lambda hashes: _window_minima(hashes, rules.window)
    )
    return unpack(
        pack_row(documents_df, output.lower(), text=text), fingerprints.alias(output)
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of the distinct hashes in two fingerprint arrays, or 1 if both are empty."""
    hashes = left["hash"], right["hash"]
    return F.coalesce(
        F.try_divide(
            F.size(F.array_intersect(*hashes)), F.size(F.array_union(*hashes))
        ),
        F.lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """For each shared fingerprint hash, return its first ``position`` in ``left`` and ``other_position`` in ``right``."""

    def find_adjacent_matches(merged: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = F.get(merged, index + 1)
            is_match = (
                (entry["hash"] == next_entry["hash"])
                & (entry["place"] < 0)
                & (next_entry["place"] >= 0)
            )
            positions = (-1 - entry["place"]).alias("position"), next_entry[
                "place"
            ].alias("other_position")
            return F.when(is_match, F.struct(*positions))

        return F.sort_array(F.array_compact(F.transform(merged, match_with_next)))

    # Negate the left positions so that sorting makes the first occurrences of a hash on both sides adjacent.
    left_entries = F.transform(
        left,
        lambda entry: F.struct(
            entry["hash"].alias("hash"), (-1 - entry["position"]).alias("place")
        ),
    )
    right_entries = right.cast("ARRAY<STRUCT<hash BIGINT, place INT>>")
    return _bind_once(
        F.sort_array(F.concat(left_entries, right_entries)), find_adjacent_matches
    )


def fingerprint_digest(fingerprints: Column) -> Column:
    """Return the SHA-256 hex digest of all hashes and positions, as a compact identifier for a fingerprint array."""
    return F.sha2(fingerprints.cast("string"), 256)


def _rolling_hashes(token_hashes: Column, ngram_size: int) -> Column:
    """Compute the cyclic polynomial hash of each n-gram: rotate the previous hash, XOR one token out and the next in."""
    last_start = F.greatest(F.size(token_hashes) - ngram_size, F.lit(0))

    def hash_segment(start: Column) -> Column:
        def add_token(acc: Column, index: Column) -> Column:
            return _rotate_left(acc, 1).bitwiseXOR(token_hashes[index])

        def append_next_hash(hashes: Column, index: Column) -> Column:
            extended_hash = add_token(F.element_at(hashes, -1), index + ngram_size)
            return F.array_append(
                hashes,
                extended_hash.bitwiseXOR(_rotate_left(token_hashes[index], ngram_size)),
            )

        first_hash = F.aggregate(
            _index_range(start, F.least(start + ngram_size, F.size(token_hashes))),
            F.lit(0).cast("bigint"),
            add_token,
        )
        return F.aggregate(
            _index_range(start, F.least(start + _NGRAMS_PER_SEGMENT - 1, last_start)),
            F.array(first_hash),
            append_next_hash,
        )

    segment_starts = _index_range(
        F.lit(0), F.least(last_start + 1, F.size(token_hashes)), _NGRAMS_PER_SEGMENT
    )
    return F.flatten(F.transform(segment_starts, hash_segment))


def _window_minima(hashes: Column, window_size: int) -> Column:
    def find_rightmost_min(start: Column) -> Column:
        def update_min_index(min_index: Column, offset: Column) -> Column:
            return F.when(
                F.get(hashes, start + offset) <= hashes[min_index], start + offset
            ).otherwise(min_index)

        return F.aggregate(
            _index_range(F.lit(1), F.lit(window_size)), start, update_min_index
        )

    n_windows = F.least(
        F.greatest(F.size(hashes) - window_size + 1, F.lit(1)), F.size(hashes)
    )
    positions = F.array_distinct(
        F.transform(_index_range(F.lit(0), n_windows), find_rightmost_min)
    )
    return F.transform(
        positions,
        lambda position: F.struct(
            hashes[position].alias("hash"), position.alias("position")
        ),
    )


def _rotate_left(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _index_range(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an index array like Python's ``range``. Unlike ``F.sequence``, the result can be empty."""
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, binding the value to a lambda variable so that it is evaluated only once."""
    return F.transform(F.array(value), func)[0]
