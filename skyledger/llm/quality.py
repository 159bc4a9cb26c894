"""Quality filtering: reject documents whose character or word distribution diverges from that of their language.

Each document gets two histograms: one over character classes and one over the most common words of its ``lang``. A
language's reference distribution is the median proportion of each bin across its documents, which makes it robust to
junk and to large groups of duplicates. A document is rejected if its Jensen-Shannon distance from a reference exceeds
the threshold plus a length-dependent allowance for sampling noise.

Only built-in Spark functions are used, and assessing quality does not shuffle document text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import pack_row, unpack
from skyledger.operators.joins import join_lookup, split_by_bloom_filter
from skyledger.session import materialize

# Normalize ASCII whitespace to spaces first: splitting on one character is several times faster than on a regex.
_SPACE_NORMALIZED_TEXT = reduce(
    lambda expr, code: f"replace({expr}, char({code}), ' ')",
    range(0x09, 0x0E),
    "coalesce(text, '')",
)
WORDS = f"array_remove(split({_SPACE_NORMALIZED_TEXT}, ' '), '')"

# Character classes other than whitespace and symbols: lowercase, uppercase and caseless letters, digits, and prose
# punctuation. Any unmatched character counts as a symbol.
CHARACTER_CLASSES = (
    r"\p{Ll}",
    r"\p{Lu}",
    r"[\p{L}\p{M}]",
    r"\p{N}",
    r"[\p{P}&&[^#*%&@/\\_{}]]",
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A row's quality result depends only on its text and language.
_CONTENT_KEY = (
    "named_struct('doc_id', doc_id, 'lang', lang, 'text_hash', xxhash64(text))"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances use base-2 logarithms and range from 0 to 1.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated word trigrams. The word histogram is sparse, so it is only checked for documents with at least
    ``min_histogram_words`` words. A language gets a reference distribution only if at least
    ``min_reference_documents`` of its documents pass these checks.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    min_histogram_words: int = 150
    min_reference_documents: int = 10
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, both distances and ``reason`` for each row.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.

    Null or empty text has no words and fails the base rules. Where a minimum-length guard applies, the distance is null
    and cannot cause a rejection. If ``lang`` is null or has no reference, the character check falls back to the global
    reference and the word check is skipped. Duplicate rows are all returned and all contribute to the references; ties
    among common words are broken lexicographically. Other columns are ignored. Each text is processed in a single
    task's memory, regardless of length. Empty input returns an empty DataFrame.
    """
    columns = (
        *METRIC_COLUMNS,
        "base_failed",
        "reason IS NULL AS kept",
        "character_distance",
        "word_distance",
        "reason",
    )
    return _evaluate_rules(documents, rules).selectExpr("content.doc_id", *columns)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns.

    Rows ruled out by a Bloom filter of the rejected keys skip the shuffle; the rest are checked with an exact join.
    """
    results = _evaluate_rules(documents, rules)
    rejected = materialize(
        results.filter("reason IS NOT NULL").select("content").distinct(), "rejected"
    )
    candidates, accepted = split_by_bloom_filter(
        pack_row(documents, content=_CONTENT_KEY), rejected, ["content"]
    )
    # Use a left join because Catalyst would push an anti join below the Bloom filter and shuffle all texts.
    joined = candidates.join(
        rejected.withColumn("listed", F.lit(True)), "content", "left"
    )
    return unpack(accepted).union(unpack(joined.filter("listed IS NULL")))


def common_words(documents: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` words per ``lang`` as ``common``, most frequent first, using exact case-sensitive counts."""
    words = documents.filter("lang IS NOT NULL").selectExpr(
        "lang", f"explode_outer({WORDS}) AS word"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    return (
        words.groupBy("lang", "word")
        .agg(F.count("word").alias("uses"))
        .filter("uses > 0")
        .withColumn("rank", rank)
        .filter(f"rank <= {top_n}")
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, word))).word AS common"))
    )


def jensen_shannon_distance(left: str, right: str) -> str:
    """Build SQL for the Jensen-Shannon distance between two arrays that each sum to 1, or null if either is null."""
    terms = " + ".join(
        f"IF({prob} > 0, {prob} * log2(2 * {prob} / (p + q)), 0D)" for prob in "pq"
    )
    return f"sqrt(abs(aggregate(zip_with({left}, {right}, (p, q) -> {terms}), 0D, (sum, term) -> sum + term)) / 2)"


def _evaluate_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    vocabulary = materialize(
        common_words(documents, rules.common_words), "common-words"
    )
    profiles = materialize(
        _build_profiles(documents, vocabulary, rules), "quality-profiles"
    )
    references = materialize(
        _build_reference_distributions(profiles, rules), "quality-references"
    )
    global_reference = references.filter("lang IS NULL").first()
    fallback = F.lit(global_reference and global_reference["character_reference"]).cast(
        "array<double>"
    )

    def exceeds_threshold(kind: str, threshold: float, sample_size: str) -> str:
        # A sample of size n drawn from the reference itself has a squared distance of about 0.18 * bins / n.
        return f"pow({kind}_distance, 2) > {threshold**2}D + 0.4D * size({kind}_shares) / greatest({sample_size}, 1)"

    reason = f"""CASE
        WHEN n_words < {rules.min_words} THEN 'too_short'
        WHEN base_failed THEN 'repetitive'
        WHEN {exceeds_threshold("character", rules.max_character_distance, "word_chars")} THEN 'characters'
        WHEN {exceeds_threshold("word", rules.max_word_distance, "n_words")} THEN 'words'
    END"""
    return (
        join_lookup(profiles, references, ["lang"], "content")
        .withColumn("character_reference", F.coalesce("character_reference", fallback))
        .selectExpr(
            "*",
            f"{jensen_shannon_distance('character_shares', 'character_reference')} AS character_distance",
            f"{jensen_shannon_distance('word_shares', 'word_reference')} AS word_distance",
        )
        .withColumn("reason", F.expr(reason))
    )


def _build_profiles(
    documents: DataFrame, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute each row's metrics, ``base_failed`` and both normalized histograms, which are null if a guard fails."""
    texts = documents.selectExpr(
        f"{_CONTENT_KEY} AS content", "lang", "coalesce(text, '') AS text"
    )
    hashed_vocabulary = vocabulary.selectExpr(
        "lang", "transform(common, word -> xxhash64(word)) AS common"
    )
    texts = join_lookup(texts, hashed_vocabulary, ["lang"], "content").selectExpr(
        "*",
        f"{WORDS} AS words",
        "transform(words, word -> xxhash64(word)) AS hashes",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
    )
    metrics = _with_word_counts(
        _with_repeat_words(_with_character_counts(texts)), rules.common_words
    ).selectExpr(
        "content",
        "lang",
        "CAST(size(hashes) AS BIGINT) AS n_words",
        "CAST(word_chars AS BIGINT)",
        "CAST(n_symbols AS BIGINT)",
        "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines",
        "CAST(n_repeat_words AS BIGINT)",
        "character_counts",
        "word_counts",
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed)).selectExpr(
        "* EXCEPT (character_counts, word_counts)",
        f"IF(base_failed, NULL, {_shares('character_counts')}) AS character_shares",
        f"IF(base_failed OR n_words < {rules.min_histogram_words}, NULL, {_shares('word_counts')}) AS word_shares",
    )


def _with_repeat_words(texts: DataFrame) -> DataFrame:
    """Count the words covered by repeated trigrams using one sort and one scan, regardless of text length.

    ``singles`` holds the trigrams that occur once, in text order. During the scan, any trigram that is not the next
    entry in ``singles`` is a repeat, and adds the words not already covered by the previous repeated trigram.
    """
    third_word_hashes = "slice(hashes, 3, greatest(size(hashes) - 2, 0))"
    repeated_trigrams = "filter(ordered, (hash, i) -> hash = get(ordered, i - 1))"
    covered_word_count = """aggregate(
        windows,
        named_struct('next_single', 0, 'uncovered', 3, 'covered', 0),
        (s, hash) -> IF(
            hash = get(singles, s.next_single),
            named_struct('next_single', s.next_single + 1, 'uncovered', s.uncovered + 1, 'covered', s.covered),
            named_struct('next_single', s.next_single, 'uncovered', 1, 'covered', s.covered + least(s.uncovered, 3))
        )
    ).covered"""
    # Each array is referenced more than once, which stops Catalyst from inlining its expression into a lambda body.
    return texts.selectExpr(
        "*",
        f"transform({third_word_hashes}, (third, i) -> xxhash64(hashes[i], hashes[i + 1], third)) AS windows",
        "sort_array(windows) AS ordered",
        f"array_except(windows, {repeated_trigrams}) AS singles",
        f"IF(size(singles) = size(windows), 0, {covered_word_count}) AS n_repeat_words",
    )


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Count characters per class by stripping each in turn, lowercase first so later regexes scan much less text."""
    texts = texts.withColumn("rest_0", F.concat_ws("", "words"))
    for i, pattern in enumerate(CHARACTER_CLASSES):
        texts = texts.withColumn(
            f"rest_{i + 1}", F.regexp_replace(f"rest_{i}", f"{pattern}+", "")
        )
    lengths = [F.length(f"rest_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    return texts.withColumn("lengths", F.array(F.length("text"), *lengths)).selectExpr(
        "*",
        "lengths[1] AS word_chars",
        "regexp_count(rest_1, '[#*$%&|<>]') AS n_symbols",
        "transform(lengths, (length, i) -> length - coalesce(get(lengths, i + 1), 0)) AS character_counts",
    )


def _with_word_counts(texts: DataFrame, n_common: int) -> DataFrame:
    """Add ``word_counts``: the number of words not in ``common``, followed by the count of each common word."""
    counts = (
        f"coalesce(size(hashes) - array_size(array_remove(hashes, get(common, {i}))), 0)"
        for i in range(n_common)
    )
    other_count = "aggregate(uses, size(hashes), (rest, count) -> rest - count)"
    return texts.selectExpr(
        "*",
        f"array({', '.join(counts)}) AS uses",
        f"array_prepend(uses, {other_count}) AS word_counts",
    )


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute character and word references per ``lang``, plus a global character reference under a null ``lang``."""

    def explode_bins(kind: str, lang: str) -> DataFrame:
        return profiles.selectExpr(
            f"{lang} AS lang",
            f"'{kind}' AS kind",
            f"posexplode({kind}_shares) AS (bin, share)",
        )

    language_bins = (
        explode_bins("character", "lang")
        .union(explode_bins("word", "lang"))
        .filter("lang IS NOT NULL")
    )
    # Rounding caps the number of distinct values the exact median must buffer, regardless of document count.
    medians = (
        language_bins.union(explode_bins("character", "NULL"))
        .groupBy(
            "lang", "kind", "bin", F.expr("CAST(rint(share * 10000) AS INT) AS parts")
        )
        .count()
        .groupBy("lang", "kind", "bin")
        .agg(
            F.expr("percentile(parts, 0.5, count) AS median"),
            F.sum("count").alias("documents"),
        )
        .filter(f"documents >= {rules.min_reference_documents}")
    )
    kinds = ("character", "word")
    histograms = (
        F.expr(
            f"sort_array(collect_list(struct(bin, median)) FILTER (WHERE kind = '{kind}')).median AS {kind}s"
        )
        for kind in kinds
    )
    references = (f"{_shares(f'{kind}s')} AS {kind}_reference" for kind in kinds)
    return medians.groupBy("lang").agg(*histograms).selectExpr("lang", *references)


def _shares(counts: str) -> str:
    """Build SQL that normalizes ``counts`` to sum to 1, or returns null if their total is 0."""
    normalized = f"IF(total > 0, transform({counts}, count -> count / total), NULL)"
    return f"aggregate({counts}, 0D, (total, count) -> total + count, total -> {normalized})"
