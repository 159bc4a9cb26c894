"""Lexicon-based text sentiment scoring using native Spark SQL expressions.

Text is tokenized into runs of letters, with internal apostrophes allowed. Each non-modifier lexicon word is scored
as its polarity times the intensity of any immediately preceding modifier, clamped to [-1, 1]. A negation before the
word, or before its modifier, multiplies the score by -0.5. The sentiment of a text is the mean of its word scores,
or 0 if no words are scored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import surrogate_key
from skyledger.functions.numbers import double_literal
from skyledger.operators.joins import join_lookup
from skyledger.session import materialize

# Tokenization pattern (\x27 is the apostrophe) and negation rules.
WORD_PATTERN = r"\p{L}++(?:\x27\p{L}++)*+"
NEGATIONS = ("no", "not", "never")
NEGATION_SUFFIX = "n't"
NEGATION_FACTOR = -0.5

# Lexicons up to this size are inlined in the query plan, which avoids a join and a shuffle.
INLINE_LEXICON_WORDS = 10_000


class SentimentScorer:
    """Scores text against a lexicon with columns ``word``, ``polarity``, ``intensity`` and ``is_modifier``."""

    def __init__(
        self, lexicon_df: DataFrame, inline_words: int = INLINE_LEXICON_WORDS
    ) -> None:
        self._lexicon = lexicon_df.filter(rf"word RLIKE r'^{WORD_PATTERN}\z'")
        entries = self._lexicon.limit(inline_words + 1).collect()
        self._entries = entries if len(entries) <= inline_words else None

    def with_sentiment(
        self, df: DataFrame, text_col: str, output_col: str
    ) -> DataFrame:
        """Add the sentiment score of ``text_col`` as ``output_col``."""
        sum_expr = (
            "aggregate(scored_words, 0D, (total, scored) -> total + scored.value)"
        )
        mean_expr = f"coalesce(try_divide({sum_expr}, array_size(scored_words)), 0D)"
        return self.with_scored_words(df, text_col).selectExpr(
            "* EXCEPT (scored_words)", f"{mean_expr} AS {output_col}"
        )

    def with_scored_words(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``scored_words``: the ``word``, ``negated`` flag and ``value`` of each scored token, in text order."""
        matched_df = (
            self._match_by_join(df, text_col)
            if self._entries is None
            else self._match_inline(df, text_col)
        )
        prev_word = "get(words, hit.pos - IF(hit.intensity IS NULL, 1, 2))"
        negations = ", ".join(map(_quote_literal, NEGATIONS))
        is_negated = f"(({prev_word} IN ({negations}) OR endswith({prev_word}, {_quote_literal(NEGATION_SUFFIX)})) IS TRUE)"
        clamped_score = (
            "greatest(-1D, least(1D, hit.polarity * coalesce(hit.intensity, 1D)))"
        )
        scored_words_expr = f"""
            transform(coalesce(hits, array()), hit -> named_struct(
                'word', words[hit.pos],
                'negated', {is_negated},
                'value', {clamped_score} * IF({is_negated}, {NEGATION_FACTOR}D, 1D)))
        """
        return matched_df.selectExpr(
            "* EXCEPT (words, hits)", f"{scored_words_expr} AS scored_words"
        )

    def _match_inline(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``words`` and ``hits`` (position, polarity and modifier intensity) using the inlined lexicon."""
        polarities = {
            entry.word: entry.polarity
            for entry in self._entries
            if not entry.is_modifier
        }
        intensities = {
            entry.word: entry.intensity for entry in self._entries if entry.is_modifier
        }
        # Pre-filter with IN, which uses a hash set and is cheaper than a map lookup.
        is_scored = (
            f"word IN ({', '.join(map(_quote_literal, polarities))})"
            if polarities
            else "false"
        )
        hits_expr = f"""
            transform(array_compact(transform(words, (word, pos) -> IF({is_scored}, pos, NULL))), pos -> named_struct(
                'pos', pos,
                'polarity', {_build_lookup_expr(polarities, "words[pos]")},
                'intensity', {_build_lookup_expr(intensities, "get(words, pos - 1)")}))
        """
        return df.selectExpr("*", f"{_tokenize(text_col)} AS words").selectExpr(
            "*", f"{hits_expr} AS hits"
        )

    def _match_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``words`` and ``hits`` by joining to a lexicon of any size. Texts are deduplicated before matching."""
        keyed_df = df.selectExpr("*", f"{surrogate_key(text_col)} AS text_key")
        distinct_texts_df = keyed_df.select("text_key", text_col).dropDuplicates(
            ["text_key"]
        )
        tokens_df = (
            distinct_texts_df.selectExpr("text_key", f"{_tokenize(text_col)} AS words")
            .selectExpr("text_key", "words", "posexplode_outer(words) AS (pos, word)")
            .selectExpr("text_key", "pos", "word", "get(words, pos - 1) AS modifier")
        )
        polarity_df = self._lexicon.filter("NOT is_modifier").select("word", "polarity")
        intensity_df = self._lexicon.filter("is_modifier").selectExpr(
            "word AS modifier", "intensity"
        )
        scored_df = materialize(
            join_lookup(tokens_df, polarity_df, ["word"], "text_key, pos", "inner"),
            "scored-words",
        )
        hits_df = (
            join_lookup(scored_df, intensity_df, ["modifier"], "text_key, pos")
            .groupBy("text_key")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(pos, polarity, intensity))) AS hits"
                )
            )
        )
        # Duplicate rows are identical in every column, so use the source partition ID to distinguish them.
        matched_df = join_lookup(
            keyed_df, hits_df, ["text_key"], "spark_partition_id()"
        )
        return matched_df.selectExpr(
            "* EXCEPT (text_key)", f"{_tokenize(text_col)} AS words"
        )


def _tokenize(text_col: str) -> str:
    return rf"regexp_extract_all(replace(lower({text_col}), '’', '\''), r'{WORD_PATTERN}', 0)"


def _quote_literal(word: str) -> str:
    return "'" + word.replace("'", r"\'") + "'"


def _build_lookup_expr(values_by_word: Mapping[str, float], word: str) -> str:
    """Build a map lookup expression for ``word``, nested by first letter because Spark scans maps linearly."""
    if not values_by_word:
        return "CAST(NULL AS DOUBLE)"
    by_letter = defaultdict(list)
    for key, value in values_by_word.items():
        by_letter[key[0]] += [_quote_literal(key), double_literal(value)]
    maps = ", ".join(
        f"{_quote_literal(letter)}, map({', '.join(entries)})"
        for letter, entries in by_letter.items()
    )
    return f"try_element_at(try_element_at(map({maps}), left({word}, 1)), {word})"
