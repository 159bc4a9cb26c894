"""Small synthetic test corpora, generated from syllables and a few function words."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Language code -> (function words in descending frequency, syllables used to generate the other words).
LANGUAGES = {
    "en": (
        "the of and to a in is that it for".split(),
        "th er an in on re ing tion ly sh wh ble ou st".split(),
    ),
    "fr": (
        "de la le et les des en un du une".split(),
        "é eau ou ai ment tre oi eux ç elle ier è aux vi".split(),
    ),
    "de": (
        "der die und in den von zu das mit sich".split(),
        "sch en ch ung heit ü ö ver tz pf lich ge ach ß".split(),
    ),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use for intermediate values and output.
CONFLICTING_COLUMN_NAMES = """
    row words lines hash place salt key_hash slices count size rate copies identity document content dropped
    fingerprint prediction slot n_bytes kept score_text n_words payload digest part
""".split()


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate seeded random sentences in which about a third of the words are function words."""
    rng, (function_words, syllables) = random.Random(seed), LANGUAGES[lang]
    words = [
        (
            rng.choices(function_words, [1 / rank for rank in range(2, 12)])[0]
            if rng.random() < 1 / 3
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = (
        dict(zip(DOCUMENT_SCHEMA.names, row + ("en", "web")[len(row) - 2 :]))
        for row in rows
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(records), DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator column names, one that needs quoting, and a non-comparable map column."""
    conflicting_exprs = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return df.selectExpr(
        "*", *conflicting_exprs, "1 AS `odd.name`", "map('a', 1) AS tags"
    )


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "Two  Words\n"),
    (905, "no\u00a0break \u2003 ÉCOLE 𝒳 日本語 🚀 x\x1cy \x00"),
    (906, generate_text(906, 60), None, None),
    (907, generate_text(907, 70)),
    (907, generate_text(907, 70)),
    (908, generate_text(908, 80)),
    (908, generate_text(9080, 80)),
    (None, generate_text(909, 90)),
    (None, None, None, None),
    (-5, generate_text(910, 30_000)),
]
