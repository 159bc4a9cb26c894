"""Tests for sentiment scoring with the lexicon inlined in the query plan or joined as a table."""

import pytest

from skyledger.operators.sentiment import SentimentScorer
from tests.builders import LEXICON, make_df, table
from tests.comparison import rows

EXPECTED_SCORES = {
    "Good.": 0.7,
    "very good": 0.91,
    "very bad": -1.0,
    "very very good": 0.91,
    "not good": -0.35,
    "It isn’t very good": -0.455,
    "not very very good": 0.91,
    "never... BAD": 0.45,
    "not at all good": 0.7,
    "good, bad and good": 0.5 / 3,
    "'good' goodness good's": 0.7,
    "filler " * 20_000 + "bad": -0.9,
    "very": 0.0,
    "": 0.0,
    None: 0.0,
}


def score_all(spark, scorer):
    texts_df = make_df(spark, "text STRING", [(text,) for text in EXPECTED_SCORES] * 2)
    scored_rows = rows(scorer.with_sentiment(texts_df, "text", "score"))
    assert len(scored_rows) == 2 * len(EXPECTED_SCORES)
    return dict(scored_rows)


def test_inlined_lexicon_produces_expected_scores(spark, scorer):
    assert score_all(spark, scorer) == pytest.approx(EXPECTED_SCORES)


@pytest.mark.usefixtures("no_broadcast")
def test_joined_lexicon_scores_match_inlined_lexicon(spark, scorer):
    join_scorer = SentimentScorer(
        table(spark, "sentiment_lexicon", LEXICON), inline_words=2
    )
    assert score_all(spark, join_scorer) == score_all(spark, scorer)


def test_lexicon_without_valid_words_scores_zero(spark):
    invalid_entries = [
        {
            "word": "two words \\ ${x}",
            "polarity": 1.0,
            "intensity": 1.0,
            "is_modifier": False,
        }
    ]
    assert set(
        score_all(
            spark, SentimentScorer(table(spark, "sentiment_lexicon", invalid_entries))
        ).values()
    ) == {0.0}
