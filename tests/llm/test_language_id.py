"""Tests for language identification, evaluated on held-out texts."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    fit,
    identify_languages,
    iter_subword_buckets,
    train_language_model,
)
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_ROWS = [
    (n, generate_text(n, 80, lang), lang)
    for n, lang in enumerate(list(LANGUAGES) * 150)
]
FAST_SETTINGS = LanguageSettings(steps=500, sample_rows=30)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_ROWS + EDGE_CASE_ROWS))


def predict(model, texts):
    return model.predict(pa.array(texts)).to_pylist()


def test_subwords_are_padded_character_ngrams_across_blocks():
    def get_buckets(text):
        return sorted(
            np.concatenate(list(iter_subword_buckets(text, 4, 2**18))).tolist()
        )

    assert len(set(get_buckets("ab"))) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert get_buckets("ab  cde " * 5000) == sorted(
        (get_buckets("ab") + get_buckets("cde")) * 5000
    )
    assert get_buckets("") == get_buckets("   ") == []


def test_classifies_unseen_texts_regardless_of_case(model):
    cases = [
        (generate_text(9000 + n, 30, lang), lang)
        for n, lang in enumerate(list(LANGUAGES) * 50)
    ]
    predictions = predict(
        model, [text.upper() if n % 2 else text for n, (text, _) in enumerate(cases)]
    )
    assert [row["lang_pred"] for row in predictions] == [lang for _, lang in cases]
    assert all(0.9 < row["score"] <= 1 and not row["rejected"] for row in predictions)


def reference_buckets(words):
    buckets = []
    for padded in (f" {word} " for word in words):
        for ngram in (
            padded[start : start + size]
            for size in range(1, 5)
            for start in range(len(padded) - size + 1)
        ):
            hashed = reduce(
                lambda acc, char: (acc + ord(char)) * 0x9E3779B97F4A7C15 % 2**64,
                ngram,
                0,
            )
            buckets += [hashed >> 46] * (ngram != " ")
    return buckets


def test_prediction_is_softmax_of_mean_embedding(model):
    for seed, lang in enumerate(list(LANGUAGES) * 10):
        words = generate_text(seed, 1 + seed % 3, lang).rstrip(".").casefold().split()
        buckets = reference_buckets(words)
        logits = model.embeddings[buckets].astype(float).mean(axis=0) @ model.output
        exp_logits = np.exp(
            logits * model.sharpness * model.known[buckets].sum() ** model.length_power
        )
        [prediction] = predict(model, [" ".join(words)])
        assert prediction["lang_pred"] == model.languages[exp_logits.argmax()]
        assert prediction["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )


def test_fit_uses_every_example_even_with_one_step():
    words = ["alpha", "bravo", "kilo", "zulu", "quebec", "xray"]
    trained = fit(zip("ababab", words), LanguageSettings(steps=1))
    assert set(np.flatnonzero(trained.known)) == set(reference_buckets(words))


def test_tie_resolves_to_first_language(model):
    [prediction] = predict(
        replace(model, embeddings=np.zeros_like(model.embeddings)), ["any text"]
    )
    assert (prediction["lang_pred"], prediction["score"]) == (
        "de",
        pytest.approx(1 / 3),
    )


def test_prediction_uses_full_text(model):
    assert (
        predict(
            model, [f"{generate_text(1, 5000, 'fr')} {generate_text(2, 30_000, 'de')}"]
        )[0]["lang_pred"]
        == "de"
    )


def test_unknown_scripts_are_rejected_but_still_get_a_prediction(model):
    for row in predict(
        model, ["Это предложение написано на другом языке", "これは別の言語です"]
    ):
        assert (
            row["rejected"]
            and row["lang_pred"] in LANGUAGES
            and row["familiarity"] < 0.2
        )


def test_scores_are_calibrated_and_low_confidence_texts_are_rejected(spark):
    def make_dialect_example(n):
        return (
            f"{generate_text(n, 12)} {generate_text(-n, 3, ('fr', 'de')[n % 2]) if n % 6 < 4 else ''}",
            ("north", "south")[n % 2],
        )

    model = train_language_model(
        documents(spark, [(n, *make_dialect_example(n)) for n in range(1500)])
    )
    texts, labels = zip(*map(make_dialect_example, range(6000, 7200)))
    predictions = predict(model, texts)
    is_correct = np.array(
        [row["lang_pred"] == label for row, label in zip(predictions, labels)]
    )
    is_accepted = np.array([not row["rejected"] for row in predictions])
    assert np.mean([row["score"] for row in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct.mean() < 0.9
        and is_correct[is_accepted].mean() > 0.96
        and is_accepted.mean() > 0.4
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 = ™ \u0301")])
    )
    predictions_df = identify_languages(
        docs_df.selectExpr("*", "'mine' AS score"), model
    )
    assert predictions_df.columns == [
        *docs_df.columns,
        "lang_pred",
        "score",
        "familiarity",
        "rejected",
    ]
    predictions = predictions_df.collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_training_ignores_partitioning_duplicates_and_extra_columns_and_keeps_rare_languages(
    spark,
):
    docs_df = documents(spark, [*LABELLED_ROWS, (1, "αβγ δεζ", "el")])
    baseline = train_language_model(docs_df, FAST_SETTINGS)
    variant = train_language_model(
        with_conflicting_columns(docs_df.union(docs_df).drop("doc_id").repartition(5)),
        FAST_SETTINGS,
    )
    assert list(baseline.languages) == ["de", "el", "en", "fr"]
    assert (
        np.array_equal(baseline.embeddings, variant.embeddings)
        and baseline.min_score == variant.min_score
    )
    assert predict(LanguageModel.from_bytes(baseline.to_bytes()), ["αβγ"]) == predict(
        baseline, ["αβγ"]
    )
    assert (
        len(
            train_language_model(
                docs_df, replace(FAST_SETTINGS, sample_rows=1)
            ).languages
        )
        <= 1
    )


def test_model_trained_without_labels_predicts_undetermined(spark, model):
    empty_model = train_language_model(documents(spark, [(1, "text", None)]))
    assert identify_languages(documents(spark, [(1, "text")]), empty_model).first()[
        -4:
    ] == ("und", 0, 0, True)
    assert identify_languages(
        documents(spark, []), train_language_model(documents(spark, []))
    ).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert 150 < len(held_out) < 250
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
