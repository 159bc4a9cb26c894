"""Tests for context-mixing scores and the unigram baseline."""

import lzma
import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import queries
from skyledger.llm.context_mixing import (
    BitFeatures,
    Mixer,
    MixerSettings,
    ContextCountShard,
    train_context_mixer,
)
from skyledger.llm.lm_scoring import score_texts, train_scorer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_ROWS = [(n, generate_text(n, 200)) for n in range(150)] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def scorer(spark):
    return train_scorer(
        with_conflicting_columns(documents(spark, TRAINING_ROWS)), frequent_bytes=2000
    )


def tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def reference_unigram_scores(training_texts, texts):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, pytest.approx(score, rel=1e-10)


def reference_ngrams(text, order):
    padded = b"\t" * order + b" ".join(tokens(text)[:-1]) + b"\n"
    return np.array(
        [
            int.from_bytes(padded[end - order : end + 1])
            for end in range(order, len(padded))
        ],
        np.uint64,
    )


def reference_coder(training_texts, mixer):
    """Return a function that computes an n-gram's coding cost bit by bit from exact counts and learned parameters."""
    orders, counts = mixer.settings.orders, Counter()

    def get_bit_path(ngram):
        return [
            ((ngram & 255 | 256) >> shift + 1, ngram >> shift & 1)
            for shift in range(7, -1, -1)
        ]

    for ngram, count in Counter(
        ngram
        for text in training_texts
        for ngram in reference_ngrams(text, orders[-1]).tolist()
    ).items():
        for (node, bit), order in product(get_bit_path(ngram), orders):
            counts[order, (ngram >> 8) % 256**order, node, bit] += count

    def compute_bit_cost(ngram, node, bit):
        bit_counts = [
            [counts[order, (ngram >> 8) % 256**order, node, value] for value in (0, 1)]
            for order in orders
        ]
        observed = [pair for pair in bit_counts if any(pair)]
        longest_context_counts = observed[-1] if observed else [0, 0]
        weight_set = (
            len(observed) * 12 + min(sum(longest_context_counts).bit_length(), 11)
        ) * 2 + all(longest_context_counts)
        logits = [math.log((ones + 0.4) / (zeros + 0.4)) for zeros, ones in bit_counts]
        mixed_logit = min(
            max(math.sumprod(logits, mixer.weights[:, weight_set].tolist()), -12), 12
        )
        corrected_logit = mixed_logit + np.interp(
            mixed_logit, range(-12, 14), mixer.corrections.reshape(256, 26)[node]
        )
        return math.log2(1 + math.exp(-corrected_logit if bit else corrected_logit))

    return lambda ngram: sum(
        compute_bit_cost(ngram, node, bit) for node, bit in get_bit_path(ngram)
    )


def compute_ngram_costs(mixer, scorer, ngrams):
    training_ngrams = scorer.mixing.grams.toArrow()
    all_ngrams = np.concatenate(
        [training_ngrams["gram"].to_numpy().view(np.uint64), ngrams]
    )
    shard = ContextCountShard(
        all_ngrams,
        np.pad(training_ngrams["count"].to_numpy(), (0, len(ngrams))),
        mixer.settings,
    )
    return mixer.costs(scorer.mixing.table.value, ngrams, shard)


def test_scores_match_reference_unigram_model_and_bitwise_coder(spark, scorer):
    texts = [row[1] for row in EDGE_CASE_ROWS] + [
        generate_text(777, 300),
        "unseen " * 700_000,
    ]
    scored = (
        score_texts(
            with_conflicting_columns(documents(spark, enumerate(texts))), scorer
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        scorer.vocabulary.frequent.num_rows > 5
        and scorer.vocabulary.rare.count() > 1000
    )
    assert [row[1:5] for row in scored] == list(
        reference_unigram_scores([row[1] for row in TRAINING_ROWS], texts)
    )
    cost_fn = reference_coder([row[1] for row in TRAINING_ROWS], scorer.mixing.mixer)
    for row, text in zip(scored, texts):
        ngrams, counts = np.unique(reference_ngrams(text, 5), return_counts=True)
        bits = list(map(cost_fn, ngrams.tolist())) @ counts
        expected = -bits * math.log10(2), bits, bits / counts.sum()
        assert (row.score, row.total_bits, row.bits_per_byte) == pytest.approx(
            expected, rel=1e-6
        )


def test_duplicate_and_null_ids_are_scored_per_row(spark, scorer):
    scored = score_texts(documents(spark, EDGE_CASE_ROWS), scorer).collect()
    expected = zip(
        EDGE_CASE_ROWS,
        reference_unigram_scores(
            [row[1] for row in TRAINING_ROWS], [row[1] for row in EDGE_CASE_ROWS]
        ),
    )
    assert Counter(row[:3] for row in scored) == Counter(
        (row[0], *baseline[:2]) for row, baseline in expected
    )


def test_next_byte_probabilities_sum_to_one(scorer):
    for context in (b" the ", b"\t\t\t\t\t", b"qzqzq"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte])) for byte in range(256)], np.uint64
        )
        assert (
            2 ** -compute_ngram_costs(scorer.mixing.mixer, scorer, ngrams)
        ).sum() == pytest.approx(1)


def test_count_table_includes_every_training_bit_regardless_of_partitioning(spark):
    settings = MixerSettings(orders=(0, 2, 7), table_bits=12)
    texts = [row[1] for row in EDGE_CASE_ROWS[:-1]]
    features = BitFeatures.of(
        np.concatenate([reference_ngrams(text, 7) for text in texts]), (0, 2), 12
    )
    expected = np.zeros((2**12, 2))
    np.add.at(expected, (features.slots, features.value), 1)
    docs_df = documents(spark, enumerate(texts))
    baseline = train_context_mixer(docs_df, settings)
    repartitioned = train_context_mixer(docs_df.repartition(5), settings)
    assert np.array_equal(baseline.table.value, expected) and np.array_equal(
        repartitioned.table.value, expected
    )
    assert np.array_equal(baseline.mixer.parameters, repartitioned.mixer.parameters)


def test_broadcast_limit_does_not_affect_scores(spark, scorer):
    limited_scorer = train_scorer(
        documents(spark, TRAINING_ROWS), MixerSettings(broadcast_bits=10)
    )
    assert (
        0
        < len(limited_scorer.mixing.frequent.value[0])
        <= 2**10
        < len(scorer.mixing.frequent.value[0])
    )
    docs_df = documents(
        spark,
        enumerate(
            [
                None,
                generate_text(4242, 300),
                generate_text(42, 300, "fr"),
                "unseen " * 40_000,
            ]
        ),
    )
    default_scores, limited_scores = (
        [row.score for row in sorted(score_texts(docs_df, model).collect())]
        for model in (scorer, limited_scorer)
    )
    assert default_scores == pytest.approx(limited_scores, rel=1e-9)


def test_long_context_counts_are_exact_across_shards(spark, monkeypatch):
    monkeypatch.setattr("skyledger.llm.context_mixing._GRAMS_PER_LEARNER", 8000)
    scorer = train_scorer(
        documents(spark, TRAINING_ROWS),
        MixerSettings(orders=(0, 3, 5), broadcast_bits=13),
    )
    cost_fn = reference_coder([row[1] for row in TRAINING_ROWS], scorer.mixing.mixer)
    texts = [
        None,
        generate_text(4242, 300),
        generate_text(4242, 300, "fr"),
        generate_text(3, 200),
    ]
    scored = sorted(score_texts(documents(spark, enumerate(texts)), scorer).collect())
    expected = [sum(map(cost_fn, reference_ngrams(text, 5).tolist())) for text in texts]
    assert [row.total_bits for row in scored] == pytest.approx(expected, rel=1e-6)


def test_trained_mixer_outperforms_uniform_and_single_order_baselines(scorer):
    trained = scorer.mixing.mixer
    ngrams = reference_ngrams(generate_text(4242, 3000), trained.settings.orders[-1])
    baselines = [
        Mixer(trained.settings) for _ in range(len(trained.settings.orders) + 1)
    ]
    for order_index, baseline in enumerate(baselines[1:]):
        baseline.weights[:] = (np.arange(len(baseline.weights)) == order_index)[:, None]
    assert compute_ngram_costs(trained, scorer, ngrams).sum() < min(
        compute_ngram_costs(baseline, scorer, ngrams).sum() for baseline in baselines
    )
    assert np.abs(trained.corrections).max() > 0


def test_in_domain_text_costs_fewer_bits_than_foreign_text_and_noise(spark, scorer):
    text = generate_text(4242, 300)
    texts = [
        text,
        generate_text(4242, 300, "fr"),
        "".join(random.Random(1).sample(text, len(text))),
    ]
    in_domain, foreign, noise = (
        row[-1]
        for row in sorted(
            score_texts(documents(spark, enumerate(texts)), scorer).collect()
        )
    )
    assert in_domain < 2.2 and foreign > 2 * in_domain and noise > 2 * in_domain


def test_handles_empty_inputs(spark, scorer):
    assert score_texts(documents(spark, []), scorer).isEmpty()
    untrained = score_texts(
        documents(spark, [(1, "a b")]), train_scorer(documents(spark, []))
    ).first()
    assert untrained == pytest.approx((1, 3, 0, 0, 0, -32 * math.log10(2), 32, 8))


def test_query_trains_on_four_folds_and_outperforms_lzma_on_held_out_fold(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    scored = queries.document_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in scored if row.held_out} == held_out and len(
        scored
    ) == len(texts)
    training_texts = [text for doc_id, text in texts.items() if doc_id not in held_out]
    assert [row[2:6] for row in scored] == list(
        reference_unigram_scores(training_texts, [texts[row.doc_id] for row in scored])
    )
    # The unigram baseline is not comparable here because it omits the cost of spelling out-of-vocabulary words.
    compressed = lzma.compress(
        b"\n".join(b" ".join(tokens(texts[doc_id])[:-1]) for doc_id in held_out)
    )
    assert sum(row.total_bits for row in scored if row.held_out) < 0.9 * 8 * len(
        compressed
    )
