"""Language identification using averaged subword embeddings and a linear softmax classifier.

Each text is represented by the mean embedding of its hashed character n-grams. The model is trained by stochastic
gradient descent on a bounded sample in a single task; inference then runs in parallel on the full texts. A fifth of the
sample is held out to calibrate the scores and the two thresholds below which a prediction is rejected.
"""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.keys import stable_fraction
from skyledger.llm.arrays import GOLDEN_GAMMA, blocks
from skyledger.llm.rows import pack_row, unpack
from skyledger.llm.texts import (
    iter_text_chunks,
    code_points,
    fold,
    make_broadcast_text_udf,
)
from skyledger.operators.joins import join_lookup
from skyledger.session import materialize

UNDETERMINED = "und"
PREDICTION_COLUMNS = ("lang_pred", "score", "familiarity", "rejected")

# Characters hashed per batch.
_CHAR_BATCH_SIZE = 16384
# Each sampled document is augmented with excerpts of up to these word counts so the model learns short texts too.
_EXCERPT_WORDS = (2, 6, 30)
# Every fifth sampled document per language is held out for calibration.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``sample_rows`` caps the labelled sample and is split evenly across languages.

    Subwords of 1 to ``max_subword`` characters are hashed to ``2 ** bucket_bits`` embeddings. Training runs full epochs
    until it has taken at least ``steps`` steps. ``precision`` is the minimum precision of accepted predictions on the
    holdout set.
    """

    sample_rows: int = 4000
    max_subword: int = 4
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 40_000
    learning_rate: float = 1.0
    precision: float = 0.99
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``known`` marks the buckets seen in training; all others have zero embeddings.

    Logits are multiplied by ``sharpness * n ** length_power`` for a text with ``n`` known subwords, since the mean
    embedding alone does not reflect the amount of evidence.
    """

    languages: np.ndarray
    max_subword: int
    embeddings: np.ndarray
    known: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    length_power: float = 0.0
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``PREDICTION_COLUMNS`` for each of ``texts``."""
        sums = np.zeros((len(texts), len(self.output)))
        n_known = np.zeros(len(texts))
        n_total = np.zeros(len(texts))
        for row, text in enumerate(fold(texts, "LM") if len(self.languages) else ()):
            for buckets in iter_subword_buckets(
                text, self.max_subword, len(self.known)
            ):
                sums[row] += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                    buckets, axis=0
                )
                n_known[row] += np.count_nonzero(self.known.take(buckets))
                n_total[row] += len(buckets)
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if (has_subwords := n_total > 0).any():
            probs = self.probabilities(
                sums[has_subwords] / n_total[has_subwords, None], n_known[has_subwords]
            )
            language[has_subwords], score[has_subwords] = self.languages[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        coverage = n_known / np.maximum(n_total, 1)
        rejected = (
            ~has_subwords | (score < self.min_score) | (coverage < self.min_familiarity)
        )
        return pa.StructArray.from_arrays(
            [pa.array(language, pa.string()), score, coverage, rejected],
            PREDICTION_COLUMNS,
        )

    def probabilities(self, means: np.ndarray, n_known: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language for each mean embedding."""
        return _softmax(
            means @ self.output * (self.sharpness * n_known**self.length_power)[:, None]
        )

    def to_bytes(self) -> bytes:
        """Serialize the model as a compressed NumPy archive."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> LanguageModel:
        """Deserialize a model written by :meth:`to_bytes`."""
        return cls(
            **{name: value[()] for name, value in np.load(io.BytesIO(data)).items()}
        )


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. Other columns and row order do not affect the result.

    Rows with a null ``lang`` or no letters are skipped, and duplicate rows count once. If no rows remain, the model has
    no languages.
    """
    rows = labelled.select("lang", "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    draws = rows.selectExpr("*", f"{stable_fraction('text', settings.seed)} AS draw")
    lang_counts = materialize(
        draws.groupBy("lang").agg(F.count_distinct("draw").alias("size")),
        "language-sizes",
    )
    # draw * size approximates the row's rank in a random ordering of its language's rows.
    sample = (
        join_lookup(draws, lang_counts, ["lang"], "draw", "inner")
        .selectExpr("draw * size AS place", "lang", "text")
        .filter(F.col("place") < settings.sample_rows / max(lang_counts.count(), 1))
        .dropDuplicates(["place", "lang"])
        .orderBy("place", "lang")
        .limit(settings.sample_rows)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "model": [
                    fit(
                        chain.from_iterable(map(_normalize_labelled_texts, batches)),
                        settings,
                    ).to_bytes()
                ]
            }
        )

    model_rows = (
        sample.coalesce(1).mapInArrow(train_partition, "model binary").collect()
    )
    return (
        LanguageModel.from_bytes(model_rows[0]["model"])
        if model_rows
        else fit([], settings)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, ``familiarity`` and ``rejected``, using only ``text``.

    ``familiarity`` is the fraction of the text's subwords seen in training. A prediction is ``rejected`` if its score
    or familiarity is too low; ``lang_pred`` still holds the most likely language. These columns replace input columns
    of the same names, and all others are kept.

    Texts that are null or have no letters get ``und`` with score 0 and are rejected, as are all texts if the model has
    no languages. Ties go to the first language in code-point order. Each row is scored independently on its full text,
    which must fit in a single task's memory.
    """
    result_type = "struct<lang_pred: string, score: double, familiarity: double, rejected: boolean>"
    predict_udf = make_broadcast_text_udf(
        documents.sparkSession, model.predict, result_type
    )
    rows = pack_row(
        documents, *PREDICTION_COLUMNS, text=r"IF(text RLIKE r'\p{L}', text, NULL)"
    )
    return unpack(rows.withColumn("prediction", predict_udf("text")), "prediction.*")


def iter_subword_buckets(
    normalized: str, max_subword: int, n_buckets: int
) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's character n-grams in batches. Spaces mark the word boundaries."""
    padded = f" {normalized} "
    shift = np.uint64(65 - n_buckets.bit_length())
    for block in blocks(len(padded), _CHAR_BATCH_SIZE):
        codes = code_points(padded[block.start : block.stop + max_subword - 1]).astype(
            np.uint64
        )
        is_letter = codes != ord(" ")
        hashes, subword_hashes = codes * GOLDEN_GAMMA, []
        for size in range(1, max_subword + 1):
            if size == 1:
                in_word = is_letter
            elif size == 2:
                in_word = is_letter[:-1] | is_letter[1:]
            else:
                in_word = in_word[:-1] & is_letter[size - 2 : -1]
            subword_hashes.append(hashes[:_CHAR_BATCH_SIZE][in_word[:_CHAR_BATCH_SIZE]])
            hashes = (hashes[:-1] + codes[size:]) * GOLDEN_GAMMA
        yield (np.concatenate(subword_hashes) >> shift).view(np.int64)


@dataclass(frozen=True)
class _Example:
    """A labelled text's distinct ``buckets`` and their relative frequencies (``shares``) over ``size`` subwords."""

    language: str
    buckets: np.ndarray
    shares: np.ndarray
    size: int

    @classmethod
    def of(cls, language: str, normalized: str, settings: LanguageSettings) -> _Example:
        ids = np.concatenate(
            list(
                iter_subword_buckets(
                    normalized, settings.max_subword, 2**settings.bucket_bits
                )
            ),
            dtype="i4",
        )
        buckets, counts = np.unique(ids, return_counts=True)
        return cls(language, buckets, (counts / len(ids)).astype(np.float32), len(ids))


def fit(
    labelled_texts: Iterable[tuple[str, str]], settings: LanguageSettings
) -> LanguageModel:
    """Train and calibrate a model on (language, normalized text) pairs."""
    rng = np.random.default_rng(settings.seed)
    lang_counts = Counter()
    training, holdout = [], []
    for language, text in labelled_texts:
        if words := text.split():
            lang_counts[language] += 1
            starts, lengths = (
                rng.integers(len(words), size=len(_EXCERPT_WORDS)),
                rng.integers(_EXCERPT_WORDS) + 1,
            )
            excerpts = [
                " ".join(words[start : start + length])
                for start, length in zip(starts, lengths)
            ]
            examples = (
                training if lang_counts[language] % _CALIBRATION_INTERVAL else holdout
            )
            examples += [
                _Example.of(language, passage, settings)
                for passage in (text, *excerpts)
            ]
    model = _train_sgd(training, sorted(lang_counts), settings, rng)
    return _calibrate(model, holdout, settings.precision) if holdout else model


def _normalize_labelled_texts(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
    return zip(
        batch["lang"].to_pylist(),
        (
            text
            for chunk in iter_text_chunks(batch["text"])
            for text in fold(chunk, "LM")
        ),
    )


def _train_sgd(
    examples: list[_Example],
    languages: list[str],
    settings: LanguageSettings,
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy with SGD, using one example per step and a learning rate that decays linearly to 0."""
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    known = np.zeros(len(embeddings), bool)
    output_weights = rng.standard_normal(
        (settings.dimensions, len(languages)), np.float32
    )
    order = np.tile(
        rng.permutation(len(examples)),
        math.ceil(settings.steps / max(len(examples), 1)),
    )
    for step, example_idx in enumerate(order.tolist()):
        example = examples[example_idx]
        learning_rate = settings.learning_rate * (1 - step / len(order))
        vectors = embeddings.take(example.buckets, axis=0)
        mean = example.shares @ vectors
        logit_grad = _softmax(mean @ output_weights)
        logit_grad[languages.index(example.language)] -= 1
        embeddings[example.buckets] = vectors - np.outer(
            learning_rate * example.shares, output_weights @ logit_grad
        )
        output_weights -= np.outer(learning_rate * mean, logit_grad)
        known[example.buckets] = True
    return LanguageModel(
        np.array(languages, str),
        settings.max_subword,
        embeddings,
        known,
        output_weights,
    )


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Grid-search the temperature that minimizes log loss, then pick the lowest score that meets ``precision``."""
    means = np.stack(
        [example.shares @ model.embeddings[example.buckets] for example in examples]
    ).astype(float)
    coverage = np.array(
        [example.shares @ model.known[example.buckets] for example in examples], float
    )
    n_known = coverage * [example.size for example in examples]
    is_label = (
        np.array([example.language for example in examples])[:, None] == model.languages
    )

    def log_loss(candidate: LanguageModel) -> float:
        # The epsilon keeps a few mislabelled examples from flattening the scores of all long texts.
        return -np.log(candidate.probabilities(means, n_known)[is_label] + 1e-4).mean()

    grid = product(np.geomspace(0.01, 10, 31), np.linspace(0, 1, 11))
    model = min(
        (replace(model, sharpness=scale, length_power=power) for scale, power in grid),
        key=log_loss,
    )

    probs = model.probabilities(means, n_known)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    scores = probs.max(axis=1)[order]
    is_correct = is_label[order, probs.argmax(axis=1)[order]]
    meets_precision = np.cumsum(is_correct) >= precision * np.arange(1, len(order) + 1)
    min_score = scores[meets_precision].min(initial=np.inf)
    return replace(
        model,
        min_score=min_score,
        min_familiarity=0.9 * np.quantile(coverage, 1 - precision),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
