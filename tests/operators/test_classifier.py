"""Tests that matrix-based training on large tables produces the same network as MLlib."""

import gc
import threading

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassifier

from skyledger.operators import classifier, perceptron
from skyledger.operators.classifier import Classifier, NetworkSettings


@pytest.mark.parametrize(
    "settings",
    [
        NetworkSettings(max_passes=20, passes_per_round=10),
        NetworkSettings(
            hidden_layers=(4,), max_passes=40, validation_share=0, tolerance=0.02
        ),
    ],
    ids=["in rounds", "until converged"],
)
def test_large_table_matches_mllib_weights_without_mllib_iterations(
    spark, monkeypatch, settings
):
    label_expr = (
        "CAST(sin(id) + pow(cos(id * id), 2) + hash(id) / 4e9 > 0.8 AS INT) AS flag"
    )
    train_df = spark.range(41_000).selectExpr(
        "id", "sin(id) AS x", "cos(id * id) AS y", label_expr
    )
    original_fit = MultilayerPerceptronClassifier.fit
    mllib_iterations = []

    def spy_fit(estimator, dataset):
        mllib_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, dataset)

    def fit_weights():
        return Classifier.fit(
            train_df, "id", ["x", "y"], "flag", settings
        ).network.weights.toArray()

    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", spy_fit)
    actual = fit_weights()
    assert sum(mllib_iterations) == 0
    monkeypatch.setattr(classifier, "_MIN_ROWS_PER_PYTHON_TASK", 10**9)
    assert actual == pytest.approx(fit_weights(), abs=1e-6)
    assert sum(mllib_iterations) == settings.max_passes


def test_cached_blocks_are_evenly_partitioned_and_checkpointed(spark):
    train_df = spark.range(0, 4 * 3072, numPartitions=4).selectExpr(
        "array(1D * id)", "id % 2"
    )
    with perceptron.cached_blocks(train_df, 3) as blocks:
        assert (
            blocks.mapPartitions(
                lambda partition: [sum(len(labels) for _, labels in partition)]
            ).collect()
            == [4096] * 3
        )
        assert blocks.isCheckpointed()


def test_loss_is_not_recomputed_for_same_weights(spark, monkeypatch):
    original_loss_and_gradient = perceptron.loss_and_gradient
    evaluated_weights = []

    def spy_loss_and_gradient(blocks, layers, weights):
        evaluated_weights.append(weights.tobytes())
        return original_loss_and_gradient(blocks, layers, weights)

    monkeypatch.setattr(perceptron, "loss_and_gradient", spy_loss_and_gradient)
    monkeypatch.setattr(classifier, "_MIN_ROWS_PER_PYTHON_TASK", 500)
    train_df = spark.range(600).selectExpr(
        "id", "sin(id) AS x", "CAST(sin(id) > cos(id * id) AS INT) AS flag"
    )
    Classifier.fit(
        train_df, "id", ["x"], "flag", NetworkSettings(max_passes=6, passes_per_round=2)
    )
    assert len(evaluated_weights) == len(set(evaluated_weights)) > 6


def test_very_large_table_trains_in_single_precision_with_matching_weights(
    spark, monkeypatch
):
    original_loss_and_gradient = perceptron.loss_and_gradient
    dtypes = {}

    def spy_loss_and_gradient(blocks, layers, weights):
        if blocks.id() not in dtypes:
            dtypes[blocks.id()] = blocks.first()[0].dtype
        return original_loss_and_gradient(blocks, layers, weights)

    def fit_weights(float32_min_rows):
        monkeypatch.setattr(
            classifier,
            "_MIN_ROWS_FOR_SINGLE_PRECISION",
            float32_min_rows,
            raising=False,
        )
        return Classifier.fit(
            train_df, "id", ["x"], "flag", NetworkSettings(max_passes=4)
        ).network.weights.toArray()

    monkeypatch.setattr(perceptron, "loss_and_gradient", spy_loss_and_gradient)
    monkeypatch.setattr(classifier, "_MIN_ROWS_PER_PYTHON_TASK", 500)
    train_df = spark.range(600).selectExpr(
        "id", "sin(id) AS x", "CAST(sin(id) > cos(id * id) AS INT) AS flag"
    )
    assert fit_weights(float32_min_rows=600) == pytest.approx(
        fit_weights(float32_min_rows=601), abs=1e-4
    )
    assert list(dtypes.values()) == [np.float32, np.float64]


def test_single_precision_preserves_full_batch_loss_and_gradient(spark):
    train_df = spark.range(20_001).selectExpr(
        "array(sin(id), IF(id = 7, 1e4, cos(id * id)))", "id % 2"
    )
    layers = [2, 64, 32, 2]
    weights = np.random.default_rng(0).normal(0, 0.5, 3 * 64 + 65 * 32 + 33 * 2)

    def compute_loss_and_gradient(dtype):
        with perceptron.cached_blocks(train_df, 3, dtype) as blocks:
            return np.append(*perceptron.loss_and_gradient(blocks, layers, weights))

    assert compute_loss_and_gradient(np.float32) == pytest.approx(
        compute_loss_and_gradient(np.float64), abs=2e-7
    )


def test_later_passes_do_not_repickle_task_code(spark, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    pickled_ids = []
    layers, weights = [1, 2, 2], np.zeros(10)
    with perceptron.cached_blocks(
        spark.range(700).selectExpr("array(sin(id))", "1"), 2
    ) as blocks:
        assert perceptron.loss_and_gradient(blocks, layers, weights)[
            0
        ] == pytest.approx(np.log(2))
        monkeypatch.setattr(
            cloudpickle.Pickler,
            "reducer_override",
            lambda self, obj: pickled_ids.append(id(obj))
            or original_reducer(self, obj),
        )
        weights[-1] = np.log(3)
        assert perceptron.loss_and_gradient(blocks, layers, weights)[
            0
        ] == pytest.approx(np.log(4 / 3))
    assert id(weights) in pickled_ids and id(perceptron._forward) not in pickled_ids


def test_gc_after_forward_pass_skips_modules_but_tracks_new_objects(spark):
    def check_gc_tracking(blocks):
        blocks, weights = list(blocks), np.zeros(10)
        list(perceptron._forward(blocks, [1, 2, 2], weights))
        new_object = []
        list(perceptron._forward(blocks, [1, 2, 2], weights))
        tracked_ids = set(map(id, gc.get_objects()))
        yield id(gc) in tracked_ids, id(new_object) in tracked_ids

    with perceptron.cached_blocks(
        spark.range(8).selectExpr("array(1D * id)", "id % 2"), 1
    ) as blocks:
        assert blocks.mapPartitions(check_gc_tracking).collect() == [(False, True)]


def test_prefetch_reads_ahead_with_bounded_buffer():
    fetched, read_ahead_event = [], threading.Event()

    def generate_blocks():
        for i in range(1000):
            fetched.append(i)
            if i == 100:
                read_ahead_event.set()
            yield i

    prefetched = perceptron._prefetch(generate_blocks())
    assert next(prefetched) == 0 and read_ahead_event.wait(30) and len(fetched) < 200
    assert list(prefetched) == list(range(1, 1000))


def test_prefetch_propagates_exceptions():
    with pytest.raises(ZeroDivisionError):
        list(perceptron._prefetch(1 / (i - 300) for i in range(1000)))
