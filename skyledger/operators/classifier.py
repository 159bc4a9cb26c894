"""Binary classification with MLlib's multilayer perceptron, trained on standardised features over the full table."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.keys import stable_fraction
from skyledger.functions.numbers import double_literal
from skyledger.operators import lbfgs, perceptron
from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.session import cached, run_concurrently
from skyledger.sources.folders import get_latest_version, new_version

log = logging.getLogger(__name__)

_SCALING_SCHEMA = "place INT, feature STRING, mean DOUBLE, scale DOUBLE"
_REPORT_EVERY = 100
_MIN_ROWS_PER_TASK = 8000
# A Python task has more startup overhead than an MLlib task, and breaks even at about this many rows.
_MIN_ROWS_PER_PYTHON_TASK = 20_000
# Single precision halves the compute cost. Above about this many rows, compute dominates a pass, and per-row rounding
# errors average out to far less than the loss improvement per pass.
_MIN_ROWS_FOR_SINGLE_PRECISION = 100_000
_PROBABILITY_FLOOR = 1e-15

# (weights, number of passes) -> (updated weights, training loss history, validation loss)
_TrainingRound = Callable[[np.ndarray, int], tuple[np.ndarray, list[float], float]]


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation, null for empty input. A constant feature has scale 1."""

    features: Sequence[str]
    means: Sequence[float | None]
    scales: Sequence[float | None]

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> Scaling:
        """Compute the mean and scale of each feature in a single pass."""
        means = ", ".join(
            f"IF(min({name}) = max({name}), min({name}), avg({name}))"
            for name in features
        )
        scales = ", ".join(
            f"IF(min({name}) = max({name}), 1D, stddev_pop({name}))"
            for name in features
        )
        return cls(
            features, *rows.selectExpr(f"array({means})", f"array({scales})").first()
        )

    def z_scores(self) -> list[str]:
        """Return a SQL z-score expression for each feature."""
        return [
            f"try_divide({name} - {double_literal(mean)}, {double_literal(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def vector(self) -> Column:
        """Assemble the standardised features into an input vector, imputing missing values with the mean."""
        return array_to_vector(
            F.expr(f"array({', '.join(f'coalesce({z}, 0D)' for z in self.z_scores())})")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters to Parquet, one row per feature."""
        values = ", ".join(
            f"({index}, '{name}', {double_literal(mean)}, {double_literal(scale)})"
            for index, (name, mean, scale) in enumerate(
                zip(self.features, self.means, self.scales)
            )
        )
        spark.sql(
            f"SELECT inline(array({values})) AS (place, feature, mean, scale)"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Scaling:
        """Load the scaling parameters written by :meth:`save`."""
        _, features, means, scales = zip(
            *sorted(spark.read.schema(_SCALING_SCHEMA).parquet(path).collect())
        )
        return cls(features, means, scales)


@dataclass(frozen=True)
class NetworkSettings:
    """Sigmoid hidden layer sizes and stopping criteria for minimising the cross-entropy with L-BFGS.

    The same criteria apply at every table size. A pass reads all rows except the held-out ``validation_share``, which
    is evaluated every ``passes_per_round`` passes. Training stops early after ``patience`` rounds without a lower
    validation loss and keeps the best weights. With a share of 0, training uses all rows and runs for ``max_passes``,
    or until a pass improves the loss by less than ``tolerance``.
    """

    hidden_layers: tuple[int, ...] = (64, 32)
    max_passes: int = 1000
    validation_share: float = 0.2
    passes_per_round: int = 25
    patience: int = 2
    tolerance: float = 1e-6
    seed: int = 42


@dataclass(frozen=True)
class Classifier:
    """A fitted feature scaler and neural network."""

    scaling: Scaling
    network: MultilayerPerceptronClassificationModel

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        settings: NetworkSettings,
    ) -> Classifier:
        """Fit the scaler and network on ``rows``, whose ``label`` is 0 or 1, and log the training loss.

        Rows are repartitioned and sorted by their unique ``key``, so input order and partitioning do not affect the
        model. Empty input produces a model that always predicts a probability of 0.5.
        """
        count_observation = Observation()
        scaling = Scaling.fit(
            rows.observe(count_observation, F.expr("count(*) AS rows")), features
        )
        if scaling.means[0] is None:
            log.warning("there are no rows to train on")
            placeholder_exprs = (
                f"id AS {key}",
                f"id AS {label}",
                *(f"0D AS {name}" for name in features),
            )
            rows = rows.sparkSession.range(2).selectExpr(*placeholder_exprs)
            count = 2
            settings = replace(settings, validation_share=0)
        else:
            count = count_observation.get["rows"]
        # Training is CPU-bound rather than I/O-bound, so use more partitions than the data size alone would suggest.
        n_partitions = min(
            count // _MIN_ROWS_PER_TASK + 1, get_shuffle_partition_count(rows)
        )
        is_validation = F.expr(
            f"{stable_fraction(f'{key}, 1', settings.seed)} < {settings.validation_share}D AS validates"
        )
        examples_df = (
            rows.repartition(n_partitions, key)
            .sortWithinPartitions(key)
            .select(
                scaling.vector().alias("network_input"),
                F.col(label).alias("label"),
                is_validation,
            )
        )
        with cached(examples_df):
            network = _train(
                examples_df,
                count,
                [len(features), *settings.hidden_layers, 2],
                settings,
            )
        return cls(scaling, network.setRawPredictionCol("").setPredictionCol(""))

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1, null if any feature is null. Supports streaming DataFrames."""
        has_all_features = F.expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.scaling.features)
        )
        scored_df = self.network.transform(
            rows.withColumn("network_input", self.scaling.vector())
        )
        probability = F.when(has_all_features, vector_to_array("network_output")[1])
        return scored_df.withColumn("probability", probability).drop(
            "network_input", "network_output"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler and network as a new version in ``folder``."""
        with new_version(spark, folder) as path:
            jobs = [
                lambda: self.scaling.save(spark, f"{path}/scaling"),
                lambda: self.network.save(f"{path}/network"),
            ]
            run_concurrently(spark, jobs)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load the latest version from ``folder``."""
        path = get_latest_version(spark, folder)
        network = MultilayerPerceptronClassificationModel.load(f"{path}/network")
        return cls(Scaling.load(spark, f"{path}/scaling"), network)


def _train(
    examples_df: DataFrame, count: int, layers: list[int], settings: NetworkSettings
) -> MultilayerPerceptronClassificationModel:
    """Train in warm-started rounds with early stopping. If either split is empty, train on all rows in one round."""
    fitted = examples_df.filter("NOT validates")
    validation = examples_df.filter("validates")
    if fitted.isEmpty() or validation.isEmpty():
        fitted = examples_df
        validation = examples_df
        settings = replace(settings, passes_per_round=settings.max_passes)
    trainer = MultilayerPerceptronClassifier(
        layers=layers,
        tol=settings.tolerance,
        seed=settings.seed,
        blockSize=perceptron.STACK_ROWS,
        featuresCol="network_input",
        probabilityCol="network_output",
    )
    weights = _create_initial_model(examples_df.sparkSession, trainer).weights.toArray()
    best_weights = None
    best_loss = math.inf
    best_pass_and_loss = (0, math.inf)
    stale_rounds = 0
    with _training_round_runner(trainer, fitted, validation, count) as run_round:
        for start_pass in range(0, settings.max_passes, settings.passes_per_round):
            weights, history, val_loss = run_round(
                weights,
                min(settings.passes_per_round, settings.max_passes - start_pass),
            )
            loss_by_pass = dict(enumerate(history, start=start_pass))
            for passes in range(
                _REPORT_EVERY * (start_pass // _REPORT_EVERY + 1),
                max(loss_by_pass) + 1,
                _REPORT_EVERY,
            ):
                log.info(
                    "training loss after %d passes: %.4f", passes, loss_by_pass[passes]
                )
            stale_rounds += 1
            if val_loss < best_loss:
                best_weights, best_loss, best_pass_and_loss, stale_rounds = (
                    weights,
                    val_loss,
                    max(loss_by_pass.items()),
                    0,
                )
            if stale_rounds == settings.patience:
                break
    if best_weights is None:
        raise ValueError("no network has a finite loss on these features")
    log.info(
        "ended after %d passes; kept the network of pass %d, with training loss %.4f",
        max(loss_by_pass),
        *best_pass_and_loss,
    )
    return _create_initial_model(
        examples_df.sparkSession, trainer.setInitialWeights(Vectors.dense(best_weights))
    )


@contextmanager
def _training_round_runner(
    trainer: MultilayerPerceptronClassifier,
    fitted: DataFrame,
    validation: DataFrame,
    count: int,
) -> Iterator[_TrainingRound]:
    """Yield the faster training round implementation for ``count`` rows, either MLlib or Python.

    Both read every row and produce the same weight updates up to rounding.
    """
    layers = trainer.getLayers()

    def run_mllib_round(
        weights: np.ndarray, passes: int
    ) -> tuple[np.ndarray, list[float], float]:
        network = (
            trainer.setInitialWeights(Vectors.dense(weights))
            .setMaxIter(passes)
            .fit(fitted)
        )
        cross_entropy = F.avg(
            -F.log(
                vector_to_array("network_output")[F.col("label")] + _PROBABILITY_FLOOR
            )
        )
        (val_loss,) = network.transform(validation).select(cross_entropy).first()
        return network.weights.toArray(), network.summary().objectiveHistory, val_loss

    # Each round starts from the weights the previous round evaluated last, so cache that result to save a pass.
    @lru_cache(maxsize=1)
    def evaluate(weights: bytes) -> tuple[float, np.ndarray]:
        return perceptron.loss_and_gradient(
            train_blocks, layers, np.frombuffer(weights)
        )

    def run_python_round(
        weights: np.ndarray, passes: int
    ) -> tuple[np.ndarray, list[float], float]:
        weights, losses = lbfgs.minimize(
            lambda w: evaluate(w.tobytes()), weights, passes, trainer.getTol()
        )
        return (
            weights,
            losses,
            perceptron.mean_cross_entropy(
                validation_blocks, layers, weights, _PROBABILITY_FLOOR
            ),
        )

    if count < _MIN_ROWS_PER_PYTHON_TASK:
        yield run_mllib_round
        return
    n_partitions = min(
        count // _MIN_ROWS_PER_PYTHON_TASK,
        fitted.sparkSession.sparkContext.defaultParallelism,
    )
    columns = vector_to_array("network_input"), "label"
    dtype = np.float32 if count >= _MIN_ROWS_FOR_SINGLE_PRECISION else np.float64
    with (
        perceptron.cached_blocks(
            fitted.select(*columns), n_partitions, dtype
        ) as train_blocks,
        perceptron.cached_blocks(
            validation.select(*columns), n_partitions, dtype
        ) as validation_blocks,
    ):
        yield run_python_round


def _create_initial_model(
    spark: SparkSession, trainer: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Create a model with the initial weights of ``trainer``. MLlib requires a fit, so run one with zero iterations."""
    zero_vector = array_to_vector(
        F.array_repeat(F.lit(0.0), trainer.getLayers()[0])
    ).alias("network_input")
    return trainer.setMaxIter(0).fit(
        spark.range(0, 2, numPartitions=1).select(
            zero_vector, F.col("id").alias("label")
        )
    )
