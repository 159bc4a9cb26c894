"""Train one network per sharded time series.

A single-shard series is trained within one task. A multi-shard series uses data-parallel training, with one Spark
job per epoch to sum gradients across shards. Both paths take the same full-batch Adam steps, so they produce the
same model without sampling or truncating the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.frames import get_shuffle_partition_count
from skyledger.operators.lstm import (
    WINDOWS_AT_ONCE,
    Network,
    adam_step,
    init_adam_state,
)
from skyledger.session import cached, truncate_lineage, materialize

REPORT_EVERY = 10

# Maximum number of shard buckets (lanes) per series. The weights are replicated to each lane every epoch.
_LANES = 256
# Approximate upper bound on training windows per task, used to choose the partition count for single-shard series.
_WINDOWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ForecastSettings:
    """Hyperparameters and sharding settings for the forecast models.

    ``window`` counts the inputs plus the target. A task holds at most ``shard_windows`` windows of one series.
    The default network suits series of hundreds to thousands of points, where a larger one would overfit.
    """

    window: int = 10
    units: int = 8
    layers: int = 1
    epochs: int = 100
    learning_rate: float = 0.02
    seed: int = 42
    shard_windows: int = 50_000

    def __post_init__(self) -> None:
        if (
            self.window < 2
            or min(self.units, self.layers, self.epochs, self.shard_windows) < 1
        ):
            raise ValueError(
                "window must be at least 2, and units, layers, epochs and shard_windows at least 1"
            )

    @property
    def network(self) -> Network:
        """The network architecture used for each model."""
        return Network(self.window - 1, self.units, self.layers)

    @property
    def rates(self) -> list[float]:
        """The per-epoch learning rate schedule, with linear decay over the last quarter to aid convergence."""
        return [
            self.learning_rate * min(1, 4 * (1 - epoch / self.epochs))
            for epoch in range(self.epochs)
        ]


def train_networks(
    shards_df: DataFrame, keys: list[str], settings: ForecastSettings
) -> DataFrame:
    """Train a model per series and return its ``weights``, ``loss``, ``loss_history`` and ``baseline_loss``.

    ``shards_df`` must be materialized and contain only series that have ``windows``. The history records every
    tenth epoch, and the baseline predicts the mean target.
    """
    first_shards_df = shards_df.where("shard = 0").join(
        _fit_linear_baselines(shards_df, keys, settings.window), keys
    )
    (num_windows,) = (
        shards_df.where("last_shard = 0")
        .selectExpr("coalesce(sum(windows), 0)")
        .first()
    )
    num_partitions = max(
        num_windows // _WINDOWS_PER_TASK + 1, get_shuffle_partition_count(shards_df)
    )
    trained_df = _train_within_tasks(
        first_shards_df.where("last_shard = 0"), keys, settings, num_partitions
    )
    multi_shard_df = shards_df.where("last_shard > 0")
    if multi_shard_df.isEmpty():
        return trained_df
    return trained_df.unionByName(
        _train_across_tasks(
            first_shards_df.where("last_shard > 0"), multi_shard_df, keys, settings
        )
    )


def _fit_linear_baselines(
    shards_df: DataFrame, keys: list[str], window: int
) -> DataFrame:
    """Regress the target on the last input per series. ``line`` holds the slope, clamped to [0, 1], and intercept."""
    count = f"array_size(values) - {window}"
    pairs = f"inline(arrays_zip(slice(values, {window - 1}, {count}), slice(values, {window}, {count})))"
    slope = "least(greatest(regr_slope(target, previous), 0D), 1D)"
    return (
        shards_df.selectExpr(*keys, f"{pairs} AS (previous, target)")
        .groupBy(*keys)
        .agg(
            F.expr("var_pop(target) AS baseline_loss"),
            F.expr(f"array({slope}, avg(target) - {slope} * avg(previous)) AS line"),
        )
    )


def _train_within_tasks(
    shards_df: DataFrame,
    keys: list[str],
    settings: ForecastSettings,
    num_partitions: int,
) -> DataFrame:
    network = settings.network
    rates = settings.rates
    seed = settings.seed

    @F.pandas_udf("weights array<float>, loss double, loss_history array<double>")
    def train(
        values: pd.Series, window_counts: pd.Series, linear_fits: pd.Series
    ) -> pd.DataFrame:
        models = [None] * len(values)
        pending = list(np.argsort(window_counts.to_numpy(), kind="stable"))
        while pending:
            # Batch series of similar length to amortize NumPy call overhead across short series.
            batch_size = min(
                max(WINDOWS_AT_ONCE // window_counts.iloc[pending[-1]], 1), len(pending)
            )
            batch = [pending.pop() for _ in range(batch_size)]
            initial_weights = np.stack(
                [network.initial_weights(seed, *fit) for fit in linear_fits.iloc[batch]]
            )
            for idx, weights, losses in zip(
                batch, *network.train(initial_weights, list(values.iloc[batch]), rates)
            ):
                models[idx] = (
                    weights,
                    losses[-1],
                    losses[REPORT_EVERY - 1 : -1 : REPORT_EVERY],
                )
        return pd.DataFrame(models, columns=["weights", "loss", "loss_history"])

    # Use explicit partition IDs: Spark may optimize away a repartition on the join keys and coalesce small partitions.
    partitioned_df = shards_df.repartitionById(
        num_partitions, F.pmod(F.hash(*keys), F.lit(num_partitions))
    )
    return partitioned_df.withColumn(
        "model", train("values", "windows", "line")
    ).selectExpr(*keys, "baseline_loss", "model.*")


def _train_across_tasks(
    first_shards_df: DataFrame,
    shards_df: DataFrame,
    keys: list[str],
    settings: ForecastSettings,
) -> DataFrame:
    """Run data-parallel training for multi-shard series.

    ``state`` (weights and Adam moments) is checkpointed every epoch to limit recomputation after executor loss.
    """
    network = settings.network
    rates = settings.rates
    seed = settings.seed

    @F.pandas_udf("array<array<float>>")
    def init_state(linear_fits: pd.Series) -> pd.Series:
        return pd.Series(
            (
                list(init_adam_state(network.initial_weights(seed, *fit)))
                for fit in linear_fits
            ),
            dtype=object,
        )

    @F.pandas_udf("array<array<float>>")
    def apply_gradients(
        states: pd.Series, gradients: pd.Series, epochs: pd.Series
    ) -> pd.Series:
        updated_states = (
            list(
                adam_step(
                    np.stack(state),
                    gradient.astype(np.float32),
                    epoch,
                    rates[epoch - 1],
                )
            )
            for state, gradient, epoch in zip(states, gradients, epochs)
        )
        return pd.Series(updated_states, dtype=object)

    models_df = first_shards_df.select(
        *keys,
        "baseline_loss",
        F.expr(f"least(last_shard, {_LANES - 1}) AS last_lane"),
        F.expr("CAST(array() AS ARRAY<DOUBLE>) AS loss_history"),
        init_state("line").alias("state"),
    )
    bucketed_df = shards_df.selectExpr(
        *keys, f"shard % {_LANES} AS lane", "windows", "values"
    )
    with cached(
        bucketed_df.repartition(get_shuffle_partition_count(shards_df), *keys, "lane")
    ) as lanes_df:
        for epoch in range(1, settings.epochs + 1):
            gradients_df = _with_loss_and_gradient(models_df, lanes_df, keys, network)
            updated_df = gradients_df.withColumn(
                "state", apply_gradients("state", "gradient", F.lit(epoch))
            )
            if epoch % REPORT_EVERY == 0:
                updated_df = updated_df.withColumn(
                    "loss_history", F.expr("array_append(loss_history, loss)")
                )
            models_df = truncate_lineage(updated_df.drop("loss", "gradient"))
        final_df = _with_loss_and_gradient(models_df, lanes_df, keys, network)
        trained_df = final_df.selectExpr(
            *keys, "baseline_loss", "state[0] AS weights", "loss", "loss_history"
        )
        return materialize(trained_df, "series-weights")


def _with_loss_and_gradient(
    models_df: DataFrame, lanes_df: DataFrame, keys: list[str], network: Network
) -> DataFrame:
    """Add the mean ``loss`` and ``gradient`` over all windows of each model's series."""

    @F.pandas_udf("array<double>")
    def compute_loss_and_gradient(weights: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            (
                np.append(*pair)
                for pair in map(network.error_and_gradient, weights, values)
            ),
            dtype=object,
        )

    replicated_weights_df = models_df.selectExpr(
        *keys, "state[0] AS weights", "explode(sequence(0, last_lane)) AS lane"
    )
    empty_array = "CAST(array() AS ARRAY<DOUBLE>)"
    sum_expr = f"aggregate(collect_list(sums), {empty_array}, (a, b) -> zip_with(a, b, (x, y) -> coalesce(x, 0) + y)) AS sums"
    means_df = (
        lanes_df.join(replicated_weights_df.hint("merge"), [*keys, "lane"])
        .withColumn("sums", compute_loss_and_gradient("weights", "values"))
        .groupBy(*keys, "windows", "lane")
        .agg(F.expr(sum_expr))
        .groupBy(*keys, "windows")
        .agg(F.expr(sum_expr))
        .selectExpr(*keys, "transform(sums, total -> total / windows) AS means")
        .selectExpr(
            *keys, "means[0] AS loss", "slice(means, 2, array_size(means)) AS gradient"
        )
    )
    return models_df.join(means_df.hint("merge"), keys)
