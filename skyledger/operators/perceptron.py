"""Distributed forward and backward passes for MLlib's multilayer perceptron, using NumPy inside Spark tasks.

The weight layout and loss averaging match MLlib, which is several times slower per row. Each pass is one job, and
tasks return only their partial sums. Table rows become matrix columns, and each layer's input ends in a row of ones
so that the matrix product includes the bias. Blocks are computed in the precision of their inputs; weights, losses
and sums across blocks are always float64.
"""

from __future__ import annotations

import gc
import math
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import batched, pairwise
from pickle import loads

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from skyledger.session import ensure_checkpoint_dir

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The training loss is averaged within stacks of this many rows, then across stacks.
STACK_ROWS = 128
# Sized so that a block's activations fit in one core's CPU cache.
_BLOCK_ROWS = 4 * STACK_ROWS
# The number of blocks per fetch, and the number of such groups that a task prefetches beyond the current one.
_GROUP_BLOCKS, _GROUPS_AHEAD = 16, 8


@contextmanager
def cached_blocks(
    examples: DataFrame, tasks: int, dtype: type = np.float64
) -> Iterator[RDD]:
    """Cache (features, label) rows as matrix blocks, balanced across ``tasks`` partitions. Lost blocks are re-read.

    An RDD avoids planning a query for each of a thousand passes, which would take longer than the passes themselves.
    Checkpointing truncates the lineage, which would otherwise be sent with every task.
    """

    def build_blocks(partition_index: int, rows: Iterable) -> Iterator[tuple]:
        for block_index, block in enumerate(batched(rows, _BLOCK_ROWS)):
            features, labels = zip(*block)
            feature_matrix = np.array([*zip(*features), np.ones(len(block))], dtype)
            yield (partition_index, block_index), (
                feature_matrix,
                2 * np.array(labels, np.int8) - 1,
            )

    ensure_checkpoint_dir(examples.sparkSession)
    repartitioned_rdd = examples.rdd.mapPartitionsWithIndex(
        build_blocks
    ).repartitionAndSortWithinPartitions(tasks, sum)
    blocks = repartitioned_rdd.values().persist(StorageLevel.MEMORY_AND_DISK)
    blocks.checkpoint()
    try:
        yield blocks
    finally:
        blocks.unpersist()


def loss_and_gradient(
    blocks: RDD, layers: Sequence[int], weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the training loss and its gradient over all rows of ``blocks``."""
    sums = _sum_over_partitions(
        blocks, _compute_loss_and_gradient_sums, layers, weights
    )
    return float(sums[1] / sums[0]), sums[2:] / sums[0]


def mean_cross_entropy(
    blocks: RDD, layers: Sequence[int], weights: np.ndarray, floor: float
) -> float:
    """Return the mean of ``-log(p + floor)``, where ``p`` is the predicted probability of a row's true label."""
    num_rows, total_loss = _sum_over_partitions(
        blocks, _compute_cross_entropy_sums, layers, weights, floor
    )
    return float(total_loss / num_rows)


def _sum_over_partitions(
    blocks: RDD, task: Callable[..., Iterator[np.ndarray]], *args: object
) -> np.ndarray:
    """Run ``task`` with ``args`` on each partition of ``blocks`` and sum the arrays it yields."""
    serialized_task = _serialize_task(task)
    return blocks.mapPartitions(
        lambda partition: loads(serialized_task)(partition, *args)
    ).reduce(np.add)


@cache
def _serialize_task(task: Callable) -> bytes:
    """Serialize ``task`` and its dependencies. Cached across passes, because executors are idle while this runs."""
    return cloudpickle.dumps(task)


def _compute_loss_and_gradient_sums(
    blocks: Iterable, layers: Sequence[int], weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the number of stacks in ``blocks``, the sum of their mean losses, and the gradient of that sum."""
    num_stacks = 0
    total_loss = 0.0
    gradient = np.zeros_like(weights)
    gradients = _matrices(gradient, layers)
    get_buffers = _make_buffer_allocator(layers)
    get_sample_weights = cache(_shares)
    for matrices, activations, labels, losses in _forward(blocks, layers, weights):
        sample_weights = get_sample_weights(len(labels))
        num_stacks += math.ceil(len(labels) / STACK_ROWS)
        total_loss += losses @ sample_weights
        delta = np.expm1(-losses) * sample_weights * labels
        delta = np.array([-delta, delta], activations[0].dtype)
        for layer_index, layer_input in reversed(list(enumerate(activations))):
            gradients[layer_index] += layer_input @ delta.T
            if layer_index:
                delta = np.matmul(
                    matrices[layer_index][:-1],
                    delta,
                    get_buffers(len(labels), delta.dtype)[layer_index - 1][:-1],
                )
                sigmoid_outputs = layer_input[:-1]
                delta *= sigmoid_outputs
                delta *= np.subtract(1, sigmoid_outputs, sigmoid_outputs)
    yield np.append([num_stacks, total_loss], gradient)


def _compute_cross_entropy_sums(
    blocks: Iterable, layers: Sequence[int], weights: np.ndarray, floor: float
) -> Iterator[np.ndarray]:
    """Yield each block's row count and total cross-entropy, with ``floor`` added to each probability."""
    for *_, losses in _forward(blocks, layers, weights):
        yield np.array([len(losses), -np.log(np.exp(-losses) + floor).sum()])


def _shares(rows: int) -> np.ndarray:
    """Return the sample weight of each row in a block: the reciprocal of its stack's size."""
    stack_indices = np.arange(rows) // STACK_ROWS
    return 1 / np.bincount(stack_indices)[stack_indices]


def _forward(
    blocks: Iterable, layers: Sequence[int], weights: np.ndarray
) -> Iterator[tuple]:
    """Yield the weight matrices, layer inputs, labels (-1 or 1) and per-row cross-entropy for each block."""

    @cache
    def prepare_weights(dtype: np.dtype) -> tuple:
        *hidden_matrices, output_matrix = matrices = _matrices(
            weights.astype(dtype), layers
        )
        # Prescale the weights so that the sigmoid can use exp2, which is cheaper than exp.
        return (
            matrices,
            [matrix.T / -math.log(2) for matrix in hidden_matrices],
            output_matrix[:, 0] - output_matrix[:, 1],
        )

    _freeze_gc_once()
    get_buffers = _make_buffer_allocator(layers)
    for features, labels in _prefetch(blocks):
        matrices, scaled_matrices, logit_diff_weights = prepare_weights(features.dtype)
        activations = [features, *get_buffers(len(labels), features.dtype)]
        with np.errstate(over="ignore"):
            for matrix, (layer_input, layer_output) in zip(
                scaled_matrices, pairwise(activations)
            ):
                preactivations = np.matmul(matrix, layer_input, layer_output[:-1])
                np.reciprocal(
                    np.add(np.exp2(preactivations, preactivations), 1, preactivations),
                    preactivations,
                )
        yield matrices, activations, labels, np.logaddexp(
            0, logit_diff_weights @ activations[-1] * labels, dtype=np.float64
        )


def _prefetch(blocks: Iterable) -> Iterator:
    """Yield ``blocks`` in order, prefetching them on a background thread to overlap I/O with computation."""
    groups = batched(blocks, _GROUP_BLOCKS)
    with ThreadPoolExecutor(max_workers=1) as pool:
        futures = deque(pool.submit(next, groups, ()) for _ in range(_GROUPS_AHEAD))
        while group := futures.popleft().result():
            futures.append(pool.submit(next, groups, ()))
            yield from group


def _freeze_gc_once() -> None:
    """Exclude a worker's loaded modules from post-task garbage collection, which can take as long as a pass.

    This runs once per worker process, so garbage from later tasks is still collected.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _matrices(flat_params: np.ndarray, layers: Sequence[int]) -> list[np.ndarray]:
    """Return a matrix view of ``flat_params`` for each layer, with one row per input and a final bias row."""
    split_indices = np.cumsum(
        [(input_size + 1) * output_size for input_size, output_size in pairwise(layers)]
    )
    return [
        layer_params.reshape(-1, output_size)
        for layer_params, output_size in zip(
            np.split(flat_params, split_indices), layers[1:]
        )
    ]


def _make_buffer_allocator(
    layers: Sequence[int],
) -> Callable[[int, np.dtype], list[np.ndarray]]:
    """Return an allocator of hidden layer buffers, initialized to ones and reused for each row count and dtype."""
    return cache(
        lambda rows, dtype: [
            np.ones((units + 1, rows), dtype) for units in layers[1:-1]
        ]
    )
