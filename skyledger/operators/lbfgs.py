"""L-BFGS optimizer with a strong Wolfe line search, matching how MLlib updates weights between passes over a table."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]

_CORRECTIONS = 10
_TRIALS = 10
_COMPARED_LOSSES = 20
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    step: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize(
    loss_fn: LossFunction, weights: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Minimize ``loss_fn`` and return the final weights and the loss history, starting with the initial loss.

    ``loss_fn`` returns the loss and its gradient. Optimization stops on convergence, after ``max_iterations``, or
    after two consecutive line search failures.
    """
    loss, gradient = loss_fn(weights)
    losses = [loss]
    history = deque(maxlen=_CORRECTIONS)
    while len(losses) <= max_iterations and np.linalg.norm(gradient) > max(
        tolerance * losses[-1], 1e-8
    ):
        direction = _compute_search_direction(gradient, history)
        initial_step = 1.0 if len(losses) > 1 else 1 / np.linalg.norm(direction)
        next_point = _line_search(
            loss_fn,
            weights,
            direction,
            _LineSearchPoint(0, losses[-1], gradient @ direction, gradient),
            initial_step,
        )
        if next_point is None:
            if not history:
                break
            history.clear()
            continue
        next_weights = weights + next_point.step * direction
        history.append((next_weights - weights, next_point.gradient - gradient))
        weights = next_weights
        gradient = next_point.gradient
        losses.append(next_point.loss)
        if (
            len(losses) > _COMPARED_LOSSES
            and max(losses[-_COMPARED_LOSSES:]) - next_point.loss
            <= tolerance * losses[0]
        ):
            break
    return weights, losses


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent (weight delta, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for weight_delta, gradient_delta in reversed(history):
        alphas.append(weight_delta @ direction / (weight_delta @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        weight_delta, gradient_delta = history[-1]
        direction *= weight_delta @ gradient_delta / (gradient_delta @ gradient_delta)
    for weight_delta, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (weight_delta @ gradient_delta)
        ) * weight_delta
    return direction


def _line_search(
    loss_fn: LossFunction,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step: float,
) -> _LineSearchPoint | None:
    """Increase ``step`` to bracket a minimum, then zoom until the strong Wolfe conditions hold, or return None."""

    def evaluate_step(step_size: float) -> _LineSearchPoint:
        loss, gradient = loss_fn(weights + step_size * direction)
        return _LineSearchPoint(step_size, loss, gradient @ direction, gradient)

    low, high, remaining_trials = start, None, _TRIALS
    while remaining_trials:
        trial = evaluate_step(_interpolate_cubic_step(low, high) if high else step)
        step, was_unbracketed = 1.5 * step, high is None
        if (
            not trial.loss <= start.loss + _DECREASE * trial.step * start.slope
            or trial.loss >= low.loss
        ):
            high = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return trial
        else:
            if trial.slope * (high.step - low.step if high else 1) >= 0:
                high = low
            low = trial
        remaining_trials = _TRIALS if was_unbracketed and high else remaining_trials - 1
    return None


def _interpolate_cubic_step(*endpoints: _LineSearchPoint) -> float:
    """Return the minimizer of the cubic through ``endpoints``, clamped to the middle 80%, or else the midpoint."""
    left, right = sorted(endpoints, key=lambda point: point.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    if not (discriminant := d1 * d1 - left.slope * right.slope) > 0:
        return left.step + width / 2
    fraction = (right.slope + math.sqrt(discriminant) - d1) / (
        right.slope - left.slope + 2 * math.sqrt(discriminant)
    )
    return right.step - width * min(max(fraction, 0.1), 0.9)
