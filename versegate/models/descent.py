"""L-BFGS with MLlib's line search and convergence criteria, for a loss aggregated by Spark."""

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

HISTORY_SIZE = 10
# Stop early once the loss has plateaued for this many iterations.
PATIENCE = 20
MAX_LINE_SEARCH_TRIALS = 20

# Strong Wolfe constants for the sufficient decrease (c1) and curvature (c2) conditions.
_DECREASE, _FLATNESS = 1e-4, 0.9
_MIN_GRADIENT = 1e-8

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def descend(
    loss_fn: LossFunction,
    initial_point: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise a smooth, possibly non-convex loss with L-BFGS and return the final point.

    ``loss_fn`` must return the loss value and its gradient.
    """
    point, (value, gradient) = initial_point, loss_fn(initial_point)
    history = deque(maxlen=HISTORY_SIZE)
    recent_losses = deque([math.inf], PATIENCE)
    iteration = 0
    min_improvement = tolerance * abs(value)
    while (
        iteration < max_iterations
        and max(recent_losses) - value > min_improvement
        and _norm(gradient) > max(tolerance * abs(value), _MIN_GRADIENT)
    ):
        direction = _lbfgs_direction(gradient, history)
        initial_trial = _LineSearchTrial(
            0.0, value, _dot(gradient, direction), gradient
        )
        initial_step = 1.0 if iteration else 1 / _norm(direction)
        if accepted := _line_search(
            loss_fn, point, direction, initial_trial, initial_step
        ):
            history.append((accepted.step * direction, accepted.gradient - gradient))
            point = point + accepted.step * direction
            value = accepted.value
            gradient = accepted.gradient
            recent_losses.append(value)
            iteration += 1
        elif history:
            history.clear()
        else:
            break
    return point


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Approximate the Newton step by two-loop recursion over recent point and gradient deltas."""
    direction, alphas = -gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(_dot(point_delta, direction) / _dot(point_delta, grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        point_delta, grad_delta = history[-1]
        direction *= _dot(point_delta, grad_delta) / _dot(grad_delta, grad_delta)
    for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(grad_delta, direction) / _dot(point_delta, grad_delta)
        ) * point_delta
    return direction


def _line_search(
    loss_fn: LossFunction,
    point: np.ndarray,
    direction: np.ndarray,
    initial_trial: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a trial that satisfies the strong Wolfe conditions, or None if none is found."""
    best, bracket_end = initial_trial, None
    for _ in range(MAX_LINE_SEARCH_TRIALS):
        value, gradient = loss_fn(point + step * direction)
        trial = _LineSearchTrial(step, value, _dot(gradient, direction), gradient)
        if not (
            value <= initial_trial.value + _DECREASE * step * initial_trial.slope
            and value < best.value
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _FLATNESS * abs(initial_trial.slope):
            return trial
        else:
            if trial.slope * (bracket_end.step - best.step if bracket_end else 1) >= 0:
                bracket_end = best
            best = trial
        step = _interpolate_cubic(best, bracket_end) if bracket_end else 1.5 * step
    return None


def _interpolate_cubic(a: _LineSearchTrial, b: _LineSearchTrial) -> float:
    """Return the minimiser of the cubic through two trials, clipped to the interval's middle 80%."""
    left, right = (a, b) if a.step < b.step else (b, a)
    width = right.step - left.step
    with np.errstate(all="ignore"):
        d1 = left.slope + right.slope - 3 * np.divide(right.value - left.value, width)
        d2 = np.sqrt(d1**2 - left.slope * right.slope)
        fraction_from_right = (right.slope + d2 - d1) / (
            right.slope - left.slope + 2 * d2
        )
    return right.step - width * np.clip(
        np.nan_to_num(fraction_from_right, nan=0.5), 0.1, 0.9
    )


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product on the calling thread.

    For long vectors, ``@`` wakes one BLAS thread per core. That takes far longer than the product
    itself, and the threads then busy-wait on cores that the next pass's Spark tasks may need.
    """
    return (a * b).sum()


def _norm(vector: np.ndarray) -> float:
    return np.sqrt(_dot(vector, vector))
